"""DataFrame operators: filters, projections, grouped statistics and ordering.

Operators take column names and thresholds as arguments, with the values the
reports use as defaults, and return DataFrames without collecting anything.
"""
