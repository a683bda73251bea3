"""Employee-record analytics on Apache Spark.

The package turns landed employee files, typed employee tables and employee
document collections into the reports an HR analytics team publishes:
headcounts and salary statistics by department, city and age band, high-earner
counts, dashboard snapshots and listings. Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst can push
filters into the scan, prune columns and plan partial aggregation.

Subpackages:

- ``functions``: column expressions (line cleaning, typed parsing, age bands,
  display formatting, JSON export).
- ``operators``: filters, projections, grouped statistics, ordering and
  numbering, scaling, approximate counts.
- ``sources``: landed CSV lines, real CSV files and document collections.
- ``sinks``: delimited folders, document collections, clustered tables and
  raw-file staging.
- ``plans``: end-to-end jobs and reports that read a data folder.
- ``streaming``: Structured Streaming jobs that keep reports current as files
  arrive.
"""

__version__ = "0.1.0"
