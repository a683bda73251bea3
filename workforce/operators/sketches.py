"""Approximate distinct counts and frequent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, name: str, relative_error: float = 0.015) -> DataFrame:
    """Estimated number of distinct non-null values (HyperLogLog++).

    ``relative_error`` is the sketch's relative standard deviation. At the
    default a 5% error is more than three standard deviations away, and small
    cardinalities are counted almost exactly. Each partition sends one
    fixed-size sketch to the final merge, whatever the number of values.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd=relative_error).cast("long").alias(name))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01, name: str = "count") -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their counts.

    Rows with a null value count toward the total but are not reported.
    Counts are exact: partial aggregation bounds the shuffle to one row per
    value per partition, and the total is a scalar subquery over the same counts.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(column).isNotNull() & (F.col(name) >= total * F.lit(min_share)))
