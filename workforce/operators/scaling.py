"""Scaling grouped counts against the largest one, for bar charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scale_to_largest(
    df: DataFrame, count: str = "count", output: str = "bar", full: float = 200.0, fallback: float = 30.0
) -> DataFrame:
    """Add ``count / largest * full``; every row gets ``fallback`` if the largest is not positive.

    The largest count is a scalar subquery, computed once and inlined as a
    literal, so no row has to meet every other row in one partition.
    """
    largest = df.agg(F.max(count)).scalar()
    bar = F.when(largest > F.lit(0), F.col(count) / largest * F.lit(full)).otherwise(F.lit(fallback))
    return df.withColumn(output, bar.cast("double"))
