"""Sorting, previews and gap-free numbering.

Sorts break ties by key, ascending with nulls last, so that results do not
depend on partitioning. Strings order by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.workspace import work_root


def ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def sort_by_count(df: DataFrame, keys: Sequence[str] | str, count: str = "count") -> DataFrame:
    """Largest count first; ties by key ascending, nulls last."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(F.col(count).desc(), *ascending(keys))


def preview_rows(
    df: DataFrame, order: Sequence[Column], columns: Sequence[str], n: int = 5, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered from 1.

    The limit follows the sort, so Spark keeps only the top ``n`` rows of each
    partition before merging; the numbering window sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(position), *[F.col(c) for c in columns])


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row from 1 in a total order, without gaps.

    A window over the whole table would pull every row into one task. Instead
    the rows are range-partitioned and sorted, each row is tagged with its
    partition and its index inside it, and the sorted rows are checkpointed to
    the shared checkpoint folder so that the tags stay fixed. Each partition's
    offset is the sum of the sizes of the partitions before it; that table has
    one row per partition, so broadcasting it is bounded by the partition
    count. A per-row tie-breaker ends the sort key, so that many identical rows
    spread over several range partitions instead of one; identical rows are
    interchangeable, so the numbering is unchanged.
    """
    part, row, tie = "__part", "__row", "__tie"
    work_root(df.sparkSession)
    tagged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order, F.col(tie))
        .drop(tie)
        .withColumn(part, F.spark_partition_id())
        .withColumn(row, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index inside the partition in the lower 33 bits.
    index_in_part = F.col(row) - F.shiftleft(F.col(part).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), part).withColumn(
        position, F.col("__offset") + index_in_part + F.lit(1)
    )
    # The broadcast join streams the checkpointed partitions in order, so the
    # rows leave in position order without another sort.
    return numbered.select(position, *[c for c in df.columns])
