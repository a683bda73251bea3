"""Joins against small lookup tables, broadcast only behind a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most rows a lookup table may have to be broadcast to every executor.
# Per-file lookup rows hold a path and a few short fields, so this bounds a
# broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Join a large table with a lookup table keyed by ``on``.

    The lookup table is counted first. Within the bound it is broadcast, so the
    large side is never shuffled and a key holding a third of the rows costs
    nothing extra. Beyond the bound the join is left to a shuffle join, where
    adaptive execution splits skewed partitions. A caller that already knows a
    bound on the lookup's rows passes it as ``rows_at_most`` and saves the count.
    """
    rows = rows_at_most if rows_at_most is not None else lookup.count()
    if rows <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    return big.join(lookup, on, how)
