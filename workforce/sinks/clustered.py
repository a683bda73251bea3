"""Tables laid out so that filters skip data.

The table is partitioned into one folder per department (null in its own
folder) and, inside each, stored sorted by salary and then age, so Parquet
row-group statistics let salary filters skip row groups. Range partitioning on
the department and the sort columns splits a large department over several
tasks and files instead of sending it to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Spark keeps null and empty text in one folder. Text that it would not give back
# unchanged is stored behind this mark.
_MARK = "\u0001"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _stored_value(value: Column) -> Column:
    unsafe = (value == "") | (value == _NULL_FOLDER) | value.startswith(_MARK)
    return F.when(unsafe, F.concat(F.lit(_MARK), value)).otherwise(value)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_col: str = "department",
    sort_cols: Sequence[str] = ("salary", "age"),
    partitions: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``sort_cols`` within it.

    Without ``partitions`` the number of write tasks is left to adaptive
    execution, which sizes them from the data.
    """
    keys = [partition_col, *sort_cols]
    # A per-row tie-breaker ends the range key, so rows sharing one key value,
    # even identical copies, spread over several tasks.
    tie = "__tie"
    tagged = df.withColumn(partition_col, _stored_value(F.col(partition_col))).withColumn(tie, F.monotonically_increasing_id())
    range_keys = [*keys, tie]
    ranged = tagged.repartitionByRange(partitions, *range_keys) if partitions else tagged.repartitionByRange(*range_keys)
    (
        ranged.sortWithinPartitions(*keys)
        .drop(tie)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_clustered(
    spark: SparkSession, path: str, schema: StructType, partition_col: str = "department"
) -> DataFrame:
    """Read a clustered table back with its original column order, types and values."""
    stored = F.col(partition_col)
    value = F.when(stored.startswith(_MARK), F.substring(stored, 2, 2**31 - 1)).otherwise(stored)
    return spark.read.schema(schema).parquet(path).withColumn(partition_col, value).select(*schema.fieldNames())


def department_salary_range(df: DataFrame, department: str, low: float, high: float) -> DataFrame:
    """Rows of one department (exact text) with ``low <= salary <= high``.

    On a clustered table the department test prunes to that department's
    folder and the salary bounds are pushed into the Parquet scan.
    """
    return df.where((F.col("department") == F.lit(department)) & F.col("salary").between(low, high))
