"""Streaming department statistics, overall summary, city counts and department counts."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.functions.parsing import clean_line, field, is_blank, quoted_fields
from workforce.operators.filters import filter_valid_ids
from workforce.sources.landed import FIELD_PARSERS
from workforce.schemas import EMPLOYEE_FIELDS
from workforce.storage import folder_names, path_exists, remove_folder

REPORT_COLUMNS = ["report", "group_key", "count", "avg_salary", "min_salary", "max_salary"]


def employee_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed employee rows from headerless CSV files arriving anywhere under ``source_dir``.

    Lines are read as text, so a file's byte-order mark and carriage returns
    are handled the same way as in the batch readers; blank lines are dropped
    and bad values become null. Only a line feed ends a line. A file is read however
    old it is: Spark would otherwise skip files a week older than the newest one seen.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    reader = reader.option("lineSep", "\n").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    text = reader.load(source_dir).select(clean_line("value").alias("text")).where(~is_blank("text"))
    fields = text.select(quoted_fields("text").alias("f"))
    return fields.select(*[FIELD_PARSERS[n](field("f", i)).alias(n) for i, n in enumerate(EMPLOYEE_FIELDS)])


def department_state(rows: DataFrame) -> DataFrame:
    """Per department: rows, salary sum, salary count, lowest and highest salary."""
    salary = F.col("salary")
    return rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(salary).alias("salary_sum"),
        F.count(salary).alias("salaries"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
    )


def summary_from_state(state: DataFrame) -> DataFrame:
    """Department rows and one total row, as the batch summary reports them.

    The total's mean is the salary sum over the number of salaries, rounded
    half-up to two decimals and 0 when there is none.
    """
    # Each department counts for itself and for the total, so that the state is read only once.
    reports = F.explode(
        F.array(
            F.struct(F.lit("department").alias("report"), F.col("department").alias("group_key")),
            F.struct(F.lit("total").alias("report"), F.lit(None).cast("string").alias("group_key")),
        )
    )
    rows = state.select(reports.alias("r"), *state.columns).select("r.*", *state.columns)
    # The total is reported even when there are no departments.
    nothing = state.sparkSession.range(0, 1, 1, 1).select(F.lit("total").alias("report"), F.lit(0).cast("long").alias("count"))
    sums = rows.unionByName(nothing, allowMissingColumns=True).groupBy("report", "group_key").agg(
        F.sum("count").alias("count"),
        F.try_divide(F.sum("salary_sum"), F.sum("salaries")).alias("mean"),
        F.min("min_salary").alias("lowest"),
        F.max("max_salary").alias("highest"),
    )
    total = F.col("report") == "total"
    return sums.select(
        "report",
        "group_key",
        "count",
        F.when(total, F.coalesce(F.round("mean", 2), F.lit(0.0))).otherwise(F.col("mean")).alias("avg_salary"),
        F.when(~total, F.col("lowest")).alias("min_salary"),
        F.when(~total, F.col("highest")).alias("max_salary"),
    )


# Results that a running stream leaves in place for readers that still use them.
KEPT_RESULTS = 10


def _publisher(publish_dir: str, shape: Callable[[DataFrame], DataFrame]):
    """Write each micro-batch's result to a folder of its own, named by the time it was published.

    The result before it stays readable until the new one is complete, and when
    publishing fails. Of the results of this run, only the latest few are kept.
    ``shape`` must read the batch once: each reading updates the state again, even of a
    cached batch, as Spark does not recognise its second copy in a plan.
    """
    written = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        folder = f"{publish_dir}/result-{time.time_ns():020d}"
        shape(batch).write.parquet(folder)
        written.append(folder)
        if len(written) > KEPT_RESULTS:
            remove_folder(batch.sparkSession, written.pop(0))

    return publish


# Partitions of the aggregation state. The state holds one row per group and
# each micro-batch is aggregated before its shuffle, so a few partitions
# suffice; raise it for keys with very many values.
STATE_PARTITIONS = 8


def _start(
    aggregated: DataFrame,
    checkpoint_dir: str,
    publish_dir: str,
    shape,
    trigger: dict | None,
    name: str,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(publish_dir, shape))
        .queryName(name)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "15 seconds"}))
    # A new query takes its state partition count from the session when it
    # first starts and keeps it in the checkpoint; restarts reuse that count.
    spark = aggregated.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_running_summary(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    publish_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep department statistics and the overall summary current in ``publish_dir``.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default polls
    every 15 seconds, and ``{"availableNow": True}`` drains what has arrived
    and stops. Once drained the published table equals the batch result.
    """
    rows = employee_line_stream(spark, source_dir, max_files_per_trigger)
    return _start(
        department_state(rows), checkpoint_dir, publish_dir, summary_from_state, trigger, "running_summary",
        state_partitions,
    )


def start_city_distribution(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    publish_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the count of valid employees per city current in ``publish_dir``."""
    rows = filter_valid_ids(employee_line_stream(spark, source_dir, max_files_per_trigger))
    counts = rows.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint_dir, publish_dir, lambda b: b, trigger, "city_distribution", state_partitions)


def start_department_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    publish_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the row count per department current in ``publish_dir``."""
    rows = employee_line_stream(spark, source_dir, max_files_per_trigger)
    counts = rows.groupBy("department").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint_dir, publish_dir, lambda b: b, trigger, "department_counts", state_partitions)


def read_published(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The result a stream published last, passing over one that is still being written."""
    for name in reversed(folder_names(spark, publish_dir)):
        if name.startswith("result-") and path_exists(spark, f"{publish_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{publish_dir}/{name}")
    raise FileNotFoundError(f"no complete result in {publish_dir}")


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
