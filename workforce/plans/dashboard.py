"""The dashboard's tables, computed from the first readable employee file."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.functions.records import record_json
from workforce.operators import aggregates as agg
from workforce.operators.ordering import ascending, number_rows, preview_rows
from workforce.operators.projections import assign_age_band
from workforce.schemas import EMPLOYEE_FIELDS, HEADERLESS_DATASET
from workforce.sources.files import NoUsableFile
from workforce.sources.landed import NoUsableSource, scan_first_available
from workforce.workspace import new_work_dir

DASHBOARD_COLUMNS = [
    "report", "position", "group_key", "count", "avg_salary", "min_salary", "max_salary", "detail",
]

# How many of the earliest-arrived files are tried at first; if none is usable, more follow.
FIRST_CANDIDATES = 4


def earliest_files(landed_files: DataFrame, dataset: str = HEADERLESS_DATASET, n: int = FIRST_CANDIDATES) -> list[str]:
    """The ``n`` earliest-arrived files of a dataset, in arrival order (ties by path)."""
    chosen = landed_files.where(F.col("dataset") == dataset).orderBy("arrived_at", "file_name").limit(n)
    return [r.file_name for r in chosen.select("file_name").collect()]


def first_usable(landed_files: DataFrame, read: Callable[[list[str]], DataFrame]) -> DataFrame:
    """What ``read`` makes of the earliest-arrived usable file, trying ever larger groups until none is left."""
    n = FIRST_CANDIDATES
    while True:
        files = earliest_files(landed_files, n=n)
        try:
            return read(files)
        except (NoUsableSource, NoUsableFile):
            if len(files) < n:
                raise
            n *= 8


def dashboard_tables(rows: DataFrame, at: dt.datetime | None = None, missing_label: str = "(none)") -> DataFrame:
    """Snapshot, five-row preview, department, city and age-band tables over uncleaned rows.

    Rows are tagged by ``report``; ``position`` numbers the preview rows and
    the cities (largest first, ties by city), and ``detail`` carries JSON for
    the snapshot's department map and the preview's records.
    """
    when = F.date_trunc("second", F.current_timestamp()) if at is None else F.lit(at).cast("timestamp")
    snapshot = agg.snapshot(rows, "department", missing_label).select(
        F.lit("snapshot").alias("report"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("group_key"),
        F.col("total_records").alias("count"),
        "avg_salary",
        F.lit(None).cast("double").alias("min_salary"),
        F.lit(None).cast("double").alias("max_salary"),
        F.to_json(
            F.struct("department_counts", F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("last_update"))
        ).alias("detail"),
    )
    preview = preview_rows(rows, ascending(["line_no"]), ["line_no", *EMPLOYEE_FIELDS]).select(
        F.lit("preview").alias("report"),
        "position",
        F.col("id").cast("string").alias("group_key"),
        F.lit(None).cast("long").alias("count"),
        F.lit(None).cast("double").alias("avg_salary"),
        F.lit(None).cast("double").alias("min_salary"),
        F.lit(None).cast("double").alias("max_salary"),
        record_json(["id", "name", "department", "salary"]).alias("detail"),
    )
    departments = agg.salary_stats(rows, "department").select(
        F.lit("department").alias("report"), F.lit(None).cast("int").alias("position"),
        F.col("department").alias("group_key"), "count", "avg_salary", "min_salary", "max_salary",
        F.lit(None).cast("string").alias("detail"),
    )
    city_order = [F.col("count").desc(), F.col("city").asc_nulls_last()]
    cities = number_rows(agg.frequency(rows, "city"), city_order).select(
        F.lit("city").alias("report"), F.col("position").cast("int").alias("position"),
        F.col("city").alias("group_key"), "count",
        *[F.lit(None).cast("double").alias(c) for c in ("avg_salary", "min_salary", "max_salary")],
        F.lit(None).cast("string").alias("detail"),
    )
    bands = agg.salary_stats(assign_age_band(rows, null_label="Senior"), "age_group", extremes=None).select(
        F.lit("age_group").alias("report"), F.lit(None).cast("int").alias("position"),
        F.col("age_group").alias("group_key"), "count", "avg_salary",
        *[F.lit(None).cast("double").alias(c) for c in ("min_salary", "max_salary")],
        F.lit(None).cast("string").alias("detail"),
    )
    return snapshot.unionByName(preview).unionByName(departments).unionByName(cities).unionByName(bands)


def dashboard_tables_job(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] | None = None,
    at: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the first readable candidate file and compute the dashboard's tables.

    Without ``candidates`` the earliest-arrived headerless files are tried in
    arrival order. The parsed file is held in memory (spilling to disk) while
    the tables are computed, and the tables are stored once under ``out_dir``.
    """
    landed_files = catalog.landed_files(spark, data_dir)
    lines = catalog.staff_lines(spark, data_dir)
    read = lambda files: scan_first_available(landed_files, lines, files)
    rows = read(list(candidates)) if candidates is not None else first_usable(landed_files, read)
    return store_dashboard(rows, out_dir or new_work_dir(spark, "dashboard"), at)


def store_dashboard(rows: DataFrame, out: str, at: dt.datetime | None = None) -> DataFrame:
    """Compute the dashboard tables from one source's rows and store them under ``out``.

    The rows are held in memory (spilling to disk) while the five tables are
    computed from them, and released afterwards.
    """
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dashboard_tables(held, at).write.mode("errorifexists").parquet(out)
    finally:
        held.unpersist()
    return rows.sparkSession.read.parquet(out).select(*DASHBOARD_COLUMNS)
