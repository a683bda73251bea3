"""The batch jobs: exploration and export reports with their result folders.

Both jobs read the headerless employee files the way the original scripts
did, splitting on every comma. Each computes all of its reports in one pass
over the lines with grouping sets, stores the tagged report table once, and
writes the result folders from that small stored table.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.operators import aggregates as agg
from workforce.operators.filters import HIGH_SALARY_THRESHOLD, filter_valid_ids
from workforce.operators.ordering import sort_by_count
from workforce.operators.projections import assign_age_band
from workforce.sinks.delimited import write_delimited
from workforce.sinks.documents import append_batch
from workforce.sources import landed
from workforce.storage import path_exists, publish_folder
from workforce.plans.landed_reports import DELIMITED_ROWS_SQL
from workforce.workspace import new_work_dir

EXPLORATION_COLUMNS = ["report", "group_key", "count", "avg_salary", "min_salary", "max_salary"]
EXPORT_COLUMNS = ["report", "group_key", "count", "avg_salary"]


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write a small report table, or take the one that an earlier, failed run left complete."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        publish_folder(spark, path, lambda folder: df.write.parquet(folder))
    return spark.read.schema(df.schema).parquet(path)


def exploration_reports(rows: DataFrame) -> DataFrame:
    """Total, department, city and age-band reports over cleaned rows, in one aggregation.

    Rows are tagged by report; ``group_key`` holds the department, city or band
    (null for the total), and statistics a report lacks are null.
    """
    banded = assign_age_band(filter_valid_ids(rows))
    salary = F.col("salary")
    grouped = banded.groupingSets([["department"], ["city"], ["age_group"]], "department", "city", "age_group").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(salary).alias("avg_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        F.grouping_id("department", "city", "age_group").alias("gid"),
    )
    # grouping_id sets a bit for each column left out of the grouping set.
    report = (
        F.when(F.col("gid") == 3, "department_analysis")
        .when(F.col("gid") == 5, "city_distribution")
        .otherwise("age_group_analysis")
    )
    # Summing the departments gives a total row even where no row was kept.
    missing = [F.lit(None).cast("double").alias(c) for c in ("avg_salary", "min_salary", "max_salary")]
    total = grouped.agg(F.coalesce(F.sum(F.when(F.col("gid") == 3, F.col("count"))), F.lit(0)).alias("count")).select(
        F.lit("total_records").alias("report"), F.lit(None).cast("string").alias("group_key"), "count", *missing
    )
    key = F.coalesce(F.col("department"), F.col("city"), F.col("age_group"))
    has_mean = F.col("gid").isin(3, 6)
    has_extremes = F.col("gid") == 3
    return grouped.select(
        report.alias("report"),
        key.alias("group_key"),
        "count",
        F.when(has_mean, F.col("avg_salary")).alias("avg_salary"),
        F.when(has_extremes, F.col("min_salary")).alias("min_salary"),
        F.when(has_extremes, F.col("max_salary")).alias("max_salary"),
    ).unionByName(total)


_BAND_SQL = "CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' WHEN age >= 50 THEN 'Senior' END"

EXPLORATION_JOB_SQL = f"""
WITH parsed AS ({DELIMITED_ROWS_SQL}),
kept AS (SELECT * FROM parsed WHERE id IS NOT NULL AND id > 0)
SELECT 'total_records' AS report, NULL::VARCHAR AS group_key, count(*) AS count,
       NULL::DOUBLE AS avg_salary, NULL::DOUBLE AS min_salary, NULL::DOUBLE AS max_salary FROM kept
UNION ALL
SELECT 'department_analysis', department, count(*), avg(salary), min(salary), max(salary) FROM kept GROUP BY department
UNION ALL
SELECT 'city_distribution', city, count(*), NULL, NULL, NULL FROM kept GROUP BY city
UNION ALL
SELECT 'age_group_analysis', {_BAND_SQL}, count(*), avg(salary), NULL, NULL FROM kept GROUP BY 2
"""


def explore(rows: DataFrame, out: str) -> DataFrame:
    """Report on typed employee rows and write the three result folders under ``out``.

    Writes ``department_analysis``, ``city_distribution`` (largest first, ties
    by city) and ``age_group_analysis`` as headerless comma-separated folders;
    an existing folder is an error. Returns the tagged report table.
    """
    reports = _store(exploration_reports(rows), f"{out}/reports")

    def report(name):
        return reports.where(F.col("report") == name)

    write_delimited(
        report("department_analysis").select(
            F.col("group_key").alias("department"),
            F.col("count").alias("employee_count"),
            "avg_salary",
            "min_salary",
            "max_salary",
        ),
        f"{out}/department_analysis",
    )
    write_delimited(
        sort_by_count(report("city_distribution").select(F.col("group_key").alias("city"), "count"), "city"),
        f"{out}/city_distribution",
    )
    write_delimited(
        report("age_group_analysis").select(F.col("group_key").alias("age_group"), "count", "avg_salary"),
        f"{out}/age_group_analysis",
    )
    return reports.select(*EXPLORATION_COLUMNS)


def exploration_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the headerless landed files, report, and write three result folders.

    Lines are split on every comma, as the original scripts read them. See
    :func:`explore` for the outputs.
    """
    out = out_dir or new_work_dir(spark, "exploration")
    rows = landed.scan_delimited_unquoted(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))
    return explore(rows, out)


def export_reports(rows: DataFrame, threshold: float = HIGH_SALARY_THRESHOLD) -> DataFrame:
    """Keyed total, high-earner count and department summary over uncleaned rows, in one pass."""
    ident, salary = F.col("id"), F.col("salary")
    departments = rows.groupBy("department").agg(
        F.count(ident).alias("count"),
        F.count(F.when(salary > F.lit(threshold), ident)).alias("high"),
        F.avg(salary).alias("avg_salary"),
    )
    summary = departments.select(
        F.lit("department_summary").alias("report"), F.col("department").alias("group_key"), "count", "avg_salary"
    )
    # An ungrouped sum gives a row even where there are no departments.
    sums = departments.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("count", "high")))
    totals = sums.select(F.explode(F.create_map(F.lit("total"), "count", F.lit("high_salary_count"), "high")).alias("report", "count"))
    totals = totals.select(
        "report", F.lit(None).cast("string").alias("group_key"), "count", F.lit(None).cast("double").alias("avg_salary")
    )
    return totals.unionByName(summary)


EXPORT_JOB_SQL = f"""
WITH parsed AS ({DELIMITED_ROWS_SQL})
SELECT 'total' AS report, NULL::VARCHAR AS group_key, count(id) AS count, NULL::DOUBLE AS avg_salary FROM parsed
UNION ALL
SELECT 'high_salary_count', NULL, count(id), NULL FROM parsed WHERE salary > 50000
UNION ALL
SELECT 'department_summary', department, count(id), avg(salary) FROM parsed GROUP BY department
"""


def export(rows: DataFrame, out: str) -> DataFrame:
    """Report keyed totals over typed rows and send the department summary to two sinks.

    The summary is appended to the ``results`` document collection (fields
    department, emp_count, avg_salary) and written to the ``department_summary``
    delimited folder under ``out``. The folder target is checked first. A run that failed
    can be repeated with the same ``out``: each document is appended once.
    """
    folder, collection = f"{out}/department_summary", f"{out}/results"
    if path_exists(rows.sparkSession, folder):
        raise FileExistsError(f"result folder already exists: {folder}")
    reports = _store(export_reports(rows), f"{out}/reports")
    summary = reports.where(F.col("report") == "department_summary").select(
        F.col("group_key").alias("department"), F.col("count").alias("emp_count"), "avg_salary"
    )
    send_to_both(summary, collection, folder)
    return reports.select(*EXPORT_COLUMNS)


def export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Without cleaning, report keyed totals of the headerless landed files and export the summary.

    See :func:`export` for the sinks.
    """
    out = out_dir or new_work_dir(spark, "export")
    rows = landed.scan_delimited_unquoted(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))
    return export(rows, out)


def send_to_both(summary: DataFrame, collection: str, folder: str) -> None:
    """Append ``summary`` to a document collection and write the same rows as a delimited folder.

    An existing folder is an error, found before anything is appended. The documents form one
    batch that belongs to this folder. If the job fails between the two, a retry with the same
    folder finds the batch, appends nothing and writes the folder from those documents.
    """
    spark = summary.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"result folder already exists: {folder}")
    sent = append_batch(summary, collection, f"batch-{hashlib.sha256(folder.encode()).hexdigest()[:32]}")
    publish_folder(spark, folder, lambda path: write_delimited(sent, path))


FANOUT_DEPARTMENT_SUMMARY_SQL = """
SELECT department, count(id) AS emp_count, avg(salary) AS avg_salary FROM staff GROUP BY department
"""


def fanout_department_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the department summary once and send identical copies to two sinks.

    The summary is stored once, then appended to the ``results`` collection
    and written to the ``department_summary`` delimited folder from that
    stored copy, so both sinks receive exactly the same rows.
    """
    out = out_dir or new_work_dir(spark, "fanout")
    staff = catalog.staff(spark, data_dir)
    summary = agg.salary_stats(staff, "department", count_name="emp_count", count_column="id", extremes=None)
    stored = _store(summary, f"{out}/summary")
    send_to_both(stored, f"{out}/results", f"{out}/department_summary")
    return stored
