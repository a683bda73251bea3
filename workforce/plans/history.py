"""How departments develop: a dated summary of each for every day on which files landed."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce import catalog
from workforce.operators.joins import join_lookup
from workforce.plans.landed_reports import DELIMITED_ROWS_SQL
from workforce.schemas import DATED_RESULT_SCHEMA
from workforce.sinks.documents import append_batch, read_collection
from workforce.sources import landed
from workforce.workspace import new_work_dir

_DAY = 86_400


def department_history(rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Running headcount and mean salary of each department, at the end of each day that brought rows of it.

    ``rows`` are typed employee rows with their ``file_name``. Days are those of the file's
    arrival, in UTC, and ``timestamp`` is the midnight that ends the day. Rows are summed by
    file and then by day before anything is ordered, so the running totals pass over one row
    for each day and department, however many rows a department has.
    """
    sums = [F.count("id").alias("ids"), F.count("salary").alias("salaries"), F.sum("salary").alias("salary_sum")]
    by_file = rows.groupBy("file_name", "department").agg(*sums)
    day_end = F.timestamp_seconds((F.floor(F.unix_seconds("arrived_at") / _DAY) + 1) * _DAY)
    days = landed_files.select("file_name", day_end.alias("timestamp"))
    daily = join_lookup(by_file, days, "file_name").groupBy("timestamp", "department")
    daily = daily.agg(*(F.sum(c).alias(c) for c in ("ids", "salaries", "salary_sum")))
    until_then = Window.partitionBy("department").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.sum(c).over(until_then) for c in ("ids", "salaries", "salary_sum")}
    return daily.select(
        "timestamp", "department", total["ids"].alias("emp_count"), F.try_divide(total["salary_sum"], total["salaries"]).alias("avg_salary")
    )


DEPARTMENT_HISTORY_SQL = f"""
WITH parsed AS ({DELIMITED_ROWS_SQL}),
dated AS (
    SELECT p.*, CAST(date_trunc('day', f.arrived_at) + INTERVAL 1 DAY AS TIMESTAMP) AS timestamp
    FROM parsed p JOIN landed_files f USING (file_name)
),
days AS (SELECT DISTINCT timestamp, department FROM dated)
SELECT d.timestamp, d.department, count(r.id) AS emp_count, avg(r.salary) AS avg_salary
FROM days d JOIN dated r ON r.department IS NOT DISTINCT FROM d.department AND r.timestamp <= d.timestamp
GROUP BY d.timestamp, d.department
"""


def department_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add a dated department summary for every landing day to the ``results`` collection; returns the history.

    Days that the collection already holds are left alone, so the job can run daily, or again
    after a failure, and adds each day once. Run it for days that are over: files that land
    later on a day already added count from the next day on.
    """
    collection = f"{out_dir or new_work_dir(spark, 'history')}/results"
    files = catalog.landed_files(spark, data_dir)
    rows = landed.scan_delimited_unquoted(files, catalog.staff_lines(spark, data_dir))
    held = read_collection(spark, collection, DATED_RESULT_SCHEMA).where("timestamp IS NOT NULL")
    known = held.select("timestamp").distinct()
    new = join_lookup(department_history(rows, files), known, "timestamp", "left_anti")
    append_batch(new, collection, f"history-{uuid.uuid4().hex}")
    return read_collection(spark, collection, DATED_RESULT_SCHEMA).where("timestamp IS NOT NULL")
