"""Input that is old, empty, or holds unusual characters keeps its rows and values."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from workforce.functions.formatting import dollars_text
from workforce.plans.dashboard import first_usable
from workforce.plans.jobs import exploration_reports, export_reports
from workforce.sinks.clustered import read_clustered, write_clustered
from workforce.sinks.delimited import read_delimited, write_delimited
from workforce.sources.landed import NoUsableSource
from workforce.streaming.reports import employee_line_stream

EMPLOYEES = "id BIGINT, name STRING, age INT, city STRING, salary DOUBLE, department STRING"


def test_stream_reads_old_files_and_keeps_lines_whole(spark, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)

    def run():
        query = (
            employee_line_stream(spark, source).writeStream.format("parquet").option("path", f"{scratch}/out")
            .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return {r.id for r in spark.read.parquet(f"{scratch}/out").collect()}

    with open(f"{source}/new.csv", "w", newline="") as f:
        f.write("1,A\rB,30,X,1,D\n")
    assert run() == {1}
    with open(f"{source}/old.csv", "w") as f:
        f.write("2,C,30,X,1,D\n")
    month_ago = time.time() - 30 * 86400
    os.utime(f"{source}/old.csv", (month_ago, month_ago))
    assert run() == {1, 2}


def test_reports_over_no_rows_count_zero(spark):
    none = spark.createDataFrame([], EMPLOYEES)
    assert [(r.report, r["count"]) for r in exploration_reports(none).collect()] == [("total_records", 0)]
    assert {(r.report, r["count"]) for r in export_reports(none).collect()} == {("total", 0), ("high_salary_count", 0)}


def test_written_values_come_back(spark, scratch):
    rows = [(1, "a\rb"), (2, "c\r\nd"), (3, ""), (4, None), (5, "__HIVE_DEFAULT_PARTITION__"), (6, "\u0001x")]
    df = spark.createDataFrame(rows, "id INT, department STRING")
    write_delimited(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch}/csv", df.schema).collect())) == rows
    write_clustered(df, f"{scratch}/table", sort_cols=["id"])
    assert sorted(map(tuple, read_clustered(spark, f"{scratch}/table", df.schema).collect())) == rows


def test_dollars_round_once(spark):
    values = spark.createDataFrame([(1.00499999999999,), (2.675,), (None,)], "v DOUBLE")
    assert [r[0] for r in values.select(dollars_text("v")).collect()] == ["$1.00", "$2.68", "N/A"]


def test_ten_unusable_files_before_a_good_one(spark):
    files = [(f"f{k:02d}", "employees", dt.datetime(2026, 1, 1 + k)) for k in range(12)]
    landed = spark.createDataFrame(files, "file_name STRING, dataset STRING, arrived_at TIMESTAMP")

    def read(names):
        if "f10" not in names:
            raise NoUsableSource("none")
        return landed.where(F.col("file_name") == "f10")

    assert first_usable(landed, read).first().file_name == "f10"
