"""Streaming reports equal their batch results across waves of arriving files and restarts."""

import os
from collections import defaultdict

from bruteforce import positional_rows
from helpers import as_tuples, data_dir, same_rows
from pyspark.sql import functions as F

from workforce import catalog
from workforce.sinks.staging import stage_files
from workforce.streaming import reports as st

AVAILABLE_NOW = {"availableNow": True}


def _stage(spark, folder, target, before=None):
    files = catalog.landed_files(spark, folder).where(F.col("dataset") == "employees")
    if before is not None:
        files = files.where(F.col("arrived_at") < F.lit(before).cast("timestamp"))
    staged = stage_files(files.select("file_name"), catalog.staff_lines(spark, folder), target)
    return as_tuples(staged)


def _paths(scratch):
    return [os.path.join(scratch, p) for p in ("input", "checkpoint", "published")]


def test_running_summary_equals_batch(spark, scratch):
    folder = data_dir("odd")
    paths = _paths(scratch)
    for cut in ("2026-03-01", None):
        _stage(spark, folder, paths[0], cut)
        st.drain(st.start_running_summary(spark, *paths, AVAILABLE_NOW, max_files_per_trigger=2))
    got = as_tuples(st.read_published(spark, paths[2]).select(*st.REPORT_COLUMNS))
    rows = positional_rows(folder, quoted=True)
    groups = defaultdict(list)
    for r in rows:
        groups[r[7]].append(r[6])
    expected = []
    for dept, salaries in groups.items():
        present = [s for s in salaries if s is not None]
        mean = sum(present) / len(present) if present else None
        expected.append(("department", dept, len(salaries), mean, min(present, default=None), max(present, default=None)))
    present = [r[6] for r in rows if r[6] is not None]
    expected.append(("total", None, len(rows), round(sum(present) / len(present), 2), None, None))
    same_rows(got, expected, rel=1e-9)


def test_running_summary_updates_its_state_once_a_batch(spark, scratch):
    paths = _paths(scratch)
    _stage(spark, data_dir("odd"), paths[0])
    query = st.start_running_summary(spark, *paths, AVAILABLE_NOW)
    st.drain(query)
    departments = st.read_published(spark, paths[2]).where("report = 'department'").count()
    read = [p for p in query.recentProgress if p["numInputRows"]]
    assert [p["stateOperators"][0]["numRowsTotal"] for p in read] == [departments]


def test_summary_without_departments_has_a_total(spark):
    schema = "department string, count long, salary_sum double, salaries long, min_salary double, max_salary double"
    summary = st.summary_from_state(spark.createDataFrame([], schema))
    assert as_tuples(summary.select(*st.REPORT_COLUMNS)) == [("total", None, 0, 0.0, None, None)]


def test_city_distribution_equals_batch(spark, scratch):
    folder = data_dir("odd")
    paths = _paths(scratch)
    _stage(spark, folder, paths[0])
    st.drain(st.start_city_distribution(spark, *paths, AVAILABLE_NOW, max_files_per_trigger=3))
    got = as_tuples(st.read_published(spark, paths[2]).select("city", "count"))
    counts = defaultdict(int)
    for r in positional_rows(folder, quoted=True):
        if r[2] is not None and r[2] > 0:
            counts[r[5]] += 1
    same_rows(got, list(counts.items()))


def test_restart_resumes_without_rereading(spark, scratch):
    folder = data_dir("odd")
    paths = _paths(scratch)
    _stage(spark, folder, paths[0], "2026-03-31")
    first = st.start_department_counts(spark, *paths, AVAILABLE_NOW, max_files_per_trigger=2)
    st.drain(first)
    read_first = sum(p["numInputRows"] for p in first.recentProgress)
    staged = _stage(spark, folder, paths[0])
    second = st.start_department_counts(spark, *paths, AVAILABLE_NOW, max_files_per_trigger=2)
    st.drain(second)
    read_second = sum(p["numInputRows"] for p in second.recentProgress)
    total_lines = sum(r[3] for r in staged)
    assert read_first + read_second == total_lines
    got = as_tuples(st.read_published(spark, paths[2]).select("department", "count"))
    counts = defaultdict(int)
    for r in positional_rows(folder, quoted=True):
        counts[r[7]] += 1
    same_rows(got, list(counts.items()))
    third = st.start_department_counts(spark, *paths, AVAILABLE_NOW)
    st.drain(third)
    assert sum(p["numInputRows"] for p in third.recentProgress) == 0
    same_rows(as_tuples(st.read_published(spark, paths[2]).select("department", "count")), list(counts.items()))


def test_polling_stream_stops_cleanly_and_resumes(spark, scratch):
    folder = data_dir("odd")
    paths = _paths(scratch)
    poll = {"processingTime": "1 second"}
    _stage(spark, folder, paths[0], "2026-03-31")
    first = st.start_department_counts(spark, *paths, poll)
    first.processAllAvailable()
    first.stop()
    assert not first.isActive and first.exception() is None
    _stage(spark, folder, paths[0])
    second = st.start_department_counts(spark, *paths, poll)
    second.processAllAvailable()
    second.stop()
    counts = defaultdict(int)
    for r in positional_rows(folder, quoted=True):
        counts[r[7]] += 1
    same_rows(as_tuples(st.read_published(spark, paths[2]).select("department", "count")), list(counts.items()))


def test_a_result_still_being_written_is_passed_over(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/result-00000000000000000001")
    os.makedirs(f"{scratch}/result-00000000000000000002")
    assert st.read_published(spark, scratch).count() == 3


def test_a_stream_takes_staged_files_in_the_order_they_arrived(spark, scratch):
    folder = data_dir("sf0.01")
    files = catalog.landed_files(spark, folder).select("file_name", "arrived_at")
    stage_files(files, catalog.staff_lines(spark, folder), f"file:{scratch}/input").collect()
    seen = []

    def note(batch, _):
        seen.extend(r[0] for r in batch.select(F.col("_metadata.file_path")).distinct().collect())

    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    query = (
        reader.option("maxFilesPerTrigger", "1").load(f"{scratch}/input").select("value", "_metadata")
        .writeStream.foreachBatch(note).option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start()
    )
    st.drain(query)
    with_lines = {r[0] for r in catalog.staff_lines(spark, folder).select("file_name").distinct().collect()}
    expected = [r.file_name for r in files.orderBy("arrived_at").collect() if r.file_name in with_lines]
    assert [path.split("/input")[1] for path in seen] == expected
