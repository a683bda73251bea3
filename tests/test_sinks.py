"""Delimited folders, clustered layout, file staging and document collections."""

import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest
from bruteforce import header_rows
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import documents as docs
from workforce.plans import layout, staging
from workforce.schemas import EMPLOYEE_SCHEMA
from workforce.sinks.delimited import read_delimited, write_delimited


def _staff(folder):
    return duck("SELECT * FROM staff", folder)[1]


def test_write_delimited_round_trips_odd_values(spark, scratch):
    # Made-up rows with padded, quoted, comma-holding, multi-line and empty values.
    rows = [
        (1, "  padded  ", 30, "Oslo", 1.5, "Ops", dt.date(2020, 1, 2)),
        (2, 'say "hi", twice', None, "", 12345678.0, None, None),
        (3, "line\nbreak", -1, "Lima", -0.25, "a,b", dt.date(1999, 12, 31)),
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    back = read_delimited(spark, path, EMPLOYEE_SCHEMA)
    assert Counter(as_tuples(back)) == Counter(rows)
    with pytest.raises(Exception):
        write_delimited(df, path)
    write_delimited(df.limit(1), path, overwrite=True)
    assert read_delimited(spark, path, EMPLOYEE_SCHEMA).count() == 1


def test_write_delimited_staff(spark, scratch):
    folder = data_dir("odd")
    back = layout.write_delimited_staff(spark, folder, os.path.join(scratch, "staff"))
    assert Counter(as_tuples(back)) == Counter(_staff(folder))


def test_clustered_layout_and_lookup(spark, scratch):
    folder = data_dir("odd")
    path = os.path.join(scratch, "clustered")
    back = layout.clustered_layout_job(spark, folder, path)
    assert back.columns == [f.name for f in EMPLOYEE_SCHEMA.fields]
    assert Counter(as_tuples(back)) == Counter(_staff(folder))
    parts = os.listdir(path)
    assert "department=__HIVE_DEFAULT_PARTITION__" in parts
    # Within each stored file rows are ordered by salary, then age.
    some = next(p for p in parts if p.startswith("department=Engineering"))
    for f in os.listdir(os.path.join(path, some)):
        if f.endswith(".parquet"):
            pdf = pd.read_parquet(os.path.join(path, some, f))
            keys = list(zip(pdf.salary.isna(), pdf.salary.fillna(0), pdf.age.isna(), pdf.age.fillna(0)))
            nulls_first = [(not a, b, not c, d) for a, b, c, d in keys]
            assert nulls_first == sorted(nulls_first)
    found = layout.clustered_department_lookup(spark, folder, "Engineering", 40000, 60000, table_dir=path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*department#[^\]]*Engineering", plan)
    _, expected = duck(
        "SELECT * FROM staff WHERE department = 'Engineering' AND salary BETWEEN 40000 AND 60000", folder
    )
    same_rows(as_tuples(found), expected)
    spaced = layout.clustered_department_lookup(spark, folder, " Engineering", 0, 1e12, table_dir=path)
    _, expected = duck("SELECT * FROM staff WHERE department = ' Engineering' AND salary IS NOT NULL", folder)
    same_rows(as_tuples(spaced), expected)


def test_stage_raw_files_once(spark, scratch):
    folder = data_dir("odd")
    target = os.path.join(scratch, "staged")
    first = as_tuples(staging.stage_raw_files(spark, folder, target))
    _, expected = duck(staging.STAGE_RAW_FILES_SQL, folder)
    same_rows(first, expected)
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    lines = pd.read_parquet(f"{folder}/staff_lines.parquet").sort_values(["file_name", "line_no"])
    stamps = {}
    for name in files.file_name:
        path = os.path.join(target, name.lstrip("/"))
        with open(path, "rb") as fh:
            content = fh.read()
        want = "".join(line + "\n" for line in lines.loc[lines.file_name == name, "line"])
        assert content == want.encode("utf-8")
        stamps[path] = os.stat(path).st_mtime_ns
    second = as_tuples(staging.stage_raw_files(spark, folder, target))
    same_rows(second, expected)
    assert all(os.stat(p).st_mtime_ns == t for p, t in stamps.items())
    hidden = [f for _, _, fs in os.walk(target) for f in fs if f.startswith(".") and f.endswith(".tmp")]
    assert hidden == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_documents(spark, scale):
    folder = data_dir(scale)
    got = docs.scan_documents(spark, folder)
    assert got.columns == docs.TYPED_DOCUMENT_COLUMNS
    _, expected = duck(
        "SELECT doc_id, id, name, age, city, salary, department, "
        "CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN try_cast(substr(hire_date, 1, 10) AS DATE) END FROM staff_docs",
        folder,
    )
    same_rows(as_tuples(got), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_reports_match_sql(spark, scale):
    folder = data_dir(scale)
    for report, sql in (
        (docs.document_collection_size, docs.DOCUMENT_COLLECTION_SIZE_SQL),
        (docs.document_department_summary, docs.DOCUMENT_DEPARTMENT_SUMMARY_SQL),
    ):
        df = report(spark, folder)
        cols, expected = duck(sql, folder)
        assert df.columns == cols
        same_rows(as_tuples(df), expected)


def test_append_documents_inserts_only(spark, scratch):
    folder = data_dir("odd")
    path = docs.writable_collection(spark, folder)
    after = docs.append_staff_documents(spark, folder, path)
    existing = duck("SELECT * FROM staff_docs", folder)[1]
    staff = _staff(folder)
    rows = as_tuples(after)
    assert len(rows) == len(existing) + len(staff)
    assert len({r[0] for r in rows}) == len(rows)
    assert all(len(r[0]) == 24 and int(r[0], 16) >= 0 for r in rows)
    originals = Counter(existing)
    kept = Counter(r for r in rows if r in originals)
    assert kept == originals
    new = Counter((r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in rows if r not in originals)
    want = Counter(
        (s[0], s[1], s[2], s[5], s[4], s[3], s[6].isoformat() if s[6] else None) for s in staff
    )
    assert new == want
    from workforce.sinks.documents import append_documents, as_documents, read_collection

    append_documents(as_documents(spark.createDataFrame(staff[:3], EMPLOYEE_SCHEMA)), path)
    assert read_collection(spark, path).count() == len(rows) + 3


def test_document_import_job_counts(spark, scratch):
    folder = data_dir("odd")
    got = docs.document_import_job(spark, folder).collect()[0]
    before = duck("SELECT count(*) FROM staff_docs", folder)[1][0][0]
    imported = len(header_rows(folder))
    assert tuple(got) == (before, imported, before + imported)
    path = os.path.join(scratch, "collection")
    first = docs.document_import_job(spark, folder, path).collect()[0]
    again = docs.document_import_job(spark, folder, path).collect()[0]
    assert tuple(first) == (0, imported, imported)
    assert tuple(again) == (imported, imported, 2 * imported)


def test_json_collection_round_trip(spark, scratch):
    from workforce.sinks.documents import append_documents, read_collection

    folder = data_dir("odd")
    path = os.path.join(scratch, "json-collection")
    source = spark.read.parquet(os.path.join(folder, "staff_docs.parquet"))
    append_documents(source, path, fmt="json")
    append_documents(source, path, fmt="json")
    back = as_tuples(read_collection(spark, path, fmt="json").select(*source.columns))
    assert Counter(back) == Counter({k: 2 * v for k, v in Counter(as_tuples(source)).items()})


def test_clustered_write_spreads_identical_rows(spark, scratch):
    from workforce.sinks.clustered import write_clustered

    # One made-up row repeated 3,000 times stands for a group of copies holding most of the data.
    hot = [(1, "Same", 40, "Oslo", 50000.0, "Ops", None)] * 3000
    rest = [(i, f"P{i}", 30, "Lima", float(i), "Lab", None) for i in range(2, 200)]
    df = spark.createDataFrame(hot + rest, EMPLOYEE_SCHEMA).repartition(4)
    path = os.path.join(scratch, "hot")
    write_clustered(df, path, partitions=4)
    files = [f for f in os.listdir(os.path.join(path, "department=Ops")) if f.endswith(".parquet")]
    assert len(files) > 1
    back = spark.read.schema(EMPLOYEE_SCHEMA).parquet(path)
    assert back.where("department = 'Ops'").count() == 3000


def test_path_checks_without_a_jvm(scratch):
    from workforce.storage import _arrow_exists

    assert _arrow_exists(scratch)
    assert not _arrow_exists(os.path.join(scratch, "nothing-here"))
    assert _arrow_exists("file:" + scratch)


def test_staging_streams_a_file_across_batches(spark, scratch):
    from workforce.sinks.staging import stage_files

    # Made-up lines of one large file and one file without lines.
    lines = [("/in/big.csv", i + 1, f"{i},Name {i},30,Oslo,{i}.5,Ops") for i in range(25_000)]
    content = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING").repartition(3)
    files = spark.createDataFrame([("/in/big.csv",), ("/in/empty.csv",)], "file_name STRING")
    target = os.path.join(scratch, "staged")
    report = {r.file_name: r for r in stage_files(files, content, target).collect()}
    assert (report["/in/big.csv"].staged, report["/in/big.csv"].lines) == (True, 25_000)
    assert (report["/in/empty.csv"].staged, report["/in/empty.csv"].lines) == (True, 0)
    with open(os.path.join(target, "in", "big.csv"), encoding="utf-8") as fh:
        assert fh.read() == "".join(t[2] + "\n" for t in lines)
    assert os.path.getsize(os.path.join(target, "in", "empty.csv")) == 0
    again = {r.file_name: r.staged for r in stage_files(files, content, target).collect()}
    assert again == {"/in/big.csv": False, "/in/empty.csv": False}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layout_and_document_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    for job, sql in (
        (layout.write_delimited_staff, layout.WRITE_DELIMITED_SQL),
        (layout.clustered_layout_job, layout.CLUSTERED_LAYOUT_JOB_SQL),
        (layout.clustered_department_lookup, layout.CLUSTERED_DEPARTMENT_LOOKUP_SQL),
        (docs.scan_documents, docs.SCAN_DOCUMENTS_SQL),
        (docs.document_import_job, docs.DOCUMENT_IMPORT_JOB_SQL),
    ):
        df = job(spark, folder)
        columns, expected = duck(sql, folder)
        assert df.columns == columns
        same_rows(as_tuples(df), expected)


def test_delimited_folder_reads_with_any_csv_reader(spark, scratch):
    import csv
    import glob

    # Made-up rows whose text needs quoting: commas, doubled quotes, outer spaces.
    rows = [
        (1, 'Ann "A" Lee', 30, "Oslo, Norway", 1.5, " Ops ", dt.date(2020, 1, 2)),
        (2, "Bo", None, "Lima", None, None, None),
    ]
    path = os.path.join(scratch, "plain")
    write_delimited(spark.createDataFrame(rows, EMPLOYEE_SCHEMA), path)
    read = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, newline="", encoding="utf-8") as fh:
            read.extend(csv.reader(fh))
    expected = [
        ["1", 'Ann "A" Lee', "30", "Oslo, Norway", "1.5", " Ops ", "2020-01-02"],
        ["2", "Bo", "", "Lima", "", "", ""],
    ]
    assert sorted(read) == sorted(expected)


def test_a_rerun_of_staging_reads_no_lines(spark, scratch):
    from pyspark.sql import functions as F

    from workforce.sinks.staging import stage_once

    # Made-up lines of two files; a third file comes later.
    lines = spark.createDataFrame([(f"/in/{n}.csv", k, f"{k},{n}") for n in "ab" for k in (1, 2)], "file_name STRING, line_no BIGINT, line STRING")
    files = spark.createDataFrame([("/in/a.csv",), ("/in/b.csv",)], "file_name STRING")
    target = f"file:{scratch}/staged"
    assert {tuple(r) for r in stage_once(files, lines, target).collect()} == {("/in/a.csv", 2), ("/in/b.csv", 2)}
    unreadable = lines.withColumn("line", F.raise_error(F.lit("these lines were read")))
    assert {tuple(r) for r in stage_once(files, unreadable, target).collect()} == {("/in/a.csv", 2), ("/in/b.csv", 2)}
    more = files.union(spark.createDataFrame([("/in/c.csv",)], files.schema))
    assert ("/in/c.csv", 0) in {tuple(r) for r in stage_once(more, unreadable, target).collect()}
    os.remove(f"{scratch}/staged/in/a.csv")
    assert stage_once(more, lines, target).count() == 3
    with open(f"{scratch}/staged/in/a.csv") as fh:
        assert fh.read() == "1,a\n2,a\n"


def test_a_batch_is_added_once_and_whole(spark, scratch):
    from workforce.sinks.documents import append_batch, append_documents, read_collection

    one, two = (spark.createDataFrame([(k, str(k))], "id INT, name STRING") for k in (1, 2))
    append_documents(one, f"{scratch}/docs")
    assert [r.id for r in append_batch(two, f"{scratch}/docs", "batch-x").collect()] == [2]
    assert [r.id for r in append_batch(one, f"{scratch}/docs", "batch-x").collect()] == [2]
    assert sorted(r.id for r in read_collection(spark, f"{scratch}/docs", one.schema).collect()) == [1, 2]
    from pyspark.sql import functions as F

    with pytest.raises(Exception, match="broken"):
        append_batch(one.withColumn("name", F.raise_error(F.lit("broken"))), f"{scratch}/docs", "batch-y")
    assert read_collection(spark, f"{scratch}/docs", one.schema).count() == 2
    assert not [name for name in os.listdir(f"{scratch}/docs") if "batch-y" in name]


def test_imported_documents_hold_the_hiring_date_as_text_and_as_date(spark, scratch):
    folder = data_dir("odd")
    docs.document_import_job(spark, folder, f"{scratch}/collection")
    stored = spark.read.parquet(f"{scratch}/collection")
    assert dict(stored.dtypes)["hired_on"] == "date"
    found = [(r.hired_on, r.hire_date) for r in stored.collect()]
    assert Counter(found) == Counter((r[-1], r[-1] and r[-1].isoformat()) for r in header_rows(folder))
