"""The exploration and export jobs against plain-Python aggregation of the same lines."""

import os
from collections import defaultdict

import pytest
from bruteforce import positional_rows
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import jobs
from workforce.schemas import RESULT_DOCUMENT_SCHEMA
from workforce.sinks.delimited import read_delimited
from workforce.sinks.documents import read_collection


def _band(age):
    if age is None:
        return None
    return "Young" if age < 30 else "Middle" if age < 50 else "Senior"


def _stats(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    out = {}
    for k, members in groups.items():
        salaries = [m[6] for m in members if m[6] is not None]
        mean = sum(salaries) / len(salaries) if salaries else None
        out[k] = (len(members), mean, min(salaries, default=None), max(salaries, default=None), members)
    return out


def expected_exploration(folder):
    rows = [r for r in positional_rows(folder, quoted=False) if r[2] is not None and r[2] > 0]
    out = [("total_records", None, len(rows), None, None, None)]
    for k, (n, mean, lo, hi, _) in _stats(rows, lambda r: r[7]).items():
        out.append(("department_analysis", k, n, mean, lo, hi))
    for k, (n, *_rest) in _stats(rows, lambda r: r[5]).items():
        out.append(("city_distribution", k, n, None, None, None))
    for k, (n, mean, *_rest) in _stats(rows, lambda r: _band(r[4])).items():
        out.append(("age_group_analysis", k, n, mean, None, None))
    return out


def expected_export(folder):
    rows = positional_rows(folder, quoted=False)
    keyed = [r for r in rows if r[2] is not None]
    out = [
        ("total", None, len(keyed), None),
        ("high_salary_count", None, sum(1 for r in keyed if r[6] is not None and r[6] > 50000), None),
    ]
    for k, (_, mean, _lo, _hi, members) in _stats(rows, lambda r: r[7]).items():
        out.append(("department_summary", k, sum(1 for m in members if m[2] is not None), mean))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exploration_job(spark, scratch, scale):
    folder = data_dir(scale)
    out = os.path.join(scratch, "exploration")
    got = jobs.exploration_job(spark, folder, out)
    assert got.columns == jobs.EXPLORATION_COLUMNS
    expected = expected_exploration(folder)
    same_rows(as_tuples(got), expected)
    for name in ("department_analysis", "city_distribution", "age_group_analysis"):
        assert os.path.isdir(os.path.join(out, name))
    cities = read_delimited(spark, os.path.join(out, "city_distribution"), "city STRING, count BIGINT").collect()
    want = sorted(
        [(r[1], r[2]) for r in expected if r[0] == "city_distribution"],
        key=lambda t: (-t[1], t[0] is None, t[0] or ""),
    )
    assert [tuple(r) for r in cities] == want
    with pytest.raises(Exception):
        jobs.exploration_job(spark, folder, out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_job(spark, scratch, scale):
    folder = data_dir(scale)
    out = os.path.join(scratch, "export")
    got = jobs.export_job(spark, folder, out)
    assert got.columns == jobs.EXPORT_COLUMNS
    same_rows(as_tuples(got), expected_export(folder))
    summary = [(r[1], r[2], r[3]) for r in as_tuples(got) if r[0] == "department_summary"]
    docs = read_collection(spark, os.path.join(out, "results"), RESULT_DOCUMENT_SCHEMA)
    same_rows(as_tuples(docs), summary)
    folder_rows = read_delimited(spark, os.path.join(out, "department_summary"), "department STRING, emp_count BIGINT, avg_salary DOUBLE")
    same_rows(as_tuples(folder_rows), summary)
    with pytest.raises(FileExistsError):
        jobs.export_job(spark, folder, out)
    assert docs.count() == len(summary)


def test_exploration_handles_the_dirty_sample(spark):
    # A small made-up file covering null ids, a header line, short and long rows and band edges.
    lines = [
        "id,name,age,city,salary,department",
        "1,A,29,Oslo,50000,Ops",
        "2,B,30,Oslo,50001,Ops",
        "3,C,49,Lima,,Lab",
        "4,D,50,Lima,70000,",
        "5,E,,Oslo,30000,Ops",
        "0,F,20,Pune,10000,Ops",
        ",G,20,Pune,90000,Ops",
        "6,H,x,Pune",
        "7,I,60,Pune,20000,Ops,extra",
    ]
    rows = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")
    from workforce.sources.landed import parse_positional

    typed = parse_positional(rows, quoted=False)
    got = {(r.report, r.group_key): r for r in jobs.exploration_reports(typed).collect()}
    assert got[("total_records", None)]["count"] == 7
    assert got[("department_analysis", "Ops")][2:] == (4, 37500.25, 20000.0, 50001.0)
    assert got[("department_analysis", "Lab")][2:] == (1, None, None, None)
    assert got[("department_analysis", None)][2:] == (2, 70000.0, 70000.0, 70000.0)
    assert [got[("city_distribution", c)]["count"] for c in ("Oslo", "Lima", "Pune")] == [3, 2, 2]
    assert got[("age_group_analysis", "Young")][2:4] == (1, 50000.0)
    assert got[("age_group_analysis", "Middle")][2:4] == (2, 50001.0)
    assert got[("age_group_analysis", "Senior")][2:4] == (2, 45000.0)
    assert got[("age_group_analysis", None)][2:4] == (2, 30000.0)
    export = {(r.report, r.group_key): r for r in jobs.export_reports(typed).collect()}
    assert export[("total", None)]["count"] == 8
    assert export[("high_salary_count", None)]["count"] == 2
    assert export[("department_summary", "Ops")][2:] == (5, 250001 / 6)
    assert export[("department_summary", "department")][2:] == (0, None)


def test_fanout_sends_identical_rows_to_both_sinks(spark, scratch):
    from workforce.schemas import RESULT_DOCUMENT_SCHEMA

    folder = data_dir("odd")
    out = os.path.join(scratch, "fanout")
    summary = as_tuples(jobs.fanout_department_summary(spark, folder, out))
    _, expected = duck(jobs.FANOUT_DEPARTMENT_SUMMARY_SQL, folder)
    same_rows(summary, expected)
    docs = as_tuples(read_collection(spark, os.path.join(out, "results"), RESULT_DOCUMENT_SCHEMA))
    delimited = as_tuples(read_delimited(spark, os.path.join(out, "department_summary"), RESULT_DOCUMENT_SCHEMA))
    same_rows(docs, summary)
    same_rows(delimited, summary)
    # A retry into the same place stops at the existing folder before appending anything.
    with pytest.raises(FileExistsError):
        jobs.send_to_both(spark.createDataFrame(summary, RESULT_DOCUMENT_SCHEMA), os.path.join(out, "results"),
                          os.path.join(out, "department_summary"))
    assert read_collection(spark, os.path.join(out, "results"), RESULT_DOCUMENT_SCHEMA).count() == len(summary)


def test_a_failed_export_can_be_repeated(spark, scratch, monkeypatch):
    folder, out = data_dir("odd"), os.path.join(scratch, "export")

    def fails(rows, path):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_delimited", fails)
        with pytest.raises(OSError):
            jobs.export_job(spark, folder, out)
    assert not os.path.exists(os.path.join(out, "department_summary"))
    summary = [(r[1], r[2], r[3]) for r in as_tuples(jobs.export_job(spark, folder, out)) if r[0] == "department_summary"]
    same_rows(as_tuples(read_collection(spark, os.path.join(out, "results"), RESULT_DOCUMENT_SCHEMA)), summary)
    same_rows(as_tuples(read_delimited(spark, os.path.join(out, "department_summary"), RESULT_DOCUMENT_SCHEMA)), summary)
