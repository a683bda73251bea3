"""The dashboard job and the full run, checked against plain-Python results on the same lines."""

import datetime as dt
import json
from collections import defaultdict

import pandas as pd
from bruteforce import positional_rows
from helpers import as_tuples, data_dir, same_rows

from workforce.plans import dashboard, full_run

AT = dt.datetime(2026, 7, 1, 9, 0, 0)


def _band(age):
    if age is None or age >= 50:
        return "Senior"
    return "Young" if age < 30 else "Middle"


def test_dashboard_tables_match_plain_python(spark):
    folder = data_dir("odd")
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    lines = pd.read_parquet(f"{folder}/staff_lines.parquet")
    counts = lines.groupby("file_name").size()
    ordered = files[files.dataset == "employees"].sort_values(["arrived_at", "file_name"]).file_name.tolist()
    candidates = ordered[:4]
    rows = {f: [r for r in positional_rows(folder) if r[0] == f] for f in candidates}
    chosen = next(f for f in candidates if counts.get(f, 0) and rows[f])
    rows = rows[chosen]
    got = as_tuples(dashboard.dashboard_tables_job(spark, folder, at=AT))
    by_report = defaultdict(list)
    for r in got:
        by_report[r[0]].append(r)

    (snap,) = by_report["snapshot"]
    salaries = [r[6] for r in rows if r[6] is not None]
    assert snap[3] == len(rows)
    assert snap[4] == round(sum(salaries) / len(salaries), 2)
    detail = json.loads(snap[7])
    per_department = defaultdict(int)
    for r in rows:
        per_department[r[7] if r[7] is not None else "(none)"] += 1
    assert detail["department_counts"] == dict(per_department)
    assert detail["last_update"] == "2026-07-01 09:00:00"

    preview = sorted(by_report["preview"], key=lambda r: r[1])
    first = sorted(rows, key=lambda r: r[1])[:5]
    assert [r[1] for r in preview] == list(range(1, len(first) + 1))
    assert [json.loads(r[7]) for r in preview] == [
        {"id": r[2], "name": r[3], "department": r[7], "salary": r[6]} for r in first
    ]

    departments = {r[2]: r[3:7] for r in by_report["department"]}
    groups = defaultdict(list)
    for r in rows:
        groups[r[7]].append(r[6])
    for key, values in groups.items():
        present = [v for v in values if v is not None]
        mean = sum(present) / len(present) if present else None
        count, avg, lo, hi = departments[key]
        assert (count, lo, hi) == (len(values), min(present, default=None), max(present, default=None))
        assert (avg is None and mean is None) or abs(avg - mean) < 1e-6

    cities = defaultdict(int)
    for r in rows:
        cities[r[5]] += 1
    assert {r[2]: r[3] for r in by_report["city"]} == dict(cities)
    ranked = sorted(cities.items(), key=lambda t: (-t[1], t[0] is None, t[0] or ""))
    assert [(r[2], r[3]) for r in sorted(by_report["city"], key=lambda r: r[1])] == ranked

    bands = defaultdict(list)
    for r in rows:
        bands[_band(r[4])].append(r[6])
    assert {r[2]: r[3] for r in by_report["age_group"]} == {k: len(v) for k, v in bands.items()}


def test_full_run_reads_the_staged_files(spark, scratch):
    import os

    from workforce.plans import jobs

    folder = data_dir("odd")
    out = os.path.join(scratch, "run")
    steps = {r.step: r for r in full_run.full_run_sequence(spark, folder, out).collect()}
    assert list(steps) == [
        "stage_employees", "stage_employees_dated", "document_import", "exploration", "export", "dashboard_tables",
    ]
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    assert steps["stage_employees"].rows == (files.dataset == "employees").sum()
    assert steps["stage_employees_dated"].rows == (files.dataset == "employees_dated").sum()
    assert steps["document_import"].rows == 1
    from_staged = as_tuples(spark.read.parquet(os.path.join(out, "exploration", "reports")))
    from_tables = as_tuples(jobs.exploration_job(spark, folder, os.path.join(scratch, "direct")))
    same_rows(from_staged, from_tables)
    exported = as_tuples(spark.read.parquet(os.path.join(out, "export", "reports")))
    same_rows(exported, as_tuples(jobs.export_job(spark, folder, os.path.join(scratch, "direct-export"))))
