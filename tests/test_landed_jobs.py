"""Jobs over all landed files, of both layouts, against plain-Python versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from bruteforce import FIELDS, TYPERS, clean, load, positional_rows, split
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import jobs
from workforce.plans.history import DEPARTMENT_HISTORY_SQL, department_history_job
from workforce.plans.master import employee_master_job, newest_values
from workforce.plans.quality import landing_quality_job

COLUMNS = [*FIELDS, "hire_date"]


def records(folder):
    """Per line: its file's catalog row, number, raw text, kind and fields by name."""
    files, lines = load(folder)
    catalog = {f.file_name: f for f in files.itertuples()}
    headers = {f: split(clean(line).lower(), True) for f, n, line in zip(lines.file_name, lines.line_no, lines.line) if n == 1}
    for f, n, line in zip(lines.file_name, lines.line_no, lines.line):
        text, dated = clean(line), catalog[f].dataset == "employees_dated"
        kind = "blank" if not text.strip() else "header" if dated and n == 1 else "record"
        parts = split(text, True) if text.strip() else []
        yield catalog[f], n, line, kind, len(parts), dict(zip(headers[f] if dated else FIELDS, parts))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_employee_master(spark, scratch, scale):
    folder = data_dir(scale)
    found = as_tuples(employee_master_job(spark, folder, f"{scratch}/out"))
    people, quarantine = defaultdict(dict), []
    for file, n, line, kind, _, named in records(folder):
        if kind == "record":
            ident = TYPERS["id"](named.get("id"))
            if ident is None or ident <= 0:
                quarantine.append((file.file_name, n, line))
            else:
                for c in COLUMNS[1:]:
                    value = TYPERS[c](named.get(c))
                    if value is not None:
                        age = (file.created_at, file.file_name, n)
                        people[ident][c] = max(people[ident].get(c, (age, value)), (age, value))
                people[ident]
    same_rows(found, [(k, *(v[c][1] if c in v else None for c in COLUMNS[1:])) for k, v in people.items()])
    assert Counter(as_tuples(spark.read.parquet(f"{scratch}/out/quarantine"))) == Counter(quarantine)


def test_older_files_fill_gaps_only(spark):
    # Made-up records: a later file without a hiring date, read twice, and an older one that lands last.
    schema = "created_at TIMESTAMP, file_name STRING, line_no BIGINT, id BIGINT, name STRING, age INT, city STRING, salary DOUBLE, department STRING, hire_date DATE"
    new = (dt.datetime(2026, 2, 1), "b", 1, 7, "Ann Lee", None, "Oslo", 20.0, "Ops", None)
    old = (dt.datetime(2026, 1, 1), "c", 9, 7, "Ann", 30, "Lima", 10.0, None, dt.date(2020, 1, 2))
    rows = [new, new, old, (dt.datetime(2026, 3, 1), "d", 1, 0, "X", 1, "X", 1.0, "X", None)]
    assert as_tuples(newest_values(spark.createDataFrame(rows, schema))) == [(7, "Ann Lee", 30, "Oslo", 20.0, "Ops", dt.date(2020, 1, 2))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_quality(spark, scale):
    folder = data_dir(scale)
    counts = {f.file_name: [0] * 5 for f in load(folder)[0].itertuples()}
    datasets = {f.file_name: f.dataset for f in load(folder)[0].itertuples()}
    for file, _, _, kind, width, named in records(folder):
        count = counts[file.file_name]
        count[0] += 1
        count[1] += kind == "blank"
        if kind == "record":
            ident = TYPERS["id"](named.get("id"))
            count[2] += width != (7 if file.dataset == "employees_dated" else 6)
            count[3] += ident is None or ident <= 0
            texts = {c: named.get(c) or "" for c in ("age", "salary", "hire_date")}
            count[4] += sum(bool(re.search(r"\S", t)) and TYPERS[c](t) is None for c, t in texts.items())
    found = landing_quality_job(spark, folder)
    assert found.columns == ["file_name", "dataset", "lines", "blank_lines", "wrong_width", "invalid_ids", "bad_values"]
    same_rows(as_tuples(found), [(f, datasets[f], *map(int, c)) for f, c in counts.items()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_department_history(spark, scratch, scale):
    folder = data_dir(scale)
    found = department_history_job(spark, folder, scratch)
    columns, expected = duck(DEPARTMENT_HISTORY_SQL, folder)
    assert found.columns == columns
    same_rows(as_tuples(found), expected)
    arrived = {f.file_name: f.arrived_at for f in load(folder)[0].itertuples()}
    rows = [(arrived[r[0]].date() + dt.timedelta(1), r[7], r[2], r[6]) for r in positional_rows(folder, quoted=False)]
    for day, department, heads, mean in (tuple(r) for r in found.collect()):
        members = [r for r in rows if r[1] == department and r[0] <= day.date()]
        pay = [r[3] for r in members if r[3] is not None]
        assert heads == sum(r[2] is not None for r in members) and (mean is None) == (not pay)
    # The last row of each department is its row in the export, and a second run adds nothing.
    last = {r.department: r for r in found.orderBy("timestamp").collect()}
    export = jobs.export_job(spark, folder, f"{scratch}/export").where("report = 'department_summary'")
    same_rows([(k, r.emp_count, r.avg_salary) for k, r in last.items()], [tuple(r)[1:] for r in export.collect()])
    assert department_history_job(spark, folder, scratch).count() == len(expected)
    assert os.path.isdir(f"{scratch}/results")
