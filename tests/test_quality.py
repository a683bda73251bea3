"""Data-quality reports against their SQL statements and plain-Python checks."""

import pandas as pd
import pytest
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import quality, staff_reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "report,sql",
    [
        (quality.document_people, quality.DOCUMENT_PEOPLE_SQL),
        (quality.landing_delays, quality.LANDING_DELAYS_SQL),
        (quality.duplicate_landed_files, quality.DUPLICATE_LANDED_FILES_SQL),
        (quality.changed_employees, quality.CHANGED_EMPLOYEES_SQL),
        (quality.spelling_variants, quality.SPELLING_VARIANTS_SQL),
        (quality.store_reconciliation_job, quality.STORE_RECONCILIATION_SQL),
        (staff_reports.hires_by_year, staff_reports.HIRES_BY_YEAR_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_quality_matches_sql(spark, scale, report, sql):
    folder = data_dir(scale)
    df = report(spark, folder)
    columns, expected = duck(sql, folder)
    assert df.columns == columns
    same_rows(as_tuples(df), expected)


def test_duplicate_files_by_brute_force(spark):
    folder = data_dir("odd")
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    lines = pd.read_parquet(f"{folder}/staff_lines.parquet")
    bodies = {
        name: tuple(sorted(zip(g.line_no, g.line))) for name, g in lines.groupby("file_name")
    }
    order = files.sort_values(["arrived_at", "file_name"])
    first = {}
    expected = []
    for name, dataset in zip(order.file_name, order.dataset):
        body = bodies.get(name)
        if not body:
            continue
        if body in first:
            expected.append((name, dataset, first[body], len(body)))
        else:
            first[body] = name
    got = as_tuples(quality.duplicate_landed_files(spark, folder))
    same_rows(got, expected)
    assert any(n.endswith("-retry1.csv") for n, *_ in got)


def test_merge_document_copies_fills_gaps(spark):
    # Made-up document copies, fields in document order:
    # doc_id, id, name, age, department, salary, city, hire_date.
    rows = [
        ("a", 1, "Ann", 30, "Ops", 100.0, None, "2020-01-02"),
        ("b", 1, "Ann", None, "Ops", 100.0, "Oslo", "2020-01-02T00:00:00.000Z"),
        ("c", 2, "Bob", 40, "Lab", 5.0, "Lima", None),
        ("d", 2, "Bob", 41, "Lab", 5.0, "Lima", None),
        ("e", None, "Nobody", 50, "Ops", 1.0, "Pune", None),
    ]
    from workforce.plans.documents import typed_documents
    from workforce.schemas import DOCUMENT_SCHEMA

    docs = typed_documents(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    got = {r.id: r for r in quality.merge_document_copies(docs).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].age, got[1].city, got[1].copies, got[1].conflicting) == (30, "Oslo", 2, False)
    assert (got[2].age, got[2].copies, got[2].conflicting) == (40, 2, True)
