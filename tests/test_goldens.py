"""Operators on the ten-person sample and on small odd inputs, with results worked out by hand."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workforce.functions.formatting import dollars_text, grouped_number_text
from workforce.operators import aggregates as agg
from workforce.operators.filters import filter_high_salary, filter_valid_ids, rejected_rows
from workforce.operators.ordering import ascending, number_rows, preview_rows, sort_by_count
from workforce.operators.projections import assign_age_band
from workforce.operators.scaling import scale_to_largest
from workforce.schemas import EMPLOYEE_SCHEMA

# (id, age, salary, department) of the ten-person sample; names and cities are made up for the test.
SAMPLE = [
    (1, 28, 45000.0, "IT"), (2, 32, 52000.0, "Sales"), (3, 45, 68000.0, "Finance"),
    (4, 29, 43000.0, "HR"), (5, 38, 61000.0, "IT"), (6, 34, 55000.0, "Marketing"),
    (7, 41, 59000.0, "Sales"), (8, 27, 41000.0, "HR"), (9, 36, 57000.0, "Finance"),
    (10, 31, 48000.0, "IT"),
]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(i, f"Person {i}", age, f"City {i}", sal, dept, dt.date(2021, 1, i)) for i, age, sal, dept in SAMPLE]
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def _map(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_department_stats_on_sample(sample):
    got = _map(agg.salary_stats(filter_valid_ids(sample), "department", "employee_count"), "department",
               "employee_count", "avg_salary", "min_salary", "max_salary")
    assert got == {
        "IT": (3, 154000 / 3, 45000.0, 61000.0), "Finance": (2, 62500.0, 57000.0, 68000.0),
        "HR": (2, 42000.0, 41000.0, 43000.0), "Sales": (2, 55500.0, 52000.0, 59000.0),
        "Marketing": (1, 55000.0, 55000.0, 55000.0),
    }


def test_counts_means_and_bands_on_sample(sample):
    assert agg.count_rows(sample).first()[0] == 10
    assert agg.count_keyed_rows(sample).first()[0] == 10
    assert agg.mean_salary(sample).first()[0] == 52900.0
    assert agg.high_salary_count(sample).first()[0] == 6
    assert sorted(r.id for r in filter_high_salary(sample).collect()) == [2, 3, 5, 6, 7, 9]
    assert agg.distinct_count(sample, "department", "d").first()[0] == 5
    bands = _map(agg.salary_stats(assign_age_band(sample), "age_group", extremes=None), "age_group", "count", "avg_salary")
    assert bands == {"Young": (3, 43000.0), "Middle": (7, 400000 / 7)}
    order = [r.department for r in sort_by_count(agg.frequency(sample, "department"), "department").collect()]
    assert order == ["IT", "Finance", "HR", "Sales", "Marketing"]
    bars = _map(scale_to_largest(agg.frequency(sample, "department")), "department", "bar")
    assert {k: round(v[0], 2) for k, v in bars.items()} == {
        "IT": 200.0, "Finance": 133.33, "HR": 133.33, "Sales": 133.33, "Marketing": 66.67,
    }


def test_edge_rows(spark):
    # Made-up rows: a header read as data, band and salary boundaries, missing fields.
    rows = [
        (None, "name", None, "city", None, "department", None),
        (1, "A", 29, "Oslo", 50000.0, "Ops", None), (2, "B", 30, "Oslo", 50001.0, "Ops", None),
        (3, "C", 49, "Lima", None, "Lab", None), (4, "D", 50, "Lima", 70000.0, None, None),
        (5, "E", None, "Oslo", 30000.0, "Ops", None), (0, "F", 20, "Pune", 10000.0, "Ops", None),
        (None, "G", 20, "Pune", 90000.0, "Ops", None), (6, "H", None, "Pune", None, None, None),
        (7, "I", 60, "Pune", 20000.0, "Ops", None),
    ]
    df = spark.createDataFrame(rows, EMPLOYEE_SCHEMA)
    assert (agg.count_rows(df).first()[0], agg.count_keyed_rows(df).first()[0]) == (10, 8)
    valid = filter_valid_ids(df)
    assert valid.count() == 7
    assert sorted(r.reason for r in rejected_rows(df).collect()) == ["missing_id", "missing_id", "non_positive_id"]
    summary = _map(agg.salary_stats(df, "department", "emp_count", "id", extremes=None), "department", "emp_count", "avg_salary")
    assert summary == {"Ops": (5, 250001 / 6), "Lab": (1, None), None: (2, 70000.0), "department": (0, None)}
    senior = _map(agg.salary_stats(assign_age_band(valid, null_label="Senior"), "age_group", extremes=None), "age_group", "count", "avg_salary")
    assert senior["Senior"] == (4, 40000.0)
    assert agg.distinct_count(valid, "department", "d").first()[0] == 3
    counts = agg.counts_to_map(valid, "department", "(none)").first()[0]
    assert counts == {"Ops": 4, "Lab": 1, "(none)": 2}


def test_empty_input(spark):
    empty = spark.createDataFrame([], EMPLOYEE_SCHEMA)
    assert agg.count_rows(empty).collect()[0][0] == 0
    assert agg.count_keyed_rows(empty).collect()[0][0] == 0
    assert agg.mean_salary(empty).collect()[0][0] == 0.0
    assert agg.high_salary_count(empty).collect()[0][0] == 0
    assert agg.salary_stats(empty, "department").count() == 0
    snap = agg.snapshot(empty).collect()[0]
    assert (snap.total_records, snap.avg_salary, dict(snap.department_counts)) == (0, 0.0, {})
    assert scale_to_largest(agg.frequency(empty, "department")).count() == 0
    assert number_rows(empty, ascending(["id"])).count() == 0


def test_display_text(spark):
    df = spark.createDataFrame([(2.675,), (52900.0,), (1234.5,), (45000.0,), (None,), (1234567.891,)], "v DOUBLE")
    got = [tuple(r) for r in df.select(dollars_text("v"), grouped_number_text("v")).collect()]
    assert got == [
        ("$2.68", "2.675"), ("$52900.00", "52,900"), ("$1234.50", "1,234.5"),
        ("$45000.00", "45,000"), ("N/A", "N/A"), ("$1234567.89", "1,234,567.891"),
    ]


def test_preview_with_fewer_rows(spark, sample):
    got = preview_rows(sample.where("id <= 3"), ascending(["id"]), ["id"], 5).collect()
    assert [(r.position, r.id) for r in got] == [(1, 1), (2, 2), (3, 3)]


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from([None, "a", "b", " a", "B"])),
    max_size=60,
)


def _nulls_last(row):
    return (row[0] is None, row[0] if row[0] is not None else 0, row[1] is None, row[1] or "")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_numbering_matches_sorting(spark, rows, parts):
    df = spark.createDataFrame(rows, "k INT, s STRING").repartition(parts)
    got = [tuple(r) for r in number_rows(df, ascending(["k", "s"])).collect()]
    expected = [(i + 1, *r) for i, r in enumerate(sorted(rows, key=_nulls_last))]
    assert got == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_group_counts_sum_to_total_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k INT, s STRING").repartition(parts)
    counts = {r.s: r["count"] for r in agg.frequency(df, "s").collect()}
    expected = {}
    for _, s in rows:
        expected[s] = expected.get(s, 0) + 1
    assert counts == expected
    assert sum(counts.values()) == agg.count_rows(df).first()[0] == len(rows)
    assert agg.distinct_count(df, "s", "n").first()[0] == len(expected)
