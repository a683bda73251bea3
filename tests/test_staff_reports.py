"""Reports over the typed employee table, checked against their SQL statements in DuckDB."""

import json

import pytest
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import staff_reports as sr

# (report, its SQL, whether row order is part of the result)
REPORTS = [
    (sr.count_rows, sr.COUNT_ROWS_SQL, False),
    (sr.count_keyed_rows, sr.COUNT_KEYED_ROWS_SQL, False),
    (sr.total_valid_records, sr.TOTAL_VALID_RECORDS_SQL, False),
    (sr.mean_salary, sr.MEAN_SALARY_SQL, False),
    (sr.high_salary_count, sr.HIGH_SALARY_COUNT_SQL, False),
    (sr.distinct_departments, sr.DISTINCT_DEPARTMENTS_SQL, False),
    (sr.department_counts, sr.DEPARTMENT_COUNTS_SQL, True),
    (sr.city_distribution, sr.CITY_DISTRIBUTION_SQL, True),
    (sr.city_ranking, sr.CITY_RANKING_SQL, True),
    (sr.scale_to_largest, sr.SCALE_TO_LARGEST_SQL, False),
    (sr.department_stats, sr.DEPARTMENT_STATS_SQL, False),
    (sr.department_stats_raw, sr.DEPARTMENT_STATS_RAW_SQL, False),
    (sr.department_summary, sr.DEPARTMENT_SUMMARY_SQL, False),
    (sr.age_band_stats, sr.AGE_BAND_STATS_SQL, False),
    (sr.age_band_stats_null_senior, sr.AGE_BAND_STATS_NULL_SENIOR_SQL, False),
    (sr.department_age_band_stats, sr.DEPARTMENT_AGE_BAND_STATS_SQL, False),
    (sr.high_salary_by_department, sr.HIGH_SALARY_BY_DEPARTMENT_SQL, False),
    (sr.city_department_counts, sr.CITY_DEPARTMENT_COUNTS_SQL, False),
    (sr.high_salary_city_distribution, sr.HIGH_SALARY_CITY_DISTRIBUTION_SQL, True),
    (sr.filter_valid_ids_report, sr.FILTER_VALID_IDS_SQL, False),
    (sr.rejected_rows_report, sr.REJECTED_ROWS_SQL, False),
    (sr.filter_high_salary_report, sr.FILTER_HIGH_SALARY_SQL, False),
    (sr.assign_age_band_report, sr.ASSIGN_AGE_BAND_SQL, False),
    (sr.assign_age_band_null_senior, sr.ASSIGN_AGE_BAND_NULL_SENIOR_SQL, False),
    (sr.project_columns_report, sr.PROJECT_COLUMNS_SQL, False),
    (sr.preview_rows_report, sr.PREVIEW_ROWS_SQL, True),
    (sr.numbered_listing, sr.NUMBERED_LISTING_SQL, True),
    (sr.counts_to_map, sr.COUNTS_TO_MAP_SQL, False),
    (sr.approx_top_cities, sr.APPROX_TOP_CITIES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, scale, report, sql, ordered):
    folder = data_dir(scale)
    df = report(spark, folder)
    columns, expected = duck(sql, folder)
    assert df.columns == columns
    same_rows(as_tuples(df), expected, ordered=ordered)


def test_snapshot_rolls_up_one_scan(spark):
    import datetime as dt

    folder = data_dir("odd")
    at = dt.datetime(2026, 7, 1, 12, 30, 0)
    row = sr.summary_snapshot(spark, folder, at=at).collect()[0]
    _, total = duck(sr.COUNT_ROWS_SQL, folder)
    _, mean = duck(sr.MEAN_SALARY_SQL, folder)
    _, counts = duck(sr.COUNTS_TO_MAP_SQL, folder)
    assert row.total_records == total[0][0]
    assert row.avg_salary == pytest.approx(mean[0][0], abs=1e-9)
    assert dict(row.department_counts) == dict(counts[0][0])
    assert sum(row.department_counts.values()) == row.total_records
    assert row.last_update == at
    plan = sr.summary_snapshot(spark, folder, at=at)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_records_to_json_round_trips(spark):
    folder = data_dir("odd")
    got = [json.loads(r.json) for r in sr.records_to_json(spark, folder).collect()]
    _, expected = duck(
        "SELECT id, name, age, city, salary, department, strftime(hire_date, '%Y-%m-%d') FROM staff", folder
    )
    keys = ["id", "name", "age", "city", "salary", "department", "hire_date"]
    assert all(list(o.keys()) == keys for o in got)
    same_rows([tuple(o[k] for k in keys) for o in got], expected)


def test_approx_city_count_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        est = sr.approx_city_count(spark, folder).collect()[0].cities
        _, exact = duck(f"SELECT count(DISTINCT city) FROM staff WHERE {sr.VALID_ID_CONDITION}", folder)
        assert abs(est - exact[0][0]) <= 0.05 * exact[0][0]


def test_format_report_columns(spark):
    import datetime as dt

    folder = data_dir("odd")
    at = dt.datetime(2026, 7, 1, 8, 5, 9)
    got = {r.department: r for r in sr.format_report_columns(spark, folder, at=at).collect()}
    _, stats = duck(sr.DEPARTMENT_STATS_SQL, folder)
    for dept, _count, avg, lo, hi in stats:
        row = got[dept]
        assert row.updated == "2026-07-01 08:05:09"
        if avg is None:
            assert (row.avg_salary_text, row.min_salary_text, row.max_salary_text) == ("N/A",) * 3
            continue
        assert row.avg_salary_text.startswith("$")
        assert float(row.avg_salary_text[1:]) == pytest.approx(avg, abs=0.005 + 1e-9)
        assert len(row.avg_salary_text.split(".")[1]) == 2
        for text, value in ((row.min_salary_text, lo), (row.max_salary_text, hi)):
            assert float(text.replace(",", "")) == pytest.approx(value, abs=0.0005 + 1e-9)


def test_rejected_rows_written_beside_kept_rows(spark, scratch):
    import os

    folder = data_dir("odd")
    out = os.path.join(scratch, "validated")
    rejected = sr.rejected_rows_report(spark, folder, out)
    assert {"outcome=kept", "outcome=rejected"} <= set(os.listdir(out))
    _, expected = duck(sr.REJECTED_ROWS_SQL, folder)
    same_rows(as_tuples(rejected), expected)
    kept = spark.read.parquet(os.path.join(out, "outcome=kept")).select(*[c for c in rejected.columns if c != "reason"])
    _, valid = duck(sr.FILTER_VALID_IDS_SQL, folder)
    same_rows(as_tuples(kept), valid)
    assert "PartitionFilters: [isnotnull(outcome" in rejected._jdf.queryExecution().executedPlan().toString()
