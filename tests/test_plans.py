"""Plan shape: reports stay on the JVM, filters reach the scan, columns are pruned."""

import pytest
from helpers import data_dir

from workforce.plans import documents, quality
from workforce.plans import landed_reports as lr
from workforce.plans import staff_reports as sr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    sr.count_rows, sr.total_valid_records, sr.mean_salary, sr.high_salary_count, sr.distinct_departments,
    sr.department_counts, sr.city_distribution, sr.scale_to_largest, sr.department_stats,
    sr.department_stats_raw, sr.department_summary, sr.age_band_stats, sr.summary_snapshot,
    sr.department_age_band_stats, sr.high_salary_by_department, sr.city_department_counts,
    sr.high_salary_city_distribution, sr.filter_valid_ids_report, sr.filter_high_salary_report,
    sr.assign_age_band_report, sr.project_columns_report, sr.preview_rows_report, sr.format_report_columns,
    sr.counts_to_map, sr.records_to_json, sr.approx_city_count, sr.approx_top_cities,
    lr.scan_csv_typed, lr.scan_delimited_unquoted, lr.scan_csv_header,
    documents.scan_documents, documents.document_department_summary,
    quality.document_people, quality.landing_delays, quality.duplicate_landed_files,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(sr.high_salary_city_distribution(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(salary), IsNotNull(id), GreaterThan(id,0), GreaterThan(salary,50000.0)]" in plan
    assert "ReadSchema: struct<id:bigint,city:string,salary:double>" in plan
    lines = _plan(lr.scan_csv_typed(spark, data_dir("sf0.001")))
    assert "EqualTo(dataset,employees)" in lines and "BroadcastHashJoin" in lines


def test_aggregation_is_partial_before_the_shuffle(spark):
    plan = _plan(sr.department_stats(spark, data_dir("sf0.001")))
    assert "partial_count" in plan and "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning(department") == 1


def test_first_available_reads_only_the_chosen_file(spark):
    import pandas as pd

    folder = data_dir("sf0.001")
    files = pd.read_parquet(f"{folder}/landed_files.parquet")
    first = files[files.dataset == "employees"].sort_values("arrived_at").file_name.iloc[0]
    plan = _plan(lr.scan_first_available(spark, folder, [first]))
    assert "EqualTo(file_name," in plan
