"""Run a report or job over a data folder, or start a stream, from the command line.

    python -m workforce report NAME DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N]
    python -m workforce stream NAME SOURCE_DIR CHECKPOINT_DIR PUBLISH_DIR [--interval SECONDS]

``report`` runs one report or job and either writes its result to ``--out`` or
prints its first rows. ``stream`` starts a streaming report over files landing
in SOURCE_DIR and keeps PUBLISH_DIR current until it is stopped.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from workforce.plans import cleaning, dashboard, documents, full_run, history, jobs, layout, master, quality, staging
from workforce.plans import landed_reports as lr
from workforce.plans import staff_reports as sr
from workforce.streaming import reports as streams

REPORTS = {
    "count_rows": sr.count_rows,
    "count_keyed_rows": sr.count_keyed_rows,
    "total_valid_records": sr.total_valid_records,
    "mean_salary": sr.mean_salary,
    "high_salary_count": sr.high_salary_count,
    "distinct_departments": sr.distinct_departments,
    "department_counts": sr.department_counts,
    "city_distribution": sr.city_distribution,
    "city_ranking": sr.city_ranking,
    "scale_to_largest": sr.scale_to_largest,
    "department_stats": sr.department_stats,
    "department_stats_raw": sr.department_stats_raw,
    "department_summary": sr.department_summary,
    "age_band_stats": sr.age_band_stats,
    "age_band_stats_null_senior": sr.age_band_stats_null_senior,
    "summary_snapshot": sr.summary_snapshot,
    "department_age_band_stats": sr.department_age_band_stats,
    "high_salary_by_department": sr.high_salary_by_department,
    "city_department_counts": sr.city_department_counts,
    "high_salary_city_distribution": sr.high_salary_city_distribution,
    "filter_valid_ids": sr.filter_valid_ids_report,
    "rejected_rows": sr.rejected_rows_report,
    "filter_high_salary": sr.filter_high_salary_report,
    "assign_age_band": sr.assign_age_band_report,
    "assign_age_band_null_senior": sr.assign_age_band_null_senior,
    "project_columns": sr.project_columns_report,
    "preview_rows": sr.preview_rows_report,
    "numbered_listing": sr.numbered_listing,
    "format_report_columns": sr.format_report_columns,
    "counts_to_map": sr.counts_to_map,
    "records_to_json": sr.records_to_json,
    "approx_city_count": sr.approx_city_count,
    "approx_top_cities": sr.approx_top_cities,
    "scan_csv_typed": lr.scan_csv_typed,
    "scan_delimited_unquoted": lr.scan_delimited_unquoted,
    "scan_csv_header": lr.scan_csv_header,
    "scan_documents": documents.scan_documents,
    "document_collection_size": documents.document_collection_size,
    "document_department_summary": documents.document_department_summary,
    "document_people": quality.document_people,
    "landing_delays": quality.landing_delays,
    "duplicate_landed_files": quality.duplicate_landed_files,
    "changed_employees": quality.changed_employees,
    "spelling_variants": quality.spelling_variants,
    "hires_by_year": sr.hires_by_year,
    "landing_quality_job": quality.landing_quality_job,
    "store_reconciliation_job": quality.store_reconciliation_job,
    "salary_outliers": cleaning.salary_outliers,
}

# Jobs that write; their output folder comes from --out.
JOBS = {
    "exploration_job": jobs.exploration_job,
    "export_job": jobs.export_job,
    "fanout_department_summary": jobs.fanout_department_summary,
    "document_import_job": documents.document_import_job,
    "append_documents": documents.append_staff_documents,
    "write_delimited": layout.write_delimited_staff,
    "clustered_layout_job": layout.clustered_layout_job,
    "stage_raw_files": staging.stage_raw_files,
    "department_history_job": history.department_history_job,
    "employee_master_job": master.employee_master_job,
    "clean_staff_job": cleaning.clean_staff_job,
    "document_cleanup_job": cleaning.document_cleanup_job,
    "restore_corrections_job": cleaning.restore_corrections_job,
    "dashboard_tables_job": dashboard.dashboard_tables_job,
    "full_run_sequence": full_run.full_run_sequence,
}

STREAMS = {
    "running_summary": streams.start_running_summary,
    "city_distribution": streams.start_city_distribution,
    "department_counts": streams.start_department_counts,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m workforce", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one report or job")
    report.add_argument("name", choices=sorted([*REPORTS, *JOBS]))
    report.add_argument("data_dir")
    report.add_argument("--out", help="write the result here (for jobs: their output folder)")
    report.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    report.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    stream = sub.add_parser("stream", help="start a streaming report")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("source_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("publish_dir")
    stream.add_argument("--interval", type=int, default=15, help="seconds between micro-batches")
    return parser


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"workforce {args.name}").getOrCreate()
    if args.command == "stream":
        query = STREAMS[args.name](
            spark, args.source_dir, args.checkpoint_dir, args.publish_dir, {"processingTime": f"{args.interval} seconds"}
        )
        query.awaitTermination()
        return 0
    if args.name in JOBS:
        result = JOBS[args.name](spark, args.data_dir, args.out)
        result.show(args.show, truncate=False)
        return 0
    result = REPORTS[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
