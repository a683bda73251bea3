"""The whole sequence: stage files, import documents, explore, export, dashboard.

Like the original workflow, the later steps read the staged files, not the
landed tables: each dataset is staged into its own folder, the headerless
files feed exploration, export and the dashboard, and the header files feed
the document import.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.plans.dashboard import first_usable, store_dashboard
from workforce.plans.documents import import_documents, writable_collection
from workforce.plans.jobs import explore, export
from workforce.schemas import DATED_DATASET, HEADERLESS_DATASET
from workforce.sinks.staging import stage_once, target_name
from workforce.sources.files import read_employee_files, read_first_available, read_header_files
from workforce.workspace import new_work_dir


def stage_dataset(spark: SparkSession, data_dir: str, dataset: str, target: str) -> DataFrame:
    """Stage every landed file of one dataset under ``target``; returns one row per file."""
    files = catalog.landed_files(spark, data_dir).where(F.col("dataset") == dataset).select("file_name")
    return stage_once(files, catalog.staff_lines(spark, data_dir), target)


def full_run_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every job in order under ``out_dir`` and report each step's output size.

    Returns one row per step with the folder it wrote and the number of rows in
    its report. A fresh copy of the data folder's collection receives the import.
    """
    out = out_dir or new_work_dir(spark, "full-run")
    staged = {d: f"{out}/staged/{d}" for d in (HEADERLESS_DATASET, DATED_DATASET)}
    steps = []
    for dataset, target in staged.items():
        manifest = stage_dataset(spark, data_dir, dataset, target)
        steps.append((f"stage_{dataset}", target, manifest.count()))
    collection = writable_collection(spark, data_dir)
    imported = import_documents(spark, read_header_files(spark, staged[DATED_DATASET]), collection)
    steps.append(("document_import", collection, imported.count()))
    # Exploration and export read the same staged files; parse them once for both.
    rows = read_employee_files(spark, staged[HEADERLESS_DATASET], quoted=False)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        explored = explore(rows, f"{out}/exploration")
        steps.append(("exploration", f"{out}/exploration", explored.count()))
        exported = export(rows, f"{out}/export")
        steps.append(("export", f"{out}/export", exported.count()))
    finally:
        rows.unpersist()
    staged_files = lambda files: [f"{staged[HEADERLESS_DATASET]}/{target_name(f)}" for f in files]
    first = first_usable(catalog.landed_files(spark, data_dir), lambda files: read_first_available(spark, staged_files(files)))
    dashboard = store_dashboard(first.withColumn("line_no", F.monotonically_increasing_id()), f"{out}/dashboard")
    steps.append(("dashboard_tables", f"{out}/dashboard", dashboard.count()))
    return spark.createDataFrame(steps, "step STRING, output STRING, rows BIGINT")
