"""Landing the raw employee files in an input area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.sinks.staging import stage_once
from workforce.workspace import new_work_dir


def stage_raw_files(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, manifest_dir: str | None = None
) -> DataFrame:
    """Copy every landed file into ``target_dir`` once and report what is staged per dataset.

    A rerun copies nothing, reads no lines of staged files and reports the same: per dataset,
    the landed files and their lines, blank lines included, a retried copy adding its lines
    again. See :func:`stage_once` for the manifest in ``manifest_dir``.
    """
    target = target_dir or new_work_dir(spark, "staged")
    files = catalog.landed_files(spark, data_dir).select("file_name", "dataset")
    staged = stage_once(files, catalog.staff_lines(spark, data_dir), target, manifest_dir)
    return (
        files.join(staged, "file_name", "left")
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"))
    )


STAGE_RAW_FILES_SQL = """
SELECT f.dataset, count(*) AS files, coalesce(sum(l.n), 0)::BIGINT AS lines
FROM landed_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM staff_lines GROUP BY 1) l USING (file_name)
GROUP BY f.dataset
"""
