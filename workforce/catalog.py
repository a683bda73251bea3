"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``staff`` (typed employee rows), ``landed_files`` (catalog of landed CSV
files), ``staff_lines`` (the raw lines of those files) and ``staff_docs`` (the
employee document collection).
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def staff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_lines")


def staff_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_docs")


def staff_doc_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_doc_corrections")
