"""Document collections stored as folders of part files.

A collection is appended to, never updated in place: each write adds new part
files, so existing documents stay unchanged and a rerun adds its documents
again. Documents are stored as Parquet by default, which keeps counts in file
metadata and lets filters skip data; the format is an argument, so JSON Lines
(``fmt="json"``) or another Spark data source can hold the collection instead.
Fields are always written and read by name.
"""

import secrets
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workforce.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from workforce.storage import path_exists, publish_folder


def append_documents(df: DataFrame, path: str | None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Insert one document per row; fields are written by name.

    ``options`` go to the data source, so a database connector that takes its
    collection from options can be used with ``path=None``.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def append_batch(df: DataFrame, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Insert one document per row as the batch ``name``, once; returns the batch as stored.

    A batch appears in the collection whole or not at all. If it is there already, nothing is
    added: a job that failed after this step can run again and goes on with the same documents.
    """
    spark, batch = df.sparkSession, f"{path}/{name}"
    if not path_exists(spark, batch):
        publish_folder(spark, batch, lambda folder: df.write.format(fmt).save(folder))
    return spark.read.schema(df.schema).format(fmt).load(batch)


def read_collection(
    spark: SparkSession,
    path: str | None,
    schema: StructType = DOCUMENT_SCHEMA,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Every document of a collection, fields matched by name into ``schema``.

    A folder nothing has been appended to yet is an empty collection. With
    ``path=None`` the data source finds the collection from ``options``.
    """
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    if path is None:
        return reader.load()
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Batches lie in folders of their own.
    return reader.option("recursiveFileLookup", "true").load(path)


def fresh_document_ids(inserted_at: int | None = None) -> Column:
    """A new 24-hex-digit id per row: 8 digits of insert time, then 16 unique digits.

    The unique part is the row's position in its partition, scrambled with a
    random value drawn once per call, so ids differ between runs as well.
    """
    seconds = int(time.time()) if inserted_at is None else int(inserted_at)
    salt = secrets.randbits(63)
    unique = F.monotonically_increasing_id().bitwiseXOR(F.lit(salt))
    return F.lower(F.concat(F.lpad(F.hex(F.lit(seconds)), 8, "0"), F.lpad(F.hex(unique), 16, "0")))


def as_documents(rows: DataFrame, inserted_at: int | None = None) -> DataFrame:
    """Employee rows as new documents with fresh ids.

    The collection's ``hire_date`` is text, so a date is kept as yyyy-MM-dd there. The field
    ``hired_on`` holds it as a date, for readers that filter or compare by it.
    """
    hired_on = F.col("hire_date") if "hire_date" in rows.columns else F.lit(None)
    hire = F.date_format(hired_on, "yyyy-MM-dd")
    return rows.select(
        fresh_document_ids(inserted_at).alias("doc_id"),
        F.col("id").cast("long").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("age").cast("int").alias("age"),
        F.col("department").cast("string").alias("department"),
        F.col("salary").cast("double").alias("salary"),
        F.col("city").cast("string").alias("city"),
        hire.cast("string").alias("hire_date"),
        hired_on.cast("date").alias("hired_on"),
    ).select(*DOCUMENT_COLUMNS, "hired_on")
