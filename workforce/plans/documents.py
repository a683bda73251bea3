"""Jobs over the employee document collection.

A collection is a folder of documents that is only ever appended to. The data
folder's ``staff_docs`` table is the collection as it stands; jobs that append
start from a copy of it in a writable folder, made with the same append.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import catalog
from workforce.functions.parsing import parse_date
from workforce.operators import aggregates as agg
from workforce.schemas import DOCUMENT_COLUMNS
from workforce.sinks.documents import append_documents, as_documents, read_collection
from workforce.sources import landed
from workforce.workspace import new_work_dir

TYPED_DOCUMENT_COLUMNS = ["doc_id", "id", "name", "age", "city", "salary", "department", "hire_date"]


def typed_documents(docs: DataFrame) -> DataFrame:
    """Documents in the typed employee schema, fields matched by name.

    ``hire_date`` is the date in the text's first ten characters, so a bare
    date and a date-time both give their day; anything else is null.
    """
    return docs.select(
        "doc_id", "id", "name", "age", "city", "salary", "department",
        parse_date(F.substring(F.col("hire_date"), 1, 10)).alias("hire_date"),
    )


SCAN_DOCUMENTS_SQL = """
SELECT doc_id, id, name, age, city, salary, department,
       CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(substr(hire_date, 1, 10) AS DATE) END AS hire_date
FROM staff_docs
"""


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the employee collection in the typed employee schema."""
    return typed_documents(catalog.staff_docs(spark, data_dir).select(*DOCUMENT_COLUMNS))


DOCUMENT_COLLECTION_SIZE_SQL = "SELECT count(*) AS total_records FROM staff_docs"


def document_collection_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of documents in the employee collection."""
    return agg.count_rows(catalog.staff_docs(spark, data_dir), "total_records")


DOCUMENT_DEPARTMENT_SUMMARY_SQL = """
SELECT department, count(id) AS emp_count, avg(salary) AS avg_salary FROM staff_docs GROUP BY department
"""


def document_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed document count and mean salary per department, straight from the collection."""
    docs = catalog.staff_docs(spark, data_dir)
    return agg.salary_stats(docs, "department", count_name="emp_count", count_column="id", extremes=None)


def writable_collection(spark: SparkSession, data_dir: str, collection_dir: str | None = None) -> str:
    """The collection to append to.

    A given ``collection_dir`` is used as it stands. Without one, a writable
    copy of the data folder's collection is made in a new folder, keeping the
    existing document ids.
    """
    if collection_dir is not None:
        return collection_dir
    path = new_work_dir(spark, "collection")
    append_documents(catalog.staff_docs(spark, data_dir).select(*DOCUMENT_COLUMNS), path)
    return path


def append_staff_documents(spark: SparkSession, data_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Append one new document per staff row to the collection and return the whole collection.

    Without ``collection_dir`` the appends go to a fresh copy of the data
    folder's collection.

    Insert only: existing documents keep their ids and values, repeated rows
    become separate documents, and a rerun appends the same rows again.
    """
    path = writable_collection(spark, data_dir, collection_dir)
    append_documents(as_documents(catalog.staff(spark, data_dir)), path)
    return read_collection(spark, path)


def import_documents(spark: SparkSession, rows: DataFrame, collection: str) -> DataFrame:
    """Append one new document per typed row to ``collection``; report its size before and after."""
    before = read_collection(spark, collection).count()
    append_documents(as_documents(rows), collection)
    after = read_collection(spark, collection).count()
    return spark.createDataFrame(
        [(before, after - before, after)], "documents_before BIGINT, imported BIGINT, documents_after BIGINT"
    )


DOCUMENT_IMPORT_JOB_SQL = r"""
WITH files AS (SELECT file_name FROM landed_files WHERE dataset = 'employees_dated'),
body AS (
    SELECT regexp_replace(regexp_replace(s.line, '\r$', ''), '^\x{FEFF}', '') AS text
    FROM staff_lines s SEMI JOIN files USING (file_name) WHERE s.line_no <> 1
),
counts AS (
    SELECT (SELECT count(*) FROM staff_docs) AS documents_before,
           (SELECT count(*) FROM body WHERE trim(text) <> '') AS imported
)
SELECT documents_before, imported, documents_before + imported AS documents_after FROM counts
"""


def document_import_job(spark: SparkSession, data_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Bulk-append the header CSV files to the collection; report its size before and after.

    Each non-blank data line becomes one new document, even when every field
    is null; fields map by header name and are typed (bad values become null).
    Without ``collection_dir`` the import goes to a fresh copy of the data
    folder's collection.
    """
    path = writable_collection(spark, data_dir, collection_dir)
    rows = landed.scan_csv_header(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))
    return import_documents(spark, rows, path)
