"""The cleaning jobs against their SQL statements, and cleaned tables cleaned again."""

import random
from collections import Counter

import pytest
from helpers import as_tuples, data_dir, duck, same_rows

from workforce.plans import cleaning
from workforce.schemas import DOCUMENT_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (cleaning.clean_staff_job, cleaning.CLEAN_STAFF_SQL),
        (cleaning.salary_outliers, cleaning.SALARY_OUTLIERS_SQL),
        (cleaning.document_cleanup_job, cleaning.DOCUMENT_CLEANUP_SQL),
        (cleaning.restore_corrections_job, cleaning.RESTORE_CORRECTIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql(spark, scale, job, sql):
    columns, expected = duck(sql, data_dir(scale))
    found = job(spark, data_dir(scale))
    assert found.columns == columns and expected
    same_rows(as_tuples(found), expected)


def test_cleaned_staff_stays_as_it_is(spark, scratch):
    cleaned = cleaning.clean_staff_job(spark, data_dir("odd"), f"{scratch}/one")
    again = cleaning.clean_staff_job(spark, _as_folder(cleaned, f"{scratch}/two", "staff"))
    assert Counter(as_tuples(again)) == Counter(as_tuples(cleaned))
    left_out = duck("SELECT * FROM staff WHERE id IS NULL OR id <= 0", data_dir("odd"))[1]
    assert Counter(as_tuples(spark.read.parquet(f"{scratch}/one/quarantine"))) == Counter(left_out)


def test_documents_lose_no_value(spark, scratch):
    # Made-up documents of one person: an equal copy, poorer copies, a contradiction, and gaps that differ.
    def doc(doc_id, ident, name=None, age=None, city=None, hired=None):
        return doc_id, ident, name, age, None, None, city, hired

    rows = [
        doc("c", 1, "Ann", 30, "Oslo", "2020-01-02"), doc("b", 1, "Ann", 30, "Oslo", "2020-01-02T00:00:00.000Z"), doc("a", 1, "Ann"),
        doc("d", 1, "Ann", 31), doc("e", 1, None, 31, None, "2020-01-02"), doc("f", 1), doc("g", 2), doc("h", 2), doc("i", None, "Ann"), doc("j", None, "Ann"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    found = {r.doc_id: r.kept_doc_id for r in cleaning.redundant_documents(docs).collect()}
    assert found == {"c": "b", "a": "b", "f": "b", "h": "g"}
    cleaning.document_cleanup_job(spark, _as_folder(docs, scratch, "staff_docs"), f"{scratch}/out")
    kept = spark.read.parquet(f"{scratch}/out/documents")
    assert {r.doc_id for r in kept.collect()} == set("bdegij") and cleaning.redundant_documents(kept).count() == 0


def test_covering_equals_comparing_all_documents(spark, scratch):
    # Made-up documents: few values and many gaps, so that chains of covering documents and all-empty ones occur.
    rng = random.Random(7)
    gap = lambda *values: rng.choice([None, *values])
    rows = [
        (f"{k:04}", rng.choice([None, -1, 0, 1, 2, *range(3, 90)]), gap("Ann", "ann", ""), gap(30), gap("IT", " IT"), gap(0.0, -0.0, 1.5), gap("Oslo"), gap("2020-01-02", "2020-01-02T00:00", "?"))
        for k in rng.sample(range(2000), 1200)
    ]
    folder = _as_folder(spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1), scratch, "staff_docs")
    expected = duck(cleaning.DOCUMENT_CLEANUP_SQL.replace("staff_docs", f"read_parquet('{folder}/staff_docs.parquet/*.parquet')"), folder)[1]
    assert expected
    same_rows(as_tuples(cleaning.document_cleanup_job(spark, folder)), expected)


def test_covering_reads_the_documents_few_times(spark):
    docs = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir('sf0.01')}/staff_docs.parquet")
    plan = cleaning.redundant_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 4


def test_restored_corrections_last(spark, scratch):
    folder = data_dir("odd")
    found = as_tuples(cleaning.restore_corrections_job(spark, folder, f"{scratch}/out"))
    prepared = spark.read.parquet(f"{scratch}/out/documents")
    assert sorted(r.id for r in prepared.collect()) == sorted({r[0] for r in found})
    filled = [(r.id, c) for r in prepared.collect() for c in DOCUMENT_SCHEMA.names[2:] if r[c] is not None]
    assert Counter(filled) == Counter((r[0], r[1]) for r in found)
    docs, corrections = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("staff_docs", "staff_doc_corrections"))
    assert cleaning.undone_corrections(docs, corrections.unionByName(prepared)).count() == 0


def _as_folder(df, folder, table):
    df.write.parquet(f"{folder}/{table}.parquet")
    return folder
