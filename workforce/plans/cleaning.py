"""Cleaning the employee table and the document collection once, for all later reports."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce import catalog
from workforce.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from workforce.plans.quality import OUTER_SPACE, usual_spellings
from workforce.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from workforce.sinks.documents import fresh_document_ids
from workforce.workspace import new_work_dir

CLEAN_STAFF_SQL = f"""
WITH spellings AS (
    SELECT 'department' AS field, department AS spelling, count(*) AS n FROM staff WHERE department IS NOT NULL GROUP BY department
    UNION ALL SELECT 'city', city, count(*) FROM staff WHERE city IS NOT NULL GROUP BY city
),
usual AS (
    SELECT field, spelling, first_value(spelling) OVER (
        PARTITION BY field, lower(regexp_replace(spelling, '{OUTER_SPACE}', '', 'g')) ORDER BY n DESC, spelling
    ) AS usual FROM spellings
)
SELECT DISTINCT s.id, s.name, s.age, c.usual AS city, s.salary, d.usual AS department, s.hire_date
FROM staff s LEFT JOIN usual c ON c.field = 'city' AND c.spelling = s.city
LEFT JOIN usual d ON d.field = 'department' AND d.spelling = s.department
WHERE s.id > 0
"""


def clean_staff_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``staff`` with valid ids, usual spellings and no exact repeats, and the rows left out to ``quarantine``.

    Spellings are compared over all rows, those left out included. Rows of one id that still
    differ all stay. Returns the cleaned table; cleaning it again changes nothing.
    """
    out = out_dir or new_work_dir(spark, "clean-staff")
    staff = catalog.staff(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    valid = F.coalesce(F.col("id") > 0, F.lit(False))
    spellings, clean = usual_spellings(staff), staff.where(valid)
    for name in ("department", "city"):
        usual = spellings.where(F.col("field") == name).select(F.col("spelling").alias(name), "usual")
        clean = join_lookup(clean, usual, name, "left").withColumn(name, F.col("usual")).drop("usual")
    clean.select(*EMPLOYEE_COLUMNS).distinct().write.parquet(f"{out}/staff")
    staff.where(~valid).write.parquet(f"{out}/quarantine")
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(f"{out}/staff")


SALARY_OUTLIERS_SQL = """
WITH rows AS (SELECT DISTINCT id, department, salary FROM staff WHERE id > 0 AND isfinite(salary)),
quartiles AS (
    SELECT department, quantile_disc(salary, 0.25) AS q1, quantile_disc(salary, 0.75) AS q3 FROM rows GROUP BY department
),
limits AS (SELECT department, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT r.id, r.department, r.salary, l.low, l.high
FROM rows r JOIN limits l ON r.department IS NOT DISTINCT FROM l.department WHERE r.salary < l.low OR r.salary > l.high
"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary lies more than 1.5 quartile distances outside the middle half of their department.

    Repeated rows count once. Quartiles are exact: salaries are counted per value first, and
    only the values of a department are put in order, in a window that can spill.
    """
    usable = (F.col("id") > 0) & F.col("salary").isNotNull() & ~F.isnan("salary") & (F.abs("salary") < float("inf"))
    rows = catalog.staff(spark, data_dir).where(usable).select("id", "department", "salary").distinct()
    values = rows.groupBy("department", "salary").agg(F.count(F.lit(1)).alias("n"))
    department = Window.partitionBy("department")
    upto = department.orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = values.select("department", "salary", F.sum("n").over(upto).alias("upto"), F.sum("n").over(department).alias("all"))
    q1, q3 = (F.min(F.when(F.col("upto") * 4 >= F.col("all") * k, F.col("salary"))) for k in (1, 3))
    quartiles = placed.groupBy(F.col("department").alias("group")).agg(q1.alias("q1"), q3.alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * 1.5
    limits = quartiles.select("group", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    if limits.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        limits = F.broadcast(limits)
    found = rows.join(limits, F.col("department").eqNullSafe(F.col("group")))
    return found.where("salary < low OR salary > high").select("id", "department", "salary", "low", "high")


_FIELDS = ["name", "age", "department", "salary", "city", "hire_date"]

DOCUMENT_CLEANUP_SQL = f"""
WITH docs AS (
    SELECT doc_id, id, name, age, department, salary, city, substr(hire_date, 1, 10) AS hire_date,
           {" + ".join(f"({c} IS NOT NULL)::INT" for c in _FIELDS)} AS filled
    FROM staff_docs WHERE id IS NOT NULL
),
covers AS (
    SELECT b.doc_id, b.id, a.doc_id AS by_id FROM docs a JOIN docs b USING (id)
    WHERE {" AND ".join(f"(b.{c} IS NULL OR a.{c} = b.{c})" for c in _FIELDS)}
      AND (a.filled > b.filled OR (a.filled = b.filled AND a.doc_id < b.doc_id))
)
SELECT doc_id, id, min(by_id) AS kept_doc_id FROM covers
WHERE by_id NOT IN (SELECT doc_id FROM covers) GROUP BY doc_id, id
"""


def redundant_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``id`` and ``kept_doc_id`` of each document whose values another document of its id holds as well.

    Equal documents become one first. Of the others, each also stands for those choices of
    fewer of its fields that are the filled fields of another document of its id; a document
    is covered where its own fields and values are among these. So covering is an equality of
    keys: no two documents of an id are compared, however many it has.
    """
    values = docs.where("id IS NOT NULL").select("doc_id", "id", *_FIELDS).withColumn("hire_date", F.substring("hire_date", 1, 10))
    filled = reduce(add, (F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(_FIELDS)))
    keyed = values.withColumn("filled", filled)

    def key(mask: Column) -> Column:
        """The values of the chosen fields; which ones are chosen is part of the key."""
        chosen = (F.when(mask.bitwiseAND(F.lit(1 << k)) != 0, F.col(c)).alias(c) for k, c in enumerate(_FIELDS))
        return F.struct("id", mask.alias("filled"), *chosen)

    # Bit n of an id's shapes is set if one of its documents has n as its filled fields.
    shapes = keyed.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, filled)")).alias("shapes")).where(F.bit_count("shapes") > 1)
    keyed = keyed.select("doc_id", key(F.col("filled")).alias("key"))
    distinct = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))

    def parts(kinds: DataFrame) -> DataFrame:
        part = kinds.withColumn("part", F.explode(F.sequence(F.lit(0), "filled")))
        part = part.where((F.col("part").bitwiseAND(F.col("filled")) == F.col("part")) & (F.getbit("shapes", "part") == 1))
        return part.withColumn("key", key(F.col("part")))

    own = F.when(F.col("part") == F.col("filled"), F.col("first"))
    seen = parts(distinct.select("first", "key.*").join(shapes, "id")).groupBy("key")
    seen = seen.agg(F.min(own).alias("first"), F.max("filled").alias("widest"), F.max("shapes").alias("shapes"))
    uncovered = seen.where("widest = key.filled").select("first", "shapes", "key.*")
    keepers = parts(uncovered).groupBy("key").agg(F.min("first").alias("keeper"))
    kept = distinct.join(keepers, "key", "left").select("key", F.coalesce("keeper", "first").alias("kept_doc_id"))
    return keyed.join(kept, "key").where("doc_id <> kept_doc_id").select("doc_id", "key.id", "kept_doc_id")


def document_cleanup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the document collection without redundant copies to ``documents``; returns the copies left out.

    Every value of an employee remains in some document that stays, with its ``doc_id``.
    """
    out = out_dir or new_work_dir(spark, "document-cleanup")
    docs = catalog.staff_docs(spark, data_dir).select(*DOCUMENT_COLUMNS)
    redundant_documents(docs).write.parquet(f"{out}/redundant")
    redundant = spark.read.schema("doc_id STRING, id BIGINT, kept_doc_id STRING").parquet(f"{out}/redundant")
    docs.join(redundant, "doc_id", "left_anti").write.parquet(f"{out}/documents")
    return redundant


RESTORE_CORRECTIONS_SQL = f"""
WITH docs AS (
    SELECT *, 0 AS corrects FROM staff_docs UNION ALL BY NAME SELECT *, 1 AS corrects FROM staff_doc_corrections
),
vals AS ({" UNION ALL ".join(
    f"SELECT id, '{c}' AS field, doc_id, corrects, CAST({f'substr({c}, 1, 10)' if c == 'hire_date' else c} AS VARCHAR) AS value FROM docs WHERE id IS NOT NULL AND {c} IS NOT NULL"
    for c in _FIELDS
)}),
newest AS (SELECT * FROM vals QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY doc_id DESC, corrects DESC) = 1),
fixes AS (SELECT * FROM vals WHERE corrects = 1 QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY doc_id DESC) = 1)
SELECT n.id, n.field, f.doc_id AS corrected_by, n.doc_id AS undone_by
FROM newest n JOIN fixes f USING (id, field)
WHERE n.corrects = 0 AND n.value <> f.value AND EXISTS (
    SELECT 1 FROM vals v WHERE v.id = n.id AND v.field = n.field AND v.value = n.value AND (v.doc_id, v.corrects) < (f.doc_id, 1)
)
"""


def undone_corrections(docs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Fields in which a later document brought back a value that a correction had replaced.

    Returns ``id``, ``field``, ``corrected_by``, ``undone_by`` (document ids) and ``value``, the
    corrected one as text. A value never seen before the correction is news, not a relapse.
    Documents count in the order of their ids, which begin with the time of their insertion.
    First and last appearances are summed up per value and then per field, so a person with
    very many documents needs no ordering of them.
    """
    both = docs.withColumn("corrects", F.lit(0)).unionByName(corrections.withColumn("corrects", F.lit(1))).where("id IS NOT NULL")
    texts = {c: F.col(c).cast("string") for c in _FIELDS} | {"hire_date": F.substring("hire_date", 1, 10)}
    fields = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), text.alias("value")) for c, text in texts.items())))
    values = both.select("id", F.struct("doc_id", "corrects").alias("at"), fields).where("value IS NOT NULL")
    fix = F.when(F.col("at.corrects") == 1, F.col("at"))
    seen = values.groupBy("id", "field", "value").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max(fix).alias("fix"))
    fixed = F.when(F.col("fix").isNotNull(), F.struct("fix", "value"))
    ends = seen.groupBy("id", "field").agg(F.max(F.struct("last", "value", "first")).alias("now"), F.max(fixed).alias("then"))
    undone = (F.col("now.last.corrects") == 0) & (F.col("now.value") != F.col("then.value")) & (F.col("now.first") < F.col("then.fix"))
    return ends.where(undone).select(
        "id", "field", F.col("then.fix.doc_id").alias("corrected_by"), F.col("now.last.doc_id").alias("undone_by"), F.col("then.value").alias("value")
    )


def restore_corrections_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List undone corrections and write ``documents`` that put them back, one per person.

    A prepared document holds the corrected values only; its other fields are missing. Once
    these are added as the newest corrections, the job finds nothing more.
    """
    out = out_dir or new_work_dir(spark, "restore-corrections")
    docs, corrections = (read(spark, data_dir).select(*DOCUMENT_COLUMNS) for read in (catalog.staff_docs, catalog.staff_doc_corrections))
    undone_corrections(docs, corrections).write.parquet(f"{out}/undone")
    undone = spark.read.parquet(f"{out}/undone")
    corrected = [F.max(F.when(F.col("field") == c, F.col("value"))).cast(DOCUMENT_SCHEMA[c].dataType).alias(c) for c in _FIELDS]
    prepared = undone.groupBy("id").agg(*corrected).withColumn("doc_id", fresh_document_ids())
    prepared.select(*DOCUMENT_COLUMNS).write.parquet(f"{out}/documents")
    return undone.drop("value")
