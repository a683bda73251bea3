"""Data-quality reports: merged document copies, landing delays, duplicated files, conflicting rows, spelling variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce import catalog
from workforce.operators.filters import filter_valid_ids
from workforce.plans.documents import typed_documents
from workforce.schemas import DATED_DATASET, DOCUMENT_COLUMNS, EMPLOYEE_FIELDS
from workforce.sources.landed import FIELD_PARSERS, named_field, split_lines

PERSON_FIELDS = ["name", "age", "city", "salary", "department", "hire_date"]


def merge_document_copies(docs: DataFrame) -> DataFrame:
    """One record per employee id from all of its document copies.

    Seeding and re-importing leave several documents per person, each now and
    then missing a field. Each field takes a value present in some copy; when
    copies disagree the smallest value is taken and the record is flagged as
    conflicting. Documents without an id cannot be matched and are left out.
    Every aggregate here combines partially, so an id with very many copies
    adds one row per partition to the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    differs = []
    for f in PERSON_FIELDS:
        aggs += [F.min(f).alias(f), F.max(f).alias(f"__max_{f}")]
        differs.append(F.coalesce(F.col(f) != F.col(f"__max_{f}"), F.lit(False)))
    grouped = docs.where(F.col("id").isNotNull()).groupBy("id").agg(*aggs)
    conflicting = differs[0]
    for d in differs[1:]:
        conflicting = conflicting | d
    return grouped.select("id", *PERSON_FIELDS, "copies", conflicting.alias("conflicting"))


DOCUMENT_PEOPLE_SQL = """
WITH docs AS (
    SELECT id, name, age, city, salary, department,
           CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(hire_date, 1, 10) AS DATE) END AS hire_date
    FROM staff_docs WHERE id IS NOT NULL
)
SELECT id, min(name) AS name, min(age) AS age, min(city) AS city, min(salary) AS salary,
       min(department) AS department, min(hire_date) AS hire_date, count(*) AS copies,
       coalesce(min(name) <> max(name), false) OR coalesce(min(age) <> max(age), false)
       OR coalesce(min(city) <> max(city), false) OR coalesce(min(salary) <> max(salary), false)
       OR coalesce(min(department) <> max(department), false)
       OR coalesce(min(hire_date) <> max(hire_date), false) AS conflicting
FROM docs GROUP BY id
"""


def document_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees of the document collection, one merged record per id, with the number of copies."""
    return merge_document_copies(typed_documents(catalog.staff_docs(spark, data_dir).select(*DOCUMENT_COLUMNS)))


LATE_AFTER_SECONDS = 24 * 3600

LANDING_DELAYS_SQL = f"""
SELECT dataset, count(*) AS files,
       count(*) FILTER (WHERE epoch(arrived_at) - epoch(created_at) > {LATE_AFTER_SECONDS}) AS late_files,
       max(epoch(arrived_at) - epoch(created_at)) AS max_delay_seconds
FROM landed_files GROUP BY dataset
"""


def landing_delays(spark: SparkSession, data_dir: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per dataset: files, files landing more than a day after they were written, longest delay."""
    files = catalog.landed_files(spark, data_dir)
    delay = F.unix_micros("arrived_at") / F.lit(1_000_000.0) - F.unix_micros("created_at") / F.lit(1_000_000.0)
    return files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(delay > F.lit(late_after_seconds), True)).alias("late_files"),
        F.max(delay).alias("max_delay_seconds"),
    )


def landing_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable lines and values of every landed file, so that producers know which files to send again.

    Per file, clean and empty ones included: ``lines``; ``blank_lines``; ``wrong_width``,
    records with too few or too many fields; ``invalid_ids``, records without a positive id;
    ``bad_values``, ages, salaries and hiring dates that hold something else. Headers are no
    records. All counts come from one pass, summed before the shuffle.
    """
    files = catalog.landed_files(spark, data_dir)
    record = F.col("kind") == "record"
    width = F.when(F.col("dataset") == DATED_DATASET, len(EMPLOYEE_FIELDS) + 1).otherwise(len(EMPLOYEE_FIELDS))
    ident = FIELD_PARSERS["id"](named_field("id"))
    bad = [named_field(c).rlike(r"\S") & FIELD_PARSERS[c](named_field(c)).isNull() for c in ("age", "salary", "hire_date")]
    marks = split_lines(files, catalog.staff_lines(spark, data_dir)).select(
        "file_name",
        F.lit(1).alias("lines"),
        (F.col("kind") == "blank").cast("int").alias("blank_lines"),
        (record & (F.size("fields") != width)).cast("int").alias("wrong_width"),
        (record & ~F.coalesce(ident > 0, F.lit(False))).cast("int").alias("invalid_ids"),
        F.when(record, sum(F.coalesce(b, F.lit(False)).cast("int") for b in bad)).alias("bad_values"),
    )
    counts = ["lines", "blank_lines", "wrong_width", "invalid_ids", "bad_values"]
    found = marks.groupBy("file_name").agg(*(F.sum(c).alias(c) for c in counts))
    return files.join(found, "file_name", "left").select("file_name", "dataset", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts))


STORE_RECONCILIATION_SQL = """
WITH held AS (
    SELECT id, 'staff' AS found_in FROM staff WHERE id > 0
    UNION ALL SELECT id, 'staff_docs' FROM staff_docs WHERE id > 0
)
SELECT id, min(found_in) AS found_in, count(*) AS copies FROM held GROUP BY id HAVING count(DISTINCT found_in) = 1
"""


def store_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees that only the employee table or only the document collection holds, with their number of rows there.

    Both sides go through one aggregation that counts each, so there is no join, and an id
    with very many rows adds one row per partition to the shuffle.
    """
    sides = {"staff": catalog.staff(spark, data_dir), "staff_docs": catalog.staff_docs(spark, data_dir)}
    staff, docs = (rows.where("id > 0").select("id", *(F.lit(int(n == name)).alias(n) for n in sides)) for name, rows in sides.items())
    counts = staff.unionByName(docs).groupBy("id").agg(*(F.sum(n).alias(n) for n in sides))
    only = F.when(F.col("staff_docs") == 0, "staff").when(F.col("staff") == 0, "staff_docs")
    return counts.select("id", only.alias("found_in"), (F.col("staff") + F.col("staff_docs")).alias("copies")).where("found_in IS NOT NULL")


DUPLICATE_LANDED_FILES_SQL = """
WITH content AS (
    SELECT file_name, count(*) AS lines,
           string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no, line) AS body
    FROM staff_lines GROUP BY file_name
),
files AS (SELECT f.file_name, f.dataset, f.arrived_at, c.lines, c.body FROM landed_files f JOIN content c USING (file_name)),
firsts AS (SELECT body, arg_min(file_name, (arrived_at, file_name)) AS original FROM files GROUP BY body HAVING count(*) > 1)
SELECT f.file_name, f.dataset, x.original AS duplicate_of, f.lines
FROM files f JOIN firsts x USING (body) WHERE f.file_name <> x.original
"""


def content_fingerprints(staff_lines: DataFrame) -> DataFrame:
    """Per file: its line count and two order-independent fingerprints of its numbered lines.

    Each fingerprint sums a hash of every (line number, line) pair, so it is
    computed with partial aggregation and never gathers a file's lines in one
    place. Exact decimal sums cannot overflow.
    """
    pair = [F.col("line_no"), F.col("line")]
    return staff_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(*pair).cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.hash(F.lit("workforce"), *pair).cast("decimal(38,0)")).alias("fp2"),
    )


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose numbered lines repeat an earlier-arrived file's exactly, such as retry copies.

    Files with no lines are left out. Each duplicate names the earliest-arrived
    file with the same content (ties by path).
    """
    files = catalog.landed_files(spark, data_dir).select("file_name", "dataset", "arrived_at")
    prints = files.join(content_fingerprints(catalog.staff_lines(spark, data_dir)), "file_name")
    key = ["lines", "fp1", "fp2"]
    originals = prints.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias("duplicate_of"),
    ).where(F.col("copies") > 1)
    return (
        prints.join(originals, key)
        .where(F.col("file_name") != F.col("duplicate_of"))
        .select("file_name", "dataset", "duplicate_of", "lines")
    )


CHANGED_EMPLOYEES_SQL = """
SELECT id, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT salary) FILTER (WHERE salary IS NOT NULL)), []) AS salaries,
       coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), []) AS cities
FROM staff WHERE id > 0 GROUP BY id
HAVING count(DISTINCT salary) > 1 OR count(DISTINCT city) > 1
"""


def changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose rows give different salaries or cities, with all of them, for someone to settle.

    The rows have no order in time, so nothing says which value is newer. A missing
    value beside a present one is no change.
    """
    rows = filter_valid_ids(catalog.staff(spark, data_dir))
    values = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_set("salary")).alias("salaries"),
        F.sort_array(F.collect_set("city")).alias("cities"),
    )
    return values.where((F.size("salaries") > 1) | (F.size("cities") > 1))


# White space at either end of a text, of any kind that Unicode knows.
OUTER_SPACE = r"^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$"

SPELLING_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT 'department' AS field, department AS spelling, count(*) AS count FROM staff WHERE department IS NOT NULL GROUP BY department
    UNION ALL
    SELECT 'city', city, count(*) FROM staff WHERE city IS NOT NULL GROUP BY city
),
folded AS (SELECT *, lower(regexp_replace(spelling, '{OUTER_SPACE}', '', 'g')) AS plain FROM spellings)
SELECT field, spelling, count, first_value(spelling) OVER (PARTITION BY field, plain ORDER BY count DESC, spelling) AS usual
FROM folded QUALIFY count(*) OVER (PARTITION BY field, plain) > 1
"""


def usual_spellings(staff: DataFrame) -> DataFrame:
    """Every spelling of a department or city with its ``count`` of rows, the ``usual`` one and the number of ``variants``.

    Rows are counted per spelling first, so only the different spellings are compared.
    The usual spelling is the most frequent one, or the smallest of those.
    """
    fields = [F.struct(F.lit(n).alias("field"), F.col(n).alias("spelling")) for n in ("department", "city")]
    spellings = staff.select(F.inline(F.array(*fields))).where("spelling IS NOT NULL")
    counts = spellings.groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("count"))
    alike = Window.partitionBy("field", F.lower(F.regexp_replace("spelling", OUTER_SPACE, "")))
    usual = F.min_by("spelling", F.struct(-F.col("count"), "spelling")).over(alike)
    return counts.select("*", usual.alias("usual"), F.count(F.lit(1)).over(alike).alias("variants"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments and cities that reports split only because of case or outer spaces, with the usual spelling."""
    return usual_spellings(catalog.staff(spark, data_dir)).where("variants > 1").drop("variants")
