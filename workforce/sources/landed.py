"""Employee rows from the raw lines of landed CSV files.

A landed file is known by its catalog row in ``landed_files`` (path, dataset,
creation and arrival times) and its text by the rows of ``staff_lines`` (path,
1-based line number, line text). Files of the ``employees`` dataset are
headerless with six fields; files of ``employees_dated`` open with a header
line and add the hiring date.

Each reader keeps one row per non-blank line, keyed by file and line number,
so a retried copy of a file repeats its original's rows under its own name.
Bad or missing values become null and the row is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.parsing import (
    clean_line,
    delimited_fields,
    is_blank,
    parse_date,
    parse_finite_double,
    parse_int,
    parse_long,
    field,
    quoted_fields,
    text_or_null,
)
from workforce.operators.joins import join_lookup
from workforce.schemas import DATED_DATASET, EMPLOYEE_FIELDS, HEADERLESS_DATASET

# How each named field is typed.
FIELD_PARSERS = {
    "id": parse_long,
    "name": text_or_null,
    "age": parse_int,
    "city": text_or_null,
    "salary": parse_finite_double,
    "department": text_or_null,
    "hire_date": parse_date,
}

def dataset_files(landed_files: DataFrame, dataset: str) -> tuple[DataFrame, int]:
    """The paths of every landed file of one dataset, and how many there are."""
    files = landed_files.where(F.col("dataset") == F.lit(dataset)).select("file_name")
    return files, files.count()


def dataset_lines(landed_files: DataFrame, staff_lines: DataFrame, dataset: str) -> DataFrame:
    """The lines of every landed file of one dataset, retry copies included."""
    files, count = dataset_files(landed_files, dataset)
    return lines_of(staff_lines, files, count)


def lines_of(staff_lines: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    """The lines of the listed files; the file list is broadcast when ``file_count`` allows."""
    return join_lookup(
        staff_lines.select("file_name", "line_no", "line"), files, "file_name", "left_semi", rows_at_most=file_count
    )


def _text_lines(lines: DataFrame) -> DataFrame:
    cleaned = lines.select("file_name", "line_no", clean_line("line").alias("text"))
    return cleaned.where(~is_blank("text"))


def _typed(fields: Column, names: Sequence[str]) -> list[Column]:
    return [FIELD_PARSERS[n](field(fields, i)).alias(n) for i, n in enumerate(names)]


def parse_positional(
    lines: DataFrame, quoted: bool = True, names: Sequence[str] = EMPLOYEE_FIELDS, sep: str = ","
) -> DataFrame:
    """Type headerless lines by position.

    With ``quoted`` a field opening with a double quote runs to its closing
    quote; without it every separator splits and quotes are plain text, so a
    quoted value holding the separator shifts the fields after it.
    """
    text = _text_lines(lines)
    if quoted:
        parts = text.select("file_name", "line_no", quoted_fields("text", sep).alias("f"))
    else:
        parts = text.select("file_name", "line_no", delimited_fields("text", len(names), sep).alias("f"))
    return parts.select("file_name", "line_no", *_typed(F.col("f"), names))


def scan_csv_typed(landed_files: DataFrame, staff_lines: DataFrame, dataset: str = HEADERLESS_DATASET) -> DataFrame:
    """Headerless employee files read by position, honouring quotes."""
    return parse_positional(dataset_lines(landed_files, staff_lines, dataset), quoted=True)


def scan_delimited_unquoted(
    landed_files: DataFrame, staff_lines: DataFrame, dataset: str = HEADERLESS_DATASET
) -> DataFrame:
    """Headerless employee files split on every comma, quotes being plain text."""
    return parse_positional(dataset_lines(landed_files, staff_lines, dataset), quoted=False)


def parse_with_header(
    lines: DataFrame, names: Sequence[str] = EMPLOYEE_FIELDS + ["hire_date"], file_count: int | None = None
) -> DataFrame:
    """Type the lines of header files, mapping fields by the names on each file's line 1.

    Header names compare after trimming, ignoring case. A wanted name missing
    from a header gives null. Line 1 itself gives no row. There is at most one
    header per file, so a known ``file_count`` bounds the header table that is
    broadcast to the data lines.
    """
    text = _text_lines(lines)
    headers = text.where(F.col("line_no") == 1).select(
        "file_name", F.transform(quoted_fields("text"), lambda h: F.lower(F.trim(h))).alias("header")
    )
    body = text.where(F.col("line_no") != 1).select("file_name", "line_no", quoted_fields("text").alias("f"))
    joined = join_lookup(body, headers, "file_name", "left", rows_at_most=file_count)
    out = []
    for n in names:
        position = F.array_position(F.col("header"), F.lit(n.lower()))
        out.append(FIELD_PARSERS[n](F.get(F.col("f"), (position - 1).cast("int"))).alias(n))
    return joined.select("file_name", "line_no", *out)


def scan_csv_header(landed_files: DataFrame, staff_lines: DataFrame, dataset: str = DATED_DATASET) -> DataFrame:
    """Header CSV employee files, typed by header name, hiring dates included."""
    files, count = dataset_files(landed_files, dataset)
    return parse_with_header(lines_of(staff_lines, files, count), file_count=count)


def split_lines(landed_files: DataFrame, staff_lines: DataFrame) -> DataFrame:
    """Every line of every landed file, of both datasets, with its fields and their names.

    Keeps the columns of both tables. Adds ``text`` (the cleaned line), ``kind`` (``blank``,
    ``header`` for line 1 of a file with a header, else ``record``), ``names`` (the
    lower-case field names, from the file's header where it has one) and ``fields``.
    """
    count = landed_files.count()
    dated = landed_files.where(F.col("dataset") == DATED_DATASET).select("file_name")
    first = lines_of(staff_lines.where("line_no = 1"), dated, count).dropDuplicates(["file_name"])
    headers = first.select("file_name", F.transform(quoted_fields(clean_line("line")), lambda h: F.lower(F.trim(h))).alias("header"))
    by_position = F.array(*map(F.lit, EMPLOYEE_FIELDS))
    named = landed_files.join(headers, "file_name", "left").withColumn(
        "names", F.when(F.col("dataset") == DATED_DATASET, F.col("header")).otherwise(by_position)
    )
    lines = join_lookup(staff_lines, named.drop("header"), "file_name", rows_at_most=count).withColumn("text", clean_line("line"))
    header = (F.col("dataset") == DATED_DATASET) & (F.col("line_no") == 1)
    kind = F.when(is_blank("text"), "blank").when(header, "header").otherwise("record")
    return lines.select("*", kind.alias("kind"), quoted_fields("text").alias("fields"))


def named_field(name: str) -> Column:
    """The text of one field of :func:`split_lines`; null where the file or the line lacks it."""
    return F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int"))


class NoUsableSource(Exception):
    """Raised when none of the candidate files exists with at least one non-blank line."""


DEFAULT_SOURCE = "default"


def scan_first_available(
    landed_files: DataFrame,
    staff_lines: DataFrame,
    candidates: Sequence[str],
    default: DataFrame | None = None,
) -> DataFrame:
    """Read the first candidate file that is landed and holds a non-blank line.

    Candidates are tried in the order given. Missing and empty files are
    skipped. When none is usable, the caller's ``default`` rows (with the
    employee fields) are returned with ``source`` set to ``default``; without
    a default the error names each path's problem. The result carries the
    winning path in ``source``. Only the candidates' status, one row per
    candidate, reaches the driver.
    """
    spark = landed_files.sparkSession
    names = list(dict.fromkeys(candidates))
    ranked = spark.createDataFrame(list(enumerate(candidates)), "rank INT, file_name STRING")
    # The candidate list is the caller's and short, so it filters both scans
    # directly; the IN list is pushed into the Parquet reader.
    landed = landed_files.where(F.col("file_name").isin(names)).select("file_name").distinct()
    content = (
        _text_lines(staff_lines.where(F.col("file_name").isin(names)))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("non_blank"))
    )
    status = (
        ranked.join(landed.withColumn("landed", F.lit(True)), "file_name", "left")
        .join(content, "file_name", "left")
        .orderBy("rank")
        .collect()
    )
    problems = []
    for row in status:
        if not row.landed:
            problems.append(f"{row.file_name}: not landed")
        elif not row.non_blank:
            problems.append(f"{row.file_name}: no non-blank line")
        else:
            chosen = row.file_name
            lines = staff_lines.where(F.col("file_name") == F.lit(chosen))
            rows = parse_positional(lines, quoted=True)
            return rows.select(F.col("file_name").alias("source"), *[c for c in rows.columns if c != "file_name"])
    if default is not None:
        numbered = default.select(*EMPLOYEE_FIELDS).withColumn("line_no", F.monotonically_increasing_id() + 1)
        return numbered.select(F.lit(DEFAULT_SOURCE).alias("source"), "line_no", *EMPLOYEE_FIELDS)
    raise NoUsableSource("no usable employee file among the candidates: " + "; ".join(problems))
