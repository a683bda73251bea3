"""Employee rows from CSV files in a folder.

These readers apply the same cleaning and typing as the landed-line readers.
Each non-blank line, minus a trailing carriage return and a leading byte-order
mark, is split with or without quoting, and bad values become null. Lines are
read with Spark's text source, so any file system Spark can list works, and
``file_name`` carries each row's source file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.parsing import clean_line, delimited_fields, field, is_blank, quoted_fields
from workforce.operators.joins import join_lookup
from workforce.schemas import EMPLOYEE_FIELDS
from workforce.sources.landed import FIELD_PARSERS
from workforce.storage import path_exists


def file_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of every file under ``path``, with its file and where the part of the file read with it begins."""
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def read_employee_files(
    spark: SparkSession,
    path: str,
    quoted: bool = True,
    glob: str | None = None,
    names: Sequence[str] = EMPLOYEE_FIELDS,
    sep: str = ",",
) -> DataFrame:
    """Headerless employee files typed by position: quoted CSV, or split on every separator.

    A stray header line gives a row whose numeric fields are null; drop it with
    :func:`workforce.operators.filters.filter_valid_ids`.
    """
    text = file_lines(spark, path, glob).select("file_name", clean_line("line").alias("text"))
    text = text.where(~is_blank("text"))
    if quoted:
        parts = text.select("file_name", quoted_fields("text", sep).alias("f"))
    else:
        parts = text.select("file_name", delimited_fields("text", len(names), sep).alias("f"))
    return parts.select("file_name", *[FIELD_PARSERS[n](field("f", i)).alias(n) for i, n in enumerate(names)])


def _file_headers(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    """Each file's column names, in lower case, from its first non-blank line."""
    lines = file_lines(spark, path, glob).select(
        "file_name", clean_line("line").alias("text"), F.struct("block", F.monotonically_increasing_id()).alias("place")
    )
    first = lines.where(~is_blank("text")).groupBy("file_name").agg(F.min_by("text", "place").alias("text"))
    return first.select("file_name", F.transform(quoted_fields("text"), lambda h: F.lower(F.trim(h))).alias("header"))


def read_header_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """CSV files with a header line, fields matched to the employee columns by each file's own header.

    Spark's CSV reader skips the first line of every file and gives the values by
    position, all as text; they are then typed like every other reader's. Columns
    that a file's header lacks are null. Files may order their columns differently.
    """
    headers = _file_headers(spark, path, glob)
    files, width = headers.agg(F.count(F.lit(1)), F.max(F.size("header"))).first()
    reader = (
        spark.read.schema(", ".join(f"c{i} STRING" for i in range(width or 1)))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.csv(path)
    rows = raw.select(F.col("_metadata.file_path").alias("file_name"), F.array(*raw.columns).alias("f"))
    joined = join_lookup(rows, headers, "file_name", "left", rows_at_most=files)
    out = []
    for n in [*EMPLOYEE_FIELDS, "hire_date"]:
        position = F.array_position("header", F.lit(n)).cast("int")
        out.append(FIELD_PARSERS[n](F.get("f", position - 1)).alias(n))
    return joined.select("file_name", *out)


class NoUsableFile(Exception):
    """Raised when none of the candidate files exists with at least one non-blank line."""


def read_first_available(
    spark: SparkSession, candidates: Sequence[str], quoted: bool = True, default: DataFrame | None = None
) -> DataFrame:
    """Read the first candidate file that exists and holds a non-blank line.

    Candidates are a caller's short list, tried in order; each check reads at
    most one non-blank line. With none usable, the caller's ``default`` rows
    are returned with ``source`` set to ``default``; without one the error
    names each problem.
    """
    problems = []
    for path in candidates:
        if not path_exists(spark, path):
            problems.append(f"{path}: missing")
            continue
        lines = file_lines(spark, path).select(clean_line("line").alias("text")).where(~is_blank("text"))
        if lines.isEmpty():
            problems.append(f"{path}: no non-blank line")
            continue
        rows = read_employee_files(spark, path, quoted)
        return rows.select(F.col("file_name").alias("source"), *EMPLOYEE_FIELDS)
    if default is not None:
        return default.select(F.lit("default").alias("source"), *EMPLOYEE_FIELDS)
    raise NoUsableFile("no usable employee file among the candidates: " + "; ".join(problems))
