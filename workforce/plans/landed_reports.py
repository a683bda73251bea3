"""Reading landed employee files from a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from workforce import catalog
from workforce.sources import landed


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless employee files read by position with a typed schema, honouring quotes."""
    return landed.scan_csv_typed(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))


# The headerless files split on every comma, typed by position.
DELIMITED_ROWS_SQL = r"""
WITH files AS (SELECT file_name FROM landed_files WHERE dataset = 'employees'),
cleaned AS (
    SELECT s.file_name, s.line_no,
           regexp_replace(regexp_replace(s.line, '\r$', ''), '^\x{FEFF}', '') AS text
    FROM staff_lines s SEMI JOIN files USING (file_name)
),
parts AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM cleaned WHERE trim(text) <> ''),
numbers AS (
    SELECT file_name, line_no, f,
           nullif(regexp_extract(f[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS id_text,
           nullif(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS age_text,
           nullif(regexp_extract(f[5], '^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '')
               AS salary_text
    FROM parts
)
SELECT file_name, line_no,
       try_cast(id_text AS BIGINT) AS id,
       nullif(f[2], '') AS name,
       try_cast(age_text AS INTEGER) AS age,
       nullif(f[4], '') AS city,
       CASE WHEN isfinite(try_cast(salary_text AS DOUBLE)) THEN try_cast(salary_text AS DOUBLE) END AS salary,
       nullif(f[6], '') AS department
FROM numbers
"""

SCAN_DELIMITED_UNQUOTED_SQL = DELIMITED_ROWS_SQL


def scan_delimited_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless employee files split on every comma, typed by position."""
    return landed.scan_delimited_unquoted(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header CSV employee files typed by the names on each file's first line."""
    return landed.scan_csv_header(catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir))


def scan_first_available(
    spark: SparkSession, data_dir: str, candidates: Sequence[str], default: DataFrame | None = None
) -> DataFrame:
    """The first candidate file that is landed and has a non-blank line, typed by position.

    ``default`` rows stand in only when no candidate is usable.
    """
    return landed.scan_first_available(
        catalog.landed_files(spark, data_dir), catalog.staff_lines(spark, data_dir), candidates, default
    )
