"""Headerless comma-separated result folders.

Values holding the separator, a quote or a line break are quoted, with inner
quotes doubled, so the folder reads back through the quoted reader unchanged.
Nothing is trimmed; null is an empty field and empty text is a quoted empty
field, so the two stay distinguishable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write part files into ``path``; an existing target is an error unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_delimited` with its schema.

    Quoted values may span lines, so each part file is parsed whole. The
    parser reports an unquoted empty field as ``nullValue``; a sentinel that
    differs from the empty text keeps a quoted empty field as empty text.
    """
    options = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)
