"""Column expressions shared by operators, sources and jobs.

Every function here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation without Python evaluation.
"""

from workforce.functions.bands import AGE_BAND_BOUNDS, age_band
from workforce.functions.formatting import dollars_text, grouped_number_text, timestamp_text
from workforce.functions.parsing import (
    clean_line,
    delimited_fields,
    field,
    is_blank,
    parse_date,
    parse_finite_double,
    parse_int,
    parse_long,
    quoted_fields,
    text_or_null,
)
from workforce.functions.records import record_json

__all__ = [
    "AGE_BAND_BOUNDS",
    "age_band",
    "clean_line",
    "delimited_fields",
    "dollars_text",
    "field",
    "grouped_number_text",
    "is_blank",
    "parse_date",
    "parse_finite_double",
    "parse_int",
    "parse_long",
    "quoted_fields",
    "record_json",
    "text_or_null",
    "timestamp_text",
]
