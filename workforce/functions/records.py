"""Whole employee records as JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_json(columns) -> Column:
    """One JSON object per row, keeping null fields as JSON null.

    Dates are written yyyy-MM-dd and numbers as JSON numbers; text is escaped so
    that it parses back exactly.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
