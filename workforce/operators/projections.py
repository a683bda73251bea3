"""Column-level transformations of employee rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.bands import AGE_BAND_BOUNDS, age_band


def assign_age_band(
    df: DataFrame,
    age_col: str = "age",
    null_label: str | None = None,
    output: str = "age_group",
    bands=AGE_BAND_BOUNDS,
) -> DataFrame:
    """Keep every column and add the age band.

    The exploration report leaves a null age in a null band; the dashboard
    passes ``null_label="Senior"``.
    """
    return df.withColumn(output, age_band(age_col, null_label, bands))


def project_columns(df: DataFrame, columns: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Select columns in order, renaming each: ``{source: output}`` or (source, output) pairs."""
    pairs = columns.items() if isinstance(columns, Mapping) else columns
    return df.select(*[F.col(src).alias(out) for src, out in pairs])


# The listing columns of the records preview: employee number, name,
# department and salary.
LISTING_COLUMNS = (("id", "employee_id"), ("name", "name"), ("department", "department"), ("salary", "salary"))
