"""Display text for report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dollars_text(value, missing: str = "N/A") -> Column:
    """``$`` plus the value rounded half-up to two decimals, with no separators.

    The value is rounded once, by its shortest decimal form, so 2.675 shows as 2.68. Null shows as
    ``missing``; the null test comes first because formatting a null yields text.
    """
    v = _col(value)
    rounded = F.round(v, 2).cast("decimal(38,2)")
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.concat(F.lit("$"), rounded.cast("string")))


def grouped_number_text(value, missing: str = "N/A") -> Column:
    """The value with comma thousands separators and at most three decimals.

    Trailing zeros are dropped, so 45000 shows as ``45,000`` and 1234.5 as
    ``1,234.5``. Null shows as ``missing``.
    """
    v = _col(value)
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.call_function("format_number", v, F.lit("#,##0.###")))


def timestamp_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text in the session time zone."""
    return F.date_format(_col(ts), pattern)
