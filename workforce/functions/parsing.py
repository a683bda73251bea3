"""Typing the fields of landed CSV lines.

Landed files are dirty: a byte-order mark may open a file, some files end
every line with a carriage return, numbers may carry surrounding spaces, and
values such as ``x``, ``28.7``, ``52k`` or ``NaN`` appear where numbers belong.
These expressions turn a raw line into typed fields the same way everywhere:
a value that is not a well-formed number or date becomes null, and the row is
kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with optional sign, surrounded by optional whitespace.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number with optional fraction and exponent, surrounded by optional
# whitespace. Words such as NaN or Infinity do not match.
_DECIMAL = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# A calendar date written yyyy-MM-dd.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    return F.regexp_replace(_col(line), "^\uFEFF|\r\\z", "")


def is_blank(cleaned) -> Column:
    """True for a cleaned line that holds nothing but whitespace (spaces, tabs and the like)."""
    return _col(cleaned).rlike(r"^\s*$")


def quoted_fields(cleaned, sep: str = ",") -> Column:
    """Split a CSV line into its text fields, honouring double quotes.

    A field that opens with a double quote runs to its closing quote, a
    doubled quote inside it stands for one quote, and any text between the
    closing quote and the next separator is kept after it; an unclosed quote
    runs to the end of the line. These are the rules of Python's ``csv``
    module. Lines without a quote, the common case, are split directly. The
    result is an array with one entry per field; read entries with
    ``F.get`` so that missing fields are null. The separator is one character.
    """
    if len(sep) != 1:
        raise ValueError(f"quoted fields need a one-character separator, not {sep!r}")
    text = _col(cleaned)
    cls, lit = _class_literal(sep), _regex_literal(sep)
    # One field: a quoted run with what follows it, an unclosed quoted run, or plain text.
    token = f'"(?:[^"]|"")*+"[^{cls}]*|"(?:[^"]|"")*+\\z|[^{cls}]*'
    tokens = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(f"(?s){lit}({token})"), 1)
    quoted = F.transform(tokens, _unquote)
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, lit, -1))


_CLOSED_FIELD = '(?s)^"((?:[^"]|"")*+)"(.*)\\z'


def _unquote(token: Column) -> Column:
    closed_text = F.replace(F.regexp_extract(token, _CLOSED_FIELD, 1), F.lit('""'), F.lit('"'))
    unclosed_text = F.replace(F.substring(token, 2, 2147483647), F.lit('""'), F.lit('"'))
    return (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED_FIELD), F.concat(closed_text, F.regexp_extract(token, _CLOSED_FIELD, 2)))
        .otherwise(unclosed_text)
    )


def field(fields, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, or null when the line is shorter."""
    return F.get(_col(fields), i)


def delimited_fields(cleaned, width: int, sep: str = ",") -> Column:
    """Split a line on every separator, with no quoting, into ``width`` fields.

    Quotes are plain text, so a quoted value holding the separator spreads over
    two fields. Missing fields are null and extra fields are dropped.
    """
    parts = F.split(_col(cleaned), _regex_literal(sep), -1)
    return F.array(*[F.get(parts, i) for i in range(width)])


def _class_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in "\\^]-[" else ch for ch in sep)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def text_or_null(text) -> Column:
    """Text is kept exactly as written; an empty field means null."""
    c = _col(text)
    return F.when(c != F.lit(""), c)


def parse_long(text) -> Column:
    """A 64-bit integer, or null when the text is not an integer that fits."""
    digits = F.regexp_extract(_col(text), _INTEGER, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def parse_int(text) -> Column:
    """A 32-bit integer, or null when the text is not an integer that fits."""
    digits = F.regexp_extract(_col(text), _INTEGER, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def parse_finite_double(text) -> Column:
    """A finite double, or null for anything else (including NaN and overflow)."""
    number = F.regexp_extract(_col(text), _DECIMAL, 1)
    value = number.try_cast("double")
    return F.when(
        (number != F.lit("")) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def parse_date(text) -> Column:
    """A real calendar date written yyyy-MM-dd, else null (so 2021-02-30 is null)."""
    c = _col(text)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))
