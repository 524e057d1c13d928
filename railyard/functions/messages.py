"""Timetable messages: one CSV row whose fields are joined by comma and space.

Formatting quotes a field only when it must be (empty, or holding a comma, a
double quote, a line break or edge white space), doubling inner quotes; a null
field is written empty.  Parsing splits on commas outside quotes, drops white
space around fields, turns ``""`` inside quotes into one quote, and reads an
unquoted empty field as null, so parsing a formatted row gives the row back.
Both directions are plain Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.schemas import TIMETABLE_COLUMNS

# A comma and the field behind it: plain characters and closed quotes, or all that
# follows a quote that never closes.  Nothing is tried twice, so long texts are
# split in linear time.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+(?:"[^"]*+)?+)'

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

HEADER_FIRST_FIELD = "stop_point_id"


def quote_field(c: Column) -> Column:
    """CSV-quote one field when needed; null becomes the empty string."""
    needs = (c == "") | c.rlike(r'[,"\r\n]') | c.rlike(r"^\s|\s$")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)


def format_message(columns: list[str] | None = None) -> Column:
    """The message line of a timetable row: quoted fields joined by ``", "``."""
    columns = columns or TIMETABLE_COLUMNS
    return F.concat_ws(", ", *[quote_field(F.col(c)) for c in columns])


def split_fields(value: Column) -> Column:
    """The raw fields of a message, as an array of strings (quotes not yet removed)."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(FIELD_PATTERN), F.lit(1))
    return F.when(value.contains('"'), quoted).otherwise(F.split(value, ","))


def trim_field(field: Column) -> Column:
    """A raw field without the spaces and tabs around it; tabs are rare, and spaces alone are removed much faster."""
    t = F.trim(field)
    return F.when(t.startswith("\t") | t.endswith("\t"), F.btrim(t, F.lit(" \t"))).otherwise(t)


def unquote(field: Column) -> Column:
    """Trim a raw field, strip its quotes and undouble inner quotes; unquoted empty is null."""
    return unquote_trimmed(trim_field(field))


def unquote_trimmed(t: Column) -> Column:
    """:func:`unquote` of a field that is trimmed already.

    Plain string functions only (no regular expressions), since this runs on
    every field of every message.
    """
    n = F.length(t)
    is_quoted = (n >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.replace(F.substring(t, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.when(is_quoted, inner).when(n == 0, F.lit(None).cast("string")).otherwise(t)


def is_decimal(c: Column) -> Column:
    """True when the text is a decimal number (optional sign, digits, optional fraction)."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def to_decimal(c: Column) -> Column:
    """The numeric value of decimal text, null for blank or malformed text (never an error)."""
    return F.when(is_decimal(c), c.try_cast("double"))


def reject_reason(value: Column, n: Column, first: Column, lon: Column, lat: Column) -> Column:
    """First reason a message of ``n`` fields is rejected, or null when it is a valid timetable row."""
    return (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("empty"))
        .when(value.rlike(r"[\r\n]"), F.lit("multiline"))
        .when(n != len(TIMETABLE_COLUMNS), F.lit("field_count"))
        .when(F.coalesce(first == HEADER_FIRST_FIELD, F.lit(False)), F.lit("header"))
        .when(~is_decimal(lon) | ~is_decimal(lat), F.lit("bad_coordinate"))
    )
