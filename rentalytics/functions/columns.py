"""Column expressions shared by the operators.

All of them are Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_OUT = T.DecimalType(38, 2)

# Text of a decimal number as typed by a person or a program: optional sign, digits with
# an optional fraction, optional exponent ("7", "7.0", ".5", "1e2"). Hex and words fail.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space as a browser's String.trim() sees it.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_is(c: str | Column, word: str) -> Column:
    """Equality that ignores case and trailing spaces, as the source database compares."""
    return F.upper(F.rtrim(col_(c))) == F.lit(word.upper())


def is_live(c: str | Column) -> Column:
    """row_status 0; a NULL flag is not live."""
    return F.coalesce(col_(c) == 0, F.lit(False))


def is_live_or_unknown(c: str | Column) -> Column:
    """row_status 0 or NULL, for the reports that treat an unknown flag as live."""
    return F.coalesce(col_(c), F.lit(0)) == 0


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal, built from ISO text so no time zone is involved."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def within_days(c: str | Column, start, end) -> Column:
    """Whole days from start to end inclusive, tested on the raw timestamp.

    Written as ``c >= start 00:00 AND c < (end + 1 day) 00:00`` so that the bounds
    reach the Parquet scan as pushed filters.
    """
    lo = as_date(start)
    hi = as_date(end) + _dt.timedelta(days=1)
    return (col_(c) >= ts_lit(lo)) & (col_(c) < ts_lit(hi))


def js_trim(c: str | Column) -> Column:
    """Trim white space at both ends, tabs and line breaks included."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, the unit browsers and the API count text in."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("bigint")


def decimal_text_value(c: str | Column, scale: int = 18) -> Column:
    """Value of a trimmed decimal-number text, else NULL (hex, words, blanks fail)."""
    t = js_trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.DecimalType(38, scale)))


def whole_positive_id(c: str | Column) -> Column:
    """A typed id: trimmed text that is a decimal number with a whole value > 0.

    '7', ' 7 ', '7.0' and '1e2' pass; '0', '-3', '2.5', '0x1A' and '' do not.
    Returns the id as BIGINT, or NULL when the text fails.
    """
    v = decimal_text_value(c)
    ok = v.isNotNull() & (v > 0) & (v == F.floor(v)) & (v <= F.lit(9223372036854775807))
    return F.when(ok, v.cast("bigint"))


def strict_iso_date(c: str | Column) -> Column:
    """A real calendar day written YYYY-MM-DD after trimming, else NULL."""
    t = js_trim(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))


def money(c: str | Column) -> Column:
    """Cast to the report money type, DECIMAL(38,2), rounding half up."""
    return col_(c).cast(MONEY_OUT)


def sum_money(c: str | Column) -> Column:
    """Sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(MONEY_OUT)


def display_name(name: str | Column, ident: str | Column, prefix: str, unknown: str) -> Column:
    """The stored name, else '<prefix> #<id>', else the unknown label."""
    return F.coalesce(col_(name), F.concat(F.lit(f"{prefix} #"), col_(ident).cast("string")),
                      F.lit(unknown))


def display_timestamp(c: str | Column, missing: str = "Not set") -> Column:
    """Trip times as '05 Mar 2025, 09:30 AM'; the missing label for NULL."""
    from ..settings import DISPLAY_TIMESTAMP_FORMAT

    return F.coalesce(F.date_format(col_(c), DISPLAY_TIMESTAMP_FORMAT), F.lit(missing))


def indian_rupees(c: str | Column) -> Column:
    """Amount text with Indian digit grouping: 12345678.5 -> '₹1,23,45,678.50'.

    Rounded half up to 2 places; a minus sign goes before the rupee sign; NULL is '-'.
    """
    v = col_(c).cast(T.DecimalType(38, 2))
    digits = F.abs(v).cast("string")
    whole = F.substring_index(digits, ".", 1)
    frac = F.substring_index(digits, ".", -1)
    grouped = F.regexp_replace(whole, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit("-")).otherwise(
        F.concat(sign, F.lit("₹"), grouped, F.lit("."), frac))


def label_with_phone(name: str | Column, phone: str | Column) -> Column:
    """'name (phone)', or the name alone when the phone is NULL or empty."""
    p = col_(phone)
    return F.when(p.isNull() | (p == ""), col_(name)).otherwise(
        F.concat(col_(name), F.lit(" ("), p, F.lit(")")))
