"""Strict parsers for the text columns of the exports.

Spark's casts are lenient in ways the data dictionary is not (a decimal cast reads
Arabic-Indic digits, a timestamp cast accepts a trailing ``Z`` or ``HH:mm``), so each
parser first checks the documented form with a regular expression and then uses a
``try_`` conversion, which yields null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradedq.functions.text import _col, strip
from tradedq.schemas import MONEY, MONEY_SQL

# yyyy-MM-dd, then 'T' or one space and HH:mm:ss with up to six fraction digits; or a bare date.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# Optional sign, digits with an optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number whose digits are all zero (any exponent): Spark's decimal cast rejects zero with a
# large exponent, such as 0e99, so such text is read as zero directly.
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?$"

# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A day written with a four-digit year and two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Text values read as a true flag, compared without case.
TRUE_FLAGS = ["TRUE", "Y", "YES"]


def _text(c: str | Column, trim: bool) -> Column:
    return strip(c) if trim else _col(c)


def parse_date(c: str | Column, trim: bool = True) -> Column:
    """Trimmed ``yyyy-MM-dd`` naming a real calendar day, else null.

    ``trim=False`` is for text that is already trimmed (the cleaning stage trims once).
    """
    t = _text(c, trim)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(c: str | Column, trim: bool = True) -> Column:
    """Trimmed ISO date-time (``T`` or a space, up to microseconds) or bare date, else null."""
    t = _text(c, trim)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_money(c: str | Column, trim: bool = True) -> Column:
    """The number written by the trimmed text as ``decimal(24,6)``, rounded half-up, else null."""
    t = _text(c, trim)
    zero = F.when(t.rlike(ZERO_PATTERN), F.lit(0).cast(MONEY_SQL))
    return F.when(t.rlike(NUMBER_PATTERN), F.coalesce(t.try_cast(MONEY_SQL), zero))


def parse_count(c: str | Column, trim: bool = True) -> Column:
    """The whole number written by the trimmed text as a bigint, else null."""
    t = _text(c, trim)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_flag(c: str | Column) -> Column:
    """True when the trimmed text is TRUE, Y or YES in any case; false otherwise, null included."""
    return F.coalesce(F.upper(strip(c)).isin(TRUE_FLAGS), F.lit(False))


def _typed(df_schema: T.StructType | None, name: str, target: type) -> bool:
    if df_schema is None:
        return False
    return isinstance(df_schema[name].dataType, target)


def as_date(schema: T.StructType | None, name: str) -> Column:
    """Column ``name`` as a date: used as is when already typed, parsed when text."""
    if _typed(schema, name, T.DateType):
        return F.col(name)
    return parse_date(name)


def as_timestamp(schema: T.StructType | None, name: str) -> Column:
    """Column ``name`` as a zone-less timestamp: as is when typed, parsed when text."""
    if _typed(schema, name, (T.TimestampNTZType, T.TimestampType)):
        return F.col(name).cast("timestamp_ntz")
    return parse_timestamp(name)


def as_money(schema: T.StructType | None, name: str) -> Column:
    """Column ``name`` as exact money: cast when numeric, parsed when text."""
    if schema is not None and isinstance(schema[name].dataType, T.NumericType):
        return _col(name).cast(MONEY)
    return parse_money(name)
