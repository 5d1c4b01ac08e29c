"""Column expressions shared by every operator: trimming, null tokens and strict parsing.

All helpers return ``Column`` objects built from Spark's built-in functions, so they
stay inside whole-stage code generation; none of them calls back into Python.
"""

from tradedq.functions.parse import (
    as_date,
    as_money,
    as_timestamp,
    parse_count,
    parse_date,
    parse_flag,
    parse_money,
    parse_timestamp,
)
from tradedq.functions.text import WHITESPACE, nan_to_null, ntz_literal, strip, to_json_text

__all__ = [
    "WHITESPACE",
    "as_date",
    "as_money",
    "as_timestamp",
    "nan_to_null",
    "ntz_literal",
    "parse_count",
    "parse_date",
    "parse_flag",
    "parse_money",
    "parse_timestamp",
    "strip",
    "to_json_text",
]
