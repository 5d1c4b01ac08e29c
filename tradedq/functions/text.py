"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000-U+200A), line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case are kept.

    ``btrim`` with an explicit character set runs in generated code, unlike a regex,
    and unlike plain ``trim`` it also removes tabs and no-break spaces.
    A value of only white space becomes the empty string; null stays null.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def nan_to_null(c: str | Column, tokens: tuple[str, ...] = ("nan",)) -> Column:
    """Turn a value exactly equal to one of ``tokens`` into null; anything else is kept."""
    col = _col(c)
    if len(tokens) == 1:
        return F.nullif(col, F.lit(tokens[0]))
    return F.when(~col.isin(list(tokens)) | col.isNull(), col)


def to_json_text(*columns: str | Column) -> Column:
    """A JSON object of the given columns, with null fields written as ``null``.

    Dates render as ``yyyy-MM-dd``; decimals render as plain numbers.
    """
    return F.to_json(F.struct(*[_col(c) for c in columns]), {"ignoreNullFields": "false"})


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
