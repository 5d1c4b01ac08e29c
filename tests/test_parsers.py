"""The strict parsers against plain-Python statements of the documented forms, on random odd text."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import re

from tradedq.functions import parse_date, parse_money, parse_timestamp, strip
from tradedq.functions.text import WHITESPACE

PY_SPACE = WHITESPACE


def _strip(v: str) -> str:
    return v.strip(PY_SPACE)


def _money(v: str | None):
    if v is None:
        return None
    t = _strip(v)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    with decimal.localcontext() as ctx:
        ctx.prec, ctx.Emax, ctx.Emin = 60, decimal.MAX_EMAX, decimal.MIN_EMIN
        number = decimal.Decimal(t)
        limit = decimal.Decimal(10) ** 18
        if abs(number) >= limit:
            return None
        value = number.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return value if abs(value) < limit else None


def _date(v: str | None):
    if v is None:
        return None
    t = _strip(v)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _timestamp(v: str | None):
    if v is None:
        return None
    t = _strip(v)
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?", t)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        if m.group(2) is None:
            return dt.datetime(day.year, day.month, day.day)
        micro = int((m.group(5) or "0").ljust(6, "0"))
        return dt.datetime(day.year, day.month, day.day, int(m.group(2)), int(m.group(3)), int(m.group(4)), micro)
    except ValueError:
        return None


def _random_texts(seed: int, pieces: list[str], n: int = 3000) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "nan", " "]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))))
    return out


def _check(spark, texts, spark_fn, py_fn):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", spark_fn("v").alias("p"))
    for row in df.collect():
        assert row.p == py_fn(row.v), repr(row.v)


def test_money_parser(spark):
    pieces = ["1", "0", "9", "12", ".", "-", "+", "e", "E", "5", " ", "\t", " ", "abc", ",", "0000005", "١"]
    _check(spark, _random_texts(1, pieces), parse_money, _money)


def test_date_parser(spark):
    pieces = ["2024", "2023", "-", "02", "29", "30", "13", "01", "1", " ", "\t", "/", "99", "0"]
    texts = _random_texts(2, pieces) + [f"{y}-{m:02d}-{d:02d}" for y in (2023, 2024) for m in (1, 2, 13) for d in (0, 28, 29, 31)]
    _check(spark, texts, parse_date, _date)


def test_timestamp_parser(spark):
    pieces = ["2024-02-29", "2023-02-29", "T", " ", "12:30:45", "23:59:59", "24:00:00", ".", "123456", "1234567", "Z", ":00", "\t"]
    _check(spark, _random_texts(3, pieces), parse_timestamp, _timestamp)


def test_strip_matches_unicode_white_space(spark):
    pieces = [" ", "\t", " ", " ", "　", "a", "b c", "\n", "​"]
    _check(spark, _random_texts(4, pieces), strip, lambda v: None if v is None else _strip(v))


def test_dates_have_a_four_digit_year_and_two_digit_month_and_day(spark):
    texts = ["2024-01-31", "+12024-01-01", "-2024-01-01", "12024-01-01", "2024-1-01", "2024-02-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").cast("string")).collect()
    assert [r[0] for r in rows] == ["2024-01-31", None, None, None, None, None]
