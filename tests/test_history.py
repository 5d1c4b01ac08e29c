"""The trade book's history against a plain replay, with keys so large that they span several ranges."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import  trade
from tradedq.operators.ranges import PLACE, RANGE, in_ranges, running_sums
from tradedq.schemas import PERMITTED_INSTRUMENTS


@pytest.fixture()
def split(spark):
    """Keeps small shuffle partitions apart, so that few rows fill several ranges."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def random_bookings(seed: int, rows: int = 250) -> list[tuple]:
    """Made-up re-bookings of a few trades, many at the same moment or without a readable time."""
    pick = random.Random(seed)
    times = [f"2024-0{m}-1{d}T10:00:00" for m in range(1, 7) for d in range(4)]
    return [
        trade(
            trade_id=pick.choice([None, "T1", "T1", "T1", "T2", "T3", "T4"]),
            booking_timestamp=pick.choice([*times, *times, None, "later"]),
            notional_amount=pick.choice(["100", "250.5", " 900 ", "-40", "n/a", None]),
            counterparty_id=pick.choice(["A", "A", "A", "B", None]),
            status=pick.choice(["ACTIVE", "ACTIVE", "ACTIVE", "SETTLED"]),
            instrument_type=pick.choice(["FX_FORWARD", "FX_FORWARD", "BOND"]),
            trade_repository_ref=pick.choice(["R", None]),
        )
        for _ in range(rows)
    ]


LIMITS = [("A", "a", "DE", "900", "A", None), ("A", "a", "DE", "900.00", "A", None), ("A", "a", "DE", "1000", "A", None), ("B", "b", "DE", "0", "A", None), ("B", "b", "DE", "-50", "A", None), ("C", "c", "DE", "-1", "A", None), ("B", "b", "DE", "?", "A", None)]


def low(*values) -> tuple:
    """A sort key with None below every value."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def replayed_episodes(bookings: list) -> set[tuple]:
    """Every moment's book built anew, and breaches read off moment by moment."""
    limits = {(cp, Decimal(limit)) for cp, _, _, limit, _, _ in LIMITS if limit != "?"}
    moments = sorted({b.booking_timestamp for b in bookings if b.booking_timestamp})
    open_, found = {}, set()
    for now in [None, *moments]:
        book = {}
        for b in bookings:
            if b.booking_timestamp is None or (now and b.booking_timestamp <= now):
                if b.trade_id not in book or low(b.booking_timestamp, b.value, *b.row) > low(book[b.trade_id].booking_timestamp, book[b.trade_id].value, *book[b.trade_id].row):
                    book[b.trade_id] = b
        exposure = {}
        for b in book.values():
            if b.status == "ACTIVE" and b.instrument_type in PERMITTED_INSTRUMENTS and b.counterparty_id:
                exposure[b.counterparty_id] = exposure.get(b.counterparty_id, 0) + (b.value or 0)
        for key in limits:
            if exposure.get(key[0], key[1]) > key[1]:
                start, peak = open_.get(key, (now, exposure[key[0]]))
                open_[key] = start, max(peak, exposure[key[0]])
            elif key in open_:
                start, peak = open_.pop(key)
                found.add((*key, start, now, peak))
    return found | {(*key, start, None, peak) for key, (start, peak) in open_.items()}


def test_large_keys_are_split_over_ranges(spark, split):
    rows = spark.range(4000).select(F.when(F.col("id") % 10 > 0, F.lit("hot")).alias("k"), "id", (F.col("id") % 7).alias("v"))
    placed = in_ranges(rows, "k", ["id"])
    assert placed.where("k = 'hot'").select(RANGE).distinct().count() > 2
    sums = running_sums(placed, ["k"], ["id"], {"total": F.col("v"), "rows": F.lit(1)}).collect()
    totals = {}
    for r in sorted(sums, key=lambda r: r.id):
        total, count = totals.get(r.k, (0, 0))
        totals[r.k] = total + r.v, count + 1
        assert (r.total, r.rows) == totals[r.k]


def test_places_follow_the_order_across_ranges(spark, split):
    rows = spark.range(2000).select((F.col("id") % 3).alias("k"), "id")
    placed = in_ranges(rows, "k", ["id"]).collect()
    assert [(r["k"], r["id"]) for r in sorted(placed, key=lambda r: r[PLACE])] == sorted((r["k"], r["id"]) for r in placed)
    assert len({r[RANGE] for r in placed}) > 2
