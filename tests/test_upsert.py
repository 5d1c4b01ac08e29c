"""The incremental load equals a full clean of everything delivered, in any order, with reruns."""

from __future__ import annotations

import pytest

from tests.compare import diff
from tests.fixtures import trade, trades_df
from tradedq.operators.clean import clean_transactions
from tradedq.plans import upsert
from tradedq.plans.upsert import committed, current_table, merge_batch, upsert_batches
from tradedq.sources import read_raw_trades


def test_batches_in_any_order_equal_full_clean(spark, sf_small, scratch):
    raw = read_raw_trades(spark, sf_small)
    parts = [(f"day {n}", part) for n, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=3))]
    upsert_batches(parts[2:], scratch)
    result = upsert_batches(parts[:2], scratch)  # a later call delivers other batches
    assert diff(result.collect(), clean_transactions(raw).collect()) is None
    again = upsert_batches(parts, scratch)  # sending the same batches again changes nothing
    assert committed(spark, scratch) == ["day 0", "day 1", "day 2"]
    assert diff(again.collect(), result.collect()) is None


def test_invalid_latest_booking_deletes_and_blocks_older(spark, scratch):
    merge_batch(trades_df(spark, [trade(instrument_type="BOND", booking_timestamp="2025-01-20T00:00:00")]), scratch, "new")
    merge_batch(trades_df(spark, [trade(booking_timestamp="2025-01-10T00:00:00")]), scratch, "old")
    assert current_table(spark, scratch).count() == 0


def test_a_load_stopped_before_its_commit_resumes(spark, scratch, monkeypatch):
    first, second = trades_df(spark, [trade(trade_id="A")]), trades_df(spark, [trade(trade_id="B")])
    merge_batch(first, scratch, "first")

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "add_entry", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_batch(second, scratch, "second")
    assert [r.trade_id for r in current_table(spark, scratch).collect()] == ["A"]
    merge_batch(second, scratch, "second")
    assert sorted(r.trade_id for r in current_table(spark, scratch).collect()) == ["A", "B"]
