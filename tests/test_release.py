"""Releases of stored tables: visible as a whole, with lasting keys, whatever stops the load."""

from __future__ import annotations

import pytest

from tests.compare import diff
from tests.fixtures import trade, trades_df
from tradedq.operators.duckdb.monitoring import RELEASED_TRADES
from tradedq.plans import upsert
from tradedq.plans.upsert import committed, current_table, merge_batch


def stop_at(monkeypatch, module, name: str, at: str):
    """Make ``module.name`` fail when it is called for a path ending in ``at``."""
    go_on = getattr(module, name)

    def stop(table, path, *args, **kwargs):
        if path.endswith(at):
            raise KeyboardInterrupt
        return go_on(table, path, *args, **kwargs)

    monkeypatch.setattr(module, name, stop)


def test_deltas_are_merged_and_old_bases_stay(spark, scratch, monkeypatch):
    book = lambda n: trades_df(spark, [trade(trade_id=f"T{n % 3}", notional_amount=str(n), booking_timestamp=f"2025-01-{n + 1:02d}T00:00:00")])
    monkeypatch.setattr(upsert, "WAITING_DELTAS", 2)
    monkeypatch.setattr(upsert, "WAITING_SHARE", 100)
    reader = None
    for n in range(8):
        merge_batch(book(n), scratch, f"day {n}")
        reader = reader or current_table(spark, scratch)
        assert len(upsert._state(spark, scratch)[1]) <= 2
    assert merge_batch(book(0), scratch, "day 0") == 0 and committed(spark, scratch) == [f"day {n}" for n in range(8)]
    assert {(r.trade_id, r.notional_amount) for r in current_table(spark, scratch).collect()} == {("T0", "6"), ("T1", "7"), ("T2", "5")}
    assert reader.count() == 1
