"""How often whole bookings are shuffled; that decides what large exports cost."""

from __future__ import annotations

from tests.fixtures import trade, trades_df
from tradedq.plans import upsert


def shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_a_single_delivery_is_read_without_a_shuffle(spark, scratch, capsys, monkeypatch):
    monkeypatch.setattr(upsert, "compact", lambda *_: None)  # leaves the delivery as it came
    upsert.merge_batch(trades_df(spark, [trade(), trade(status="PENDING")]), scratch, "first")
    assert shuffles(upsert.current_table(spark, scratch), capsys) == 0
    assert upsert.current_table(spark, scratch).count() == 1


def test_a_large_delivery_is_stored_once(spark, scratch, monkeypatch):
    written, write = [], upsert.write_table
    monkeypatch.setattr(upsert, "write_table", lambda table, path: written.append(path) or write(table, path))
    assert upsert.merge_batch(trades_df(spark, [trade(), trade(status="PENDING"), trade(trade_id=None)]), scratch, "first") == 2
    assert upsert.merge_batch(trades_df(spark, [trade(trade_id="T2"), trade(trade_id=None)]), scratch, "second") == 2
    assert len(written) == 2 and upsert.current_table(spark, scratch).count() == 3
    assert upsert.compact(spark, scratch) == 3 and upsert.committed(spark, scratch) == ["first", "second"]
