"""Cleaning laws and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalise
from tests.fixtures import trade, trades_df
from tradedq.operators import clean as C
from tradedq.schemas import TRADE_COLUMNS
from tradedq.sources import read_raw_trades


def test_strip_handles_tabs_and_no_break_spaces(spark):
    rows = [trade(trade_id=" TRD-1\t", counterparty_id="   ", source_system=None)]
    out = C.strip_strings(trades_df(spark, rows), TRADE_COLUMNS).first()
    assert out.trade_id == "TRD-1" and out.counterparty_id == "" and out.source_system is None


def test_normalize_nulls_only_exact_token(spark):
    rows = [trade(trade_id="nan", counterparty_id="NaN", status=" nan", source_system="")]
    out = C.normalize_nulls(trades_df(spark, rows), TRADE_COLUMNS).first()
    assert out.trade_id is None and out.counterparty_id == "NaN" and out.status == " nan" and out.source_system == ""


def test_date_and_time_parsing(spark):
    rows = [trade(trade_date=v) for v in ["2024-02-29", "2023-02-29", "9999-99-99", "31/12/2025", " 2025-01-02 ", "nan", "", "2024-1-05"]]
    got = [r.trade_date for r in C.parse_dates(trades_df(spark, rows)).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2025, 1, 2), None, None, None]
    stamps = ["2023-01-13T12:11:38.483447", "2023-01-13 12:11:38", "2023-01-13", "2023-01-13T12:11", "2023-01-13T12:11:38Z", "nan"]
    got = [r.booking_timestamp for r in C.parse_timestamps(trades_df(spark, [trade(booking_timestamp=s) for s in stamps])).collect()]
    assert got == [dt.datetime(2023, 1, 13, 12, 11, 38, 483447), dt.datetime(2023, 1, 13, 12, 11, 38), dt.datetime(2023, 1, 13), None, None, None]


def test_dedup_prefers_latest_then_amount_then_text(spark):
    rows = [
        trade(notional_amount="5", booking_timestamp="2025-01-15T09:00:00"),
        trade(notional_amount="7", booking_timestamp="2025-01-15T09:00:00"),  # same time, larger amount wins
        trade(notional_amount="9", booking_timestamp=None),  # unparseable time loses
        trade(trade_id=None, status="SETTLED"),
        trade(trade_id=None, status="PENDING", booking_timestamp="2025-01-16T00:00:00"),
    ]
    out = {r.trade_id: r for r in C.dedup_keep_latest(trades_df(spark, rows)).collect()}
    assert out["TRD-0000000001"].notional_amount == "7"
    assert out[None].status == "PENDING"


def test_clean_dedups_before_filtering(spark):
    rows = [trade(instrument_type="FX_FORWARD"), trade(instrument_type="BOND", booking_timestamp="2025-01-16T00:00:00")]
    assert C.clean_transactions(trades_df(spark, rows)).count() == 0


def test_clean_laws_on_export(spark, sf_small):
    raw = read_raw_trades(spark, sf_small)
    clean = C.clean_transactions(raw)
    assert clean.count() == clean.select("trade_id").distinct().count()
    assert clean.where(~F.col("instrument_type").isin("FX_FORWARD", "INTEREST_RATE_SWAP", "CASH_DEPOSIT", "COMMODITY_FORWARD")).count() == 0
    as_text = clean.select([F.col(c).cast("string").alias(c) for c in TRADE_COLUMNS])
    again = C.clean_transactions(as_text)
    assert normalise(again.collect()) == normalise(clean.collect())


def test_audit_accounts_for_every_row(spark, sf_small):
    raw = read_raw_trades(spark, sf_small)
    audit = C.cleaning_audit(raw)
    fates = {r.fate: r["count"] for r in audit.groupBy("fate").count().collect()}
    clean = C.clean_transactions(raw)
    assert sum(fates.values()) == raw.count()
    assert fates["KEPT"] == clean.count()
    kept = C.clean_transactions(audit.where(F.col("fate") == "KEPT").select(*TRADE_COLUMNS))
    assert normalise(kept.collect()) == normalise(clean.collect())
    repaired = audit.where(F.array_contains("repaired_columns", "instrument_type")).select("instrument_type").collect()
    assert all(r.instrument_type is not None and (r.instrument_type != r.instrument_type.strip() or r.instrument_type == "nan") for r in repaired)
