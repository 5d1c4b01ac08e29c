"""Reports, drill-downs and the JSON and table writers."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F
from tests.fixtures import limits_df, trade, trades_df
from tradedq.operators.suite import fused_summary, violations_long
from tradedq.plans import validation as V
from tradedq.sources import read_limits, read_raw_trades

RUN_TS = dt.datetime(2026, 1, 1)


def test_quarantine_split_laws(spark, sf_small, scratch):
    from tradedq.operators.clean import clean_transactions

    clean = clean_transactions(read_raw_trades(spark, sf_small))
    run = V.quarantine_rejects(clean, read_limits(spark, sf_small), scratch)
    assert run.accepted + run.quarantined_count == clean.count()
    reasons = run.quarantined.select(F.explode("reasons").alias("r")).distinct().collect()
    assert {r.r for r in reasons} <= {"V1", "V3", "V4_V5", "V6", "V13"}


def test_very_large_exposure_is_a_breach(spark):
    rows = [trade(trade_id=f"TRD-{n}", notional_amount="9e17") for n in range(2)]
    summary = fused_summary(trades_df(spark, rows), limits_df(spark))
    assert summary.where("rule_id = 'V10'").first().status == "FAIL"
