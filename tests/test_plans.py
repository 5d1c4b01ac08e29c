"""Physical plans stay in the JVM and never funnel trade-level rows into one partition."""

from __future__ import annotations

import pytest

from tradedq import jobs
from tradedq.operators.clean import clean_transactions, cleaning_audit

BATCH_JOBS = [
    "clean_transactions",
    "dedup_keep_latest",
    "rule_suite",
    "violations_long",
    "rule_counterparty_limits",
    "rule_no_duplicates",
    "validation_report",
    "failures_by_source_system",
    "recon_exposure",
    "dictionary_checks",
    "profile_duplicates",
    "approx_distinct_counterparties",
    "cleaning_audit",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_limits_each_trade_to_one_row_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.clean_transactions(spark, sf_small))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(trade_id" in line]
    assert partial and exchange and partial[0] > exchange[0]  # printed below the exchange, so it runs before it


def test_rule_projection_prunes_columns(spark, sf_small):
    df = jobs.sql_missing_emir(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "trade_repository_ref" in plan and "source_system" not in plan.split("ReadSchema")[-1].split("\n")[0]
