"""Every job with a DuckDB query of the expected result gives the same rows as that query.

The Spark jobs and the DuckDB statements are written independently; they are compared as
multisets over the sf0.01 export and over a copy of the tables with extra nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_rows
from tests.conftest import data_root
from tradedq import jobs
from tradedq.operators.duckdb import checks, cleaning, history, monitoring, reconcile, reports, rules, warehouse

PAIRS = {
    "read_raw_trades": (jobs.raw_trades, cleaning.READ_RAW_TRADES),
    "strip_strings": (jobs.strip_strings, cleaning.STRIP_STRINGS),
    "normalize_nulls": (jobs.normalize_nulls, cleaning.NORMALIZE_NULLS),
    "parse_dates": (jobs.parse_dates, cleaning.PARSE_DATES),
    "standardize_dates": (jobs.standardize_dates, cleaning.STANDARDIZE_DATES),
    "parse_timestamps": (jobs.parse_timestamps, cleaning.PARSE_TIMESTAMPS),
    "coerce_numeric": (jobs.coerce_numeric, cleaning.COERCE_NUMERIC),
    "dedup_keep_latest": (jobs.dedup_keep_latest, cleaning.DEDUP_KEEP_LATEST),
    "filter_permitted": (jobs.filter_permitted, cleaning.FILTER_PERMITTED),
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS),
    "cleaning_audit": (jobs.cleaning_audit, cleaning.CLEANING_AUDIT),
    "rule_completeness": (jobs.rule_completeness, rules.RULE_COMPLETENESS),
    "rule_instrument_types": (jobs.rule_instrument_types, rules.RULE_INSTRUMENT_TYPES),
    "rule_known_counterparties": (jobs.rule_known_counterparties, rules.RULE_KNOWN_COUNTERPARTIES),
    "rule_date_logic": (jobs.rule_date_logic, rules.RULE_DATE_LOGIC),
    "rule_positive_notional": (jobs.rule_positive_notional, rules.RULE_POSITIVE_NOTIONAL),
    "rule_counterparty_limits": (jobs.rule_counterparty_limits, rules.RULE_COUNTERPARTY_LIMITS),
    "rule_emir_reporting": (jobs.rule_emir_reporting, rules.RULE_EMIR_REPORTING),
    "rule_no_duplicates": (jobs.rule_no_duplicates, rules.RULE_NO_DUPLICATES),
    "rule_large_trades": (jobs.rule_large_trades, rules.RULE_LARGE_TRADES),
    "rule_stale_pending": (jobs.rule_stale_pending, rules.RULE_STALE_PENDING),
    "rule_clearing_threshold": (jobs.rule_clearing_threshold, rules.RULE_CLEARING_THRESHOLD),
    "net_exposure": (jobs.net_exposure, rules.NET_EXPOSURE),
    "failing_fields": (jobs.failing_fields, rules.FAILING_FIELDS),
    "rule_suite": (jobs.rule_suite, reports.RULE_SUITE),
    "validate_raw_report": (jobs.validate_raw_report, reports.VALIDATE_RAW_REPORT),
    "profile_clean_validate": (jobs.profile_clean_validate, reports.PROFILE_CLEAN_VALIDATE),
    "report_verdict": (jobs.report_verdict, reports.REPORT_VERDICT),
    "report_by_category": (jobs.report_by_category, reports.REPORT_BY_CATEGORY),
    "report_failures_only": (jobs.report_failures_only, reports.REPORT_FAILURES_ONLY),
    "recon_exposure": (jobs.recon_exposure, reconcile.RECON_EXPOSURE),
    "recon_trade_count": (jobs.recon_trade_count, reconcile.RECON_TRADE_COUNT),
    "recon_total_notional": (jobs.recon_total_notional, reconcile.RECON_TOTAL_NOTIONAL),
    "position_limit_check": (jobs.position_limit_check, reconcile.POSITION_LIMIT_CHECK),
    "position_snapshot_diff": (jobs.position_snapshot_diff, reconcile.POSITION_SNAPSHOT_DIFF),
    "sql_null_mandatory": (jobs.sql_null_mandatory, checks.SQL_NULL_MANDATORY),
    "sql_nonpositive_notional": (jobs.sql_nonpositive_notional, checks.SQL_NONPOSITIVE_NOTIONAL),
    "sql_missing_emir": (jobs.sql_missing_emir, checks.SQL_MISSING_EMIR),
    "sql_duplicate_ids": (jobs.sql_duplicate_ids, checks.SQL_DUPLICATE_IDS),
    "profile_shape": (jobs.profile_shape, checks.PROFILE_SHAPE),
    "profile_duplicates": (jobs.profile_duplicates, checks.PROFILE_DUPLICATES),
    "profile_blank_counterparty": (jobs.profile_blank_counterparty, checks.PROFILE_BLANK_COUNTERPARTY),
    "profile_invalid_instruments": (jobs.profile_invalid_instruments, checks.PROFILE_INVALID_INSTRUMENTS),
    "dictionary_checks": (jobs.dictionary_checks, checks.DICTIONARY_CHECKS),
    "limit_utilisation": (jobs.limit_utilisation, monitoring.LIMIT_UTILISATION),
    "emir_gap_table": (jobs.emir_gap_table, monitoring.EMIR_GAP_TABLE),
    "failures_by_source_system": (jobs.failures_by_source_system, monitoring.FAILURES_BY_SOURCE_SYSTEM),
    "quarantine_rejects": (jobs.quarantine_rejects, monitoring.QUARANTINE_REJECTS),
    "trade_version_history": (jobs.trade_version_history, history.TRADE_VERSION_HISTORY),
    "failure_resolution_history": (jobs.failure_resolution_history, history.FAILURE_RESOLUTION_HISTORY),
    "limit_breach_episodes": (jobs.limit_breach_episodes, history.LIMIT_BREACH_EPISODES),
    "limit_headroom_history": (jobs.limit_headroom_history, history.LIMIT_HEADROOM_HISTORY),
    "stream_quarantine": (jobs.stream_quarantine, history.STREAM_QUARANTINE),
    "stream_emir_gaps_daily": (jobs.stream_emir_gaps_daily, monitoring.STREAM_EMIR_GAPS_DAILY),
    "dim_counterparty": (jobs.dim_counterparty, warehouse.DIM_COUNTERPARTY),
    "dim_instrument": (jobs.dim_instrument, warehouse.DIM_INSTRUMENT),
    "dim_date": (jobs.dim_date, warehouse.DIM_DATE),
    "dim_currency": (jobs.dim_currency, warehouse.DIM_CURRENCY),
    "fact_transactions": (jobs.fact_transactions, warehouse.FACT_TRANSACTIONS),
    "fact_notional_by_month_instrument": (jobs.fact_notional_by_month_instrument, warehouse.FACT_NOTIONAL_BY_MONTH_INSTRUMENT),
    "fact_notional_by_region": (jobs.fact_notional_by_region, warehouse.FACT_NOTIONAL_BY_REGION),
}


def _folders() -> list[str]:
    root = data_root()
    candidates = [os.path.join(root, "sf0.01"), os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")]
    seen, out = set(), []
    for c in candidates:
        if os.path.isdir(c) and os.path.realpath(c) not in seen:
            seen.add(os.path.realpath(c))
            out.append(c)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_duckdb_statement(spark, name, folder):
    job, sql = PAIRS[name]
    got = job(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    problem = diff(got, expected)
    assert problem is None, f"{name} over {folder}: {problem}"
