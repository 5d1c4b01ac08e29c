"""Named jobs over a folder of exports.

Each function takes a session and the folder holding ``raw_transactions``,
``counterparty_limits`` and ``position_summary`` (Parquet), runs one job and returns its
result as a DataFrame with documented columns. Jobs that write (tables, CSV, JSON) write
under a fresh folder from :func:`tradedq.session.work_dir` and return what they wrote.

Runs are pinned to ``RUN_TS`` so that repeated runs give identical results; the
command-line entry point stamps real time instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.operators import analytics as AN
from tradedq.operators import clean as C
from tradedq.operators import dictionary as D
from tradedq.operators import history as H
from tradedq.operators import monitoring as M
from tradedq.operators import profile as P
from tradedq.operators import reconcile as REC
from tradedq.operators import report as RP
from tradedq.operators import rules as R
from tradedq.operators import sql_checks as Q
from tradedq.operators import warehouse as W
from tradedq.operators.suite import SUITE, fused_summary, run_rules, suite_violations
from tradedq.plans import validation as V
from tradedq.plans import warehouse as WH
from tradedq.plans.staging import load_raw_tables as stage_raw_tables
from tradedq.schemas import DATE_COLUMNS, MONEY_SQL, TRADE_COLUMNS
from tradedq.session import work_dir
from tradedq.sources import read_limits, read_positions, read_raw_trades, stored_schemas, table_path
from tradedq.sources.sinks import write_table
from tradedq.streaming import dedup as stream_dedup
from tradedq.streaming import emir as stream_emir
from tradedq.streaming import exposure as stream_exposure
from tradedq.streaming import quarantine as stream_split
from tradedq.streaming import validation as stream_validation
from tradedq.streaming.source import exported_bookings

# Run time stamped on reports, facts and logs by the named jobs (the day after the export).
RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

# Snapshot and as-of dates of the export.
REPORT_DATE = "2025-12-31"
AS_OF = "2025-12-31"
PREVIOUS_SNAPSHOT = "2025-09-30"


def require_declared_columns(spark: SparkSession, data_dir: str) -> None:
    """Stop before any rule runs when an export lacks a declared column."""
    D.require_conformance(D.schema_conformance(spark, stored_schemas(spark, data_dir)))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_transactions(read_raw_trades(spark, data_dir))


@contextmanager
def _persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted while a job reads it several times, released afterwards."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _materialised(df: DataFrame) -> DataFrame:
    """A small result (one row per rule or category) computed now and held as a local table."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as a table at ``path`` and read back with its columns in order."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _on_clean_trades(spark: SparkSession, data_dir: str, build) -> DataFrame:
    """Run ``build(clean, limits)`` with the cleaned trades persisted; the result must be small."""
    with _persisted(_clean(spark, data_dir)) as clean:
        return _materialised(build(clean, read_limits(spark, data_dir)))


# --- reading and cleaning -------------------------------------------------------------


def raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trade export exactly as stored, read with the declared 16-column all-text schema."""
    return read_raw_trades(spark, data_dir)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw export with outer Unicode white space removed."""
    return C.strip_strings(read_raw_trades(spark, data_dir), TRADE_COLUMNS)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw export with the exact token ``nan`` turned into null."""
    return C.normalize_nulls(read_raw_trades(spark, data_dir), TRADE_COLUMNS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ID with the three dates parsed strictly as ``yyyy-MM-dd`` (else null)."""
    return C.parse_dates(read_raw_trades(spark, data_dir)).select("trade_id", *DATE_COLUMNS)


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ID with the three dates re-rendered as ``yyyy-MM-dd`` text (else null)."""
    return C.standardize_dates(read_raw_trades(spark, data_dir)).select("trade_id", *DATE_COLUMNS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ID with the booking time parsed as a zone-less timestamp (else null)."""
    return C.parse_timestamps(read_raw_trades(spark, data_dir)).select("trade_id", "booking_timestamp")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ID, amount text and its exact decimal value (null for non-numbers)."""
    return C.coerce_numeric(read_raw_trades(spark, data_dir)).select("trade_id", "notional_amount", "notional_value")


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest booking of each trade ID as stored, unchanged."""
    return C.dedup_keep_latest(read_raw_trades(spark, data_dir))


def filter_permitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bookings whose trimmed instrument is one of the four permitted types."""
    return C.filter_permitted(read_raw_trades(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned trades: trimmed, null tokens, latest booking per trade, typed dates, permitted only."""
    return _clean(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw booking with the columns cleaning repaired and its fate (kept, superseded, invalid).

    Writes the audit and, for the run log, its number of rows per fate; returns the stored audit.
    """
    folder = work_dir(spark, "cleaning-audit")
    audit = _written(C.cleaning_audit(read_raw_trades(spark, data_dir)), f"{folder}/audit")
    write_table(audit.groupBy("fate").count(), f"{folder}/fates")
    return audit


# --- rules over cleaned trades (V2 and V15 over the raw export) -------------------------


def rule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """V1: cleaned trades with a null mandatory field."""
    return R.rule_completeness(_clean(spark, data_dir)).records


def rule_instrument_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """V2: raw bookings whose trimmed instrument is null or not permitted."""
    return R.rule_instrument_types(read_raw_trades(spark, data_dir)).records


def rule_known_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """V3: cleaned trades whose counterparty is null or unknown to the limits table."""
    return R.rule_known_counterparties(_clean(spark, data_dir), read_limits(spark, data_dir)).records


def rule_date_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """V4/V5: cleaned trades settling before trade date, or forwards maturing by value date."""
    return R.rule_date_logic(_clean(spark, data_dir)).records


def rule_positive_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """V6: cleaned trades whose numeric notional is zero or negative."""
    return R.rule_positive_notional(_clean(spark, data_dir)).records


def rule_counterparty_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """V10: counterparties whose ACTIVE exposure exceeds a credit limit row, with the excess."""
    return R.rule_counterparty_limits(_clean(spark, data_dir), read_limits(spark, data_dir)).records


def rule_emir_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """V13: ACTIVE cleaned trades without a trade repository reference."""
    return R.rule_emir_reporting(_clean(spark, data_dir)).records


def rule_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """V15: every raw booking whose trade ID occurs more than once."""
    return R.rule_no_duplicates(read_raw_trades(spark, data_dir)).records


def rule_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """V11: cleaned trades above 100 million, any status."""
    return R.rule_large_trades(_clean(spark, data_dir)).records


def rule_stale_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """V12: PENDING cleaned trades older than 30 days at the as-of date."""
    return R.rule_stale_pending(_clean(spark, data_dir), AS_OF).records


def rule_clearing_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """V14: cleaned trades above 50 million that are not clearing eligible."""
    return R.rule_clearing_threshold(_clean(spark, data_dir)).records


def _as_amounts(df: DataFrame, *sums: str) -> DataFrame:
    """``df`` with sums in the type of single amounts."""
    return df.withColumns({c: F.col(c).cast(MONEY_SQL) for c in sums})


def net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed V10: counterparties whose net (BUY minus SELL) exposure exceeds a limit row."""
    found = R.rule_counterparty_limits(_clean(spark, data_dir), read_limits(spark, data_dir), signed=True).records
    return _as_amounts(found, "net_exposure_eur", "breach_amount_eur")


def rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the eight implemented rules over cleaned trades; writes their violations."""
    limits = read_limits(spark, data_dir)
    with _persisted(_clean(spark, data_dir)) as clean:
        write_table(suite_violations(clean, limits, SUITE), work_dir(spark, "violations"), partition_by=["rule_id"])
        return _materialised(fused_summary(clean, limits, SUITE))


def violations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every failing record of the eight suite rules as (rule, key, JSON evidence); returns the stored table."""
    found = suite_violations(_clean(spark, data_dir), read_limits(spark, data_dir), SUITE)
    return _written(found, work_dir(spark, "violations"), partition_by=["rule_id"])


# --- reconciliation and positions ---------------------------------------------------------


def _reconciled(spec: R.RuleSpec, compared: DataFrame) -> DataFrame:
    """Write the compared rows and the rule's summary row beside them; return the stored rows."""
    folder = work_dir(compared.sparkSession, "reconciliation")
    rows = _written(compared, f"{folder}/rows")
    write_table(REC.status_summary(spec, rows), f"{folder}/summary")
    return rows


def recon_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """V7: per counterparty, ACTIVE exposure against the reported position."""
    return _reconciled(R.V7, REC.recon_exposure(_clean(spark, data_dir), read_positions(spark, data_dir), REPORT_DATE))


def recon_trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """V8: per counterparty, ACTIVE trade count against the reported count."""
    return _reconciled(R.V8, REC.recon_trade_count(_clean(spark, data_dir), read_positions(spark, data_dir), REPORT_DATE))


def recon_total_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """V9: portfolio ACTIVE notional against the total of reported positions."""
    return _reconciled(R.V9, REC.recon_total_notional(_clean(spark, data_dir), read_positions(spark, data_dir), REPORT_DATE))


def position_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported positions per snapshot that exceed a counterparty's credit limit."""
    return REC.position_limit_check(read_positions(spark, data_dir), read_limits(spark, data_dir))


def position_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each counterparty's position and trade count between two snapshots."""
    return REC.position_snapshot_diff(read_positions(spark, data_dir), PREVIOUS_SNAPSHOT, REPORT_DATE)


# --- SQL forms and profiling of the raw export --------------------------------------------


def sql_null_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V1 over raw bookings."""
    return Q.sql_null_mandatory(read_raw_trades(spark, data_dir))


def sql_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V4/V5 over raw bookings, one row per broken condition, dates as text."""
    return Q.sql_date_sequence(read_raw_trades(spark, data_dir))


def sql_nonpositive_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V6 over raw bookings."""
    return Q.sql_nonpositive_notional(read_raw_trades(spark, data_dir))


def sql_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V10 over raw ACTIVE bookings, largest breach first."""
    return Q.sql_limit_breaches(read_raw_trades(spark, data_dir), read_limits(spark, data_dir))


def sql_missing_emir(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V13 over raw bookings; empty references count as missing."""
    return Q.sql_missing_emir(read_raw_trades(spark, data_dir))


def sql_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form of V15: repeated trade IDs with their counts."""
    return Q.sql_duplicate_ids(read_raw_trades(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each raw table."""
    tables = {
        "raw_transactions": spark.read.parquet(table_path(data_dir, "raw_transactions")),
        "counterparty_limits": spark.read.parquet(table_path(data_dir, "counterparty_limits")),
        "position_summary": spark.read.parquet(table_path(data_dir, "position_summary")),
    }
    return P.profile_shape(tables)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (trade ID, booking time) pairs among repeated IDs, with the number of repeated IDs."""
    return P.profile_duplicates(read_raw_trades(spark, data_dir))


def profile_blank_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bookings whose counterparty ID is null or empty."""
    return P.profile_blank_counterparty(read_raw_trades(spark, data_dir))


def profile_invalid_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bookings failing the instrument rule, showing the stored text."""
    return P.profile_invalid_instruments(read_raw_trades(spark, data_dir))


def dictionary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the documented value rules of all three tables, one row per check."""
    return D.dictionary_checks(read_raw_trades(spark, data_dir), read_limits(spark, data_dir), read_positions(spark, data_dir))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against stored columns of each table: OK, MISSING or EXTRA."""
    return D.schema_conformance(spark, stored_schemas(spark, data_dir))


# --- monitoring and analytics ------------------------------------------------------------


def failing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null field or broken date rule behind each completeness or date failure."""
    return M.failing_fields(_clean(spark, data_dir))


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACTIVE exposure against each credit limit row, with the utilisation ratio."""
    return _as_amounts(M.limit_utilisation(_clean(spark, data_dir), read_limits(spark, data_dir)), "total_exposure_eur")


def emir_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACTIVE trades and missing EMIR references per counterparty and instrument."""
    return M.emir_gap_table(_clean(spark, data_dir))


def failures_by_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule failures per upstream source system, for lineage."""
    return M.failures_by_source_system(_clean(spark, data_dir), read_limits(spark, data_dir))


def booking_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from trade date to booking per source system, and late bookings."""
    return M.booking_lag_by_source(read_raw_trades(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counterparties trading per month."""
    return AN.approx_distinct_counterparties(_clean(spark, data_dir))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of notional per instrument."""
    return AN.approx_notional_quantiles(_clean(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of ACTIVE cleaned trades for manual review."""
    return AN.audit_sample(_clean(spark, data_dir))


# --- history of the trade book --------------------------------------------------------------


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booked version of each trade, its time of validity and the columns it changed."""
    return H.trade_version_history(read_raw_trades(spark, data_dir))


def failure_resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each trade began to fail a row rule and when a re-booking resolved it."""
    return H.failure_resolution_history(read_raw_trades(spark, data_dir), read_limits(spark, data_dir))


def limit_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each counterparty went over a credit limit, when it came back, and its peak exposure."""
    return H.limit_breach_episodes(read_raw_trades(spark, data_dir), read_limits(spark, data_dir))


def limit_headroom_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headroom and utilisation per counterparty and position snapshot, by the limit then in force."""
    return H.limit_headroom_history(read_positions(spark, data_dir), read_limits(spark, data_dir))


# --- reports -----------------------------------------------------------------------------


def _suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _on_clean_trades(spark, data_dir, lambda clean, limits: fused_summary(clean, limits, SUITE))


def report_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rules run, passed and failed, with the approve or reject sentence."""
    return RP.report_verdict(_suite(spark, data_dir), RUN_TS)


def report_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule IDs and counts under each of the five report categories."""
    return RP.report_by_category(_suite(spark, data_dir))


def report_failures_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed rules with their counts."""
    return RP.report_failures_only(_suite(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested report row: metadata, rules with capped evidence, failures, recommendation.

    Writes the report as JSON and all violations beside it.
    """
    limits = read_limits(spark, data_dir)
    with _persisted(_clean(spark, data_dir)) as clean:
        summary = fused_summary(clean, limits, SUITE)
        written = V.write_report(summary, suite_violations(clean, limits, SUITE), RUN_TS, work_dir(spark, "report"))
    return RP.validation_report(written.summary, spark.read.parquet(written.violations_path), RUN_TS)


def report_drilldown(spark: SparkSession, data_dir: str, rule_id: str = "V13") -> DataFrame:
    """One rule's records recovered from a stored violations table (written first)."""
    limits = read_limits(spark, data_dir)
    path = work_dir(spark, "violations")
    with _persisted(_clean(spark, data_dir)) as clean:
        schema = {r.spec.rule_id: r.records.schema for r in run_rules(clean, limits, SUITE)}[rule_id]
        write_table(suite_violations(clean, limits, SUITE), path, partition_by=["rule_id"])
    return RP.report_drilldown(spark.read.parquet(path), rule_id, schema)


def report_json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the JSON report and the violations table; returns what was written."""
    limits = read_limits(spark, data_dir)
    with _persisted(_clean(spark, data_dir)) as clean:
        summary = fused_summary(clean, limits, SUITE)
        rep = V.write_report(summary, suite_violations(clean, limits, SUITE), RUN_TS, work_dir(spark, "report"))
    return spark.createDataFrame(
        [(rep.overall_status, rep.rules_written, rep.violations_written)],
        "overall_status string, rules_written bigint, violations_written bigint",
    )


def validate_raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight rules over the raw export without cleaning; writes report and violations."""
    require_declared_columns(spark, data_dir)
    rep = V.validate_raw_report(read_raw_trades(spark, data_dir), read_limits(spark, data_dir), RUN_TS, work_dir(spark, "raw-report"))
    return rep.summary


def profile_clean_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, cleans, runs seven rules, writes drill-downs and the report; returns the summary."""
    require_declared_columns(spark, data_dir)
    return V.profile_clean_validate(read_raw_trades(spark, data_dir), read_limits(spark, data_dir), RUN_TS, work_dir(spark, "profiled")).summary


def full_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen rules over cleaned trades, reconciliation included; writes the report."""
    require_declared_columns(spark, data_dir)
    return V.full_quality_report(
        read_raw_trades(spark, data_dir),
        read_limits(spark, data_dir),
        read_positions(spark, data_dir),
        RUN_TS,
        work_dir(spark, "full-report"),
        REPORT_DATE,
        AS_OF,
    ).summary


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trades failing a row rule, with the failed rule IDs; both sides written."""
    return V.quarantine_rejects(_clean(spark, data_dir), read_limits(spark, data_dir), work_dir(spark, "quarantine")).quarantined


# --- warehouse ---------------------------------------------------------------------------


def dim_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty dimension: every limits row with a dense key."""
    return W.dim_counterparty(read_limits(spark, data_dir))


def dim_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument dimension: the permitted instruments traded, with class and flags."""
    return W.dim_instrument(_clean(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse date dimension of all trade, value and maturity dates with calendar attributes."""
    return W.dim_date(_clean(spark, data_dir))


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency dimension of every code in the cleaned trades, with a region."""
    return W.dim_currency(_clean(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return WH.build_star(_clean(spark, data_dir), read_limits(spark, data_dir), RUN_TS)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade fact with surrogate keys, EUR notional and load time."""
    return _star(spark, data_dir)["FACT_TRANSACTIONS"]


def fact_notional_by_month_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and EUR notional per trade month and instrument class."""
    star = _star(spark, data_dir)
    return W.notional_by_month_instrument(star["FACT_TRANSACTIONS"], star["DIM_DATE"], star["DIM_INSTRUMENT"])


def fact_notional_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and EUR notional per currency region and status."""
    star = _star(spark, data_dir)
    return W.notional_by_region(star["FACT_TRANSACTIONS"], star["DIM_CURRENCY"])


def warehouse_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five star tables; returns rows written per table."""
    return WH.warehouse_write(_star(spark, data_dir), work_dir(spark, "warehouse"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five star tables as headed CSV; returns rows written per table."""
    return WH.csv_export(_star(spark, data_dir), work_dir(spark, "csv"))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse load: clean, build, write tables and CSV, log the run; returns table counts."""
    require_declared_columns(spark, data_dir)
    return WH.warehouse_build(read_raw_trades(spark, data_dir), read_limits(spark, data_dir), RUN_TS, work_dir(spark, "warehouse")).counts


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log row of a warehouse load."""
    location = work_dir(spark, "warehouse")
    return WH.warehouse_build(read_raw_trades(spark, data_dir), read_limits(spark, data_dir), RUN_TS, location).log


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the three raw exports into stored tables; returns rows written per table."""
    return stage_raw_tables(
        {
            "transactions": read_raw_trades(spark, data_dir),
            "counterparty_limits": read_limits(spark, data_dir),
            "position_summary": read_positions(spark, data_dir),
        },
        work_dir(spark, "stored"),
    )




# --- streaming ---------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    location = work_dir(spark, purpose)
    return location, f"{location}/checkpoint"


def stream_validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rule counts from the booking stream (checkpointed, restartable)."""
    location, checkpoint = _stream_dirs(spark, "stream-validation")
    return stream_validation.run(exported_bookings(spark, data_dir), read_limits(spark, data_dir), location, checkpoint)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking of the stream with the row rules it fails; accepted and quarantined ones lie apart."""
    location, checkpoint = _stream_dirs(spark, "stream-quarantine")
    return stream_split.run(exported_bookings(spark, data_dir), read_limits(spark, data_dir), location, checkpoint)


def stream_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every trade, maintained from the booking stream."""
    location, checkpoint = _stream_dirs(spark, "stream-dedup")
    return stream_dedup.run(exported_bookings(spark, data_dir), location, checkpoint)


def stream_exposure_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current limit breaches from the booking stream, with first-breach alerts written."""
    location, checkpoint = _stream_dirs(spark, "stream-exposure")
    breaches = stream_exposure.run(exported_bookings(spark, data_dir), read_limits(spark, data_dir), location, checkpoint)
    return _as_amounts(breaches, "total_exposure_eur", "breach_amount_eur")


def stream_emir_gaps_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACTIVE bookings and missing references per booking day, from the booking stream."""
    location, checkpoint = _stream_dirs(spark, "stream-emir")
    return stream_emir.run(exported_bookings(spark, data_dir), location, checkpoint)
