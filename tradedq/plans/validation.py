"""Validation jobs: the raw-export report, the profile-clean-validate run, the full
fifteen-rule report and the quarantine split.

Each job writes its JSON report (one document, with capped evidence) and the full
violations table beside it, and returns the rule summary.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedq.operators import reconcile as REC
from tradedq.operators import rules as R
from tradedq.operators.monitoring import quarantine_reasons, row_rule_flags
from tradedq.operators.profile import (
    profile_blank_counterparty,
    profile_duplicates,
    profile_invalid_instruments,
    profile_shape,
)
from tradedq.operators.report import report_drilldown, validation_report
from tradedq.operators.suite import SUITE, fused_summary, run_rules, suite_violations, violations_long
from tradedq.plans.warehouse import clean_and_count
from tradedq.schemas import TRADE_COLUMNS
from tradedq.sources.sinks import write_json, write_table

# The profiled run checks seven rules: the suite without the instrument rule,
# which cleaning has already enforced.
PROFILED_SUITE = [R.V1, R.V3, R.V4_V5, R.V6, R.V10, R.V13, R.V15]

# All documented rules, in report order.
FULL_SUITE = [R.V1, R.V2, R.V3, R.V4_V5, R.V6, R.V7, R.V8, R.V9, R.V10, R.V11, R.V12, R.V13, R.V14, R.V15]


@dataclass
class ReportRun:
    summary: DataFrame
    report_path: str
    violations_path: str
    violations_written: int
    rules_written: int
    overall_status: str


def write_report(summary: DataFrame, violations: DataFrame, run_ts: dt.datetime, location: str, n: int = 100) -> ReportRun:
    """Write the full violations table and the JSON report under ``location``.

    The summary holds one row per rule, so it is computed once and kept as a small local
    table; the violations are written first and the report's evidence is taken from the
    stored table, so the report shows exactly what was stored.
    """
    base = location.rstrip("/")
    spark = violations.sparkSession
    rows = summary.collect()
    summary = spark.createDataFrame(rows, summary.schema)
    violations_path = f"{base}/violations"
    written = write_table(violations, violations_path, partition_by=["rule_id"])
    stored = spark.read.parquet(violations_path)
    report = validation_report(summary, stored, run_ts, n)
    report_path = f"{base}/report"
    write_json(as_document(report), report_path, single_file=True)
    status = "FAIL" if any(r["status"] == "FAIL" for r in rows) else "PASS"
    return ReportRun(summary, report_path, violations_path, written, len(rows), status)


def as_document(report: DataFrame) -> DataFrame:
    """The report row with each evidence record as a nested JSON object (VARIANT) for writing."""

    def with_objects(rule):
        return rule.withField("failing_records", F.transform(rule["failing_records"], lambda r: F.parse_json(r)))

    return report.withColumn("rules", F.transform("rules", with_objects))


def validate_raw_report(raw: DataFrame, limits: DataFrame, run_ts: dt.datetime, location: str, n: int = 100) -> ReportRun:
    """The eight rules over the raw export without cleaning, with verdict, report and violations.

    A FAIL verdict is reported, not raised.
    """
    summary = fused_summary(raw, limits, SUITE)
    return write_report(summary, suite_violations(raw, limits, SUITE), run_ts, location, n)


def profile_clean_validate(raw: DataFrame, limits: DataFrame, run_ts: dt.datetime, location: str, n: int = 100) -> ReportRun:
    """Profile the raw export, clean it once, run seven rules, write drill-downs and the report.

    Side outputs under ``location``: ``profile/<name>`` tables, ``drilldown/V10`` and
    ``drilldown/V13``, the violations table and the JSON report.
    """
    base = location.rstrip("/")
    spark = raw.sparkSession
    write_table(
        profile_shape({"raw_transactions": raw}),
        f"{base}/profile/shape",
    )
    write_table(profile_duplicates(raw), f"{base}/profile/duplicates")
    write_table(profile_blank_counterparty(raw), f"{base}/profile/blank_counterparty")
    write_table(profile_invalid_instruments(raw), f"{base}/profile/invalid_instruments")
    run = clean_and_count(raw)
    try:
        results = run_rules(run.clean, limits, PROFILED_SUITE)
        summary = fused_summary(run.clean, limits, PROFILED_SUITE)
        rep = write_report(summary, suite_violations(run.clean, limits, PROFILED_SUITE), run_ts, base, n)
        stored = spark.read.parquet(rep.violations_path)
        schemas = {r.spec.rule_id: r.records.schema for r in results}
        for rule_id in ("V10", "V13"):
            write_table(report_drilldown(stored, rule_id, schemas[rule_id]), f"{base}/drilldown/{rule_id}")
    finally:
        run.release()
    return rep


def full_quality_results(
    clean: DataFrame,
    limits: DataFrame,
    positions: DataFrame,
    report_date: str = "2025-12-31",
    as_of: str = "2025-12-31",
    tol: float = 0.0001,
) -> tuple[DataFrame, DataFrame]:
    """Summary rows of all fifteen documented rules over cleaned trades, and their violations."""
    base = fused_summary(clean, limits, SUITE)
    exposure = REC.recon_exposure(clean, positions, report_date, tol)
    counts = REC.recon_trade_count(clean, positions, report_date)
    total = REC.recon_total_notional(clean, positions, report_date, tol)
    large = R.rule_large_trades(clean)
    stale = R.rule_stale_pending(clean, as_of)
    clearing = R.rule_clearing_threshold(clean)
    extra = (
        REC.status_summary(R.V7, exposure)
        .unionByName(REC.status_summary(R.V8, counts))
        .unionByName(REC.status_summary(R.V9, total))
        .unionByName(large.summary)
        .unionByName(stale.summary)
        .unionByName(clearing.summary)
    )
    ids = [s.rule_id for s in FULL_SUITE]
    ordinal = F.array_position(F.array(*[F.lit(r) for r in ids]), F.col("rule_id")).cast("bigint")
    summary = base.drop("ordinal").unionByName(extra).select(ordinal.alias("ordinal"), *R.SUMMARY_COLUMNS).orderBy("ordinal")

    def recon_records(spec: R.RuleSpec, df: DataFrame, key: str | None) -> R.RuleResult:
        return R.RuleResult(spec, df.where(F.col("status") == "FAIL"), df.limit(0), key_column=key)

    results = [
        recon_records(R.V7, exposure, "counterparty_id"),
        recon_records(R.V8, counts, "counterparty_id"),
        recon_records(R.V9, total, None),
        large,
        stale,
        clearing,
    ]
    return summary, suite_violations(clean, limits, SUITE).unionByName(violations_long(results))


def full_quality_report(
    raw: DataFrame,
    limits: DataFrame,
    positions: DataFrame,
    run_ts: dt.datetime,
    location: str,
    report_date: str = "2025-12-31",
    as_of: str = "2025-12-31",
    tol: float = 0.0001,
    n: int = 100,
) -> ReportRun:
    """All fifteen rules over cleaned trades, with a RECONCILIATION category, report and violations."""
    run = clean_and_count(raw)
    try:
        summary, violations = full_quality_results(run.clean, limits, positions, report_date, as_of, tol)
        rep = write_report(summary, violations, run_ts, location, n)
    finally:
        run.release()
    return rep


@dataclass
class QuarantineRun:
    quarantined: DataFrame
    accepted_path: str
    quarantined_path: str
    accepted: int
    quarantined_count: int


def quarantine_rejects(clean: DataFrame, limits: DataFrame, location: str) -> QuarantineRun:
    """Split cleaned trades by the five row rules; write both sides and count them.

    Flags are computed once and persisted, so both writes read the same classification.
    """
    base = location.rstrip("/")
    flagged = quarantine_reasons(row_rule_flags(clean, limits)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = write_table(flagged.where(F.size("reasons") == 0).select(*TRADE_COLUMNS), f"{base}/accepted")
        quarantined = write_table(flagged.where(F.size("reasons") > 0).select(*TRADE_COLUMNS, "reasons"), f"{base}/quarantined")
    finally:
        flagged.unpersist()
    stored = clean.sparkSession.read.parquet(f"{base}/quarantined").select("trade_id", "reasons")
    return QuarantineRun(stored, f"{base}/accepted", f"{base}/quarantined", accepted, quarantined)
