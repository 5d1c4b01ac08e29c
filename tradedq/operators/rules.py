"""Validation rules over trade bookings.

Every rule returns a :class:`RuleResult`: the failing records as a DataFrame with the
rule's own columns, plus a one-row summary (``passed``, ``failed``, ``status``). Nothing
proportional to the input is collected to the driver.

Rules accept cleaned trades (typed dates and timestamp) or the raw export (all text):
dates are parsed when they arrive as text, and amounts are always coerced from text.
The same functions therefore serve the cleaned suite and the raw-export report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradedq.functions import as_date, as_money, parse_flag, parse_money, strip
from tradedq.schemas import FORWARD_INSTRUMENTS, MANDATORY_FIELDS, PERMITTED_INSTRUMENTS, SUM_SQL


@dataclass(frozen=True)
class RuleSpec:
    """Identity of a rule as it appears in reports."""

    rule_id: str
    category: str
    description: str
    regulatory_note: str | None = None


# The rules of the quality framework, in report order.
V1 = RuleSpec("V1", "COMPLETENESS", "No null values in mandatory fields")
V2 = RuleSpec("V2", "COMPLETENESS", "All instrument types from permitted list")
V3 = RuleSpec("V3", "COMPLETENESS", "All counterparty IDs reference a known counterparty")
V4_V5 = RuleSpec("V4_V5", "FINANCIAL_LOGIC", "value_date >= trade_date AND maturity_date > value_date")
V6 = RuleSpec("V6", "FINANCIAL_LOGIC", "notional_amount must be positive")
V7 = RuleSpec("V7", "RECONCILIATION", "Counterparty exposure matches position_summary within tolerance")
V8 = RuleSpec("V8", "RECONCILIATION", "Active trade count matches position_summary")
V9 = RuleSpec("V9", "RECONCILIATION", "Total notional reconciles with position_summary")
V10 = RuleSpec("V10", "LIMIT_MONITORING", "Total exposure per counterparty <= credit limit")
V11 = RuleSpec("V11", "LIMIT_MONITORING", "Individual trades above 100M EUR flagged")
V12 = RuleSpec("V12", "LIMIT_MONITORING", "PENDING trades older than 30 days flagged")
V13 = RuleSpec(
    "V13",
    "REGULATORY",
    "All ACTIVE trades must have a trade_repository_ref",
    "Null trade_repository_ref = EMIR reporting gap",
)
V14 = RuleSpec("V14", "REGULATORY", "Trades above 50M EUR must be clearing eligible")
V15 = RuleSpec("V15", "REGULATORY", "No duplicate trade_id values")

SUMMARY_COLUMNS = ["rule_id", "category", "description", "passed", "failed", "status", "regulatory_note"]


@dataclass
class RuleResult:
    """Outcome of one rule: failing records plus a one-row summary."""

    spec: RuleSpec
    records: DataFrame
    summary: DataFrame
    key_column: str | None = "trade_id"


def summary_row(spec: RuleSpec, evaluated: Column, failed: Column) -> list[Column]:
    """Columns of a summary row from aggregate expressions for evaluated and failed counts."""
    failed_l = failed.cast("bigint")
    return [
        F.lit(spec.rule_id).alias("rule_id"),
        F.lit(spec.category).alias("category"),
        F.lit(spec.description).alias("description"),
        (evaluated.cast("bigint") - failed_l).alias("passed"),
        failed_l.alias("failed"),
        F.when(failed_l == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.lit(spec.regulatory_note).cast("string").alias("regulatory_note"),
    ]


def _row_rule(spec: RuleSpec, trades: DataFrame, fails: Column, columns: list[Column], scope: Column | None = None) -> RuleResult:
    """A rule judged row by row: records are the failing rows, counts one global aggregate."""
    in_scope = scope if scope is not None else F.lit(True)
    records = trades.where(in_scope & fails).select(*columns)
    summary = trades.agg(*summary_row(spec, F.count_if(in_scope), F.count_if(in_scope & fails)))
    return RuleResult(spec, records, summary)


# --- predicates, shared by the single rules, the fused suite and the quarantine -------


def completeness_fails(fields: list[str] = MANDATORY_FIELDS) -> Column:
    """A null in any mandatory field; empty strings pass."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.col(f).isNull()
    return cond


def instrument_fails(permitted: list[str] = PERMITTED_INSTRUMENTS) -> Column:
    """Trimmed instrument null or outside the permitted list (exact case)."""
    return ~F.coalesce(strip("instrument_type").isin(permitted), F.lit(False))


def value_before_trade(trades: DataFrame) -> Column:
    s = trades.schema
    return F.coalesce(as_date(s, "value_date") < as_date(s, "trade_date"), F.lit(False))


def maturity_not_after_value(trades: DataFrame, forwards: list[str] = FORWARD_INSTRUMENTS) -> Column:
    s = trades.schema
    return F.coalesce(
        F.col("instrument_type").isin(forwards) & (as_date(s, "maturity_date") <= as_date(s, "value_date")),
        F.lit(False),
    )


def date_logic_fails(trades: DataFrame) -> Column:
    """V4 (value before trade date) or V5 (a forward maturing on or before value date).

    Comparisons with a null or unparseable date do not fail.
    """
    return value_before_trade(trades) | maturity_not_after_value(trades)


def nonpositive_fails(trades: DataFrame) -> Column:
    """Numeric notional <= 0; null or non-numeric amounts pass."""
    return F.coalesce(as_money(trades.schema, "notional_amount") <= 0, F.lit(False))


def is_active() -> Column:
    return F.coalesce(F.col("status") == "ACTIVE", F.lit(False))


def emir_fails() -> Column:
    """An ACTIVE trade without a trade repository reference (null only)."""
    return is_active() & F.col("trade_repository_ref").isNull()


# --- single rules -----------------------------------------------------------------------


def rule_completeness(trades: DataFrame) -> RuleResult:
    """V1: rows with a null mandatory field; records carry ``trade_id``."""
    return _row_rule(V1, trades, completeness_fails(), [F.col("trade_id")])


def rule_instrument_types(trades: DataFrame) -> RuleResult:
    """V2: rows whose trimmed instrument is null or not permitted; shows the trimmed value."""
    return _row_rule(V2, trades, instrument_fails(), [F.col("trade_id"), strip("instrument_type").alias("instrument_type")])


def rule_known_counterparties(trades: DataFrame, limits: DataFrame) -> RuleResult:
    """V3: rows whose counterparty is null or equals no limits ID exactly.

    The check is an anti-join against the distinct limit IDs; null IDs never match and so
    fail. Counts come from an aggregate by counterparty joined at counterparty grain, so the
    row-level join is only paid for the failing records themselves.
    """
    known = limits.select("counterparty_id").where(F.col("counterparty_id").isNotNull()).distinct()
    records = trades.join(known, "counterparty_id", "left_anti").select("trade_id", "counterparty_id")
    per_cp = trades.groupBy("counterparty_id").agg(F.count(F.lit(1)).alias("n"))
    judged = per_cp.join(known.withColumn("known", F.lit(True)), "counterparty_id", "left")
    summary = judged.agg(
        *summary_row(
            V3,
            F.coalesce(F.sum("n"), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)),
        )
    )
    return RuleResult(V3, records, summary)


def rule_date_logic(trades: DataFrame) -> RuleResult:
    """V4_V5: one record per failing trade ID with the three parsed dates.

    ``failed`` counts distinct trade IDs (all nulls as one), so repeated bookings of a
    failing trade count once; on cleaned trades IDs are already distinct.
    """
    s = trades.schema
    dated = trades.select(
        "trade_id",
        as_date(s, "trade_date").alias("trade_date"),
        as_date(s, "value_date").alias("value_date"),
        as_date(s, "maturity_date").alias("maturity_date"),
        value_before_trade(trades).alias("v4"),
        maturity_not_after_value(trades).alias("v5"),
    )
    failing = dated.where(F.col("v4") | F.col("v5"))
    pick = Window.partitionBy("trade_id").orderBy(
        F.col("v4").desc(), F.col("trade_date").asc_nulls_last(), F.col("value_date").asc_nulls_last(), F.col("maturity_date").asc_nulls_last()
    )
    records = (
        failing.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).select("trade_id", "trade_date", "value_date", "maturity_date")
    )
    per_id = dated.groupBy("trade_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("v4") | F.col("v5")).alias("bad"))
    summary = per_id.agg(*summary_row(V4_V5, F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("bad"))))
    return RuleResult(V4_V5, records, summary)


def rule_positive_notional(trades: DataFrame) -> RuleResult:
    """V6: numeric notional zero or negative; records keep the amount text."""
    return _row_rule(V6, trades, nonpositive_fails(trades), [F.col("trade_id"), F.col("notional_amount")])


def active_exposure(trades: DataFrame, signed: bool = False) -> DataFrame:
    """Summed ACTIVE notional per non-null counterparty (0 when all amounts are null).

    Sums are wider than single amounts, so they stay exact. Gross by default: direction and currency are ignored and negative amounts reduce the
    sum. With ``signed`` a SELL counts negative. The aggregate runs map-side first, so a
    counterparty holding a large share of all trades does not overload one task.
    """
    amount = as_money(trades.schema, "notional_amount")
    if signed:
        amount = F.when(F.col("buy_sell") == "SELL", -amount).otherwise(amount)
    return (
        trades.where(is_active() & F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id")
        .agg(F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_SQL).alias("total_exposure_eur"))
    )


def limit_rows(limits: DataFrame) -> DataFrame:
    """Limit rows with the parsed credit limit; repeated rows are kept."""
    return limits.select(
        "counterparty_id",
        "counterparty_name",
        parse_money("credit_limit_eur").alias("credit_limit_eur"),
    ).where(F.col("counterparty_id").isNotNull())


def limit_breaches(exposure: DataFrame, limits: DataFrame, value_col: str = "total_exposure_eur") -> DataFrame:
    """Join counterparty exposures to each of their limit rows and keep breaches (value > limit)."""
    joined = exposure.join(limit_rows(limits), "counterparty_id", "inner")
    return joined.where(F.col(value_col) > F.col("credit_limit_eur")).select(
        "counterparty_id",
        "counterparty_name",
        F.col(value_col),
        "credit_limit_eur",
        (F.col(value_col) - F.col("credit_limit_eur")).cast(SUM_SQL).alias("breach_amount_eur"),
    )


def rule_counterparty_limits(trades: DataFrame, limits: DataFrame, signed: bool = False) -> RuleResult:
    """V10: counterparties whose summed ACTIVE notional exceeds a credit limit row.

    Aggregates before joining, so the join is at counterparty grain. Unknown counterparties
    and null limits pass; exposure equal to the limit passes. ``failed`` counts breaching
    counterparties; records hold one row per breaching limit row.
    """
    exposure = active_exposure(trades, signed)
    records = limit_breaches(exposure, limits)
    if signed:
        records = records.withColumnRenamed("total_exposure_eur", "net_exposure_eur")
    breached = records.select("counterparty_id").distinct().withColumn("breached", F.lit(True))
    judged = exposure.join(breached, "counterparty_id", "left")
    spec = V10
    summary = judged.agg(*summary_row(spec, F.count(F.lit(1)), F.count_if(F.coalesce(F.col("breached"), F.lit(False)))))
    return RuleResult(spec, records, summary, key_column="counterparty_id")


def rule_emir_reporting(trades: DataFrame) -> RuleResult:
    """V13: ACTIVE trades with a null trade repository reference; empty references pass."""
    s = trades.schema
    return _row_rule(
        V13,
        trades,
        F.col("trade_repository_ref").isNull(),
        [F.col("trade_id"), as_date(s, "trade_date").alias("trade_date"), F.col("instrument_type")],
        scope=is_active(),
    )


def rule_no_duplicates(trades: DataFrame) -> RuleResult:
    """V15: every row whose trade ID (as stored, nulls equal) occurs more than once.

    The group sizes come from an aggregate by trade ID, which combines map-side, and the
    failing IDs are joined back null-safely; a window over all rows would send every
    null-ID row to a single task.
    """
    ts = F.col("booking_timestamp").cast("string")
    counts = trades.groupBy("trade_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") > 1).select(F.col("trade_id").alias("_dup_id"))
    records = trades.join(repeated, trades["trade_id"].eqNullSafe(repeated["_dup_id"]), "left_semi").select(
        "trade_id", ts.alias("booking_timestamp")
    )
    summary = counts.agg(*summary_row(V15, F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))))
    return RuleResult(V15, records, summary)


def rule_large_trades(trades: DataFrame, threshold: float = 100_000_000) -> RuleResult:
    """V11: trades of any status whose numeric notional is strictly above ``threshold``."""
    value = as_money(trades.schema, "notional_amount")
    return _row_rule(
        V11,
        trades,
        F.coalesce(value > F.lit(threshold).cast("decimal(24,6)"), F.lit(False)),
        [F.col("trade_id"), F.col("status"), value.alias("notional_value")],
    )


def rule_stale_pending(trades: DataFrame, as_of: str = "2025-12-31", days: int = 30) -> RuleResult:
    """V12: PENDING trades whose age (``as_of`` minus trade date, in days) exceeds ``days``."""
    trade_date = as_date(trades.schema, "trade_date")
    age = F.date_diff(F.to_date(F.lit(as_of)), trade_date).cast("bigint")
    return _row_rule(
        V12,
        trades,
        F.coalesce(age > days, F.lit(False)),
        [F.col("trade_id"), trade_date.alias("trade_date"), age.alias("age_days")],
        scope=F.coalesce(F.col("status") == "PENDING", F.lit(False)),
    )


def rule_clearing_threshold(trades: DataFrame, threshold: float = 50_000_000) -> RuleResult:
    """V14: trades strictly above ``threshold`` that are not clearing eligible (null fails)."""
    value = as_money(trades.schema, "notional_amount")
    return _row_rule(
        V14,
        trades,
        ~parse_flag("clearing_eligible"),
        [F.col("trade_id"), value.alias("notional_value"), F.col("clearing_eligible")],
        scope=F.coalesce(value > F.lit(threshold).cast("decimal(24,6)"), F.lit(False)),
    )
