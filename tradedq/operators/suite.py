"""The rule suite: run several rules at once and collect their summaries and violations.

Counts are fused: one aggregate by trade ID yields the row rules (V1, V2, V4_V5, V6,
V13) and the duplicate rule (V15), and one aggregate by counterparty yields V3 and V10.
Both aggregates combine map-side before shuffling, so hot IDs and hot counterparties
stay cheap, and the input is scanned twice instead of once per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedq.functions import as_date, as_money, strip, to_json_text
from tradedq.operators import rules as R

# Rules of the standard suite, in report order.
SUITE = [R.V1, R.V2, R.V3, R.V4_V5, R.V6, R.V10, R.V13, R.V15]

RULE_FUNCTIONS = {
    "V1": lambda t, lim: R.rule_completeness(t),
    "V2": lambda t, lim: R.rule_instrument_types(t),
    "V3": lambda t, lim: R.rule_known_counterparties(t, lim),
    "V4_V5": lambda t, lim: R.rule_date_logic(t),
    "V6": lambda t, lim: R.rule_positive_notional(t),
    "V10": lambda t, lim: R.rule_counterparty_limits(t, lim),
    "V13": lambda t, lim: R.rule_emir_reporting(t),
    "V15": lambda t, lim: R.rule_no_duplicates(t),
}


def _with_ordinal(summary: DataFrame, rule_ids: list[str]) -> DataFrame:
    ordinal = F.array_position(F.array(*[F.lit(r) for r in rule_ids]), F.col("rule_id")).cast("bigint")
    return summary.select(ordinal.alias("ordinal"), *R.SUMMARY_COLUMNS)


def fused_summary(trades: DataFrame, limits: DataFrame, specs: list[R.RuleSpec] = SUITE) -> DataFrame:
    """One summary row per rule of ``specs`` (ordinal, rule_id, ..., regulatory_note), in order."""
    flags = trades.select(
        "trade_id",
        R.completeness_fails().alias("f1"),
        R.instrument_fails().alias("f2"),
        R.date_logic_fails(trades).alias("f45"),
        R.nonpositive_fails(trades).alias("f6"),
        R.is_active().alias("act"),
        R.emir_fails().alias("f13"),
    )
    per_id = flags.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("f1").alias("f1"),
        F.count_if("f2").alias("f2"),
        F.max("f45").alias("f45"),
        F.count_if("f6").alias("f6"),
        F.count_if("act").alias("act"),
        F.count_if("f13").alias("f13"),
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    rows = F.array(
        F.struct(*R.summary_row(R.V1, total("n"), total("f1"))),
        F.struct(*R.summary_row(R.V2, total("n"), total("f2"))),
        F.struct(*R.summary_row(R.V4_V5, total("n"), F.count_if("f45"))),
        F.struct(*R.summary_row(R.V6, total("n"), total("f6"))),
        F.struct(*R.summary_row(R.V13, total("act"), total("f13"))),
        F.struct(*R.summary_row(R.V15, total("n"), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)))),
    )
    by_trade = per_id.agg(F.inline(rows))

    amount = as_money(trades.schema, "notional_amount")
    per_cp = trades.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(R.is_active()).alias("act"),
        F.coalesce(F.sum(F.when(R.is_active(), amount)), F.lit(0)).alias("total_exposure_eur"),
    )
    known = limits.select("counterparty_id").where(F.col("counterparty_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    exposure = per_cp.where((F.col("act") > 0) & F.col("counterparty_id").isNotNull()).select("counterparty_id", "total_exposure_eur")
    breached = R.limit_breaches(exposure, limits).select("counterparty_id").distinct().withColumn("breached", F.lit(True))
    cp = per_cp.join(known, "counterparty_id", "left").join(breached, "counterparty_id", "left")
    evaluated_v10 = F.count_if((F.col("act") > 0) & F.col("counterparty_id").isNotNull())
    by_cp = cp.agg(
        F.inline(
            F.array(
                F.struct(*R.summary_row(R.V3, total("n"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)))),
                F.struct(*R.summary_row(R.V10, evaluated_v10, F.count_if(F.coalesce(F.col("breached"), F.lit(False))))),
            )
        )
    )
    wanted = [s.rule_id for s in specs]
    summary = by_trade.unionByName(by_cp).where(F.col("rule_id").isin(wanted))
    return _with_ordinal(summary, wanted).orderBy("ordinal")


def run_rules(trades: DataFrame, limits: DataFrame, specs: list[R.RuleSpec] = SUITE) -> list[R.RuleResult]:
    """The single-rule results for ``specs`` (records and per-rule summaries)."""
    return [RULE_FUNCTIONS[s.rule_id](trades, limits) for s in specs]


ROW_RULES = ["V1", "V2", "V3", "V4_V5", "V6", "V13"]


def row_rule_violations(trades: DataFrame, limits: DataFrame, rule_ids: list[str]) -> DataFrame:
    """Violations of the row rules among ``rule_ids`` from a single pass over ``trades``.

    Each booking is flagged once (V3 through a left join with the known counterparty IDs)
    and exploded into one row per failed rule, with the same evidence columns as the rule's
    own records. V4_V5 keeps one record per trade ID, preferring a V4 failure, as its rule does.
    """
    s = trades.schema
    known = limits.select("counterparty_id").where(F.col("counterparty_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = trades.join(known, "counterparty_id", "left") if "V3" in rule_ids else trades.withColumn("_known", F.lit(True))
    dates = [as_date(s, c).alias(c) for c in ("trade_date", "value_date", "maturity_date")]
    tid = F.col("trade_id")

    def entry(rule_id: str, fails, *evidence):
        return F.when(
            fails,
            F.struct(
                F.lit(rule_id).alias("rule_id"),
                tid.cast("string").alias("record_key"),
                to_json_text(*evidence).alias("evidence"),
                R.value_before_trade(trades).alias("_v4"),
                *[d for d in dates],
            ),
        )

    entries = {
        "V1": entry("V1", R.completeness_fails(), tid),
        "V2": entry("V2", R.instrument_fails(), tid, strip("instrument_type").alias("instrument_type")),
        "V3": entry("V3", F.col("_known").isNull(), tid, F.col("counterparty_id")),
        "V4_V5": entry("V4_V5", R.date_logic_fails(trades), tid, *dates),
        "V6": entry("V6", R.nonpositive_fails(trades), tid, F.col("notional_amount")),
        "V13": entry("V13", R.emir_fails(), tid, as_date(s, "trade_date").alias("trade_date"), F.col("instrument_type")),
    }
    wanted = [entries[r] for r in ROW_RULES if r in rule_ids]
    exploded = flagged.select(F.inline(F.array_compact(F.array(*wanted))))
    others = exploded.where(F.col("rule_id") != "V4_V5").select("rule_id", "record_key", "evidence")
    if "V4_V5" not in rule_ids:
        return others
    pick = Window.partitionBy("record_key").orderBy(
        F.col("_v4").desc(), F.col("trade_date").asc_nulls_last(), F.col("value_date").asc_nulls_last(), F.col("maturity_date").asc_nulls_last()
    )
    date_rows = exploded.where(F.col("rule_id") == "V4_V5")
    first = date_rows.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).select("rule_id", "record_key", "evidence")
    return others.unionByName(first)


def suite_violations(trades: DataFrame, limits: DataFrame, specs: list[R.RuleSpec] = SUITE) -> DataFrame:
    """The violations table of ``specs``: row rules in one pass, V10 and V15 from their aggregates."""
    ids = [s.rule_id for s in specs]
    parts = []
    row_ids = [r for r in ids if r in ROW_RULES]
    if row_ids:
        parts.append(row_rule_violations(trades, limits, row_ids))
    others = [s for s in specs if s.rule_id not in ROW_RULES]
    if others:
        parts.append(violations_long(run_rules(trades, limits, others)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations_long(results: list[R.RuleResult]) -> DataFrame:
    """Every failing record of every rule as (rule_id, record_key, evidence JSON)."""
    parts = [
        r.records.select(
            F.lit(r.spec.rule_id).alias("rule_id"),
            (F.col(r.key_column) if r.key_column else F.lit(None)).cast("string").alias("record_key"),
            to_json_text(*r.records.columns).alias("evidence"),
        )
        for r in results
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_suite(trades: DataFrame, limits: DataFrame, specs: list[R.RuleSpec] = SUITE) -> tuple[DataFrame, DataFrame]:
    """Summary rows and the long violations table for ``specs``; every rule runs."""
    return fused_summary(trades, limits, specs), suite_violations(trades, limits, specs)
