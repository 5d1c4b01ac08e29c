"""Continuous validation of bookings: running rule counts that survive restarts.

Row rules are flagged per booking (V3 through a join with the known counterparty IDs). Stored
beside the violations is, per trade ID, the number of bookings and of each rule's failures, which
also answers the per-ID rules: V4_V5 counts failing IDs and V15 counts bookings of repeated IDs.
When a second booking of a trade arrives, the first is reported with it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradedq.functions import to_json_text
from tradedq.operators import rules as R
from tradedq.operators.suite import SUITE
from tradedq.streaming.source import changelog_writer, latest_versions, merge_due, run_available

STREAM_RULES = [R.V1, R.V2, R.V3, R.V4_V5, R.V6, R.V13, R.V15]

_FLAG_RULES = {"f1": "V1", "f2": "V2", "f3": "V3", "f45": "V4_V5", "f6": "V6", "f13": "V13"}


def flag_bookings(bookings: DataFrame, limits: DataFrame) -> DataFrame:
    """Bookings with one boolean per row rule (raw semantics: nothing trimmed but the instrument)."""
    known = limits.select("counterparty_id").where(F.col("counterparty_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = bookings.join(known, "counterparty_id", "left")
    return joined.select(
        "*",
        R.completeness_fails().alias("f1"),
        R.instrument_fails().alias("f2"),
        F.col("_known").isNull().alias("f3"),
        R.date_logic_fails(bookings).alias("f45"),
        R.nonpositive_fails(bookings).alias("f6"),
        R.is_active().alias("act"),
        R.emir_fails().alias("f13"),
    ).drop("_known")


def per_trade_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(f).alias(f) for f in ("f1", "f2", "f3", "f6", "act", "f13")],
        F.max("f45").alias("f45"),
        F.min(F.col("booking_timestamp").cast("string")).alias("first"),
    )


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """Rule summary rows from per-trade counts; ordinals follow the standard suite."""

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    rows = F.array(
        F.struct(*R.summary_row(R.V1, total("n"), total("f1"))),
        F.struct(*R.summary_row(R.V2, total("n"), total("f2"))),
        F.struct(*R.summary_row(R.V3, total("n"), total("f3"))),
        F.struct(*R.summary_row(R.V4_V5, total("n"), F.count_if("f45"))),
        F.struct(*R.summary_row(R.V6, total("n"), total("f6"))),
        F.struct(*R.summary_row(R.V13, total("act"), total("f13"))),
        F.struct(*R.summary_row(R.V15, total("n"), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)))),
    )
    ids = [s.rule_id for s in SUITE]
    ordinal = F.array_position(F.array(*[F.lit(r) for r in ids]), F.col("rule_id")).cast("bigint")
    return counts.agg(F.inline(rows)).select(ordinal.alias("ordinal"), *R.SUMMARY_COLUMNS).orderBy("ordinal")


def violation_rows(flagged: DataFrame) -> DataFrame:
    """One row per booking and failed row rule: rule_id, trade_id and the booking as JSON."""
    rule = F.explode(F.array_compact(F.array(*[F.when(F.col(f), F.lit(r)) for f, r in _FLAG_RULES.items()])))
    return flagged.select(
        rule.alias("rule_id"),
        F.col("trade_id").alias("record_key"),
        to_json_text("trade_id", "trade_date", "value_date", "maturity_date", "instrument_type", "counterparty_id",
                     "notional_amount", "status", "trade_repository_ref", "booking_timestamp").alias("evidence"),
    )


COUNTS = "trade_id string, n bigint, f1 bigint, f2 bigint, f3 bigint, f6 bigint, act bigint, f13 bigint, f45 boolean, first string"


def duplicate_rows(bookings: DataFrame, counts: DataFrame) -> DataFrame:
    """V15 violations that a batch brings: its bookings of repeated trades, and the one booking of such
    a trade that was stored before and had been single. ``counts`` has n, known (before) and first."""
    repeated = counts.where("n > 1")
    ids = repeated.select(F.col("trade_id").alias("_id"))
    here = bookings.join(ids, bookings["trade_id"].eqNullSafe(ids["_id"]), "left_semi").select("trade_id", "booking_timestamp")
    found = here.union(repeated.where("known = 1").select("trade_id", "first"))
    return found.select(F.lit("V15").alias("rule_id"), F.col("trade_id").alias("record_key"), to_json_text("trade_id", "booking_timestamp").alias("evidence"))


def validator(limits: DataFrame, location: str):
    """A ``foreachBatch`` function that keeps counts per trade ID and appends violations below ``location``.

    A batch adds its counts to those that earlier batches stored, and writes under its own number, so
    it can be repeated after a stop.
    """
    base = location.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flagged = flag_bookings(batch, limits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_due(spark, f"{base}/counts", ["trade_id"], batch_id)
            known = latest_versions(spark, f"{base}/counts", ["trade_id"], COUNTS, batch_id)
            known = known.select([F.col(c).alias(f"_{c}") for c in known.columns])
            new = per_trade_counts(flagged)
            both = new.join(known, new["trade_id"].eqNullSafe(known["_trade_id"]), "left")
            sums = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("n", "f1", "f2", "f3", "f6", "act", "f13")]
            known_n, broken = F.coalesce("_n", F.lit(0)).alias("known"), (F.col("f45") | F.coalesce("_f45", F.lit(False))).alias("f45")
            first = F.when(F.col("_n").isNull(), F.col("first")).otherwise(F.col("_first")).alias("first")
            counts = both.select("trade_id", *sums, broken, first, known_n).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                changelog_writer(f"{base}/counts")(counts.drop("known"), batch_id)
                changelog_writer(f"{base}/violations")(violation_rows(flagged).union(duplicate_rows(flagged, counts)), batch_id)
            finally:
                counts.unpersist()
        finally:
            flagged.unpersist()

    return step


def start(bookings: DataFrame, limits: DataFrame, location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start validating; counts and violations are stored below ``location``."""
    query = bookings.writeStream.foreachBatch(validator(limits, location)).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def read_summary(spark: SparkSession, location: str) -> DataFrame:
    """The rule summary over everything the stream has processed so far."""
    return summary_from_counts(latest_versions(spark, f"{location.rstrip('/')}/counts", ["trade_id"], COUNTS))


def read_violations(spark: SparkSession, location: str) -> DataFrame:
    """Every violation found so far: rule_id, record_key and evidence."""
    return spark.read.parquet(f"{location.rstrip('/')}/violations").drop("batch")


def run(bookings: DataFrame, limits: DataFrame, location: str, checkpoint: str) -> DataFrame:
    """Process all available bookings, then return the running rule summary."""
    run_available(start(bookings, limits, location, checkpoint))
    return read_summary(bookings.sparkSession, location)
