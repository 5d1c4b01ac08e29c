"""Counterparty exposure monitored from the booking stream, with breach alerts.

Exposure must reflect only the latest version of each trade. Each micro-batch is reduced to one
booking per trade and joined with the versions stored so far; where the new one is later, the
old one's amount is taken from its counterparty and the new one's is added. The stored tables hold
what every batch changed, under the batch's number, and a batch reads only what earlier ones
wrote. So a batch that is repeated after a stop gives the same changes again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.operators import rules as R
from tradedq.schemas import PERMITTED_INSTRUMENTS, SUM_SQL
from tradedq.streaming.dedup import latest_per_trade
from tradedq.streaming.source import changelog_writer, latest_versions, merge_due, run_available

EXPOSURE = f"counterparty_id string, active_trades bigint, total_exposure_eur {SUM_SQL}"
ALERTS = f"counterparty_id string, counterparty_name string, total_exposure_eur {SUM_SQL}, credit_limit_eur decimal(24,6), breach_amount_eur {SUM_SQL}"


def _share(version: str, sign: int) -> Column:
    """What a version adds to its counterparty's exposure (sign 1), or takes back (sign -1)."""
    v = F.col(version)
    counts = (v["status"] == "ACTIVE") & v["instrument_type"].isin(PERMITTED_INSTRUMENTS) & v["counterparty_id"].isNotNull()
    amount = F.coalesce(v["_amount"], F.lit(0)) * sign
    return F.when(counts, F.struct(v["counterparty_id"].alias("counterparty_id"), F.lit(sign).alias("trades"), amount.alias("amount")))


def exposure_changes(versions: DataFrame) -> DataFrame:
    """Change in ACTIVE trades and exposure per counterparty from versions ``v`` and the ``old`` ones they replace."""
    shares = versions.select(F.inline(F.array_compact(F.array(_share("v", 1), _share("old", -1)))))
    return shares.groupBy("counterparty_id").agg(F.sum("trades").alias("trades"), F.sum("amount").alias("amount"))


def monitor(limits: DataFrame, location: str):
    """A ``foreachBatch`` function that keeps versions, exposure and alerts below ``location``."""
    base = location.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_per_trade(batch)
        merge_due(spark, f"{base}/versions", ["trade_id"], batch_id)
        known = latest_versions(spark, f"{base}/versions", ["trade_id"], latest.schema, batch_id)
        known = known.select(F.col("trade_id").alias("_id"), F.col("v").alias("old"))
        newer = latest.join(known, latest["trade_id"].eqNullSafe(known["_id"]), "left").where(F.col("old").isNull() | (F.col("v") > F.col("old")))
        newer = newer.select("trade_id", "v", "old").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changelog_writer(f"{base}/versions")(newer.select("trade_id", "v"), batch_id)
            merge_due(spark, f"{base}/exposure", ["counterparty_id"], batch_id)
            before = latest_versions(spark, f"{base}/exposure", ["counterparty_id"], EXPOSURE, batch_id)
            sums = [(F.coalesce(a, F.lit(0)) + F.col(b)).cast(kind).alias(a) for a, b, kind in [("active_trades", "trades", "bigint"), ("total_exposure_eur", "amount", SUM_SQL)]]
            changelog_writer(f"{base}/exposure")(exposure_changes(newer).join(before, "counterparty_id", "left").select("counterparty_id", *sums), batch_id)
        finally:
            newer.unpersist()
        now = spark.read.parquet(f"{base}/exposure/batch={batch_id}").where("active_trades > 0").select("counterparty_id", "total_exposure_eur")
        earlier = latest_versions(spark, f"{base}/alerts", ["counterparty_id"], ALERTS, batch_id).select("counterparty_id")
        changelog_writer(f"{base}/alerts")(R.limit_breaches(now, limits).join(earlier, "counterparty_id", "left_anti"), batch_id)

    return step


def start(bookings: DataFrame, limits: DataFrame, location: str, checkpoint: str, available_now: bool = True):
    q = bookings.writeStream.foreachBatch(monitor(limits, location)).option("checkpointLocation", checkpoint)
    return (q.trigger(availableNow=True) if available_now else q).start()


def read_breaches(spark: SparkSession, location: str, limits: DataFrame) -> DataFrame:
    """Current breaches: counterparties with ACTIVE trades whose exposure exceeds a limit row."""
    current = latest_versions(spark, f"{location.rstrip('/')}/exposure", ["counterparty_id"], EXPOSURE)
    return R.limit_breaches(current.where("active_trades > 0").select("counterparty_id", "total_exposure_eur"), limits)


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Alerts raised so far: the limit rows that each counterparty exceeded when it first was in breach."""
    return spark.read.parquet(f"{location.rstrip('/')}/alerts")


def run(bookings: DataFrame, limits: DataFrame, location: str, checkpoint: str) -> DataFrame:
    run_available(start(bookings, limits, location, checkpoint))
    return read_breaches(bookings.sparkSession, location, limits)
