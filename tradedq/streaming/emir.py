"""EMIR reporting gaps per booking day, counted from the booking stream.

Every booking counts once as stored (no cleaning). The per-day counts live in the state
store; a late booking updates its own day's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.functions import parse_timestamp
from tradedq.streaming.source import changelog_writer, latest_versions, run_available


def gaps_per_day(bookings: DataFrame) -> DataFrame:
    day = F.to_date(parse_timestamp("booking_timestamp"))
    active = bookings.where(F.col("status") == "ACTIVE").withColumn("booking_day", day).where(F.col("booking_day").isNotNull())
    missing = F.nullif(F.col("trade_repository_ref"), F.lit("")).isNull()
    return active.groupBy("booking_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_bookings"),
        F.count_if(missing).cast("bigint").alias("missing_ref"),
    )


def start(bookings: DataFrame, location: str, checkpoint: str, available_now: bool = True):
    q = (
        gaps_per_day(bookings)
        .writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{location.rstrip('/')}/days"))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        q = q.trigger(availableNow=True)
    return q.start()


def read_days(spark: SparkSession, location: str) -> DataFrame:
    return latest_versions(spark, f"{location.rstrip('/')}/days", ["booking_day"]).select("booking_day", "active_bookings", "missing_ref")


def run(bookings: DataFrame, location: str, checkpoint: str) -> DataFrame:
    run_available(start(bookings, location, checkpoint))
    return read_days(bookings.sparkSession, location)
