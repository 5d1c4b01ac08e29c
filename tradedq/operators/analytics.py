"""Approximate statistics and sampling over cleaned trades.

The sketches merge across partitions, so per-group state stays a few kilobytes however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedq.functions import as_money

# HLL sketch size (log2 of buckets): 2^14 buckets give about 0.8% relative error, and
# small sets are held as exact hash lists.
HLL_LG_K = 14

# Percentile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_counterparties(trades: DataFrame) -> DataFrame:
    """Estimated distinct non-null counterparties per (year, month) of trade date."""
    dated = trades.where(F.col("trade_date").isNotNull())
    # The sketch skips empty strings, which are IDs like others here, so each gets a prefix.
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "counterparty_id"), HLL_LG_K))
    return dated.groupBy(F.year("trade_date").cast("bigint").alias("year"), F.month("trade_date").cast("bigint").alias("month")).agg(
        F.coalesce(est, F.lit(0)).cast("bigint").alias("distinct_counterparties")
    )


def approx_notional_quantiles(trades: DataFrame, quantiles: tuple[float, float, float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate p50, p90 and p99 of numeric notional per instrument, with the exact count."""
    value = as_money(trades.schema, "notional_amount")
    valued = trades.select("instrument_type", value.alias("v")).where(F.col("v").isNotNull())
    pct = F.percentile_approx("v", list(quantiles), PERCENTILE_ACCURACY)
    agg = valued.groupBy("instrument_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_values"), pct.alias("q"))
    return agg.select(
        "instrument_type",
        "n_values",
        *[F.col("q")[i].cast("decimal(24,6)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def audit_sample(trades: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of ACTIVE trades.

    Each trade is kept when a seeded hash of its ID falls below ``fraction``, so the
    choice depends only on the trade and the seed, not on how the input is partitioned
    (``DataFrame.sample`` draws per partition and changes with the partitioning).
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("trade_id"), F.col("booking_timestamp").cast("string")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return trades.where((F.col("status") == "ACTIVE") & (u < fraction))
