"""Profiling of the raw export before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedq.operators.rules import instrument_fails


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count, column count and column names in stored order."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Distinct (trade_id, booking_timestamp) pairs among rows whose ID repeats, with the
    number of distinct repeated non-null IDs on every row.

    Group sizes come from an aggregate that combines map-side; the repeated IDs are joined
    back null-safely, so all null IDs behave as one ID without a window over one task.
    """
    counts = raw.groupBy("trade_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") > 1).select(F.col("trade_id").alias("_id"))
    pairs = raw.join(repeated, raw["trade_id"].eqNullSafe(repeated["_id"]), "left_semi").select("trade_id", "booking_timestamp").distinct()
    n_ids = repeated.agg(F.count("_id").cast("bigint")).scalar()
    return pairs.select("trade_id", "booking_timestamp", n_ids.alias("repeated_id_count"))


def profile_blank_counterparty(raw: DataFrame) -> DataFrame:
    """Rows whose counterparty ID is null or exactly empty (blank spaces are not)."""
    return raw.where(F.col("counterparty_id").isNull() | (F.col("counterparty_id") == "")).select("trade_id", "counterparty_id")


def profile_invalid_instruments(raw: DataFrame) -> DataFrame:
    """Rows failing the instrument rule, showing the instrument text as stored."""
    return raw.where(instrument_fails()).select("trade_id", "instrument_type")
