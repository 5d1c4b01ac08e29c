"""Small hand-built inputs. All trades, counterparties and references are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradedq.schemas import LIMITS_SCHEMA, POSITIONS_SCHEMA, RAW_TRADES_SCHEMA, TRADE_COLUMNS

BASE = {
    "trade_id": "TRD-0000000001",
    "trade_date": "2024-06-03",
    "value_date": "2024-06-04",
    "maturity_date": "2024-12-04",
    "instrument_type": "FX_FORWARD",
    "base_currency": "EUR",
    "quote_currency": "USD",
    "notional_amount": "1000000.00",
    "notional_currency": "EUR",
    "counterparty_id": "CP00000001",
    "buy_sell": "BUY",
    "status": "ACTIVE",
    "trade_repository_ref": "EMIR-0000000001",
    "clearing_eligible": "TRUE",
    "booking_timestamp": "2024-06-03T14:20:00",
    "source_system": "TRADEHUB",
}


def trade(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[c] for c in TRADE_COLUMNS)


def trades_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_TRADES_SCHEMA)


def limits_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """By default the n-th of five made-up counterparties has a limit of n hundred million."""
    if rows is None:
        rows = [(f"CP{n:08d}", f"Counterparty {n}", "DE", f"{n}00000000", "A", "2024-01-01") for n in range(1, 6)]
    return spark.createDataFrame(rows, LIMITS_SCHEMA)


def positions_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, POSITIONS_SCHEMA)


def write_exports(spark: SparkSession, folder: str, trades: list[tuple]) -> None:
    """Write trades and the default limits as an export folder."""
    trades_df(spark, trades).write.parquet(f"{folder}/raw_transactions.parquet")
    limits_df(spark).write.parquet(f"{folder}/counterparty_limits.parquet")
