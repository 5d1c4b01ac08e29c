"""The validated warehouse: each delivery of bookings ends with a new release of the star schema.

The fact holds the trades that pass all row rules. Dimension keys last: a value keeps the key of
the release that first had it, and new values are numbered behind the others. The five tables and
the quarantined trades become visible together, so a load that stops leaves the last release as
it is, and is repeated by sending its batch again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.functions import parse_money
from tradedq.operators.keys import with_dense_key
from tradedq.operators.monitoring import quarantine_reasons, row_rule_flags
from tradedq.operators.warehouse import calendar, currency_region, instrument_attributes
from tradedq.plans.upsert import current_table, merge_batch
from tradedq.schemas import TRADE_COLUMNS
from tradedq.sources.log import current_tables, release_tables, releases

QUARANTINE = "QUARANTINED_TRADES"


def lasting_keys(values: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """(key, value) of all ``known`` values and of new ones; ``values`` has one column, null is ignored."""
    name = values.columns[0]
    new = values.dropna().distinct()
    if known is None:
        return with_dense_key(new, key, [F.asc(name)]).select(key, name)
    known = known.select(key, name)
    last = known.agg(F.max(key)).first()[0] or 0
    added = with_dense_key(new.join(known, name, "left_anti"), key, [F.asc(name)])
    return known.union(added.select(F.col(key) + last, name))


def keyed_fact(trades: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact of ``trades``, with the keys of the stored dimensions."""
    roles = {
        "counterparty_id": ("DIM_COUNTERPARTY", "counterparty_id", "counterparty_key"),
        "instrument_type": ("DIM_INSTRUMENT", "instrument_type", "instrument_key"),
        "trade_date": ("DIM_DATE", "full_date", "date_key"),
        "value_date": ("DIM_DATE", "full_date", "date_key"),
        "notional_currency": ("DIM_CURRENCY", "currency_code", "currency_key"),
    }
    fact = trades
    for column, (table, value, key) in roles.items():
        fact = fact.join(dims[table].select(F.col(value).alias(column), F.col(key).alias(f"{column}_key")), column, "left")
    amount = parse_money("notional_amount", trim=False).alias("notional_amount_eur")
    measures = [amount, "notional_amount", "buy_sell", "status", "trade_repository_ref", "clearing_eligible", "booking_timestamp"]
    return fact.select("trade_id", *[F.coalesce(f"{c}_key", F.lit(0)).cast("bigint").alias(f"{c}_key") for c in roles], *measures)


def release_star(trades: DataFrame, known: dict[str, DataFrame]) -> dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]:
    """The five tables for accepted ``trades``, with the keys of the ``known`` ones kept.

    The fact is a function of the stored dimensions.
    """
    keyed = lambda table, key, values: lasting_keys(values, known.get(table), key)
    dates = trades.select(F.explode(F.array("trade_date", "value_date", "maturity_date")).alias("full_date"))
    codes = trades.select(F.explode(F.array("base_currency", "quote_currency", "notional_currency")).alias("currency_code"))
    return {
        "DIM_COUNTERPARTY": keyed("DIM_COUNTERPARTY", "counterparty_key", trades.select("counterparty_id")),
        "DIM_INSTRUMENT": instrument_attributes(trades.sparkSession),
        "DIM_DATE": calendar(keyed("DIM_DATE", "date_key", dates)),
        "DIM_CURRENCY": keyed("DIM_CURRENCY", "currency_key", codes).withColumn("region", currency_region("currency_code")),
        "FACT_TRANSACTIONS": lambda dims: keyed_fact(trades, dims),
    }


def release_batch(batch: DataFrame, limits: DataFrame, location: str, name: str) -> None:
    """Merge the batch ``name`` and release the star of all trades delivered so far.

    A batch that was released before changes nothing. The release log has the rows of every table,
    accepted (the fact) and quarantined trades among them.
    """
    spark, base = batch.sparkSession, location.rstrip("/")
    merge_batch(batch, f"{base}/bookings", name)
    if name in [release["label"] for release in releases(spark, f"{base}/star")]:
        return
    judged = quarantine_reasons(row_rule_flags(current_table(spark, f"{base}/bookings"), limits)).select(*TRADE_COLUMNS, "reasons")
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        star = release_star(judged.where(F.size("reasons") == 0), current_tables(spark, f"{base}/star"))
        release_tables({**star, QUARANTINE: judged.where(F.size("reasons") > 0)}, f"{base}/star", name)
    finally:
        judged.unpersist()


def released_trades(spark: SparkSession, location: str) -> DataFrame:
    """The fact of the current release, read through its dimensions."""
    star = current_tables(spark, f"{location.rstrip('/')}/star")
    looked_up = {
        "trade_date": ("DIM_DATE", "date_key", "full_date"),
        "value_date": ("DIM_DATE", "date_key", "full_date"),
        "counterparty_id": ("DIM_COUNTERPARTY", "counterparty_key", "counterparty_id"),
        "instrument_type": ("DIM_INSTRUMENT", "instrument_key", "instrument_type"),
        "notional_currency": ("DIM_CURRENCY", "currency_key", "currency_code"),
    }
    fact = star["FACT_TRANSACTIONS"]
    for column, (table, key, value) in looked_up.items():
        others = [F.col("region").alias("currency_region")] if table == "DIM_CURRENCY" else []
        fact = fact.join(star[table].select(F.col(key).alias(f"{column}_key"), F.col(value).alias(column), *others), f"{column}_key", "left")
    return fact.select("trade_id", *looked_up, "currency_region", "notional_amount_eur", "status")
