"""Incremental load of the trade table: merge each batch of bookings so the latest wins.

A merge reduces its batch to one row per trimmed trade ID and appends those rows as a delta of
their own. Readers take the newest row per trade over all committed rows. A batch that makes the
deltas a large share of the table, or too many, is merged with them and the table into a new base
at once, so reading costs what the trades cost, however many deliveries brought them; readers of
the old base go on undisturbed. Trades whose current version has a non-permitted instrument are hidden from
readers (the merge "deletes" them) but stay stored, so an older valid booking arriving later
cannot bring them back.

The sender names every batch. A named batch counts once its commit is written: sending it again
changes nothing, and a load stopped before the commit writes its delta or base anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.operators.clean import dedup_keep_latest, parse_dates, parse_timestamps, trimmed_text
from tradedq.schemas import PERMITTED_INSTRUMENTS, RAW_TRADES_SCHEMA, TRADE_COLUMNS
from tradedq.sources.log import add_entry, entries
from tradedq.sources.sinks import write_table

#: A base has the number of the merge that made it and the batches that it holds; a delta has its batch.
COMMIT = "base bigint, batches array<string>, trades bigint"
#: Deltas are merged into a new base beyond this share of the base's rows, or beyond this number.
WAITING_SHARE, WAITING_DELTAS = 0.5, 20


def _delta(location: str, batch: str) -> str:
    return f"{location.rstrip('/')}/deltas/{hashlib.sha256(batch.encode()).hexdigest()[:32]}"


def _base(location: str, number: int) -> str:
    return f"{location.rstrip('/')}/bases/{number:06d}"


def _state(spark: SparkSession, location: str) -> tuple[list, list]:
    """The commit of the newest base, if any, and those of the deltas that it doesn't hold."""
    commits = entries(spark, f"{location.rstrip('/')}/commits", COMMIT).collect()
    base = sorted((c for c in commits if c["base"] is not None), key=lambda c: c["base"])[-1:]
    held = {batch for c in base for batch in c["batches"]}
    return base, sorted(c for c in commits if c["base"] is None and c["batches"][0] not in held)


def committed(spark: SparkSession, location: str) -> list[str]:
    """Names of the merged batches, one per delivery; empty when nothing has been merged."""
    base, deltas = _state(spark, location)
    return sorted(batch for commit in base + deltas for batch in commit["batches"])


def _rows(spark: SparkSession, location: str) -> tuple[DataFrame | None, int]:
    """All committed rows, and the number of tables that they come from; each has one row per trade."""
    base, deltas = _state(spark, location)
    paths = [_base(location, c["base"]) for c in base] + [_delta(location, c["batches"][0]) for c in deltas]
    return spark.read.schema(RAW_TRADES_SCHEMA).parquet(*paths) if paths else None, len(paths)


def _stored(spark: SparkSession, location: str) -> DataFrame:
    """The latest stored row of every trade."""
    rows, tables = _rows(spark, location)
    if rows is None:
        raise ValueError(f"nothing has been merged into {location}")
    return dedup_keep_latest(rows, trimmed=True) if tables > 1 else rows


def merge_batch(batch: DataFrame, location: str, name: str) -> int:
    """Merge raw bookings as the batch ``name``; returns the number of trades in it.

    Nothing happens (and 0 is returned) when a batch of that name is already committed.
    """
    spark = batch.sparkSession
    if name in committed(spark, location):
        return 0
    incoming = trimmed_text(batch.select([F.col(c).cast("string").alias(c) for c in TRADE_COLUMNS]))
    base, deltas = _state(spark, location)
    trades = incoming.select("trade_id").distinct().count()
    waiting = trades + sum(c["trades"] for c in deltas)
    if len(deltas) >= WAITING_DELTAS or waiting > WAITING_SHARE * sum(c["trades"] for c in base):
        stored, _ = _rows(spark, location)
        _write_base(dedup_keep_latest(stored.union(incoming) if stored else incoming, trimmed=True), location, [name])
    else:
        path = _delta(location, name)
        write_table(dedup_keep_latest(incoming, trimmed=True), path)
        add_entry(spark, f"{location.rstrip('/')}/commits", path.rsplit("/", 1)[1], (None, [name], trades), COMMIT)
    return trades


def _write_base(rows: DataFrame, location: str, added: list[str]) -> int:
    """Commit ``rows`` as the base that holds all committed batches and the ``added`` ones; returns its number of trades."""
    spark = rows.sparkSession
    base, deltas = _state(spark, location)
    number = base[0]["base"] + 1 if base else 1
    batches = sorted([*added, *(batch for commit in base + deltas for batch in commit["batches"])])
    trades = write_table(rows, _base(location, number))
    add_entry(spark, f"{location.rstrip('/')}/commits", f"base-{number:06d}", (number, batches, trades), COMMIT)
    return trades


def compact(spark: SparkSession, location: str) -> int:
    """Merge the base and all deltas into a new base; returns its number of trades.

    The old files stay, since readers may still use them.
    """
    return _write_base(_stored(spark, location), location, [])


def upsert_batches(batches: Iterable[tuple[str, DataFrame]], location: str) -> DataFrame:
    """Merge (name, bookings) batches in any order and return the current table."""
    spark = None
    for name, batch in batches:
        spark = batch.sparkSession
        merge_batch(batch, location, name)
    if spark is None:
        raise ValueError("no batches to merge")
    return current_table(spark, location)


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The visible trade table: one cleaned row per trade, permitted instruments only."""
    stored = _stored(spark, location)
    visible = stored.where(F.coalesce(F.col("instrument_type").isin(PERMITTED_INSTRUMENTS), F.lit(False)))
    return parse_timestamps(parse_dates(visible, trim=False), trim=False).select(*TRADE_COLUMNS)
