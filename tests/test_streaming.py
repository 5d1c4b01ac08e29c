"""Streaming jobs give the batch answer whatever the batch split, and survive restarts.

The export is written into several files of a landing folder; the streams read one file
per micro-batch, in order, and some runs stop and restart from their checkpoint.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff
from tests.fixtures import limits_df, trade, trades_df
from tradedq import jobs
from tradedq.operators.clean import clean_transactions, dedup_keep_latest, parse_dates, parse_timestamps


def _land(raw, folder: str, parts: int) -> None:
    """Write the small test export as ``parts`` files in stored order (one folder per file)."""
    ordered = raw.withColumn("_i", F.monotonically_increasing_id()).withColumn("_p", F.ntile(parts).over(Window.orderBy("_i")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_p") == p).drop("_i", "_p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{p:02d}"))


@pytest.mark.parametrize("files", [0, 3])
def test_streaming_jobs_read_an_export_of_one_or_many_files(spark, scratch, files):
    trades = trades_df(spark, [trade(trade_id=f"TRD-{n:010d}", trade_repository_ref=None) for n in range(6)])
    folder = os.path.join(scratch, "folder")
    trades.repartition(files or 1).write.parquet(os.path.join(folder, "raw_transactions.parquet"))
    if not files:  # the only file itself has the table's name
        (file,) = glob.glob(os.path.join(folder, "raw_transactions.parquet", "*.parquet"))
        folder = os.path.join(scratch, "file")
        os.mkdir(folder)
        shutil.copy(file, os.path.join(folder, "raw_transactions.parquet"))
    limits_df(spark).write.parquet(os.path.join(folder, "counterparty_limits.parquet"))
    assert [tuple(row)[1:] for row in jobs.stream_emir_gaps_daily(spark, folder).collect()] == [(6, 6)]
    assert [row["outcome"] for row in jobs.stream_quarantine(spark, folder).collect()] == ["QUARANTINED"] * 6
