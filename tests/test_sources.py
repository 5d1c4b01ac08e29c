"""Reading exports (Parquet and CSV), declaring and loading stored tables, and partition independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import diff
from tests.fixtures import limits_df, positions_df, trade, trades_df
from tradedq.operators.suite import fused_summary
from tradedq.plans.staging import declare_tables, load_csv_exports, load_raw_tables
from tradedq.schemas import TRADE_COLUMNS
from tradedq.sources import read_limits, read_raw_table, read_raw_trades
from tradedq.sources.sinks import read_csv, write_csv


def test_csv_export_reads_as_text_with_padding_and_tokens(spark, scratch):
    # Deliberately malformed values, made up for the test.
    rows = [
        trade(trade_id="  TRD-1 ", notional_amount="abc", status="nan"),
        trade(trade_id="TRD-2", counterparty_id="", trade_repository_ref="  "),
    ]
    path = os.path.join(scratch, "raw_transactions.csv")
    trades_df(spark, rows).coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("emptyValue", '""').csv(path)
    got = read_raw_table(spark, path, "raw_transactions", "csv")
    assert got.columns == TRADE_COLUMNS
    by_id = {r.trade_id: r for r in got.collect()}
    assert by_id["  TRD-1 "].notional_amount == "abc" and by_id["  TRD-1 "].status == "nan"
    assert by_id["TRD-2"].trade_repository_ref == "  "


def test_missing_declared_column_reads_as_null(spark, scratch):
    path = os.path.join(scratch, "raw_transactions.parquet")
    trades_df(spark, [trade()]).drop("source_system").write.parquet(path)
    row = read_raw_table(spark, path, "raw_transactions").first()
    assert row.source_system is None and row.trade_id == "TRD-0000000001"


def test_declare_then_load_tables(spark, sf_small, scratch):
    assert declare_tables(spark, scratch) == ["transactions", "counterparty_limits", "position_summary"]
    assert declare_tables(spark, scratch) == []
    raw, limits = read_raw_trades(spark, sf_small), read_limits(spark, sf_small)
    counts = load_raw_tables({"transactions": raw, "counterparty_limits": limits}, scratch)
    assert {r.table_name: r.row_count for r in counts.collect()} == {"transactions": raw.count(), "counterparty_limits": limits.count()}
    assert diff(spark.read.parquet(os.path.join(scratch, "transactions")).collect(), raw.collect()) is None


def test_summary_does_not_depend_on_partitioning(spark, sf_small):
    raw, limits = read_raw_trades(spark, sf_small), read_limits(spark, sf_small)
    a = fused_summary(raw, limits).collect()
    b = fused_summary(raw.repartition(7, F.col("status")), limits.repartition(3)).collect()
    assert diff(a, b) is None


def test_exposure_sums_are_exact(spark):
    rows = [trade(trade_id=f"T{i}", notional_amount="0.1") for i in range(30)]
    from tradedq.operators.rules import active_exposure

    total = active_exposure(trades_df(spark, rows).repartition(4)).first().total_exposure_eur
    assert str(total) == "3.000000"


def test_csv_columns_are_matched_by_name_and_text_survives(spark, scratch):
    text = 'a "quoted", name\nover two lines \\'
    frame = spark.createDataFrame([(text, "CP1")], "counterparty_name string, counterparty_id string")
    write_csv(frame, f"{scratch}/limits.csv")
    row = read_raw_table(spark, f"{scratch}/limits.csv", "counterparty_limits").first()
    assert (row.counterparty_id, row.counterparty_name, row.country) == ("CP1", text, None)
    assert read_csv(spark, f"{scratch}/limits.csv", frame.schema).first().counterparty_name == text


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    # Made-up values with everything that CSV must quote, spread over files with different headers.
    odd = ['a "quoted", name', "two\nlines", "\\", " padded ", "nan", "", None, "é\tü", '"', "carriage\r\nreturn"]
    rows = [trade(trade_id=f"T{n}", status=value, buy_sell=odd[-n - 1], source_system=None if n % 3 == 0 else "S") for n, value in enumerate(odd)]
    trades = trades_df(spark, rows).union(trades_df(spark, rows[:2]))
    folder = f"{scratch}/a [b] %20 é"

    def write(part, name):
        options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        part.write.options(**options).csv(f"{folder}/raw_transactions.csv/{name}")

    write(trades.where("source_system is null").drop("source_system"), "missing")
    write(trades.where("source_system is not null and trade_id < 'T5'").select(*reversed(TRADE_COLUMNS)), "swapped")
    write(trades.where("source_system is not null and trade_id >= 'T5'").select(F.lit("x, y").alias("an, extra"), *TRADE_COLUMNS), "extra")
    write(limits_df(spark), "../counterparty_limits.csv")
    write(positions_df(spark, []).withColumn("report_date", F.lit("x")), "../position_summary.csv")
    counts = {r.table_name: r.row_count for r in load_csv_exports(spark, folder.replace("[", "\\[").replace("]", "\\]"), f"{scratch}/stored").collect()}
    assert counts == {"transactions": 12, "counterparty_limits": 5, "position_summary": 0}
    loaded = spark.read.parquet(f"{scratch}/stored/transactions")
    want = trades.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in TRADE_COLUMNS])
    assert loaded.columns == TRADE_COLUMNS and diff(loaded.collect(), want.collect()) is None
