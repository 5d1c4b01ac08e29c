"""Staging: copy the raw exports into stored tables, replacing earlier contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradedq.schemas import DECLARED_SCHEMAS
from tradedq.sources import read_raw_table, table_path
from tradedq.sources.sinks import write_table

# Stored name of each declared input table.
STORED_NAMES = {"raw_transactions": "transactions", "counterparty_limits": "counterparty_limits", "position_summary": "position_summary"}


def declare_tables(spark: SparkSession, location: str) -> list[str]:
    """Create each stored input table under ``location`` with its declared all-text schema,
    unless it already exists; returns the names created. Existing tables are left as they are."""
    created = []
    for name, schema in DECLARED_SCHEMAS.items():
        path = f"{location.rstrip('/')}/{STORED_NAMES[name]}"
        try:
            spark.read.parquet(path).schema
            continue
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        created.append(STORED_NAMES[name])
    return created


def load_csv_exports(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Replace the three stored tables with the headed CSV exports ``folder/<table>.csv``.

    Columns are matched by the header of each file. Returns one row per table with the rows written.
    """
    tables = {STORED_NAMES[name]: read_raw_table(spark, table_path(folder, name, "csv"), name, "csv") for name in DECLARED_SCHEMAS}
    return load_raw_tables(tables, location)


def load_raw_tables(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Replace each stored table ``location/<name>`` with its input, values unchanged.

    Returns one row per table with the rows written, measured during the write.
    """
    counts = [(name, write_table(df, f"{location.rstrip('/')}/{name}")) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
