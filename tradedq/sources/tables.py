"""Readers for the three raw exports.

Every reader applies the declared all-text schema instead of inferring types, so a
value such as ``abc`` in an amount column survives to be reported. Parquet and headed
CSV exports are both supported; a missing or unreadable source raises instead of
being skipped.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradedq.schemas import DECLARED_SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside an export folder."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns in declared order, as text.

    A declared column absent from the source becomes all null; extra columns are dropped
    (``schema_conformance`` reports them).
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(T.StringType()) if f.name in present else F.lit(None).cast(T.StringType())).alias(f.name)
            for f in schema.fields
        ]
    )


def _csv(spark: SparkSession, paths: list[str], names: list[str]) -> DataFrame:
    """Headed CSV files whose columns have these names, with every value as text."""
    return (
        spark.read.schema(T.StructType([T.StructField(f"{place}", T.StringType()) for place in range(len(names))]))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files below ``path`` by their first line; files without any line are left out."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect():
        # Spark reports paths in URL form, and reads brackets and the like in them as patterns.
        found[row["header"]] = [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(file)) for file in row["files"]]
    return found


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The headed CSV files below ``path`` as one table with the columns of ``schema``, all text.

    Every file is read by its own header, so files may differ in the order and number of columns; a
    declared column that a file lacks is null there, and others are ignored. Values keep white
    space, quotes and line breaks. CSV can't tell empty text from null, so empty fields are null.
    """
    parts = []
    for header, files in sorted(files_by_header(spark, path).items()):
        names = next(csv.reader([header.removeprefix("\ufeff")]), [])
        table = _csv(spark, files, names)
        value = {name: F.nullif(F.col(f"`{place}`"), F.lit("")) for place, name in reversed(list(enumerate(names)))}
        parts.append(table.select([value.get(f.name, F.lit(None).cast("string")).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_raw_table(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw export with its declared all-text schema.

    Extra or missing columns are tolerated. Values are not trimmed, so padding and the text
    ``nan`` arrive unchanged.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv_files(spark, path, DECLARED_SCHEMAS[name])
    return conform(spark.read.parquet(path), DECLARED_SCHEMAS[name])


def read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trade export (16 text columns)."""
    return read_raw_table(spark, table_path(data_dir, "raw_transactions"), "raw_transactions")


def read_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counterparty credit limits (6 text columns)."""
    return read_raw_table(spark, table_path(data_dir, "counterparty_limits"), "counterparty_limits")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk system's position snapshots (5 text columns)."""
    return read_raw_table(spark, table_path(data_dir, "position_summary"), "position_summary")


def stored_schemas(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, T.StructType]:
    """The schema each raw export has in storage (Parquet footers, or a CSV header read as text)."""
    out = {}
    for name in DECLARED_SCHEMAS:
        path = table_path(data_dir, name, fmt)
        if fmt == "csv":
            out[name] = spark.read.option("header", True).option("inferSchema", False).csv(path).schema
        else:
            out[name] = spark.read.parquet(path).schema
    return out
