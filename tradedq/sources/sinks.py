"""Writers for stored tables, CSV extracts and JSON documents.

Every writer replaces its target whole and returns the number of rows written, measured
with an ``Observation`` during the write itself (no second pass over the data).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` with ``df``; returns rows written."""
    observed, obs = _observed(df)
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the headed CSV folder at ``path``: no index column, white space kept,
    inner quotes doubled, dates as ``yyyy-MM-dd``, nulls as empty fields and empty strings as ``\"\"``."""
    observed, obs = _observed(df)
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )
    return int(obs.get["rows"])


# Marker for null fields when reading CSV back: an unquoted empty field becomes this value
# and then null, while a quoted empty field stays the empty string.
CSV_NULL_MARKER = "\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema; empty strings survive."""
    return (
        spark.read.schema(schema)
        .option("nullValue", CSV_NULL_MARKER)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Replace the JSON folder at ``path``; null fields are written as ``null``.

    ``single_file`` is for documents of a bounded size (a report row, a run log).
    """
    out = df.coalesce(1) if single_file else df
    observed, obs = _observed(out)
    observed.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return int(obs.get["rows"])
