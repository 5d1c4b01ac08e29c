"""The SQL forms of six rules, run with Spark SQL over the bookings as loaded.

They differ from the rule functions on purpose: they read raw rows with no trimming or
deduplication, compare dates as text, and treat an empty EMIR reference as missing.
The SQL texts live beside this module; numeric values are added to the input first
with the same strict parser the rules use, so both forms agree on what a number is.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tradedq.functions import parse_money


def sql_text(name: str) -> str:
    """The SQL of check ``name`` (a file in ``tradedq/operators/sql``)."""
    return resources.files("tradedq.operators").joinpath("sql", f"{name}.sql").read_text()


def _run(spark: SparkSession, name: str, **frames: DataFrame) -> DataFrame:
    return spark.sql(sql_text(name), **frames)


def sql_null_mandatory(raw: DataFrame) -> DataFrame:
    return _run(raw.sparkSession, "null_mandatory", transactions=raw)


def sql_date_sequence(raw: DataFrame) -> DataFrame:
    return _run(raw.sparkSession, "date_sequence", transactions=raw)


def sql_nonpositive_notional(raw: DataFrame) -> DataFrame:
    return _run(raw.sparkSession, "nonpositive_notional", transactions=raw.withColumn("notional_value", parse_money("notional_amount")))


def sql_limit_breaches(raw: DataFrame, limits: DataFrame) -> DataFrame:
    return _run(
        raw.sparkSession,
        "limit_breaches",
        transactions=raw.withColumn("notional_value", parse_money("notional_amount")),
        limits=limits.withColumn("credit_limit_value", parse_money("credit_limit_eur")),
    )


def sql_missing_emir(raw: DataFrame) -> DataFrame:
    return _run(raw.sparkSession, "missing_emir", transactions=raw)


def sql_duplicate_ids(raw: DataFrame) -> DataFrame:
    return _run(raw.sparkSession, "duplicate_ids", transactions=raw)
