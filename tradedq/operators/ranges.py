"""Ordered histories whose keys may hold any share of the rows.

A window over one key sorts all its rows in a single task. Here the rows are first placed by range
of key and order, so a large key is spread over several ranges, and windows look only within a
range. What a row needs from the ranges before or behind its own is worked out once per range and
key and joined back. Only the key at a boundary can lie on both of its sides, so that table never
has more keys than there are ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradedq.session import checkpoint_dir

RANGE = "_range"
PLACE = "_place"


def in_ranges(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with RANGE: the number of the range of (key, order) that a row lies in, null first.

    PLACE numbers the rows in that order, so later steps need not carry the columns of a long order.
    The result is written to the shared checkpoint folder, so that ranges stay as they are.
    """
    checkpoint_dir(rows.sparkSession)
    by = [F.asc_nulls_first(c) for c in [key, *order]]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    return placed.withColumns({RANGE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}).checkpoint()


def within_range(keys: list[str], order: list[str]) -> WindowSpec:
    """The window over the rows of the same keys and range, null first."""
    return Window.partitionBy(*keys, RANGE).orderBy(*[F.asc_nulls_first(c) for c in order])


def from_other_ranges(
    rows: DataFrame, keys: list[str], totals: dict[str, Column], carried: dict[str, Callable[[WindowSpec], Column]]
) -> DataFrame:
    """``rows`` with the ``carried`` columns, null where no other range has rows of the same keys.

    ``totals`` are aggregates per keys and range; ``carried`` builds columns from them over a window
    in range order. The first of ``keys`` is the one that the rows were placed by.
    """
    placed = keys[0]
    edges = rows.groupBy(RANGE).agg(F.min(F.struct(placed)).alias("low"), F.max(F.struct(placed)).alias("high"))
    edges = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("edge"))
    split = edges.groupBy("edge").agg(F.count(F.lit(1)).alias("ranges")).where("ranges > 1").select(F.col(f"edge.{placed}").alias("_split"))
    parts = rows.join(F.broadcast(split), rows[placed].eqNullSafe(split["_split"]), "left_semi")
    parts = parts.groupBy(*keys, RANGE).agg(*[total.alias(name) for name, total in totals.items()])
    others = Window.partitionBy(*keys).orderBy(RANGE)
    names = {key: f"_other_{key}" for key in [*keys, RANGE]}
    found = parts.select(*[F.col(k).alias(name) for k, name in names.items()], *[column(others).alias(name) for name, column in carried.items()])
    same = F.lit(True)
    for key, name in names.items():
        same = same & F.col(key).eqNullSafe(F.col(name))
    return rows.join(found, same, "left").drop(*names.values())


def running_sums(rows: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sums of each column over all rows of the same keys up to the row itself."""
    earlier = {f"_earlier_{name}": lambda w, name=name: F.sum(name).over(w.rowsBetween(Window.unboundedPreceding, -1)) for name in sums}
    carried = from_other_ranges(rows, keys, {name: F.sum(column) for name, column in sums.items()}, earlier)
    here = within_range(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.sum(column).over(here) + F.coalesce(f"_earlier_{name}", F.lit(0)) for name, column in sums.items()}
    return carried.withColumns(totals).drop(*earlier)
