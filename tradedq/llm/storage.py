"""Intermediate tables in the shared checkpoint folder, and joins that depend on their size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.session import work_dir

#: A stored table of at most this many rows of a few numbers (some 30 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


#: Whether Spark deletes a query's shuffle files when the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run within leave no shuffle files; the session's own setting comes back afterwards."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage on storage that every executor sees, so a lost executor costs only
    its running tasks, and later passes read only the columns they use. The shuffle files of the
    write are deleted with its end, or those of all steps would fill the disks together.
    """
    path = work_dir(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when its counted rows stay below the bound, else as it is.

    Meant for stored tables with a few numeric columns, whose count reads file footers only.
    Beyond the bound the planner joins by shuffle and splits skewed partitions.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
