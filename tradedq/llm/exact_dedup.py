"""Exact duplicate documents by progressive refinement.

Documents are grouped by length, then by length and a hash of their first characters. Only
documents that still share a group are hashed in full, so most texts are read no further than
their beginning. Groups are counted with partial aggregates and joined back by key, so a text
with very many copies is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedq.llm.storage import small_side, stored

#: Characters of each text that the second step hashes.
PREFIX_CHARS = 256


def content(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``id``, the columns in ``keep``, keep_id, group_size and kept.

    Texts are equal when identical byte for byte; a null text counts as empty. The row with the
    largest id of a group stays. A group whose ids are all null keeps them all, and rows that
    repeat an id stand or fall together. Columns not named are left out, so their names cannot
    clash. An empty table gives an empty result.
    """
    carried = F.struct(*[F.col(c) for c in [id, *(keep or [])]]).alias("row")
    rows = docs.select(carried, F.col(id).alias("id"), content(text).alias("body"))
    rows = rows.withColumn("size", F.octet_length("body"))
    sizes = stored(rows.groupBy("size").count().where("count > 1").select("size"), "shared-lengths")
    prefix = F.xxhash64(F.left("body", F.lit(PREFIX_CHARS)))
    prefixes = rows.join(small_side(sizes), "size", "left_semi").groupBy("size", prefix.alias("prefix")).count()
    prefixes = small_side(stored(prefixes.where("count > 1").select("size", "prefix", F.lit(True).alias("shared")), "shared-prefixes"))
    digest = F.when(F.col("shared"), F.sha2("body", 256)).alias("digest")
    hashed = rows.withColumn("prefix", prefix).join(prefixes, ["size", "prefix"], "left").select("row", "id", "size", digest)
    hashed = stored(hashed, "full-hashes")
    shared = hashed.where("digest is not null")
    groups = shared.groupBy("size", "digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = small_side(stored(groups, "copies"))
    single = hashed.where("digest is null").select("row", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    judged = single.union(shared.join(groups, ["size", "digest"]).select("row", "id", "keep_id", "group_size"))
    return judged.select("row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
