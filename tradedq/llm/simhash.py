"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. For each segment the small Hamming ball around its value
is enumerated (the value itself and every value one bit away), and the fingerprint is entered
in a table under each result, with its other segments unchanged. Two fingerprints that differ in
at most two bits always meet under some entry: the point half-way between them. Because the
entry holds the other segments too, at most 65 different fingerprints can share it, however many
near copies a corpus has, and the members of an entry fit in a 64-bit mask. The complete
distance of each link is then verified, and linked fingerprints are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedq.llm.components import connected_components
from tradedq.llm.storage import stored

BITS, SEGMENTS = 64, 4
SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 when it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(first[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function that gives each text's fingerprint as a long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of


def _flip(value: Column, bit: Column) -> Column:
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values at most ``max_bits`` apart."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: the balls around two fingerprints have radius 1")
    width = BITS // SEGMENTS
    balls = F.array(*[F.lit(s * width + b) for s in range(SEGMENTS) for b in range(width)], F.lit(BITS))
    probes = prints.select("print", F.explode(balls).alias("bit")).select(
        F.when(F.col("bit") < BITS, _flip(F.col("print"), F.col("bit"))).otherwise(F.col("print")).alias("entry"),
        F.when(F.col("bit") < BITS, _flip(F.lit(0).cast("long"), F.col("bit"))).otherwise(F.lit(0)).alias("mask"),
        (F.col("bit") == BITS).alias("itself"),
    )
    entries = probes.groupBy("entry").agg(F.bit_or("mask").alias("mask"), F.max("itself").alias("itself"))
    shared = entries.where(F.bit_count("mask") + F.col("itself").cast("int") > 1)
    flipped = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("getbit", F.col("mask"), i) == 1)
    members = F.concat(F.transform(flipped, lambda i: _flip(F.col("entry"), i)), F.when(F.col("itself"), F.array("entry")).otherwise(F.array().cast("array<long>")))
    # Members of an entry can be twice max_bits = 1 apart, so each is linked to all others then;
    # at two bits every pair of members is near, and one star connects them.
    listed = shared.select(members.alias("members"))
    pairs = listed.select(F.explode("members").alias("a"), "members").select("a", F.explode("members" if max_bits == 1 else F.slice("members", 1, 1)).alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``id``, print (long) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest id that links lead to, the document itself included. Null and
    empty texts have fingerprint 0 and are linked like others. Null ids are kept but never
    name a component, unless all its ids are null. Other columns are left out. An empty table
    gives an empty result.
    """
    prints = stored(docs.select(F.col(id), fingerprints(shingle_words)(text).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min(id).alias("first_id"))
    linked = connected_components(fingerprint_links(distinct.select("print"), max_bits), "a", "b")
    rooted = distinct.join(linked, distinct["print"] == linked["node"], "left").select("print", "first_id", F.coalesce("component", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("print", "component_id"), "print").select(id, "print", "component_id")
