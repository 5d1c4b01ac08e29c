"""The best documents for each search text, ranked by weighted terms.

Every document is first reduced to its length and its counts of the terms that any search text has;
sums over these give each term's weight. Each task then searches its own documents without random
access (NRA): the documents of a term lie sorted by what the term adds to their score, and the
lists are read from the top, a block at a time. What was read is a lower bound of a document's
score, and the next unread value of every list it was not yet seen in makes the upper bound.
Documents whose upper bound is below the lowest of the best scores drop out, and reading goes on
until the bounds of all others meet, so ranks, ties and scores are exact. A task carries its best
scores from one batch of documents to the next, and only its best rows leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tradedq.llm.storage import stored

#: Search texts answered by one pass over the documents, so that their terms fit into memory.
SEARCHES_AT_ONCE = 2000
#: Rows read from each list in the first block, and how much longer each block is than the last.
FIRST_BLOCK, GROWTH = 32, 4
#: Bytes of a text whose words are held at a time.
SLICE = 1 << 20

#: ASCII letters and digits and all bytes above ASCII belong to terms; A-Z become a-z.
_IN_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text; null has no terms."""
    letters = (text or "").encode().translate(_IN_TERMS)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + SLICE)
        end = len(letters) if end < 0 else end
        counts.update(letters[start:end].split())
        start = end
    return counts


def _count(terms: dict[bytes, int], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of (id, text) to (id, words, terms, times) of texts with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, found, times = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                counts = term_counts(text.as_py())
                if counts:
                    known = [(terms[t], n) for t, n in counts.items() if t in terms]
                    rows.append(row), words.append(counts.total())
                    found.append([t for t, _ in known]), times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], schema=schema)

    return count


def nra(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, least: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of all that reach the k-th best score, ``least`` and more than 0.

    A list holds the documents of a term and what it adds to each, largest first. Scores are whole
    numbers below 2^53, so doubles hold them exactly.
    """
    lower, seen = np.zeros(documents), np.zeros((documents, len(lists)))
    start, end = 0, FIRST_BLOCK
    while True:
        unread = np.zeros(len(lists))
        for term, (docs, adds) in enumerate(lists):
            block = docs[start:end]
            lower[block] += adds[start:end]
            seen[block, term] = 1
            if end < len(docs):
                unread[term] = adds[end]
        upper = lower + unread.sum() - seen @ unread
        best = np.partition(lower, documents - k)[documents - k] if documents > k else 0
        alive = np.flatnonzero((upper >= max(best, least)) & (upper > 0))
        if np.array_equal(upper[alive], lower[alive]):
            return alive, lower[alive].astype(np.int64)
        start, end = end, end * GROWTH


def _search(searches: list[list[int]], weights: np.ndarray, documents: int, words: int, k: int, schema: pa.Schema):
    """A function from batches of counted documents to their best (search, id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.zeros(k, np.int64) for _ in searches]  # the best scores that this task has met
        for batch in batches:
            n, terms, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3).flatten().to_numpy()
            doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            terms = terms.flatten().to_numpy()
            length = 100 - 90 + 90 * n * documents // words
            adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            order = np.lexsort((-adds, terms))
            doc, adds = doc[order], adds[order]
            ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for search, wanted in enumerate(searches):
                lists = [(doc[ends[t] : ends[t + 1]], adds[ends[t] : ends[t + 1]]) for t in wanted if ends[t] < ends[t + 1]]
                if not lists:
                    continue
                found, scores = nra(lists, len(batch), k, tops[search][0])
                tops[search] = np.sort(np.concatenate([tops[search], scores]))[-k:]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), search, np.int32)), batch.column(0).take(pa.array(found)), pa.array(scores)], schema=schema)

    return search


def _arrow(fields: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(fields)


def _ranked(docs: DataFrame, searches: list, k: int, id: str, text: str) -> DataFrame:
    """The ranked documents of some (id, text) searches, held in memory."""
    spark, kind = docs.sparkSession, docs.schema[id].dataType
    wanted = [sorted(term_counts(text)) for _, text in searches]
    terms = {t: n for n, t in enumerate(sorted({t for found in wanted for t in found}))}
    fields = StructType().add("id", kind).add("words", LongType()).add("terms", ArrayType(IntegerType())).add("times", ArrayType(LongType()))
    counted = stored(docs.select(id, text).mapInArrow(_count(terms, _arrow(fields)), fields), "counted-terms")
    documents, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term at most
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    fields = StructType().add("search", IntegerType()).add("id", kind).add("score", LongType())
    search = _search([[terms[t] for t in found] for found in wanted], weights, documents, words, k, _arrow(fields))
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return counted.mapInArrow(search, fields).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10, id: str = "doc_id", search_id: str = "item_id", text: str = "text") -> DataFrame:
    """(search id, rank, document id, score) of the ``k`` best documents for each row of ``searches``.

    Only scores above 0 count; fewer documents give fewer rows. Equal scores rank by ascending id,
    null last. Null and empty texts have no terms: as documents they are never found, as searches
    they find nothing. Repeated rows are documents, or searches, of their own. Other columns are
    not read. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    named = StructType().add("search", IntegerType()).add(search_id, searches.schema[search_id].dataType)
    result = None
    rows = iter(searches.select(search_id, text).toLocalIterator())
    for block in iter(lambda: list(islice(rows, SEARCHES_AT_ONCE)), []):
        names = spark.createDataFrame([(n, row[0]) for n, row in enumerate(block)], named)
        found = _ranked(docs, block, k, id, text).join(F.broadcast(names), "search")
        found = found.select(search_id, "rank", F.col("id").alias(id), "score")
        result = found if result is None else result.union(found)
    if result is None:
        fields = StructType().add(searches.schema[search_id]).add("rank", IntegerType()).add(docs.schema[id]).add("score", LongType())
        return spark.createDataFrame([], fields)
    return result
