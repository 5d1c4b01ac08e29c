"""Quality rules over whole texts, judged by an isolation forest.

A few statistics of each text feed two checks. The base rules reject texts that are too short
or mostly repeat themselves. The rest is judged by a forest of random splits grown over the
statistics of labelled good texts: a text that such splits separate after a short path is unlike
good text. The path length below which a text is rejected comes from labelled texts that the
forest has not seen, so that next to no good text is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:=+_~^@/\\"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]

#: Labelled texts used at most to grow and calibrate the forest, chosen by a hash of their id.
LABELLED_ROWS = 20_000
#: Largest share of labelled good texts that the calibrated threshold may reject.
LOST_GOOD = 0.002
TREES, TREE_ROWS, WIDER, SEED = 200, 256, 2.0, 7
WINDOW_WORDS = 3


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at least twice, the first included."""
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - size + 1]
    for k in range(1, size):
        following = ids[k : len(ids) - size + 1 + k]
        windows = np.unique(windows * len(known) + following, return_inverse=True)[1]
    again = np.bincount(windows)[windows] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-size] += again
    edges[size:] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; a null text has zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    found = lambda characters: len(data) - len(data.translate(None, characters))
    return (
        len(words), len(text or "") - found(SPACE), found(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), found(MARKS), found(CAPITALS),
    )


def base_failed(rows: pd.DataFrame) -> pd.Series:
    """The base rules: a text is too short, or more than half of its words repeat."""
    return (rows["n_words"] < 50) | (100 * rows["n_repeat_words"] > 50 * rows["n_words"])


def statistics(counts: np.ndarray) -> np.ndarray:
    """Per text (rows of COUNTS): shares of its words or lines, held low for very short texts."""
    words, _, symbols, repeated_lines, repeats, lines, marks, capitals = np.maximum(counts, 0).astype(float).T
    return np.column_stack([symbols / (words + 50), repeated_lines / (lines + 20), repeats / (words + 50), marks / (words + 50), capitals / (words + 50)])


@dataclass
class Forest:
    """Random splits: per tree and node the split's column and value, and a leaf's path length."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths mark anomalies."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, length in zip(self.column, self.value, self.length):
            node = np.zeros(len(rows), np.int64)
            while (inner := column[node] >= 0).any():
                right = rows[each, np.maximum(column[node], 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return total / max(1, len(self.column))


def _expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random tree of n rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = SEED) -> Forest:
    """Grow a forest; a split lies anywhere in the column's whole range over all ``rows``,
    widened by WIDER times its width on both sides, so that values never seen are cut off early."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, min(tree_rows, len(rows))))))
    shape = trees, 2 ** (depth + 1) - 1
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    margin = WIDER * np.ptp(rows, axis=0) + 1e-9
    for tree in range(trees):
        sample = rows[random.choice(len(rows), min(tree_rows, len(rows)), replace=False)]
        todo = [(0, 0, sample, rows.min(axis=0) - margin, rows.max(axis=0) + margin)]
        while todo:
            node, level, held, low, high = todo.pop()
            if level == depth or len(held) <= 1:
                forest.length[tree, node] = level + _expected_path(len(held))
                continue
            column = random.integers(rows.shape[1])
            value = random.uniform(low[column], high[column])
            forest.column[tree, node], forest.value[tree, node] = column, value
            right = held[:, column] >= value
            below, above = high.copy(), low.copy()
            below[column] = above[column] = value
            todo += [(2 * node + 1, level + 1, held[~right], low, below), (2 * node + 2, level + 1, held[right], above, high)]
    return forest


def calibrate(good: np.ndarray, bad: np.ndarray, lost_good: float = LOST_GOOD) -> float:
    """Path length below which texts are rejected: the cut that catches most labelled bad texts
    while it rejects at most ``lost_good`` of the good ones. Without labels of both kinds
    nothing is rejected."""
    if not len(good) or not len(bad):
        return -np.inf
    most = np.sort(good)[int(lost_good * len(good))]
    caught = np.sort(bad[bad < most])
    if not len(caught):
        return -np.inf
    kept_below = good[good > caught[-1]]
    return float((caught[-1] + (kept_below.min() if len(kept_below) else caught[-1])) / 2)


def fit(counts: np.ndarray, good: np.ndarray) -> tuple[Forest, float]:
    """A forest grown over every second good text, and its threshold from the other labelled texts."""
    rows, seen = statistics(counts), np.zeros(len(counts), bool)
    seen[np.flatnonzero(good)[::2]] = True
    if not seen.any():
        return Forest(*np.zeros((3, 0, 1))), -np.inf
    forest = grow(rows[seen])
    paths = forest.path_lengths(rows)
    return forest, calibrate(paths[good & ~seen], paths[~good])


def _counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_counts(t) for t in batch], columns=COUNTS, dtype="int64")


def judge_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", into: str = "judged") -> DataFrame:
    """``docs`` with a struct column ``into``: the COUNTS of the text, path_length, base_failed and kept.

    ``labels`` has ``id`` and quality (1 good, 0 bad). Rows with a null in either are ignored, and
    a text with both labels counts as bad. Null and empty texts have no words and fail the base
    rules. Without labels the forest rejects nothing. All rows stay, repeated ones too, and all
    columns but one that is named like ``into``, which is replaced. Empty tables stay empty.
    """
    fields = ", ".join(f"{c} long" for c in COUNTS)
    known = labels.where(F.col(id).isNotNull() & F.col("quality").isNotNull()).groupBy(id).agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64(id), id).limit(LABELLED_ROWS)  # bounded, so it can be broadcast
    count = F.pandas_udf(_counted, fields)
    seen = docs.select(id, F.col(text).alias("text")).join(F.broadcast(sample), id).select(F.col(id).alias("id"), "quality", count("text").alias("n"))
    seen = seen.select("id", "quality", "n.*").toPandas().sort_values(["id", *COUNTS])
    seen = seen[~base_failed(seen)]  # the forest judges only what passes the base rules
    forest, threshold = fit(seen[COUNTS].to_numpy(), seen["quality"].to_numpy() > 0)

    @F.pandas_udf(f"{fields}, path_length double, base_failed boolean, kept boolean")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in _counted(texts):
            rows["path_length"] = forest.path_lengths(statistics(rows[COUNTS].to_numpy()))
            rows["base_failed"] = base_failed(rows)
            rows["kept"] = ~rows["base_failed"] & (rows["path_length"] >= threshold)
            yield rows

    return docs.withColumn(into, judge(text))
