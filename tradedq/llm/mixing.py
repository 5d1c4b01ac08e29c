"""Mix sources to target weights by fitting each source's word budget exactly.

Whole repeats of a source cover most of its target. For the rest of the budget, documents are
counted by exact length: every length gives its share, larger lengths then fill most of the
remaining gap, and a bounded knapsack over the length counts closes it. Which documents of a
length are taken follows from a seeded hash of their ids, so reruns agree. Only length counts are
gathered per source; they are bounded by the longest text, not by the number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradedq.llm.storage import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, MOST_REPEATS, SEED = (5, 2, 1), 3, 11
#: The knapsack solves a budget of so many times the longest document exactly, which leaves it
#: enough combinations of even the longest ones; what lies above is filled by share first.
KNAPSACK_DOCUMENTS = 8
#: Bits of the hash that order the documents of one length coarsely before ranking the last ones.
COARSE_BITS = 12


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words that each source should give. Sources sorted by code point (null last) take the
    ``weights`` in turn and share all words; what exceeds ``most`` times a source's size is shared
    among the others by weight until no source is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take so that their sum comes as near below ``budget`` as possible."""
    taken = np.zeros(len(lengths), np.int64)
    items, reached = [], np.full(budget + 1, -1, np.int32)
    reached[0] = 0
    for i in np.argsort(-lengths, kind="stable"):
        left, copies = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0 and reached[budget] < 0:
            n = min(copies, left)
            step = n * int(lengths[i])
            items.append((i, n, step))
            new = np.flatnonzero((reached[step:] < 0) & (reached[: budget + 1 - step] >= 0)) + step
            reached[new] = len(items)
            left, copies = left - n, copies * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, n, step = items[reached[at] - 1]
        taken[i] += n
        at -= step
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words, near their present shares."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    words = lambda taken: int((lengths * taken).sum())
    window = KNAPSACK_DOCUMENTS * int(lengths.max())
    best = _fit(lengths, counts, budget, window, window // 2)
    # Held back words are lost where too few documents are left to fill them.
    return best if words(best) == budget else max(best, _fit(lengths, counts, budget, window, 0), key=words)


def _fit(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int, held: int) -> np.ndarray:
    """``fit_budget`` with a knapsack over ``window`` words, ``held`` of them kept free for it."""
    total = int((lengths * counts).sum())
    taken = (counts * (max(0, budget - held) / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= window:
            break
        more = max(0, min(int(counts[i] - taken[i]), (left - held) // int(lengths[i])))
        taken[i] += more
        left -= more * int(lengths[i])
    return taken + knapsack(lengths, counts - taken, min(left, window))


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    size, target = int((lengths * counts).sum()), float(rows["target"].iloc[0])
    rows["repeats"] = int(target // size) if size else 0
    rows["chosen"] = fit_budget(lengths, counts, round(target - rows["repeats"].iloc[0] * size)) if size else 0
    rows["source_size"] = size
    return rows[["source", "size", "n", "repeats", "chosen", "source_size", "target"]]


def _number(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: row (a struct of all its columns), size, source_size, target, repeats.

    The mix holds each document ``repeats`` times (0 to 3). Null texts have no words and are
    taken no time, like texts without a word. Null sources form one source. Rows that share an id
    and a length are taken together. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(SEED), F.col(id))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _number(text).alias("size"), order.alias("place"))
    sized = stored(rows.select("source", "size", "place"), "document-lengths")
    counts = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    spark = docs.sparkSession
    targets = spark.createDataFrame(list(target_sizes(sizes).items()), f"source {sized.schema['source'].dataType.simpleString()}, target double")
    same = lambda a, b, *names: [a[c].eqNullSafe(b[c]) for c in names]
    counts = counts.join(F.broadcast(targets), same(counts, targets, "source")).drop(targets["source"])  # one row per source
    kind = f"source {sized.schema['source'].dataType.simpleString()}, size long, n long, repeats long, chosen long, source_size long, target double"
    plan = stored(counts.groupBy("source").applyInPandas(_fit_source, kind), "length-plan")
    cuts = _cuts(sized, plan)
    known = small_side(stored(plan.join(cuts, same(plan, cuts, "source", "size"), "left").select(plan["source"], plan["size"], "repeats", "chosen", "n", "cut"), "length-cuts"))
    per_source = plan.groupBy("source").agg(F.first("source_size").alias("source_size"))
    totals = F.broadcast(targets.join(per_source, same(targets, per_source, "source"), "left").select(targets["source"], "target", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size")))
    extra = (F.col("chosen") == F.col("n")) | (F.col("place") <= F.col("cut"))
    repeats = F.coalesce(F.col("repeats") + F.coalesce(extra, F.lit(False)).cast("long"), F.lit(0).cast("long"))
    mixed = rows.join(known, same(rows, known, "source", "size"), "left").select("row", rows["source"], rows["size"], repeats.alias("repeats"))
    return mixed.join(totals, same(mixed, totals, "source")).select("row", "size", "source_size", "target", "repeats")


def _cuts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source and length the place up to which documents are chosen.

    Documents are first counted by the leading bits of their place. Only those in the range where
    the chosen number is reached are ranked, so a length shared by very many documents is spread.
    """
    coarse = F.shiftright("place", 64 - COARSE_BITS)
    keys = ["source", "size"]
    part = small_side(plan.where("chosen > 0 and chosen < n").select(F.col("source").alias("s"), F.col("size").alias("z"), "chosen"))
    open_rows = sized.join(part, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).select(*keys, "place", coarse.alias("coarse"), "chosen")
    ranges = open_rows.groupBy(*keys, "coarse", "chosen").agg(F.count(F.lit(1)).alias("held"))
    up_to = F.sum("held").over(Window.partitionBy(*keys).orderBy("coarse"))
    last = ranges.withColumn("up_to", up_to).where("up_to >= chosen and up_to - held < chosen")
    last = last.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("coarse").alias("c"), (F.col("chosen") - F.col("up_to") + F.col("held")).alias("rank"))
    near = open_rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("coarse") == F.col("c")))
    ranked = near.withColumn("at", F.row_number().over(Window.partitionBy(*keys).orderBy("place")))
    return ranked.where("at = rank").select(*keys, F.col("place").alias("cut"))
