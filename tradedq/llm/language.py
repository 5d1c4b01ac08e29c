"""The language of a text by prediction by partial matching (PPM).

For each language a context tree tells how often each byte followed the bytes before it. A byte is
coded by the longest context that the tree has; what never followed there is reached through an
escape into the next shorter context, which leaves out what the longer one could have coded. So the
probabilities in every context sum to one, and the sum of a text's code lengths says how well a
language fits it: the shortest code wins.

The trees are frozen after training. The code length of every byte after every context is then a
fixed number, held in one table for all languages, and a text is scored by a few array operations.
Letters are compared without case, and what is neither a letter nor above ASCII counts as a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedq.llm.storage import small_side, stored

#: Longest context in bytes.
ORDER = 4
#: Different texts per language that the trees learn from, chosen by hash.
TRAINING_TEXTS = 2000
#: Most contexts of all trees together, most frequent first, and most code lengths in the table.
CONTEXTS, CODE_LENGTHS = 8192, 1 << 23
#: Symbols scored at a time, so that long texts need little memory.
SLICE = 1 << 18
UNDETERMINED = "und"

#: Symbol 0 is any other ASCII byte, 1 to 26 are letters, and the rest are the bytes above ASCII.
_SYMBOL = bytes(b - 128 + 27 if b > 127 else ord(chr(b).lower()) - 96 if chr(b).isalpha() else 0 for b in range(256))
SYMBOLS = 27 + 128


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def symbols(text: str) -> np.ndarray:
    """The text as symbols, led by ORDER spaces; several spaces in a row become one."""
    read = np.frombuffer(bytes(ORDER) + text.lower().encode().translate(_SYMBOL), np.uint8)
    single = np.ones(len(read), bool)
    single[ORDER + 1 :] = (read[ORDER + 1 :] > 0) | (read[ORDER:-1] > 0)
    return read[single]


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each symbol with the ORDER symbols before it, as one number (last symbol lowest), counted."""
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            read = symbols(text).astype(np.int64)
            gram = sum(read[ORDER - back : len(read) - back] << 8 * back for back in range(ORDER + 1))
            gram, times = np.unique(gram, return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram, "times": times})


class ContextTrees:
    """The frozen trees of all languages: where each symbol leads and what it costs there, in nats."""

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts`` has length, context, symbol, lang (its place) and times; a context's shorter
        endings are there too."""
        self.languages = languages
        contexts = counts[["length", "context"]].drop_duplicates().sort_values(["length", "context"])
        node = {c: n for n, c in enumerate(contexts.itertuples(index=False, name=None))}
        places = pd.MultiIndex.from_frame(contexts).get_indexer(pd.MultiIndex.from_frame(counts[["length", "context"]]))
        nodes, langs = len(node), len(languages)
        seen = np.zeros((nodes, SYMBOLS, langs))
        seen[places, counts["symbol"], counts["lang"]] = counts["times"]
        #: The last row is reached where no longer context is known, and leads to itself.
        self.longer = np.full((nodes + 1, SYMBOLS), nodes, np.int32)
        share = np.empty_like(seen)
        for (length, context), n in node.items():
            shorter = np.full((SYMBOLS, langs), 1 / SYMBOLS)
            if length:
                parent = node[length - 1, context & ((1 << 8 * (length - 1)) - 1)]
                self.longer[parent, context >> 8 * (length - 1)] = n
                shorter = share[parent]
            known, total = seen[n] > 0, seen[n].sum(axis=0)
            kinds = known.sum(axis=0)
            new = np.maximum((shorter * ~known).sum(axis=0), 1e-12)
            escaped = kinds / np.maximum(total + kinds, 1) * shorter / new
            share[n] = np.where(total == 0, shorter, np.where(known, seen[n] / np.maximum(total + kinds, 1), escaped))
        self.cost = -np.log(share.reshape(nodes * SYMBOLS, langs)).astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Length of the text's code in each language."""
        read, total = symbols(text), np.zeros(len(self.languages))
        longer, dead = self.longer.ravel(), len(self.longer) - 1
        for start in range(ORDER, len(read), SLICE):
            end = min(start + SLICE, len(read))
            at = context = np.zeros(end - start, np.int32)
            for back in range(1, ORDER + 1):
                at = longer[at * SYMBOLS + read[start - back : end - back]]
                context = np.where(at == dead, context, at)
            total += self.cost[context * SYMBOLS + read[start:end]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its probability if all were equally likely before."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp(lengths[best] - lengths).sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ContextTrees:
    """Context trees of all languages in ``labelled``; rows without text, letter or language are ignored.

    Each language learns from up to TRAINING_TEXTS different whole texts, chosen by hash.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(text) > 0")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    chosen = rows.select("lang", "hash").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    chosen = small_side(stored(chosen.where(F.col("place") <= TRAINING_TEXTS).select("lang", "hash"), "training-texts"))
    sample = rows.join(chosen, ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")
    grams = sample.mapInPandas(_grams, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    grams = stored(grams, "language-grams")
    languages = sorted(r["lang"] for r in grams.select("lang").distinct().collect())
    if not languages:
        return ContextTrees([], pd.DataFrame({c: np.zeros(0, np.int64) for c in ["length", "context", "symbol", "lang", "times"]}))
    length = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("length")
    counts = grams.select("lang", "times", "gram", length).select(
        "lang", "times", "length", F.expr("gram & 255").alias("symbol"), F.expr("shiftright(gram, 8) & (shiftleft(1L, 8 * length) - 1)").alias("context")
    )
    counts = counts.groupBy("length", "context", "symbol", "lang").agg(F.sum("times").alias("times"))
    # A context is at least as frequent as any longer one that ends with it, so none lacks its endings.
    most = min(CONTEXTS, CODE_LENGTHS // (SYMBOLS * len(languages)) + 1)
    frequent = counts.groupBy("length", "context").agg(F.sum("times").alias("all")).orderBy(F.desc("all"), "length", "context").limit(most)
    counts = counts.join(F.broadcast(frequent.select("length", "context")), ["length", "context"]).toPandas()
    return ContextTrees(languages, counts.assign(lang=counts["lang"].map({name: n for n, name in enumerate(languages)})))


def identify_language(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: the predicted lang and its score from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, and so do all texts if nothing is
    labelled. Equally good languages are decided by name. All rows stay, repeated ones too, and all
    columns but one that is named like ``into``, which is replaced. Empty tables stay empty.
    """
    trees = docs.sparkSession.sparkContext.broadcast(train(labelled, text, lang))

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([trees.value.predict(t) for t in batch], columns=["lang", "score"])

    return docs.withColumn(into, predict(text))
