"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than the window give full windows; what remains of each is rounded up to a
grid of lengths. Shallow combinations of at most three grid lengths that fill the window exactly
are enumerated, and non-negative least squares finds how often to repeat each so that together
they use up the histogram of all remainders. Every task then carries out its share of those
repeats over its own documents. Remainders that no combination takes are packed greedily, cut
where a window is full. Tokens never cross the network, and a repeated task packs the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedq.llm.storage import stored
from tradedq.llm.tokens import tokenised

WINDOW, END_ID = 2048, 1
#: Tokens per step of the length grid.
STEP = 8
#: Tokens that a task holds at once (16 MB) before it packs them; one text may be longer.
BLOCK_TOKENS = 1 << 22
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def combinations(units: int) -> np.ndarray:
    """Every way to fill ``units`` with one, two or three lengths; rows of three, zeros first."""
    found = [(a, b, units - a - b) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1) if a or not b or units - b >= b]
    return np.array(found)


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """x >= 0 that minimises |Ax - h|, from A'A and A'h, by the active-set method."""
    x, active = np.zeros(len(target)), np.zeros(len(target), bool)
    for _ in range(3 * len(target)):
        slope = np.where(active, -np.inf, target - gram @ x)
        best = int(slope.argmax())
        if slope[best] <= tolerance * max(1.0, float(np.abs(target).max())):
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            solved = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[at] = solved
                break
            below = solved <= 0
            old = x[at]
            step = np.min(old[below] / np.maximum(old[below] - solved[below], 1e-300))
            x[at] = old + step * (solved - old)
            active[at[below & (x[at] <= 1e-12)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def recipe(histogram: dict[int, int], units: int) -> list[tuple[tuple[int, ...], float]]:
    """Length combinations and their repeats for a histogram of grid lengths, most used first."""
    counts = np.zeros(units + 1)
    for length, n in histogram.items():
        counts[length] = n
    ways = combinations(units)
    ways = ways[((counts[ways] > 0) | (ways == 0)).all(axis=1)]
    if not len(ways):
        return []
    uses = np.zeros((len(ways), units + 1))
    for part in ways.T:
        np.add.at(uses, (np.arange(len(ways)), part), 1.0)
    uses[:, 0] = 0
    scale = max(1.0, counts.max())
    repeats = non_negative_least_squares(uses @ uses.T, uses @ (counts / scale)) * scale
    order = [int(i) for i in np.argsort(-repeats, kind="stable") if repeats[i] > 0]
    return [(tuple(int(p) for p in ways[i] if p), float(repeats[i])) for i in order]


class Packer:
    """Packs the documents of one task; ``first`` numbers its sequences apart from other tasks'."""

    def __init__(self, plan: list[tuple[tuple[int, ...], float]], total: int, window: int, first: int):
        self.plan, self.total, self.window = plan, total, window
        self.sequence, self.spare, self.used = first, first, window  # no residual window is open yet

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def pack(self, sizes: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """(document's position, start, length, sequence, offset) of every piece."""
        window, rest = self.window, []
        for doc, size in enumerate(sizes):
            for start in range(0, size - window + 1, window):
                yield doc, start, window, self._next(), 0
            if size % window:
                rest.append((doc, size - size % window, size % window))
        by_length: dict[int, list] = {}
        for piece in rest:
            by_length.setdefault(-(-piece[2] // STEP), []).append(piece)
        share = len(rest) / max(1, self.total)
        for parts, repeats in self.plan:
            need = {p: parts.count(p) for p in parts}
            possible = min(len(by_length.get(p, ())) // n for p, n in need.items())
            for _ in range(min(possible, round(repeats * share))):
                sequence, offset = self._next(), 0
                for part in parts:
                    doc, start, length = by_length[part].pop()
                    yield doc, start, length, sequence, offset
                    offset += length
        for length in sorted(by_length, reverse=True):
            for piece in by_length[length]:
                yield from self._fill(*piece)

    def _fill(self, doc: int, start: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Put a leftover piece into the open window; cut it where the window is full."""
        while length:
            if self.used == self.window:
                self.spare, self.used = self._next(), 0
            taken = min(length, self.window - self.used)
            yield doc, start, taken, self.spare, self.used
            self.used, start, length = self.used + taken, start + taken, length - taken


def pack_sequences(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: ``id``, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, and ids (little-endian unsigned 32-bit token IDs of the piece).

    ``tokenizer`` is a tokenizers JSON file with a byte-level vocabulary. Each document ends with
    ``end_id``; a null text has that token only. Every token lies in exactly one piece, and the
    pieces of a sequence follow each other without gaps from offset 0; what is left of the
    ``window`` is padding. Rows that repeat an id, or have none, are packed as documents of
    their own. Other columns are left out. An empty table gives an empty result.
    """
    tokens = tokenised(docs, id, text, tokenizer, end_id, keeps_space=True)
    tokens = stored(tokens.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")), "token-ids")
    units = window // STEP
    unit = F.ceil(F.col("n_tokens") % window / STEP).cast("int")
    histogram = {r[0]: r[1] for r in tokens.groupBy(unit.alias("unit")).count().where("unit > 0").collect()}
    plan, total = recipe(histogram, units), sum(histogram.values())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(plan, total, window, TaskContext.get().partitionId() << 40)

        def packed(block: list[pd.DataFrame]) -> pd.DataFrame:
            held = pd.concat(block, ignore_index=True)
            sizes = (held["ids"].map(len) // 4).tolist()
            at = list(packer.pack(sizes))
            ids = [held["ids"].iat[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in at]
            pieces = pd.DataFrame(at, columns=["doc", "start", "length", "sequence_id", "offset"])
            pieces["ids_crc32"] = [zlib.crc32(x) for x in ids]
            pieces["doc_tokens"] = [sizes[d] for d in pieces["doc"]]
            pieces["ids"] = ids
            pieces[id] = held[id].take(pieces["doc"]).array
            return pieces.drop(columns="doc")

        block, size = [], 0
        for batch in batches:
            ends = np.cumsum(batch["ids"].map(len).to_numpy() // 4)
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends // BLOCK_TOKENS)) + 1):
                if len(part):
                    block.append(batch.iloc[part])
                    size += sum(map(len, block[-1]["ids"])) // 4
                if size >= BLOCK_TOKENS:
                    yield packed(block)
                    block, size = [], 0
        if block:
            yield packed(block)

    kind = docs.schema[id].dataType.simpleString()
    return tokens.select(id, "ids").mapInPandas(pack, f"`{id}` {kind}, {PIECE}, ids binary")
