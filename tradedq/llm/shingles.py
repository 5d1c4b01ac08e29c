"""Character shingles of many texts at once: MinHash bands, odd sketches and exact similarities.

The texts of an Arrow batch are laid out as one array of code points, in blocks of bounded length.
The hashes of all runs of SHINGLE_CHARS characters then come from a few array operations, and one
sort puts them in order, text by text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

SHINGLE_CHARS = 5
#: Bands per text and hashes per band. Texts of similarity 0.8 meet with probability 0.99 or more,
#: short ones too: where one hash in five differs, some four in a row always agree.
BANDS = 16, 4
#: 64-bit words per odd sketch.
SKETCH_WORDS = 4
#: A shingle's key holds its text's place in the block above these bits and its hash in them.
HASH_BITS = 52
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
#: Most texts in a block, and characters after which a block ends.
BLOCK_TEXTS, BLOCK_CHARS = 1 << (64 - HASH_BITS), 1 << 20
#: The sketch of a text: its number of different shingles and the words of its odd sketch.
SKETCH = ["size", *[f"w{w}" for w in range(SKETCH_WORDS)]]
SIGNATURE = StructType().add("bands", ArrayType(LongType()))
for column in SKETCH:
    SIGNATURE.add(column, LongType())
#: Stands between texts; no character has this code.
GAP = 0x110000


def blocks(*columns: Sequence[str]) -> Iterator[slice]:
    """Consecutive rows whose texts fit into a block; a longer text has a block of its own."""
    start = chars = 0
    for row, texts in enumerate(zip(*columns, strict=True)):
        length = sum(map(len, texts))
        if row > start and (row - start == BLOCK_TEXTS or chars + length > BLOCK_CHARS):
            yield slice(start, row)
            start, chars = row, 0
        chars += length
    if len(columns[0]) > start:
        yield slice(start, len(columns[0]))


def shingle_keys(texts: Sequence[str]) -> np.ndarray:
    """Sorted keys of the different shingles of each text of a block; a shorter text is one shingle."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    gap = "\0" * SHINGLE_CHARS
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum(lengths + SHINGLE_CHARS) - SHINGLE_CHARS
    codes[(ends[:, None] + np.arange(SHINGLE_CHARS)).ravel()] = GAP
    hashes = codes[: 1 - SHINGLE_CHARS].copy()
    for i in range(1, SHINGLE_CHARS):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[i : len(hashes) + i]
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes >>= np.uint64(64 - HASH_BITS)
    counts = np.maximum(lengths - SHINGLE_CHARS + 1, 1)
    before = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(ends - lengths - before, counts)
    keys = hashes[at] | np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(HASH_BITS), counts)
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def rows_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def band_sums(keys: np.ndarray, texts: int) -> np.ndarray:
    """One key per text and band: the sum of the first hashes from the band's start on.

    Bands start at equal steps of the hash range and continue at the lowest hash behind the last, so
    short texts fill theirs too. A sum does not tell where its band starts, so equal runs of hashes
    meet in any band.
    """
    count, length = BANDS
    sizes = np.bincount(rows_of(keys), minlength=texts)[:, None]
    first = np.cumsum(sizes)[:, None] - sizes
    starts = np.arange(count, dtype=np.uint64) * np.uint64((1 << HASH_BITS) // count)
    begin = np.searchsorted(keys, (np.arange(texts, dtype=np.uint64) << np.uint64(HASH_BITS))[:, None] | starts) - first
    return sum(keys[first + (begin + i) % sizes] & HASH_MASK for i in range(length)).view(np.int64)


def odd_words(keys: np.ndarray, texts: int) -> np.ndarray:
    """The odd sketch of each text: one bit per hash value, flipped by every shingle that has it."""
    bits = 64 * SKETCH_WORDS
    flips = np.bincount(rows_of(keys) * bits + (keys % np.uint64(bits)).astype(np.int64), minlength=texts * bits)
    return np.packbits((flips & 1).astype(np.uint8).reshape(texts, bits), axis=1).view(np.int64)


@F.pandas_udf(SIGNATURE)
def signature(texts: pd.Series) -> pd.DataFrame:
    """Band keys, number of different shingles and odd sketch of each text."""
    texts, bands, rest = texts.tolist(), [], [np.empty((0, len(SKETCH)), np.int64)]
    for block in blocks(texts):
        count = block.stop - block.start
        keys = shingle_keys(texts[block])
        bands += list(band_sums(keys, count))
        rest.append(np.column_stack([np.bincount(rows_of(keys), minlength=count), odd_words(keys, count)]))
    found = pd.DataFrame(np.concatenate(rest), columns=SKETCH)
    found.insert(0, "bands", pd.Series(bands, dtype=object))
    return found


@F.pandas_udf(DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of all different shingles of two texts that both have."""
    left, right, found = left.tolist(), right.tolist(), [np.empty(0)]
    for block in blocks(left, right):
        count = block.stop - block.start
        keys = np.concatenate([shingle_keys(left[block]), shingle_keys(right[block])])
        keys.sort()
        both = np.bincount(rows_of(keys[1:][keys[1:] == keys[:-1]]), minlength=count)
        found.append(both / (np.bincount(rows_of(keys), minlength=count) - both))
    return pd.Series(np.concatenate(found))


def slot_counts(slots: int):
    """For ``mapInPandas`` over one text column: (slot, count), how many shingles have each hash modulo ``slots``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            texts = batch.iloc[:, 0].tolist()
            for block in blocks(texts):
                total += np.bincount((shingle_keys(texts[block]) % np.uint64(slots)).astype(np.int64), minlength=slots)
        yield pd.DataFrame({"slot": np.flatnonzero(total), "count": total[total > 0]})

    return count


def rarest(text: str, steps: np.ndarray, share: float) -> Column:
    """The given share (and one more) of a text's shingles, lowest in ``steps`` by slot first.

    The order is the same for all texts, as shingles of one step are ordered by hash.
    """

    @F.pandas_udf(ArrayType(LongType()))
    def tokens(texts: pd.Series) -> pd.Series:
        texts, found = texts.tolist(), []
        for block in blocks(texts):
            keys = shingle_keys(texts[block])
            hashes = keys & HASH_MASK
            ranked = (steps[(keys % np.uint64(len(steps))).astype(np.int64)].astype(np.int64) << HASH_BITS) | hashes.astype(np.int64)
            ends = np.cumsum(np.bincount(rows_of(keys), minlength=block.stop - block.start))
            found += [np.sort(part)[: int(len(part) * share + 1e-9) + 1] for part in np.split(ranked, ends[:-1])]
        return pd.Series(found, dtype=object)

    return tokens(text)
