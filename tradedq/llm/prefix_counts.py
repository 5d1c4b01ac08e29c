"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair tokens have the property that a prefix's last token leaves a shorter prefix whose
tokens stay the same. So the tokens of a text's first ``j`` characters follow from a table: try
each vocabulary piece that ends at ``j`` and take the one that the model would still keep apart
from the last token before it. One pass fills the table for all prefixes. No piece continues
over a space or from letters to signs, so each run of these is solved once and remembered, and
runs that begin alike share the part of the table that covers their common beginning.

The result is kept as one signed byte per character (how the count changes there). Its running
sum answers what a truncated text costs and how much text fits a budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: Word beginnings and token pairs remembered per Python worker before each memory is emptied.
REMEMBERED = 400_000
#: Words remembered per Python worker before those not used lately are forgotten.
REMEMBERED_WORDS = 200_000
#: Longest word beginning that is remembered; later characters of longer words are solved each time.
SHARED = 24
#: Characters at a piece's end that tell how long it can be at most.
ENDING = 3


def word_pattern(vocabulary: set[str]) -> re.Pattern:
    """Cuts a text before its spaces, and where no piece of the vocabulary can continue.

    Characters that share a piece, directly or by way of others, are of one kind. The largest
    kind, mostly the letters, is told apart from everything else.
    """
    kinds: list[set[str]] = []
    for together in {frozenset(piece) - {SPACE} for piece in vocabulary}:
        joined = [k for k in kinds if not k.isdisjoint(together)]
        kinds = [k for k in kinds if k.isdisjoint(together)] + [set(together).union(*joined)]
    letters = "".join(map(re.escape, sorted(max(kinds, key=len))))
    return re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{SPACE}{letters}]+|{SPACE}+")


class PrefixCounter:
    """Counts the tokens of every prefix as a SentencePiece byte-pair model would."""

    def __init__(self, model: bytes):
        settings = ModelProto.FromString(model)
        settings.normalizer_spec.add_dummy_prefix = False  # tokens are compared without a leading space
        self.model = sentencepiece.SentencePieceProcessor(model_proto=settings.SerializeToString())
        special = lambda i: self.model.IsControl(i) or self.model.IsUnknown(i) or self.model.IsByte(i) or self.model.IsUnused(i)
        self.vocabulary = {self.model.IdToPiece(i) for i in range(self.model.GetPieceSize()) if not special(i)}
        if any(SPACE in p.lstrip(SPACE) for p in self.vocabulary):
            raise ValueError("the vocabulary has pieces that continue over a space")
        self.cut = word_pattern(self.vocabulary).findall
        self.reach: dict[str, int] = {}  # length of the longest piece with each ending
        for piece in self.vocabulary:
            self.reach[piece[-ENDING:]] = max(len(piece), self.reach.get(piece[-ENDING:], ENDING - 1))
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.beginnings: dict[str, bytes] = {}  # the table's two columns, up to the end of each

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Whether the model keeps two neighbouring tokens as they are."""
        if left is None:
            return True
        pair = left, right
        if (known := self.apart.get(pair)) is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            known = self.apart[pair] = self.model.encode(left + right, out_type=str) == [left, right]
        return known

    def prefixes(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, ... characters of ``word``."""
        vocabulary, apart, reach, known = self.vocabulary, self.apart, self.reach, self.beginnings
        shared = min(len(word), SHARED)
        while shared and word[:shared] not in known:
            shared -= 1
        table = list(known[word[:shared]]) if shared else [0, 0]
        counts, lengths = table[: shared + 1], table[shared + 1 :]  # lengths: of the last token, 0 for a character's bytes
        for end in range(shared + 1, len(word) + 1):
            count = length = 0
            for start in range(max(0, end - reach.get(word[max(0, end - ENDING) : end], ENDING - 1)), end):  # one fits; it is mostly long
                piece = word[start:end]
                if piece in vocabulary:
                    last = word[start - lengths[start] : start] if lengths[start] else None
                    if apart.get((last, piece)) or self._stay_apart(last, piece):
                        count, length = counts[start] + 1, end - start
                        break
            else:  # a character outside the vocabulary becomes its bytes
                count = counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            counts.append(count)
            lengths.append(length)
            if end <= SHARED:
                known[word[:end]] = bytes(counts + lengths)
        if len(known) > REMEMBERED:
            known.clear()
        return counts

    def _changes(self, word: str) -> bytes:
        counts = self.prefixes(word)
        return bytes([after - before & 255 for before, after in pairwise(counts)])

    def changes(self, text: str | None) -> bytes:
        """One signed byte per character: the prefix that it ends has so many more tokens."""
        if not text:
            return b""
        words, known, older = self.cut(SPACE + text.replace(" ", SPACE)), self.words, self.older
        for word in set(words).difference(known):
            known[word] = older.get(word) or self._changes(word)
        found = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int8)
        if len(known) > REMEMBERED_WORDS:
            self.words, self.older = {}, known
        head = np.array([found[0] + found[1]], np.int8)  # the model puts a space before each text
        return head.tobytes() + found[2:].tobytes()


@lru_cache(maxsize=1)
def prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_prefixes(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, n_bytes, n_tokens and changes (a signed byte per character).

    ``model`` is a SentencePiece byte-pair file that keeps texts as they are but for spaces. Null
    and empty texts have no bytes, tokens or changes. Rows that repeat an id are counted each;
    other columns are left out. An empty table gives an empty result.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, changes binary")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(shared.value)
        for batch in texts:
            changes = [counter.changes(t) for t in batch]
            totals = [int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes]
            yield pd.DataFrame({"n_tokens": totals, "changes": changes})

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col(id), size, count(text).alias("counted")).select(id, "n_bytes", "counted.*")


@F.pandas_udf(LongType())
def _tokens_within(changes: pd.Series, characters: pd.Series) -> pd.Series:
    return pd.Series([int(np.frombuffer(c[: max(0, n)], np.int8).sum(dtype=np.int64)) for c, n in zip(changes, characters)], dtype="int64")


@F.pandas_udf(LongType())
def _characters_within(changes: pd.Series, budget: pd.Series) -> pd.Series:
    def longest(c: bytes, most: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(c, np.int8), dtype=np.int64) <= most)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([longest(c, n) for c, n in zip(changes, budget)], dtype="int64")


def tokens_within(changes: Column | str, characters: int) -> Column:
    """Exact token count of a text cut after so many characters."""
    return _tokens_within(changes, F.lit(characters).cast("long"))


def characters_within(changes: Column | str, budget: int) -> Column:
    """Length of the longest prefix that takes at most ``budget`` tokens."""
    return _characters_within(changes, F.lit(budget).cast("long"))
