"""Token IDs of whole texts, with the tokens of each word remembered.

The vocabularies used here never merge across white space, so a text's tokens are those of its
white-space separated pieces in a row. Pieces repeat, so remembering a piece's tokens saves
most of the tokenizer's work. A new piece is cut where the tokenizer itself would cut it, since its
word is often known without the punctuation, and what is left goes straight to the model. Texts
where any of this could differ (they hold one of the tokenizer's special strings or a control
character that only some libraries count as white space) are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

#: Pieces remembered per Python worker before those not used lately are forgotten; some 100 MB.
REMEMBERED = 250_000
#: Rows whose texts and tokens are held as Python objects at a time.
ROWS_AT_ONCE = 256
#: What leads a piece: a byte-level vocabulary keeps white space, a word vocabulary drops it.
SPACED = re.compile(r"\s+(?!\S)| ?\S+|\s+")
ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Where byte-level tokenizers cut, unless their file says otherwise.
BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for ASCII texts, in half the time.
ASCII_CUTS = re.compile(BYTE_LEVEL_CUTS.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)

#: The character by which byte-level vocabularies write a space; other printable ASCII stands for itself.
BYTE_LEVEL_SPACE = "\u0120"


def cutting_steps(definition: str) -> list[dict]:
    """What the tokenizer does with a normalised text before it looks for tokens."""
    steps = json.loads(definition).get("pre_tokenizer") or {}
    return steps.get("pretokenizers") or [steps]


def cuts(definition: str) -> str | None:
    """The pattern of the parts into which the tokenizer cuts a text before it looks for tokens."""
    first = cutting_steps(definition)[0]
    if first.get("type") == "ByteLevel" and first.get("use_regex", True):
        return BYTE_LEVEL_CUTS
    return first["pattern"].get("Regex") if first.get("type") == "Split" and first.get("invert") else None


def only_maps_bytes(definition: str) -> bool:
    """Whether the cut parts reach the model unchanged but for the characters that stand for their bytes."""
    first, *others = cutting_steps(definition)
    last = others[0] if others else first
    once = len(others) < 2 and not (others and last.get("use_regex", True))
    return once and last.get("type") == "ByteLevel" and not last.get("add_prefix_space", True)


class WordMemo:
    """Encodes texts with a tokenizers model; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, definition: str, keeps_space: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([*special, ODD_SPACE.pattern]), re.IGNORECASE)
        # Most texts lack even the first characters of these, which is found out faster.
        starts = {c for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content[:1].lower() + t.content[:1].upper()}
        self.suspect = re.compile(f"[{''.join(map(re.escape, sorted(starts)))}\x1c-\x1f]")
        self.pieces = SPACED.findall if keeps_space else str.split
        pattern = cuts(definition)
        self.parts = regex.compile(pattern).findall if pattern else lambda piece: [piece]
        self.model = self.tokenizer.model if pattern and only_maps_bytes(definition) else None
        self.normalizer = self.tokenizer.normalizer
        # Texts that reach the cut unchanged need not be cut at white space first.
        self.cut_at_once = keeps_space and not self.normalizer and pattern == BYTE_LEVEL_CUTS
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of a part that needs no further cut; the tokenizer's other steps take longer than its model."""
        if self.model and part.isascii() and part.isprintable():
            ids = [token.id for token in self.model.tokenize(part.replace(" ", BYTE_LEVEL_SPACE))]
            return struct.pack(f"<{len(ids)}I", *ids)
        return self._ids(part)

    def _remember(self, piece: str, encode) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece)
            self.known[piece] = ids = encode(piece) if ids is None else ids
        return ids

    def _piece(self, piece: str) -> bytes:
        normal = self.normalizer.normalize_str(piece) if self.normalizer else piece
        parts = self.parts(normal)
        if len(parts) > 1:
            return b"".join([self._remember(part, self._part) for part in parts])
        return self._part(parts[0]) if parts else self._ids(piece)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.suspect.search(text) and self.whole.search(text):
            return self._ids(text)
        if self.cut_at_once:
            pieces, encode = (ASCII_CUTS.findall if text.isascii() else self.parts)(text), self._part
        else:
            pieces, encode = self.pieces(text), self._piece
        ids = list(map(self.known.get, pieces))
        for place, found in enumerate(ids):
            if found is None:
                ids[place] = self._remember(pieces[place], encode)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return b"".join(ids)


@lru_cache(maxsize=2)
def word_memo(definition: str, keeps_space: bool) -> WordMemo:
    """One encoder per Python worker, kept between its tasks."""
    return WordMemo(definition, keeps_space)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def definition(path: str) -> str:
    """The tokenizer's JSON, read where the job starts, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenised(docs: DataFrame, id: str, text: str, tokenizer: str, end_id: int, keeps_space: bool) -> DataFrame:
    """``id`` and ids (little-endian unsigned 32-bit) of each document, with ``end_id`` behind its tokens."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    fields = StructType().add(id, docs.schema[id].dataType).add("ids", BinaryType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo(vocabulary.value, keeps_space)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = pa.array([memo.encode(t.as_py()) + end for t in rows.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], names=fields.names)

    return docs.select(id, text).mapInArrow(encode, fields)
