"""Token IDs in compressed binary files that can be decoded in parallel.

Tokens are coded by a range asymmetric numeral system: a token that fills a share p of the corpus
costs about -log2(p) bits. One static table of token frequencies, counted over all documents, is
shared by all files. Documents are written in ascending order of their ids, in independent
blocks. A block interleaves many coder states (lanes), so that whole rows of tokens are coded at
once, and keeps checkpoints of the states from which its later parts can be decoded alone.

A block: a header (HEADER), for each checkpoint its word position and all lane states, the final
lane states, then 32-bit words. The header holds a CRC-32 of the ids, checked after decoding.
The blocks lie in Parquet files, one row each, with the ids and lengths of their documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedq.llm.storage import stored
from tradedq.llm.tokens import tokenised

END_ID = 2
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)  # states stay between 2^31 and 2^63 and give off 32 bits at a time
HEADER = struct.Struct("<4sBIIIIIQ")  # magic, version, ids, lanes, steps between checkpoints, checkpoints, CRC-32, words
MAGIC, VERSION = b"RANS", 1
BLOCK_IDS, LANES, STEPS_PER_CHECKPOINT = 1 << 18, 512, 256


class FrequencyTable:
    """Shares of 2^SCALE_BITS for each token that occurs."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, counts = tokens[order].astype(np.uint32), counts[order].astype(float)
        room = (1 << SCALE_BITS) - len(tokens)
        if room < 0:
            raise ValueError("more distinct tokens than the table has room for")
        share = 1 + np.floor(counts * (room / max(1.0, counts.sum()))).astype(np.int64)
        if len(share):
            share[share.argmax()] += (1 << SCALE_BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(share), dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    lanes = min(LANES, max(1, len(ids) // STEPS_PER_CHECKPOINT))
    symbols = np.searchsorted(table.tokens, ids)
    states, emitted, words, marks = np.full(lanes, LOWEST), 0, [], []
    scale, half = np.uint64(SCALE_BITS), np.uint64(32)
    for step in reversed(range(-(-len(ids) // lanes))):
        row = symbols[step * lanes : (step + 1) * lanes]
        share, state = table.share[row], states[: len(row)]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        emitted += len(words[-1])
        state = np.where(full, state >> half, state)
        states[: len(row)] = (state // share << scale) + state % share + table.start[row]
        if step and step % STEPS_PER_CHECKPOINT == 0:
            marks.append((emitted, states.copy()))
    saved = b"".join(struct.pack("<Q", emitted - at) + held.astype("<u8").tobytes() for at, held in reversed(marks))
    head = HEADER.pack(MAGIC, VERSION, len(ids), lanes, STEPS_PER_CHECKPOINT, len(marks), zlib.crc32(ids.astype("<u4").tobytes()), emitted)
    return b"".join([head, saved, states.astype("<u8").tobytes(), *(w.tobytes() for w in reversed(words))])


def checkpoints(block: bytes) -> int:
    """Points besides its start from which a block can be decoded."""
    return HEADER.unpack_from(block)[5]


def decode_block(block: bytes, table: FrequencyTable, part: int | None = None) -> np.ndarray:
    """The block's ids, or only those between its checkpoints ``part`` and ``part + 1``."""
    magic, version, count, lanes, every, marks, checksum, emitted = HEADER.unpack_from(block)
    if magic != MAGIC or version != VERSION:
        raise ValueError("not a block of this format")
    size, at = 8 * lanes, HEADER.size
    final = at + marks * (8 + size)
    words = np.frombuffer(block, "<u4", emitted, final + size)
    first, last, position = 0, -(-count // lanes), 0
    if part:
        at += (part - 1) * (8 + size)
        position, final, first = struct.unpack_from("<Q", block, at)[0], at + 8, part * every
    if part is not None:
        last = min(last, (part + 1) * every)
    states = np.frombuffer(block, "<u8", lanes, final).copy()
    ids = np.empty(max(0, min(count, last * lanes) - first * lanes), np.uint32)
    scale, low_bits, half = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1), np.uint64(32)
    for step in range(first, last):
        row = slice((step - first) * lanes, min((step - first + 1) * lanes, len(ids)))
        state = states[: row.stop - row.start]
        slot = state & low_bits
        owner = table.owner[slot]
        ids[row] = table.tokens[owner]
        state = table.share[owner] * (state >> scale) + slot - table.start[owner]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << half | words[position : position + len(low)]
        position += len(low)
        states[: len(state)] = state
    if part is None and zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the block's checksum does not fit its ids")
    return ids


def token_frequencies(encoded: DataFrame) -> FrequencyTable:
    """Count every token of all documents; the result has at most one entry per vocabulary piece."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids, "<u4").astype(np.int64), minlength=len(total))
                found[: len(total)] += total
                total = found
        token = np.flatnonzero(total)
        yield pd.DataFrame({"token": token, "n": total[token]})

    counts = encoded.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    return FrequencyTable(counts["token"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> tuple[DataFrame, FrequencyTable]:
    """Encode all documents in ascending order of ``id`` (null first) and write the blocks.

    ``tokenizer`` is a tokenizers JSON file with a word vocabulary. Each document ends with
    ``end_id``; null texts have that token only. Returns the written table (part, block, first: ids
    before the block in its part, ids_held, doc_ids, lengths, payload) and the frequency table.
    """
    encoded = stored(tokenised(docs, id, text, tokenizer, end_id, keeps_space=False).withColumnRenamed(id, "id"), "token-ids")
    table = token_frequencies(encoded)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        names, texts, size = [], [], 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            held = [len(t) // 4 for t in texts]
            return pd.DataFrame({"part": [part], "block": [block], "first": [first], "ids_held": [len(ids)], "doc_ids": [names], "lengths": [held], "payload": [encode_block(ids, shared.value)]})

        for batch in batches:
            for name, ids_ in zip(batch["id"].astype(object), batch["ids"]):
                names.append(None if pd.isna(name) else name)
                texts.append(ids_)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, first, names, texts, size = block + 1, first + size, [], [], 0
        if texts:
            yield row()

    # Documents that share an id, or have none, lie in the order of their tokens.
    ordered = encoded.repartitionByRange("id", F.xxhash64("ids")).sortWithinPartitions("id", F.xxhash64("ids"))
    kind = docs.schema[id].dataType.simpleString()
    schema = f"part int, block long, first long, ids_held long, doc_ids array<{kind}>, lengths array<long>, payload binary"
    return stored(ordered.mapInPandas(encode, schema), "token-files"), table


def read_token_files(files: DataFrame, table: FrequencyTable, id: str = "doc_id") -> DataFrame:
    """Decode all blocks: one row per document with ``id``, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit)."""
    shared = files.sparkSession.sparkContext.broadcast(table)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, first, names, lengths, payload in batch.itertuples(index=False):
                ids, ends = decode_block(payload, shared.value).astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame({"part": part, "at": first + starts, "id": pd.Series(list(names), dtype=object), "n_tokens": lengths, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    documents = files.select("part", "first", "doc_ids", "lengths", "payload").mapInPandas(decode, f"part int, at long, id {kind}, n_tokens long, ids binary")
    parts = files.groupBy("part").agg(F.sum("ids_held").alias("held"))  # one row per written file
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    parts = F.broadcast(parts.select("part", before.alias("before")))
    return documents.join(parts, "part").select(F.col("id").alias(id), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")
