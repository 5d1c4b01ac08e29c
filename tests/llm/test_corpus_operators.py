"""Operators that compare or arrange documents, against brute force and round trips."""

import random
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tests.llm.texts import SCHEMA, documents, sentence
from tradedq.llm import line_dedup
from tradedq.llm.components import connected_components
from tradedq.llm.exact_dedup import exact_duplicates
from tradedq.llm.line_dedup import dedup_lines, line_links, may_be_similar
from tradedq.llm.mixing import fit_budget, mix_sources, target_sizes
from tradedq.llm.packing import WINDOW, pack_sequences
from tradedq.llm.shingles import signature
from tradedq.llm.shingles import similarity as shingle_similarity
from tradedq.llm.simhash import fingerprint_links, near_duplicates
from tradedq.llm.storage import SHUFFLE_CLEANUP, stored
from tradedq.llm.token_files import FrequencyTable, checkpoints, decode_block, encode_block, read_token_files, write_token_files
from tradedq.llm.tokens import tokenizer_file


def components(nodes, near):
    """Smallest node reachable from each node, by plain search."""
    found = {}
    for first in sorted(nodes):
        todo = [first] if first not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = first
                todo += [other for other in nodes if other not in found and near(node, other)]
    return found


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 140)] + [(7, 7), (None, 3), (300, 200)]
    frame = spark.createDataFrame(links, "a long, b long")
    known = {(a, b) for a, b in links if a is not None} | {(b, a) for a, b in links}
    expected = components({n for pair in known for n in pair if n is not None}, lambda a, b: (a, b) in known)
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == {n: c for n, c in expected.items() if n != c}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_exact_duplicates(spark):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark)).collect()}
    assert {(0, 1, 2, False), (1, 1, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 2, True), (None, None, 1, True)} <= rows
    assert exact_duplicates(documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprints_link_up_to_the_distance(spark, max_bits):
    random = np.random.default_rng(4)
    seeds = [int(x) for x in random.integers(-(2**63), 2**63 - 1, 12)]
    flip = lambda x: int(np.int64(x) ^ np.int64(np.uint64(1) << np.uint64(random.integers(64))))
    prints = sorted({0, -1} | {y for s in seeds for y in (s, flip(s), flip(flip(s)), flip(flip(flip(s))))})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {p: found.get(p, p) for p in prints} == components(set(prints), near)


def test_near_duplicate_documents(spark):
    rows = {r.doc_id: r.component_id for r in near_duplicates(documents(spark)).collect()}
    assert [rows[n] for n in (0, 1, 2, 4, 5, 7, None)] == [0, 0, 0, 4, 4, 7, None]
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def test_line_dedup_keeps_the_first_of_similar_lines(spark):
    line, other = sentence(1, 60), sentence(2, 60)
    texts = [(1, f"{line}\n\n{other}"), (2, line.replace("a", "a", 1) + " end\nshort"), (3, f"{sentence(3, 20)}\n{other}\n{other}"), (4, None), (5, ""), (6, "short")]
    docs = spark.createDataFrame([(n, t, "", "x", "y") for n, t in texts], SCHEMA)
    kept = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert kept == {1: f"{line}\n\n{other}", 2: "short", 3: sentence(3, 20), 4: None, 5: "", 6: ""}
    assert dedup_lines(docs).columns == docs.columns
    assert dedup_lines(documents(spark)).count() == 12 and dedup_lines(docs.limit(0)).count() == 0


def similarity(a, b):
    a, b = ({x[i : i + 5] for i in range(max(1, len(x) - 4))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_similar_lines_share_a_band(spark):
    """Short and long lines with a few characters changed anywhere, against their exact similarity."""
    draw, pairs = random.Random(3), []
    while len(pairs) < 1500:
        left = sentence(draw.random(), draw.choice([2, 3, 5, 8, 12, 20, 60]))
        at = [draw.randrange(len(left)) for _ in range(draw.randint(1, 6))]
        right = "".join("z" if i in at else c for i, c in enumerate(left))
        if 0.8 <= similarity(left, right) < 0.9:
            pairs.append((left, right))
    lines = spark.createDataFrame([(n, line) for n, pair in enumerate(pairs) for line in pair], "pair long, line string")
    bands = defaultdict(list)
    for r in lines.select("pair", signature("line").bands.alias("bands")).collect():
        bands[r.pair].append(set(r.bands))
    assert sum(not a.isdisjoint(b) for a, b in bands.values()) >= 0.99 * len(pairs)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {block for block in disk.getAllBlocks().mkString(" ").split() if block.startswith("shuffle_")}
    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    assert len(stored(spark.range(1000).groupBy(F.col("id") % 7).count(), "sevenths").collect()) == 7
    for _ in range(50):  # Spark deletes them in the background
        if shuffles() <= before:
            break
        time.sleep(0.2)
    assert shuffles() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_line_dedup_stores_less_than_the_texts(spark, scratch):
    draw = random.Random(6)
    texts = ["\n".join(f"{draw.getrandbits(400):0100x}" for _ in range(200)) for _ in range(100)]
    spark.conf.set("spark.tradedq.outputDir", scratch)
    try:
        left = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.tradedq.outputDir")
    assert {r.doc_id: r.text for r in left} == dict(enumerate(texts))
    assert sum(file.stat().st_size for file in Path(scratch).rglob("*.parquet")) < sum(map(len, texts)) / 2


def test_lines_compared_in_passes_keep_all_links(spark, monkeypatch):
    draw = random.Random(7)
    lines = [f"{draw.getrandbits(400):0100x}" for _ in range(40)]
    docs = spark.createDataFrame([(n, line + end) for n, end in enumerate(["", " a", " b"]) for line in lines], "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "PAIRS_AT_ONCE", 10)
    assert sorted(r.text for r in dedup_lines(docs).collect() if r.text) == sorted(lines)


@pytest.mark.parametrize("count, small_group", [(250, line_dedup.SMALL_GROUP), (120, 8)])
def test_lines_close_to_the_threshold_are_joined_as_by_brute_force(spark, monkeypatch, count, small_group):
    """Many variants of one line, most of them not quite similar to each other, in small and in large groups."""
    monkeypatch.setattr(line_dedup, "SMALL_GROUP", small_group)
    draw, base = random.Random(9), sentence(1, 60).split()
    lines = {" ".join(sentence(draw.random(), 1) if draw.random() < 0.07 else w for w in base) for _ in range(count)}
    docs = spark.createDataFrame([(line,) for line in sorted(lines)], "text string")
    named = docs.select("text", F.xxhash64("text").alias("name"))
    names = {r.name: r.text for r in named.collect()}
    links = line_links(docs, "text", stored(named.select("name", signature("text").alias("signature")), "signatures"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    expected = components(set(names), lambda a, b: similarity(names[a], names[b]) >= 0.8)
    assert len(set(expected.values())) > 10
    assert {n: found.get(n, n) for n in names} == expected


def test_source_targets_and_budgets(spark):
    targets = target_sizes({"a": 100, "b": 1000, "c": 10, None: 300})
    assert targets["a"] == 300 and targets["c"] == 30 and sum(targets.values()) == pytest.approx(1410)
    lengths, counts = np.array([3, 7, 50, 1000]), np.array([5, 100, 2000, 30])
    for budget in (0, 3, 5000, 99_999, 10**7):
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= min(budget, (lengths * counts).sum()) - (taken * lengths).sum() <= 2
    docs = spark.createDataFrame([(n, sentence(n, 20 + n % 30), "abc"[n % 3], "", "") for n in range(300)] + [(None, None, None, "", "")], SCHEMA)
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect())) and len(rows) == 301
    taken = defaultdict(int)
    for r in rows:
        taken[r.row.source, r.target] += r.size * r.repeats
    assert all(abs(t - target) <= 20 for (_, target), t in taken.items()) and max(r.repeats for r in rows) <= 3
    assert mix_sources(documents(spark)).count() == 12 and mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("short", [[], [20_000]])
def test_budgets_are_filled_by_very_long_documents(short):
    lengths = np.array(short + [100_000 + 1000 * n for n in range(10)])
    taken = fit_budget(lengths, np.ones(len(lengths), np.int64), 110_000)
    assert (taken * lengths).sum() == 109_000


def test_packed_pieces_hold_every_token_once(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = documents(spark).dropDuplicates(["doc_id"])
    expected = {r.doc_id: Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(pack_sequences(docs, path).collect(), key=lambda r: r.start):
        assert len(found[r.doc_id]) == r.start and len(r.ids) == 4 * r.length
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == expected
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= WINDOW
    assert pack_sequences(docs.limit(0), path).count() == 0


def test_blocks_decode_whole_and_from_checkpoints():
    random = np.random.default_rng(1)
    for size in (1, 63, 5000, 200_000):
        ids = (random.zipf(1.3, size) % 49_000).astype(np.uint32)
        table = FrequencyTable(*np.unique(ids.astype(np.int64), return_counts=True))
        block = encode_block(ids, table)
        assert (decode_block(block, table) == ids).all()
        parts = [decode_block(block, table, n) for n in range(checkpoints(block) + 1)]
        assert (np.concatenate(parts) == ids).all()
    with pytest.raises(ValueError):
        decode_block(block[:-4] + b"\0\1\2\3", table)


def test_token_files_round_trip(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs, start = documents(spark), 0
    rows = sorted(read_token_files(*write_token_files(docs, path)).collect(), key=lambda r: r.start)
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    for r, doc in zip(rows, expected, strict=True):
        ids = Tokenizer.from_file(path).encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    assert read_token_files(*write_token_files(docs.limit(0), path)).count() == 0


def test_sketches_pass_all_similar_lines(spark):
    """Random words with some exchanged: no pair that is similar enough may be ruled out by its sketches."""
    draw = random.Random(5)
    pairs = []
    for n in range(300):
        left = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(3, 150))]
        changed = draw.choice([0.02, 0.05, 0.5])
        pairs.append((2 * n, " ".join(left), 2 * n + 1, " ".join("new" if draw.random() < changed else w for w in left)))
    df = spark.createDataFrame(pairs, "a long, left string, b long, right string")
    compared = df.select(shingle_similarity("left", "right").alias("similarity"), signature("left").alias("x"), signature("right").alias("y"))
    rows = compared.select("similarity", "x.size", may_be_similar("x", "y").alias("passes")).collect()
    assert all(r.passes for r in rows if r.similarity >= 0.8)
    assert not any(r.passes for r in rows if r.similarity < 0.3 and r.size < 300)  # longer lines fill their sketches


@pytest.mark.parametrize(
    "lengths, counts, budget, least",
    [([40_000, 70_000, 75_000], [1, 1, 1], 110_000, 110_000), ([40_000, 70_000, 75_000], [1000] * 3, 20_000_123, 20_000_000), ([100_000, 109_000], [5, 5], 110_000, 109_000), ([1, 90_000], [3, 9], 180_002, 180_002)],
)
def test_budgets_are_fitted_with_very_long_documents(lengths, counts, budget, least):
    taken = fit_budget(np.array(lengths), np.array(counts), budget)
    assert (taken >= 0).all() and (taken <= counts).all() and least <= (taken * lengths).sum() <= budget


def test_blank_lines_of_any_white_space_stay(spark):
    text = "First paragraph of the text.\r\n\r\nSecond paragraph, which differs.\r\n\t\r\nThird."
    docs = spark.createDataFrame([(1, text), (2, "Other words.\r\n\r\nAnd some more of them.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {r.doc_id: r.text for r in docs.collect()}
