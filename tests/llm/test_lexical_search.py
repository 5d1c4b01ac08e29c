"""Ranked search against a plain statement of its scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import documents, sentence
from tradedq.llm import lexical_search
from tradedq.llm.lexical_search import nra, rank_documents, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, searches, k=10):
    held = [(r.doc_id, terms(r.text)) for r in docs if terms(r.text)]
    documents, words = len(held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    ranked = []
    for search, text in searches:
        scores = []
        for doc, counts in held:
            m = 10 + 90 * counts.total() * documents // words
            adds = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t]]
            if sum(adds) > 0:
                scores.append((-sum(adds), doc is None, doc or 0, doc))
        ranked += [(search, place + 1, doc, -score) for place, (score, _, _, doc) in enumerate(sorted(scores)[:k])]
    return Counter(ranked)


def test_terms():
    text = "Ab-aB É é\x85x\x7f9_9 y İ"
    assert {t.decode(): n for t, n in term_counts(text).items()} == terms(text)
    assert not term_counts(None) and not term_counts(" \n.,")


@pytest.mark.parametrize("seed", range(20))
def test_reading_from_the_top_finds_all_best_documents(seed, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_BLOCK", 2)
    pick = np.random.default_rng(seed)
    adds = pick.integers(0, 6, (7, 300)) * pick.integers(0, 2, (7, 300))  # many ties
    lists = [(order := np.argsort(-row, kind="stable")[: (row > 0).sum()], row[order]) for row in adds]
    total = adds.sum(axis=0)
    docs, scores = nra(lists, 300, 10)
    least = np.sort(total)[-10]
    assert set(docs) == set(np.flatnonzero(total >= max(1, least))) and (scores == total[docs]).all()
    assert len(nra(lists, 300, 10, total.max() + 1)[0]) == 0


def test_ranks_equal_a_plain_statement(spark, monkeypatch):
    pick = random.Random(5)
    texts = [sentence(pick.randrange(40), pick.randrange(1, 30)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(documents(spark).select("doc_id", "text"))
    # Made-up searches: repeated words, no words, null, and a repeated row.
    searches = [(n, " ".join(pick.choices(" ".join(texts).split(), k=8))) for n in range(12)] + [(20, None), (21, "..."), (22, "É ß ab no ID"), (None, texts[0]), (3, None)]
    table = spark.createDataFrame(searches, "item_id int, text string")
    want = expected(docs.collect(), searches)
    assert Counter(tuple(r) for r in rank_documents(docs, table).collect()) == want
    monkeypatch.setattr(lexical_search, "SEARCHES_AT_ONCE", 5)
    assert Counter(tuple(r) for r in rank_documents(docs.repartition(7), table).collect()) == want


def test_empty_tables(spark):
    docs, searches = documents(spark), spark.createDataFrame([("q", "more")], "item_id string, text string")
    for found in (rank_documents(docs.limit(0), searches), rank_documents(docs, searches.limit(0))):
        assert found.count() == 0 and found.columns == ["item_id", "rank", "doc_id", "score"]
