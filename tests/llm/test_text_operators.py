"""Operators that judge or count single texts, against plain statements of their results."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tests.llm.texts import SCHEMA, documents, sentence
from tradedq.llm.licenses import TEMPLATES, scan_licenses
from tradedq.llm.prefix_counts import PrefixCounter, characters_within, count_prefixes, tokens_within, word_pattern
from tradedq.llm.quality import judge_quality, repeated_words, text_counts
from tradedq.llm.queries import token_files
from tradedq.llm.tokens import WordMemo, definition, tokenizer_file
from tradedq.llm.url_reputation import filter_urls


@pytest.mark.parametrize("text", ["a b c a b c", "x " * 9, "a b c d", "", "a b c x a b c b c x", sentence(3, 40) * 2])
def test_repeated_words_mark_every_window_found_twice(text):
    words, covered = text.split(), set()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    for i, window in enumerate(windows):
        if Counter(windows)[window] > 1:
            covered |= {i, i + 1, i + 2}
    assert repeated_words(text.encode().split()) == len(covered)


def test_text_counts():
    assert text_counts("Ab é!\nAb é!\n \n#x |") [:5] == (6, 11, 2, 1, 0)
    assert text_counts(None) == (0,) * 8


def test_quality_rejects_symbols_and_keeps_clean_text(spark):
    clean = [(n, sentence(n, 60 + n), "a", "", "") for n in range(120)]
    junk = [(1000 + n, re.sub(" ", "$$$ ", sentence(n, 60 + n)), "a", "", "") for n in range(40)]
    docs = spark.createDataFrame(clean + junk, SCHEMA)
    labels = spark.createDataFrame([(n, int(n < 1000)) for n in [*range(80), *range(1000, 1020)]] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("judged.kept").collect()}
    assert kept == set(range(120))
    odd = judge_quality(documents(spark), labels.limit(0), into="kept")  # no labels: only the base rules reject
    assert odd.where("kept.kept").count() == 6 and odd.count() == 12
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_prefix_counts_equal_the_library(spark):
    docs, model = documents(spark), tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = Counter((r.doc_id, len(library.encode(r.text or ""))) for r in docs.collect())
    counted = count_prefixes(docs, model)
    assert Counter((r.doc_id, r.n_tokens) for r in counted.collect()) == texts
    text = sentence(2, 300)
    row = counted.where("doc_id = 7").select("changes", tokens_within("changes", 100).alias("cut"), characters_within("changes", 50).alias("fits")).first()
    assert row.cut == len(library.encode(text[:100]))
    sums = np.cumsum(np.frombuffer(row.changes, np.int8))
    assert all(sums[n - 1] == len(library.encode(text[:n])) for n in range(1, 400))
    assert row.fits == max(n for n in range(1, 400) if len(library.encode(text[:n])) <= 50)


def test_prefix_counts_solve_a_word_once_whatever_sign_follows():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        counter = PrefixCounter(file.read())
    changes = np.frombuffer(counter.changes("word word, word.\nword"), np.int8)
    assert set(counter.words) == {"▁word", ",", ".\n", "word"}
    assert changes.sum() == len(counter.model.encode(" word word, word.\nword"))


def test_words_are_not_cut_where_a_piece_continues():
    assert word_pattern({"ab", "bc", "▁a", "."}).findall("▁abc.▁ca") == ["▁abc", ".", "▁ca"]
    assert word_pattern({"ab", "b.", "▁a"}).findall("▁abab.▁a") == ["▁abab.", "▁a"]


def test_license_notices_are_told_apart(spark):
    filler = sentence(5, 30)
    texts = {
        1: f"{filler}\nReleased under the MIT License.\n{filler}", 2: "Licensed under the Apache License,\nVersion 2.0.",
        3: "This work is licensed under the GNU General Public License, version 2.", 4: "a driving license", 5: None, 6: "",
        7: "Licensed under CC BY-NC 4.0.", 8: f"{filler} released under the mit license {filler}",
    }
    docs = spark.createDataFrame([(n, t, "", "", "") for n, t in texts.items()], SCHEMA)
    assert {(r.doc_id, r.license) for r in scan_licenses(docs).collect()} == {(1, "MIT"), (2, "Apache-2.0"), (7, "CC-BY-NC-4.0"), (8, "MIT")}


def test_every_notice_of_a_block_is_found(spark):
    full = {name: text for name, text in TEMPLATES}  # the last wording of each license
    short = [text for _, text in TEMPLATES if len(text) < 100]
    texts = {1: "\n".join([full["MIT"], full["BSD-3-Clause"], "Licensed under CC BY 4.0."]), 2: " ".join([sentence(8, 3000), *short])}
    docs = spark.createDataFrame([(n, t, "", "", "") for n, t in texts.items()], SCHEMA)
    found = {(r.doc_id, r.license) for r in scan_licenses(docs).collect()}
    assert found == {(1, "MIT"), (1, "BSD-3-Clause"), (1, "CC-BY-4.0")} | {(2, name) for name in full if name != "BSD-3-Clause"}


def test_url_rules_and_reputation(spark):
    urls = ["http://a.NET/x", "http://net", "https://m.example.net/en/1", "http://bad.test/1", "http://good.test/?q=/", "no scheme", None, "http://x.org/fr/2#a"]
    bad = [(f"http://bad.test/{n}", True) for n in range(60)] + [(f"http://good.test/{n}", False) for n in range(60)]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls + [b[0] for b in bad])], "page_id long, url string")
    outcomes = spark.createDataFrame([(n + len(urls), b[1]) for n, b in enumerate(bad)] + [(None, True), (0, None)], "page_id long, bad boolean")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, outcomes).where("page_id < 8").collect()}
    assert rows == {
        0: ("a.net", "/x", "net/", "block"), 1: ("net", "", None, "allow"), 2: ("m.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("bad.test", "/1", None, "block"), 4: ("good.test", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("x.org", "/fr/2", "org/fr/", "allow"),
    }
    assert filter_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_tokenizer_folder_may_be_given():
    assert tokenizer_file("x.json", "folder") == os.path.join("folder", "x.json")


@pytest.mark.parametrize("vocabulary, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_need_only_the_tokenizers_model(vocabulary, keeps_space, monkeypatch):
    memo = WordMemo(definition(tokenizer_file(vocabulary)), keeps_space)
    for odd in ["\n\n a\t b  \n", "Été, n°12² İs’n't", "a\u00a0b\u0301 'S IT'S", "  ", "\x7f~ x"]:
        assert memo.encode(odd) == memo._ids(odd)
    text = "It's a text,  with 12 (or 13) Words..."
    expected = memo._ids(text)
    monkeypatch.setattr(memo, "_ids", None)
    assert memo.encode(text) == expected


def test_checksums_of_token_files_start_no_further_python_workers(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    plan = token_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan
