"""Language identification: probabilities, accuracy on texts it never saw, and odd rows."""

import random

import numpy as np
import pytest

from tests.llm.texts import documents
from tradedq.llm import language
from tradedq.llm.language import identify_language, train

LANGUAGES = {"aa": "lorem dolor amet sit tellus", "bb": "kwa ziwa njema habari yako", "cc": "größe über straße mädchen führt"}


def labelled(spark, seed, texts=40):
    pick = random.Random(seed)
    rows = [(" ".join("".join(pick.sample(w, len(w) - 1)) if pick.random() < 0.2 else w for w in pick.choices(words.split(), k=12)), lang) for lang, words in LANGUAGES.items() for _ in range(texts)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def trees(spark):
    odd = spark.createDataFrame([(None, "aa"), ("", "bb"), ("lorem", None)], "text string, lang string")
    return train(labelled(spark, 1).union(odd))


def test_unseen_texts_are_told_apart(spark, trees):
    rows = labelled(spark, 2).collect()
    assert np.mean([trees.predict(r.text.upper())[0] == r.lang for r in rows]) > 0.97


def test_every_context_codes_all_symbols_with_probability_one(trees):
    share = np.exp(-trees.cost.astype(float)).reshape(-1, language.SYMBOLS, len(trees.languages)).sum(axis=1)
    assert trees.languages == ["aa", "bb", "cc"] and np.allclose(share, 1, atol=1e-4)


def test_code_length_is_the_sum_over_longest_known_contexts(trees, monkeypatch):
    text = "Lorem, über ziwa 12 amet"
    read = language.symbols(text)
    total = np.zeros(3)
    for at in range(language.ORDER, len(read)):
        node = 0
        for back in range(1, language.ORDER + 1):
            longer = trees.longer[node, read[at - back]]
            if longer == len(trees.longer) - 1:
                break
            node = longer
        total += trees.cost[node * language.SYMBOLS + read[at]]
    assert np.allclose(trees.code_lengths(text), total)
    monkeypatch.setattr(language, "SLICE", 5)
    assert np.allclose(trees.code_lengths(text), total)


def test_odd_rows(spark):
    docs = documents(spark)  # null, empty, blank and very long texts, repeated rows, a column named like the result
    found = identify_language(docs, labelled(spark, 1), into="kept")
    assert found.columns == docs.columns and found.count() == docs.count()
    for row in found.collect():
        if language.has_letter(row.text):
            assert row.kept.lang in LANGUAGES and 0 <= row.kept.score <= 1
        else:
            assert row.kept == ("und", 0.0)
    assert {r.language.lang for r in identify_language(docs, labelled(spark, 1).limit(0)).collect()} == {"und"}
    assert identify_language(docs.limit(0), labelled(spark, 1)).count() == 0
