"""Made-up documents for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, source string, size string, kept string"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(words))


def documents(spark):
    """Nulls, empty and long texts, copies and repeated rows, with columns named like results."""
    long = " ".join(sentence(n, 50) for n in range(60))
    texts = [None, "", " \n\t ", "a", sentence(1, 80), sentence(1, 80), sentence(1, 80) + " more", sentence(2, 300), long, "é 🎉 ß\n\nAb\x1cc  <|endoftext|>"]
    rows = [(n, t, "ab"[n % 2] if n % 5 else None, "x", None) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id " * 60, "a", "x", "y")], SCHEMA)
