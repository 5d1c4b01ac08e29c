"""Find license notices in whole texts by conditional compression.

A block of text that repeats a license compresses far better when the compressor already knows
that license. Candidate blocks are the lines around words that notices use. Each is compressed
alone and with every template as a raw zstandard dictionary; templates are ranked by how much of
the block's compressed size they save. Each is then confirmed by the exact words in which block and
template differ, because short notices of different licenses look much alike, and because long
texts and other notices in a block can save more than a short notice does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Public wordings of common license notices: (license, text).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: Parts of words that occur in every notice above; a line with one starts a candidate block.
CUES = ("licen", "redistribut", "permission is hereby", "free software")
#: Lines without a cue that a block may span or end with, as in notices wrapped over several lines.
GAP_LINES = 3
#: Words that tell one license from the next (as do version numbers), so they may never differ.
TELLING = {"affero", "lesser", "library", "by", "nc", "nd", "sa", "noderivatives", "noncommercial", "sharealike"}
#: Share of a template's words that may differ.
DIFFERENT = 0.1
WORD = re.compile(r"\w+(?:[.-]\w+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Spans from a line with a cue word to GAP_LINES behind its last one; blocks never overlap."""

    def line_end(at: int, more: int) -> int:
        for _ in range(more + 1):
            if (at := text.find("\n", at) + 1) == 0:
                return len(text)
        return at - 1

    lower = text.lower()
    if len(lower) != len(text):  # a few letters change their length in lower case
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    hits = sorted({m.start() for cue in CUES for m in re.finditer(re.escape(cue), lower)}) if any(c in lower for c in CUES) else []
    start = end = None
    for hit in hits:
        if end is not None and hit > end:
            yield start, end
            start = None
        if start is None:
            start = text.rfind("\n", 0, hit) + 1
        end = line_end(hit, GAP_LINES)
    if end is not None:
        yield start, end


class LicenseMatcher:
    """Ranks templates by conditional compression and confirms them by their wording."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.templates = [(name, text, words(text)) for name, text in templates]
        self.alone = zstandard.ZstdCompressor(level=3)
        known = [zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, text in templates]
        self.given = [zstandard.ZstdCompressor(level=3, dict_data=k) for k in known]

    def differences(self, block: list[str], template: list[str]) -> tuple[list[str], list[str]]:
        """Words of the template that the block's nearest passage lacks, and words it adds."""
        runs = [m for m in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if m.size]
        if not runs:
            return template, []
        longest = max(runs, key=lambda m: m.size)
        low = max(0, longest.b - longest.a - len(template))
        passage = block[low : longest.b + 2 * len(template)]
        missing, added, seen = [], [], False
        steps = SequenceMatcher(None, template, passage, autojunk=False).get_opcodes()
        last = max((i for i, s in enumerate(steps) if s[0] == "equal"), default=-1)
        for i, (step, a, b, c, d) in enumerate(steps):
            if step == "equal":
                seen = True
                continue
            missing += template[a:b]
            if seen and i < last:  # words around the passage are not part of it
                added += passage[c:d]
        return missing, added

    def matches(self, block: str) -> Iterator[tuple[str, float, list[str], list[str]]]:
        """(license, share of the compressed size saved, missing words, added words)."""
        data, text = block.encode("utf-8", "surrogatepass"), words(block)
        plain = len(self.alone.compress(data))
        saved = [1 - len(c.compress(data)) / plain for c in self.given]
        held = set(text)
        best: dict[str, tuple[float, list[str], list[str]]] = {}
        for i in sorted(range(len(saved)), key=lambda i: (-saved[i], i)):
            name, _, template = self.templates[i]
            allowed = int(DIFFERENT * len(template))
            if name in best or sum(w not in held for w in template) > allowed:
                continue
            missing, added = self.differences(text, template)
            telling = any(w in TELLING or w[0].isdigit() for w in missing + added)
            if not telling and len(missing) + len(added) <= allowed:
                best[name] = saved[i], missing, added
        for name, found in best.items():
            yield name, *found


@lru_cache(maxsize=2)
def matcher(templates: tuple[tuple[str, str], ...]) -> LicenseMatcher:
    return LicenseMatcher(templates)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per license found in a block of a document: ``id``, license, start and length of the
    block in characters, saved (share of its compressed size), missing and added words.

    Null and empty texts have no license. Rows that repeat an id are scanned each. Other columns
    are left out. An empty table gives an empty result.
    """

    @F.pandas_udf("array<struct<license: string, start: long, length: long, saved: double, missing: array<string>, added: array<string>>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = matcher(templates)
        for batch in texts:
            yield pd.Series([[(name, a, b - a, *rest) for a, b in candidate_blocks(t or "") for name, *rest in known.matches((t or "")[a:b])] for t in batch], dtype=object)

    return docs.select(F.col(id), F.explode(scan(text)).alias("found")).select(id, "found.*")
