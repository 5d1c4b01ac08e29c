"""Remove repeated lines from a corpus, slightly changed copies included.

Every line gets a MinHash signature of its character shingles. The signature takes the smallest
hashes behind several points of the hash range, so one hash per shingle is enough. Lines that agree
on a whole band are candidates, and the exact Jaccard similarity of their shingles decides. First
every line is compared with one representative of each of its groups, which joins nearly all
copies. Lines that this leaves apart from others in a group are then compared with each other where
the group is small. Those of large groups are joined by a rarer trait: two similar lines always share
one of their rarest shingles, so all that share one are compared, with ever more representatives at
a time, until none are left or all are joined. Similar lines are joined by distributed union-find,
and of each component the first line stays.

Most lines that meet are not similar. An odd sketch of each line's shingles (one bit per hash value,
flipped by every shingle that has it) tells how many shingles two lines do not share, so the texts
of clearly different lines are never fetched. The others come from the documents again: a stored
copy of all texts, shuffled for every comparison, would take more disk than everything else.

Lines are named by a 64-bit hash of their text. Shingles are made in Arrow batches, since that takes
a fraction of the time of built-in functions; everything else runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedq.llm.components import connected_components
from tradedq.llm.shingles import SKETCH, SKETCH_WORDS, rarest, signature, similarity, slot_counts
from tradedq.llm.storage import small_side, stored

SIMILARITY = 0.8
#: A line of only these characters is blank.
BLANKS = "\t\u000b\u000c\r \u0085\u00a0\u2028\u2029\u3000"
#: In a group of at most this many open lines, the sketches of all are compared.
SMALL_GROUP = 256
#: Counters that tell frequent shingles from rare ones; shingles share them by hash.
FREQUENCY_SLOTS = 1 << 16
#: How many standard deviations above the number of differing sketch bits to be expected at
#: SIMILARITY a pair may lie and still have its texts compared.
DEVIATIONS = 4
#: More pairs than this are compared in so many passes. A pair carries both texts through its
#: shuffles, and this way only a part of them lies on disk at a time.
PAIRS_AT_ONCE, PASSES = 500_000, 8


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Every line with a visible character: name (hash of its text) and its position."""
    lines = docs.select("*", F.posexplode(F.split(text, "\n")).alias("position", "line")).drop(text)
    return lines.where(F.length(F.btrim("line", F.lit(BLANKS))) > 0).withColumn("name", F.xxhash64("line"))


def _not_alone(entries: DataFrame) -> DataFrame:
    """(band, name, low) of the lines whose band has others; low is the smallest name there."""
    groups = entries.groupBy("band").agg(F.min("name").alias("low"), F.max("name").alias("high"))
    shared = small_side(stored(groups.where("low <> high").select("band", "low"), "shared-bands"))
    return stored(entries.join(shared, "band").select("band", "name", "low").distinct(), "candidate-lines")


def may_be_similar(left: str, right: str) -> Column:
    """False for two sketches whose lines are too different in size or shingles to be similar."""
    sizes = F.col(f"{left}.size"), F.col(f"{right}.size")
    bits = 64 * SKETCH_WORDS
    unshared = (sizes[0] + sizes[1]) * ((1 - SIMILARITY) / (1 + SIMILARITY))
    expected = (1 - F.exp(unshared * (-2 / bits))) * (bits / 2)
    allowed = expected + DEVIATIONS * F.sqrt(expected * (1 - expected / bits))
    differing = sum(F.bit_count(F.col(f"{left}.w{w}").bitwiseXOR(F.col(f"{right}.w{w}"))) for w in range(SKETCH_WORDS))
    return (F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (differing <= allowed)


def _texts(names: DataFrame, found: DataFrame) -> DataFrame:
    """(name, line) of the stored ``names``, each once; ``found`` has all lines."""
    wanted = found.select("name", "line").join(small_side(names), "name", "left_semi")
    return stored(wanted.groupBy("name").agg(F.max("line").alias("line")), "line-texts")


def _similar(pairs: DataFrame, found: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs (name, other) whose lines are similar, as links (a, b).

    The sketches rule out most pairs, so only the texts of the others are read and moved.
    """
    pairs = pairs.join(sketches, "name").join(sketches.toDF("other", "other_sketch"), "other").where(may_be_similar("sketch", "other_sketch"))
    pairs = stored(pairs.select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct(), "close-lines")
    count = pairs.count()
    if not count:
        return pairs
    texts = _texts(stored(pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "close-names"), found)
    left, right = texts.select(F.col("name").alias("a"), F.col("line").alias("left")), texts.select(F.col("name").alias("b"), F.col("line").alias("right"))
    # The joins may leave all pairs of a much copied line in one partition; comparing is spread evenly.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passes = 1 if count <= PAIRS_AT_ONCE else PASSES
    links = []
    for turn in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(passes)) == turn)
        texted = part.join(left, "a").join(right, "b").repartition(tasks, "a", "b")
        links.append(stored(texted.where(similarity("left", "right") >= SIMILARITY).select("a", "b"), "similar-lines"))
    return reduce(DataFrame.union, links)


def _open_lines(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """(band, members, name, component) of the lines that share a group with a line of another component
    which they have not been compared with. The smallest name of a group has met all others there."""
    joined = small_side(stored(connected_components(links, "a", "b").withColumnRenamed("node", "name"), "line-components"))
    labelled = candidates.where("name <> low").join(joined, "name", "left").select("band", "name", F.coalesce("component", "name").alias("component"))
    labelled = stored(labelled, "labelled-lines")
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("name").alias("members")).where("low <> high")
    return stored(labelled.join(small_side(stored(mixed.select("band", "members"), "open-bands")), "band"), "open-lines")


def _links_within(groups: DataFrame, found: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) between lines of different components that share a small group."""
    left = groups.select("band", "name", "component").join(sketches, "name")
    right = left.toDF(*[c if c == "band" else f"other_{c}" for c in left.columns])
    differ = (F.col("name") < F.col("other_name")) & (F.col("component") != F.col("other_component"))
    pairs = left.join(right, "band").where(differ & may_be_similar("sketch", "other_sketch"))
    return _similar(pairs.select("name", F.col("other_name").alias("other")), found, sketches)


def rare_shingles(lines: DataFrame) -> DataFrame:
    """(name, component, size, token, indexed): the rarest shingles of each line, as tokens.

    All lines order their shingles alike, rare ones first. Then two similar lines always share a
    token that is indexed for the one with fewer shingles. A passage that many lines quote is
    frequent, so lines that have little else in common do not meet by it.
    """
    counted = lines.select("line").mapInPandas(slot_counts(FREQUENCY_SLOTS), "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count"))
    # Eight steps per doubling; the order need not be exact, only the same for all lines.
    steps = np.zeros(FREQUENCY_SLOTS, np.int16)
    for slot, count in counted.collect():
        steps[slot] = 8 * np.log2(count)
    # Similar lines differ in at most this share of the larger and of the smaller one. Only the rare
    # shingles are stored; all would take several times the size of the texts.
    rare = stored(lines.select("name", "component", "size", rarest("line", steps, 1 - SIMILARITY).alias("tokens")), "rare-shingles")
    smaller = F.floor(F.col("size") * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9)
    return rare.select("name", "component", "size", F.posexplode("tokens").alias("at", "token")).select("name", "component", "size", "token", (F.col("at") <= smaller).alias("indexed"))


def _links_between(lines: DataFrame, found: DataFrame, sketches: DataFrame) -> DataFrame | None:
    """Links (a, b) that join all similar ones of ``lines`` (name, component) across components."""
    if lines.isEmpty():
        return None
    sized = _texts(lines.select("name"), found).join(lines, "name").join(sketches.select("name", "sketch.size"), "name")
    keyed, links, round_ = rare_shingles(stored(sized, "open-texts")), None, 0
    while True:
        groups = keyed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("indexed").alias("indexed"))
        shared = small_side(stored(groups.where("low <> high and indexed").select("token"), "shared-tokens"))
        keyed = stored(keyed.join(shared, "token", "left_semi"), "open-tokens")
        if keyed.isEmpty():
            return links
        # Two indexed lines per token meet all others at first, then eight times as many in each round.
        part = F.pmod(F.xxhash64(F.lit(round_), "name"), F.lit(1 << 3 * round_))
        entry = F.struct("name", "component", "size")
        chosen = keyed.where("indexed").groupBy("token", part).agg(F.min(entry).alias("low"), F.max(entry).alias("high"))
        chosen = stored(chosen.select("token", F.explode(F.array_distinct(F.array("low", "high"))).alias("met")), "representatives")
        fits = (F.col("component") != F.col("met.component")) & (F.col("met.size") <= F.col("size")) & (F.col("met.size") >= F.col("size") * SIMILARITY - 1e-9)
        pairs = keyed.join(chosen, "token").where(fits).select("name", F.col("met.name").alias("other"))
        new = _similar(pairs, found, sketches)
        links = new if links is None else links.union(new)
        # What has met its whole group is no longer indexed there; linked components become one.
        met = chosen.select("token", F.col("met.name").alias("name"), F.lit(True).alias("done"))
        keyed = keyed.join(met, ["token", "name"], "left").withColumn("indexed", F.col("indexed") & F.col("done").isNull()).drop("done")
        ends = new.join(lines.toDF("a", "left"), "a").join(lines.toDF("b", "right"), "b")
        merged = small_side(stored(connected_components(ends, "left", "right").toDF("component", "root"), "merged-components"))
        rooted = lambda table: table.join(merged, "component", "left").withColumn("component", F.coalesce("root", "component")).drop("root")
        lines = stored(rooted(lines).select("name", "component"), "open-lines")
        keyed = rooted(keyed)
        round_ += 1


def line_links(docs: DataFrame, text: str, lines: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines; ``lines`` has name and signature of every line of ``docs``.

    If ``lines`` is cached, it is released as soon as it has been read.
    """
    candidates = _not_alone(lines.select("name", F.explode(F.array_distinct("signature.bands")).alias("band")))
    wanted = small_side(stored(candidates.select("name").distinct(), "candidate-names"))
    found = _lines(docs.select(text), text)
    sketch = F.struct(*[f"signature.{c}" for c in SKETCH])
    sketches = lines.join(wanted, "name", "left_semi").groupBy("name").agg(F.first(sketch).alias("sketch"))
    sketches = small_side(stored(sketches, "line-sketches"))
    lines.unpersist()
    links = _similar(candidates.where("name <> low").select("name", F.col("low").alias("other")), found, sketches)
    groups = _open_lines(candidates, links)
    links = links.union(_links_within(groups.where(F.col("members") <= SMALL_GROUP), found, sketches))
    large = stored(groups.where(F.col("members") > SMALL_GROUP).select("name", "component").distinct(), "lines-of-large-groups")
    between = _links_between(large, found, sketches)
    return links if between is None else links.union(between)


def dedup_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each repeated or nearly repeated line removed from ``text`` but for its first place.

    The first place is the smallest id (null before others), then the first position. Lines
    without a visible character stay and are not compared. All rows and columns stay: a text whose
    every line is repeated elsewhere becomes empty, and a null text stays null. Rows equal in id
    and text count as one document and stay equal. An empty table gives an empty result.
    """
    document = F.xxhash64(F.col(id), F.col(text))
    named = docs.select(document.alias("document"), F.col(id).alias("id"), F.col(text).alias("text"))
    # The signatures are nearly as large as the texts, so they are kept only until candidates are found.
    signed = _lines(named.select("text"), "text").select("name", signature("line").alias("signature")).persist(StorageLevel.DISK_ONLY)
    joined = connected_components(line_links(named, "text", signed), "a", "b")
    places = _lines(named, "text").select("name", F.struct("id", "document", "position").alias("place"))
    first = places.groupBy("name").agg(F.min("place").alias("place"))
    first = first.join(joined, first["name"] == joined["node"], "left")
    kept = first.groupBy(F.coalesce("component", "name").alias("component")).agg(F.min("place").alias("place"))
    kept = kept.groupBy(F.col("place.document").alias("document")).agg(F.collect_list("place.position").alias("kept"))

    rows = docs.select(F.struct("*").alias("row"), document.alias("document")).join(kept, "document", "left")
    rows = rows.withColumn("lines", F.split(F.col("row")[text], "\n"))
    blank = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.length(F.btrim(F.get("lines", i), F.lit(BLANKS))) == 0)
    positions = F.array_sort(F.concat(blank, F.coalesce("kept", F.array().cast("array<int>"))))
    left = F.array_join(F.transform(positions, lambda i: F.get("lines", i)), "\n")
    return rows.select(*[F.when(F.col("lines").isNotNull(), left).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
