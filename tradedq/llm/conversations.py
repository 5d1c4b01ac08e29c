"""Repair of conversations whose turns are missing, doubled, cut off or under the wrong role.

A repaired conversation starts with at most one system turn, and then user and assistant take turns,
user first and assistant last. Every turn is kept, given another role (Rerole) or deleted, and
empty turns may be inserted. The cheapest edits win, and among equally cheap ones the first by the
initials of their names.

A block of turns is solved by depth-first branch-and-bound for every role that may come before it
and every role that it may end with. A prefix of edits is dropped if a better one led to the same
turn and role, or if even the least cost of the turns behind it exceeds what the worst of the
complete solutions costs. Blocks are solved independently and then chained, so a conversation of
any length is spread over tasks; between them travel only edits, one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from tradedq.llm.storage import stored

KEEP, INSERT, REROLE, DELETE, CUT_OFF = 0, 3, 3, 4, 3
#: Turns per block.
BLOCK = 16
#: White space that doesn't count as text, and what ends a complete turn.
BLANKS, STOPS = "\t\n\u000b\u000c\r ", ".!?"

#: The role initials that may follow each initial; nothing precedes the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# A turn is written as one letter: - if it must be deleted, else its role's initial (x if it is none
# of s, u and a), in upper case if the text is cut off.
Solution = tuple[int, str]

PART = StructType().add("before", StringType()).add("edits", StringType())
SOLVED = ArrayType(StructType().add("before", StringType()).add("end", StringType()).add("cost", LongType()).add("edits", StringType()))
CHAINED = StructType().add("cost", LongType()).add("parts", ArrayType(PART))
LEFT = ArrayType(StructType().add("place", IntegerType()).add("own", BooleanType()).add("role", StringType()))


def least_costs(turns: str) -> list[int]:
    """A lower bound of the cost of all turns from each place on."""
    bounds = [0]
    for turn in reversed(turns):
        stay = (REROLE if turn in "xX" else KEEP) + CUT_OFF * turn.isupper()
        bounds.append(bounds[-1] + (DELETE if turn == "-" else min(DELETE, stay)))
    return bounds[::-1]


def solve(turns: str, before: str, ends: tuple[str, ...] = tuple(FOLLOWS)) -> dict[str, Solution]:
    """The best (cost, edits) that lead from the role ``before`` the turns to each possible role in ``ends``."""
    bounds, last = least_costs(turns), len(turns)
    best: list[dict[str, Solution]] = [{} for _ in range(last + 1)]
    best[0][before] = (0, "")
    open_ends = [end for end in ends if end or not before]  # nothing leads back to the start
    stack = [(0, before, 0, "")]
    while stack:
        place, role, cost, edits = stack.pop()
        if (cost, edits) != best[place][role]:
            continue  # a better prefix has come here since
        found = [best[last][end][0] for end in open_ends if end in best[last]]
        if len(found) == len(open_ends) and cost + bounds[place] > max(found):
            continue
        steps = [(place, next_, cost + INSERT, edits + "I") for next_ in FOLLOWS[role] if next_ in ROLES]
        if place < last:
            turn, cut = turns[place], CUT_OFF * turns[place].isupper()
            steps.append((place + 1, role, cost + DELETE, edits + "D"))
            if turn != "-":
                steps += [(place + 1, next_, cost + REROLE + cut, edits + "R") for next_ in FOLLOWS[role] if next_ in ROLES]
                if turn.lower() in FOLLOWS[role]:
                    steps.append((place + 1, turn.lower(), cost + KEEP + cut, edits + "K"))
        for step in steps:  # the last one, the cheapest as a rule, is followed first
            known = best[step[0]].get(step[1])
            if known is None or step[2:] < known:
                best[step[0]][step[1]] = step[2:]
                stack.append(step)
    return {end: best[last][end] for end in ends if end in best[last]}


def chain(blocks: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the best edits of a conversation and, for each block, the role before it and its edits.

    Blocks hold (role before, role at the end, cost, edits). Of two equally cheap edits of the same
    turns up to the same role none begins with the other, so the best of a block stays the best.
    """
    best: dict[str, Solution] = {"": (0, "")}
    steps = []
    for block in blocks:
        after: dict[str, Solution] = {}
        step = {}
        for before, end, cost, edits in block:
            if before in best:
                solution = best[before][0] + cost, best[before][1] + edits
                if end not in after or solution < after[end]:
                    after[end], step[end] = solution, (before, edits)
        best = after
        steps.append(step)
    end = min((end for end in ENDS if end in best), key=best.__getitem__)
    cost, parts = best[end][0], []
    for step in reversed(steps):
        parts.append(step[end])
        end = step[end][0]
    return cost, parts[::-1]


def edited(before: str, edits: str, turns: str) -> list[tuple[int, bool, str | None]]:
    """The turns that edits leave: (place, whether it is that turn, new role); others are inserted there."""
    left, place, role = [], 0, before
    for edit in edits:
        if edit == "K":
            role = turns[place].lower()
            left.append((place, True, None))
        elif edit in "RI":
            role = next(r for r in FOLLOWS[role] if r in ROLES)
            left.append((place, edit == "R", ROLES[role]))
        place += edit != "I"
    return left


def _ordered(turns: DataFrame, names: dict[str, str]) -> DataFrame:
    """(conversation, turn, role, text, number): stored in order; numbers rise within a conversation."""
    named = turns.select([F.col(column).alias(name) for name, column in names.items()])
    order = [F.asc_nulls_first(c) for c in ("conversation", "turn", "role", "text")]
    ranged = named.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    return stored(ranged.withColumn("number", F.monotonically_increasing_id()), "ordered-turns")


def _judged(ordered: DataFrame) -> DataFrame:
    """Small facts about each turn: its initial and its first fault (blank, duplicate, truncated or null)."""
    visible = F.rtrim("text", F.lit(BLANKS))
    facts = ordered.select(
        "conversation", "turn", "number", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        F.coalesce(visible == "", F.lit(True)).alias("blank"), (~F.right(visible, F.lit(1)).isin(*STOPS)).alias("cut"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content"),
    )
    facts = stored(facts, "turn-facts")
    first = facts.groupBy("conversation", "content").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    return facts.join(first, "number", "left").select("conversation", "turn", "number", "initial", fault.alias("fault"))


def _letter() -> Column:
    """The letter that stands for a turn."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


@F.pandas_udf(SOLVED)
def _solve_blocks(turns: pd.Series, alone: pd.Series) -> pd.Series:
    known: dict[tuple[str, bool], list] = {}  # many short conversations look alike
    for block in zip(turns, alone):
        if block not in known:
            starts, ends = (("",), ENDS) if block[1] else (tuple(FOLLOWS), tuple(FOLLOWS))
            known[block] = [(before, end, *solution) for before in starts for end, solution in solve(block[0], before, ends).items()]
    return pd.Series([known[block] for block in zip(turns, alone)])


@F.pandas_udf(CHAINED)
def _chain_blocks(blocks: pd.Series) -> pd.DataFrame:
    chained = [chain([[(s["before"], s["end"], s["cost"], s["edits"]) for s in block["solved"]] for block in conversation]) for conversation in blocks]
    return pd.DataFrame(chained, columns=["cost", "parts"])


@F.pandas_udf(LEFT)
def _edited_blocks(before: pd.Series, edits: pd.Series, turns: pd.Series) -> pd.Series:
    return pd.Series([edited(*block) for block in zip(before, edits, turns)])


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of all conversations.

    The report has a row per conversation: gaps in its turn numbers, how many turns were blank,
    duplicate or truncated (the first that applies), illegal neighbours, and the cost and initials of
    the edits (``audit``). Repaired turns have conversation, number, place, role and text, and are
    read in the order of the last but two; inserted ones are empty.

    Turns are ordered by turn number (null first), then role and text. Null and blank texts are
    blank. A null or unknown role can't be kept. Null conversations form one. Repeated rows are
    duplicates. Other columns are not read. An empty table gives two empty results.
    """
    ordered = _ordered(turns, {"conversation": conversation, "turn": turn, "role": role, "text": text})
    facts = stored(_judged(ordered), "judged-turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = facts.groupBy("conversation", "turn").agg(*[count(f) for f in ("blank", "duplicate", "truncated")])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    report = numbers.groupBy("conversation").agg(gaps, *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])

    block = F.floor(F.col("number") / BLOCK).alias("block")
    entry = F.struct("number", "initial", _letter().alias("letter"))
    blocks = facts.groupBy("conversation", block).agg(F.sort_array(F.collect_list(entry)).alias("held"))
    pair = lambda left, right: F.concat(left, F.lit("-"), right)
    legal = lambda found: found.isin("s-u", "u-a", "a-u")
    inside = F.transform(F.sequence(F.lit(1), F.size("held")), lambda i: F.when(i > 1, pair(F.get("held.initial", i - 2), F.get("held.initial", i - 1))))
    blocks = stored(
        blocks.select(
            "conversation", "block", F.col("held.number").alias("numbers"), F.array_join("held.letter", "").alias("letters"),
            F.get("held.initial", F.lit(0)).alias("first"), F.element_at("held.initial", -1).alias("last"),
            F.size(F.filter(inside, lambda found: ~legal(found))).alias("illegal"),
        ),
        "turn-blocks",
    )
    alone = blocks.groupBy("conversation").agg((F.count(F.lit(1)) == 1).alias("alone"))
    solved = blocks.join(alone, blocks["conversation"].eqNullSafe(alone["conversation"])).drop(alone["conversation"])
    solved = solved.select("conversation", "block", "first", "last", "illegal", _solve_blocks("letters", "alone").alias("solved"))
    held = solved.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("block", "first", "last", "illegal"))).alias("ends"), F.array_sort(F.collect_list(F.struct("block", "solved")), lambda a, b: F.when(a["block"] < b["block"], -1).otherwise(1)).alias("solved"))
    joints = F.transform(F.sequence(F.lit(1), F.size("ends")), lambda i: F.when(i > 1, pair(F.get("ends.last", i - 2), F.get("ends.first", i - 1))))
    illegal = F.aggregate("ends.illegal", F.lit(0).cast("long"), lambda a, b: a + b) + F.size(F.filter(joints, lambda found: ~legal(found)))
    held = stored(held.select("conversation", illegal.alias("illegal"), F.col("ends.block").alias("blocks"), _chain_blocks("solved").alias("chained")), "chained-blocks")
    audit = held.select(F.col("conversation").alias("_same"), "illegal", "chained.cost", F.array_join("chained.parts.edits", "").alias("audit"))
    report = report.join(audit, report["conversation"].eqNullSafe(audit["_same"])).drop("_same")

    parts = held.select(F.col("conversation").alias("_same"), F.explode(F.arrays_zip("blocks", "chained.parts")).alias("part"))
    parts = parts.select("_same", F.col("part.blocks").alias("_block"), "part.parts.before", "part.parts.edits")
    left = blocks.join(parts, blocks["conversation"].eqNullSafe(parts["_same"]) & (blocks["block"] == parts["_block"]))
    left = left.select("numbers", "conversation", F.posexplode(_edited_blocks("before", "edits", "letters")).alias("place", "left"))
    # What is inserted behind the last turn of a block belongs to that turn.
    number = F.get("numbers", F.least("left.place", F.size("numbers") - 1))
    left = left.select(F.col("conversation"), number.alias("number"), "place", "left.own", F.col("left.role").alias("new"))
    repaired = left.join(ordered.select("number", "role", "text"), "number").select(
        F.col("conversation").alias(conversation), "number", "place", F.coalesce("new", "role").alias(role), F.when(F.col("own"), F.col("text")).otherwise("").alias(text)
    )
    return report.withColumnRenamed("conversation", conversation), repaired


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, sha256) of the repaired turns written as ``role:text`` lines.

    A digest needs its lines one after the other; they are streamed and never held together.
    """
    line = F.concat_ws(":", role, text).alias("line")
    lines = repaired.select(conversation, "number", "place", line).repartition(conversation).sortWithinPartitions(conversation, "number", "place")
    fields = lines.select(conversation, F.col("line").alias("sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        for batch in batches:
            names, digests = [], []
            for name, text_ in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if state is None or name != current:
                    if state:
                        names.append(current), digests.append(state.hexdigest())
                    state, current = hashlib.sha256(text_.encode()), name
                else:
                    state.update(b"\n" + text_.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.column(0).type), pa.array(digests, pa.string())], names=fields.names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])], names=fields.names)

    return lines.mapInArrow(digest, fields)
