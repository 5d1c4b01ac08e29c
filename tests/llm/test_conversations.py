"""Conversation repair against exhaustive dynamic programming and written-out cases."""

import hashlib
import random

import pytest

from tradedq.llm.conversations import BLOCK, ENDS, FOLLOWS, ROLES, chain, conversation_digests, repair_conversations, solve

SCHEMA = "conv_id long, turn long, role string, text string, number string"


def cheapest(turns: str) -> tuple[int, str]:
    """The best (cost, edits) of all, worked out backwards from the last turn."""
    never = (10**9, "")
    add = lambda cost, edit, rest: (rest[0] + cost, edit + rest[1])
    after = {role: (0, "") if role in ENDS else never for role in FOLLOWS}
    for place in range(len(turns), -1, -1):
        if place < len(turns):
            turn, cut, now = turns[place], 3 * turns[place].isupper(), {}
            for role in FOLLOWS:
                choices = [add(4, "D", after[role])]
                if turn != "-":
                    choices += [add(3 + cut, "R", after[r]) for r in FOLLOWS[role] if r in ROLES]
                    choices += [add(cut, "K", after[r]) for r in FOLLOWS[role] if r == turn.lower()]
                now[role] = min(choices)
            after = now
        for _ in FOLLOWS:
            for role in FOLLOWS:
                after[role] = min([after[role], *[add(3, "I", after[r]) for r in FOLLOWS[role] if r in ROLES]])
    return after[""]


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_the_cheapest_and_first(seed):
    pick = random.Random(seed)
    for _ in range(200):
        turns = "".join(pick.choices("suaxSUAX-", weights=[1, 5, 5, 1, 1, 2, 2, 1, 2], k=pick.randint(0, 12)))
        assert min(solve(turns, "", ENDS).values()) == cheapest(turns)
        size = pick.randint(1, 5)
        blocks = [turns[i : i + size] for i in range(0, len(turns), size)] or [""]
        cost, parts = chain([[(before, end, *found) for before in FOLLOWS for end, found in solve(b, before).items()] for b in blocks])
        assert (cost, "".join(edits for _, edits in parts)) == cheapest(turns)


def conversations(spark):
    # Made-up chat turns with every fault.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 3, "user", "Three"), (2, 3, "assistant", " \t"),
        (3, None, None, None), (3, None, "user", "A?"), (3, 4, "user", "A?"), (3, 5, "oracle", "B."),
        (None, 1, "assistant", "Lost."), (4, 0, "user", ""),
    ]
    long = [(5, n, "ua"[n % 2] + "x", "Again." + " word" * (n == 7) * 50_000 + f" {n}.") for n in range(3 * BLOCK + 5)]
    return spark.createDataFrame([(*r, "extra") for r in [*rows, *long]], SCHEMA)


def test_repair(spark):
    report, repaired = repair_conversations(conversations(spark))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2][:5] == (1, 1, 0, 1, 1) and found[3][:5] == (0, 1, 1, 0, 3)
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK") and found[4] == (0, 1, 0, 0, 0, 4, "D")
    assert found[5][5:] == cheapest("ua" * (3 * BLOCK // 2 + 2) + "u")
    texts = {}
    for r in repaired.orderBy("number", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[None] == ["user:", "assistant:Lost."] and texts[3] == ["user:A?", "assistant:B."] and 4 not in texts
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in texts.items()}


def test_empty_table(spark):
    report, repaired = repair_conversations(conversations(spark).limit(0))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
