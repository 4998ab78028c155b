"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from dormetric.llm.conversations import cheapest_edits, conversation_digests, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Every way to edit the turns with up to two inserts before each and at the end."""
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, fault in zip(turns[::2], turns[1::2]):
        more = 5 * (fault == "t")
        stay = [] if fault in "bd" else [(more, "K", initial), (1 + more, "R", "u"), (1 + more, "R", "a")]
        choices.append([(5 * len(i) + c, "I" * len(i) + e, i + r) for i in inserts for c, e, r in [(2, "D", ""), *stay]])
    choices.append([(5 * len(i), "I" * len(i), i) for i in inserts])
    for way in itertools.product(*choices):
        if SOUND.fullmatch("".join(r for _, _, r in way)):
            yield sum(c for c, _, _ in way), "".join(e for _, e, _ in way)


def test_the_cheapest_edits_with_the_first_letters_are_chosen():
    codes = [i + f for i in "sua?" for f in "-t"] + ["ub"]
    cases = ["".join(c) for n in range(3) for c in itertools.product(codes, repeat=n)]
    rnd = random.Random(1)
    cases += ["".join(rnd.choices(codes, k=3)) for _ in range(150)] + ["".join(rnd.choices(codes, k=4)) for _ in range(5)]
    for turns in cases:
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(e for e, _ in edits)) == min(all_repairs(turns)), turns


def _rows():
    yield from [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n")]
    yield from [(2, 3, "user", "One?"), (2, None, "user", " "), (2, 5, "assistant", "Two"), (2, 5, "user", "One?"), (2, 9, "tool", "x.")]
    yield from [(3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "user", "Me."), (4, 1, "user", "A." + " b" * 200_000 + ".")]
    # One conversation with most of the turns, a quarter of them the same.
    for i in range(3000):
        yield 5, i, "assistant" if i % 2 else "user", "Same." if i % 4 == 3 else f"Turn {i}."


def test_reports_and_repaired_turns(spark):
    rows = list(_rows())
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame([(*r, 1, "?", "?") for r in rows], "conv_id bigint, turn int, role string, text string, place int, row string, same string")
    repair = repair_conversations(df.repartition(6))
    got = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (4, 1, 1, 1, 2, 7, "DKDDR")
    assert got[3] == (0, 1, 0, 0, 0, 2, "D")
    assert got[None] == (0, 0, 0, 0, 1, 1, "KR")
    assert got[4] == (0, 0, 0, 0, 0, 2, "D")
    assert got[5][:5] == (0, 0, 749, 0, 0) and len(got[5][6]) == 3000
    turns = {}
    for r in repair.turns.orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.\n")]
    assert turns[None] == [("user", "Who?"), ("assistant", "Me.")]
    assert 3 not in turns and 4 not in turns
    assert all(SOUND.fullmatch("".join(role[0] for role, _ in t)) for t in turns.values())
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns, F.concat("role", F.lit(":"), "text")).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in t).encode()).hexdigest() for c, t in turns.items()}


def test_an_empty_table_has_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert repair.report.isEmpty() and repair.turns.isEmpty()
