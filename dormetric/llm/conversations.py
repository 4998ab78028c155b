"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant
turns in pairs, or no turn at all. Each turn is kept, given the other role or
deleted, and turns may be inserted. These edits are the edges of an acyclic graph
whose nodes are a place in the conversation and the role before it, and the
cheapest way through it is the repair.

A way's weight is one large integer: its cost in the high digits, and below them
a digit for the letter of each edit, first edit first, with zeros after the last.
The least integer is thus the least cost, and among equals the edits whose letters
come first in ASCII, without any rule for ties.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.llm.manifest import leaf_digest
from dormetric.operators.numbering import dense_positions
from dormetric.session import materialize

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # what edits cost, and a truncated turn that stays
DIGIT = {letter: n for n, letter in enumerate("DIKR", 1)}
# The roles that may follow: after nothing, a system, a user and an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
STRETCH = 64  # turns of a conversation that are brought together at a time

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, edits array<struct<row:bigint,edit:string,role:string>>"
)


class Repair(NamedTuple):
    """``report`` has a row per conversation: ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit``. ``turns`` are the repaired conversations:
    ``conv_id, place, role, text``, with gaps in ``place`` where turns were deleted."""

    report: DataFrame
    turns: DataFrame


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, tuple[tuple[str, str], ...]]:
    """Cost and edits (letter, role initial) of the cheapest repair.

    ``turns`` has two characters a turn: its role's initial, and ``b`` or ``d`` if
    it must go, ``t`` if it is truncated, ``-`` if nothing is wrong.
    """
    n = len(turns) // 2
    width = 3 * (n + (DELETE * n + 2 * INSERT) // INSERT + 1)  # no cheapest way has more letters
    letters = (1 << width) - 1

    def before(weight: int, cost: int, letter: str) -> int:
        """The weight of a way with one more edit in front."""
        return (weight >> width) + cost << width | DIGIT[letter] << width - 3 | (weight & letters) >> 3

    def with_inserts(best: dict[str, tuple[int, str, str]]) -> dict[str, tuple[int, str, str]]:
        changed = True
        while changed:
            changed = False
            for last, roles in FOLLOWS.items():
                for role in roles.replace("s", ""):
                    if role in best and (w := before(best[role][0], INSERT, "I")) < best.get(last, (w + 1,))[0]:
                        best[last], changed = (w, "I", role), True
        return best

    steps = [with_inserts({last: (0, "", "") for last in COMPLETE})]
    for i in reversed(range(n)):
        initial, fault = turns[2 * i : 2 * i + 2]
        after, best = steps[-1], {}
        for last, roles in FOLLOWS.items():
            ways = [(before(after[last][0], DELETE, "D"), "D", last)]
            if fault not in "bd":
                more = TRUNCATED if fault == "t" else 0
                if initial in roles:
                    ways.append((before(after[initial][0], KEEP + more, "K"), "K", initial))
                for role in roles.replace("s", ""):
                    ways.append((before(after[role][0], REROLE + more, "R"), "R", role))
            best[last] = min(ways)
        steps.append(with_inserts(best))
    cost, edits, last = steps[-1][""][0] >> width, [], ""
    while (step := steps[-1][last])[1]:
        edits.append(step[1:])
        last = step[2]
        if step[1] != "I":
            steps.pop()
    return cost, tuple(edits)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each row of ``conv_id, turns``."""
    for batch in batches:
        rows = []
        for conversation, turns in zip(*batch.columns):
            fields = turns.values.flatten()
            row, turn, code = (f.to_pylist() for f in fields)
            known = [t for t in turn if t is not None]
            gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
            initials, faults = "".join(c[0] for c in code), Counter(c[1] for c in code)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            cost, edits = cheapest_edits("".join(code))
            source = iter(row)
            steps = [{"row": None if e == "I" else next(source), "edit": e, "role": r} for e, r in edits]
            audit = "".join(e for e, _ in edits)
            rows.append((conversation.as_py(), gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit, steps))
        if rows:
            edit = pa.list_(pa.struct([("row", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"]
            types = [pa.int64()] * 7 + [pa.string(), edit]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repair_conversations(rows: DataFrame) -> Repair:
    """Find the faults of conversations and repair their structure.

    ``rows`` has ``conv_id, turn, role, text``; further columns play no part. A
    conversation's turns are taken in order of ``turn``, null first, equal ones by
    role and then in an order of their own that does not change. A turn's first
    fault counts: blank (null, or white space only), duplicate (role and text were
    there before), truncated (it does not end in ``.``, ``!`` or ``?``). A role
    counts by its initial; null and unknown roles fit nowhere. A null ``conv_id``
    is a conversation too. An empty table has no conversations.

    Turns of a long conversation are ordered, compared and put together by many
    tasks. Only two letters and a number for each turn meet in one place, where the
    repair is decided.
    """
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    fault = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring("role", 1, 1)
    given = materialize(rows.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        "text",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        fault.alias("fault"),
        leaf_digest("conv_id", "role", "text").alias("same"),
        F.monotonically_increasing_id().alias("row"),
    ))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("same"), F.asc("row")]
    ranked = materialize(dense_positions(given.drop("text"), order, group=["conv_id"]))
    repeated = ranked.groupBy("same").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = (F.col("fault") != "b") & (F.col("position") > F.col("first"))
    code = F.concat("initial", F.when(again, "d").otherwise(F.col("fault")))
    turn = F.struct("position", F.struct("row", "turn", code.alias("code")).alias("turn"))
    stretches = (
        ranked.select("conv_id", "position", "turn", "initial", "fault", "same", "row")
        .join(repeated, "same", "left")
        .groupBy("conv_id", F.floor(F.col("position") / STRETCH).alias("stretch"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    whole = stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", F.col("turns.turn").alias("turn")))).alias("s"))
    report = materialize(whole.select(F.col("conv_id").cast("long"), F.flatten("s.turn").alias("turns")).mapInArrow(_reports, REPORT))
    edits = report.select("conv_id", F.posexplode("edits").alias("place", "e")).where("e.edit <> 'D'")
    role = F.when(F.col("e.edit") == "K", F.col("given_role"))
    for letter, name in ROLES.items():
        role = role.when(F.col("e.role") == letter, name)
    texts = given.select("row", F.col("role").alias("given_role"), "text")
    turns = edits.join(texts, F.col("e.row") == F.col("row"), "left").select(
        "conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(report.drop("edits"), turns)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the stretches of each conversation, which come one after the other."""
    current, digest, done = None, None, []
    for batch in batches:
        for conversation, text in zip(batch.column("conv_id").to_pylist(), batch.column("lines")):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(text.as_buffer())
    if digest is not None:
        done.append((current, digest.hexdigest()))
        ids, values = zip(*done)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values)], names=["conv_id", "sha256"])


def conversation_digests(turns: DataFrame, line: Column) -> DataFrame:
    """``conv_id, sha256`` (hex) of each conversation's ``line`` texts, joined by
    line breaks in order of ``place``. Stretches are joined by many tasks; the one
    that a digest needs reads them as a stream."""
    lines = F.sort_array(F.collect_list(F.struct("place", line.alias("line"))))
    return (
        turns.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch"))
        .agg(lines.alias("turns"))
        .select("conv_id", "stretch", F.array_join("turns.line", "\n").alias("lines"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
        .select("conv_id", "lines")
        .mapInArrow(_digests, "conv_id bigint, sha256 string")
    )
