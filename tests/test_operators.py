"""Operators against brute force: dense numbering, interval overlaps and
sweeps, connected components and deferred acceptance."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from pyspark.sql import functions as F

from dormetric.operators.components import connected_components
from dormetric.operators.matching import deferred_acceptance
from dormetric.operators.numbering import dense_positions


def test_dense_positions_do_not_depend_on_partitioning(spark):
    # One hot group holding most rows, plus a NULL group.
    data = [("hot", i) for i in range(500)] + [("a", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(data, "g string, v long").repartition(5)
    results = []
    for parts in (1, 7):
        out = dense_positions(df, [F.desc("v")], group=["g"], partitions=parts)
        results.append(sorted((r.g or "", r.v, r.position) for r in out.collect()))
    assert results[0] == results[1]
    hot = [p for g, v, p in results[0] if g == "hot"]
    assert sorted(hot) == list(range(1, 501))
    assert all(p == 500 - v for g, v, p in results[0] if g == "hot")


def _random_intervals(n, rooms, seed):
    rnd = random.Random(seed)
    base = dt.date(2021, 1, 1)
    out = []
    for i in range(n):
        start = base + dt.timedelta(days=rnd.randint(0, 700))
        end = None if rnd.random() < 0.15 else start + dt.timedelta(days=rnd.randint(-5, 200))
        out.append((i, rnd.randint(1, rooms), start, end))
    return out


def _covers(s, e):
    return e is None or e > s


def _overlap(a, b):
    (sa, ea), (sb, eb) = a, b
    if not (_covers(sa, ea) and _covers(sb, eb)):
        return False
    return (ea is None or ea > sb) and (eb is None or eb > sa)


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    n = 300
    nodes = spark.createDataFrame([(f"p{i:04d}",) for i in range(n + 2)], "node string")
    # A shuffled path p0000 - p0001 - ... - p0299, and two isolated nodes.
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame([(f"p{order[i]:04d}", f"p{order[i + 1]:04d}") for i in range(n - 1)], "u string, v string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got["p0150"] == (f"p{min(order):04d}", n)
    assert got[f"p{n:04d}"] == (f"p{n:04d}", 1)


def test_components_label_small_graphs_by_their_smallest_node(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "node string")
    cases = [
        ([("b", "a")], {"a": "a", "b": "a", "c": "c"}),
        ([("a", "b")], {"a": "a", "b": "a"}),
        ([("c", "b"), ("c", "a")], {"a": "a", "b": "a", "c": "a"}),  # a star whose centre is not the smallest
        ([("d", "e"), ("b", "c"), ("c", "d")], {"b": "b", "c": "b", "d": "b", "e": "b", "a": "a"}),
    ]
    for pairs, want in cases:
        edges = spark.createDataFrame(pairs, "u string, v string")
        got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
        assert {k: got[k] for k in want} == want, pairs


def _brute_force_da(prefs, places, score):
    """Textbook student-proposing deferred acceptance."""
    nxt = {s: 0 for s in prefs}
    held = {d: [] for d in places}
    free = [s for s in prefs if prefs[s]]
    while free:
        s = free.pop()
        if nxt[s] >= len(prefs[s]):
            continue
        d = prefs[s][nxt[s]]
        nxt[s] += 1
        held.setdefault(d, []).append(s)
        held[d].sort(key=score)
        cap = places.get(d, 0)
        while len(held[d]) > cap:
            out = held[d].pop()
            free.append(out)
    return {s: (d, prefs[s].index(d) + 1) for d, ss in held.items() for s in ss}


def test_deferred_acceptance_matches_textbook(spark):
    rnd = random.Random(4)
    students = list(range(60))
    dorms = list(range(5))
    prefs = {s: rnd.sample(dorms, rnd.randint(1, 4)) for s in students}
    places = {d: rnd.randint(0, 12) for d in dorms}
    scores = {s: (None if rnd.random() < 0.1 else rnd.randint(0, 5)) for s in students}

    def key(s):
        return (scores[s] is None, -(scores[s] or 0), s)

    want = _brute_force_da(prefs, places, key)
    choices = spark.createDataFrame(
        [(s, i + 1, d, scores[s]) for s in students for i, d in enumerate(prefs[s])],
        "student_id long, choice int, dorm_id long, score long",
    )
    caps = spark.createDataFrame(list(places.items()), "dorm_id long, places long")
    got = deferred_acceptance(choices, caps, [F.desc_nulls_last("score"), F.asc("student_id")])
    assert {r.student_id: (r.dorm_id, r.choice) for r in got.collect()} == want


def test_running_totals_carry_over_blocks(spark):
    from dormetric.operators.numbering import running_totals

    # One group holds most rows and spans many blocks; NULL is a group too.
    data = [("a" if i % 5 else None if i % 2 else "b", i, i * 7 % 11 - 5) for i in range(400)]
    df = spark.createDataFrame(data, "g string, i int, v int").repartition(7)
    got = {(r.g, r.i): (r.position, r.total) for r in running_totals(df, "v", [F.asc("i")], ["g"], block=9).collect()}
    want, sums = {}, {}
    for g, i, v in data:
        n, total = sums.get(g, (0, 0))
        sums[g] = want[g, i] = (n + 1, total + v)
    assert got == want


def test_running_totals_deal_out_small_groups_once(spark):
    from dormetric.operators.numbering import running_totals

    # Groups of one size are summed whole or in blocks; an empty table has neither.
    data = [(None if i % 40 == 0 else str(i % 40), i // 40, None if i % 7 == 0 else i) for i in range(400)]
    df = spark.createDataFrame(data, "g string, i int, v int")
    whole, blocks = (running_totals(df, "v", [F.asc("i")], ["g"], block=n) for n in (10, 9))
    keyed = lambda out: {(r.g, r.i): r.position for r in out.collect()}
    assert keyed(whole) == keyed(blocks) == {(g, i): i + 1 for g, i, _ in data}
    assert {(r.g, r.total) for r in whole.where("i = 9").collect()} == {
        (g, sum(v or 0 for h, _, v in data if h == g)) for g in {g for g, _, _ in data}
    }
    assert running_totals(df.limit(0), "v", [F.asc("i")], ["g"]).isEmpty()
    ran = whole._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("Exchange hashpartitioning(") == 1, ran
