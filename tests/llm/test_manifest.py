"""Merkle proofs against a plain recursive tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dormetric.llm.manifest import build_manifest, folded_root, leaf_digest, proofs, siblings_digest

SCHEMA = "doc_id bigint, source string, text string, digest string, tree int, at int, path string, item int"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over ``nodes`` and each one's siblings (left, right), lowest first."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    paths[i].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [H(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    # Sources of 1, 16, 17 and 300 rows, one without a name, 18 more, equal rows, nulls and a long text.
    sizes = {None: 1, "": 2, "b": 16, "Ż": 17, "a": 300} | {f"s{i}": 1 for i in range(18)}
    out = [(n, s, f"Text {i}" if i % 7 else None) for s, size in sizes.items() for i in range(size) for n in [i * 3 + len(s or "")]]
    return [*out, *[(5000, "b", "the same")] * 40, (None, "a", "no id"), (6000, "a", "Long " * 60_000)]


def _leaves(spark, rows):
    df = spark.createDataFrame([(*r, "?", 1, 2, "?", 3) for r in rows], SCHEMA).repartition(5)
    return df.withColumn("digest", leaf_digest("doc_id", "source", "text"))


def _expected(rows):
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    mine = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources]
    trees = [tree([leaf(*r) for r in group]) for group in mine]
    root, above = tree([subroot for subroot, _ in trees])
    return root, [
        (r[0], leaf(*r), subroot, root, tuple(path + up)) for group, (subroot, paths), up in zip(mine, trees, above) for r, path in zip(group, paths)
    ]


def _found(df):
    return sorted(((r.item.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in df.collect()), key=str)


def test_proofs_of_all_and_of_some_leaves(spark, rows):
    manifest = build_manifest(_leaves(spark, rows))
    root, want = _expected(rows)
    assert _found(proofs(manifest)) == sorted(want, key=str)
    some = spark.createDataFrame([(5000,), (0,), (6000,), (3,), (3,), (-1,), (None,)], "id bigint")
    assert _found(proofs(manifest, some)) == sorted((w for w in want if w[0] in (5000, 0, 6000, 3)), key=str)


def test_only_an_unchanged_row_leads_to_the_root(spark, rows):
    leaves = _leaves(spark, rows).withColumn("given", leaf_digest("doc_id", "source", F.regexp_replace("text", "Text 1$", "text 1")))
    found = proofs(build_manifest(leaves, keep=("given",)))
    checked = found.select("item.id", "leaf", "item.given", "root", folded_root(F.col("item.given"), F.col("path")).alias("folded"), siblings_digest(F.col("path")).alias("s"), "path")
    got = checked.collect()
    assert len(got) == len(rows)
    assert sum(r.given != r.leaf for r in got) == sum(t == "Text 1" for _, _, t in rows) > 0
    assert all((r.folded == r.root) == (r.given == r.leaf) for r in got)
    assert all(r.s == H(*[a + b for a, b in r.path]) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "x"), (2, "a", "y")]])
def test_small_tables(spark, rows):
    assert _found(proofs(build_manifest(_leaves(spark, rows)))) == (sorted(_expected(rows)[1], key=str) if rows else [])
