"""A Merkle manifest of a dataset: one root digest that proves every row.

Leaves of one source are joined in runs of 16 into nodes, level by level, up to
the source's subroot, and the subroots likewise into the root. What is stored is
content-addressed: for each digest, the digests of its children. A proof is
found from the root down, taking at each level the child that the leaf's rank
names by its digit to base 16 and collecting the children not taken; reversed,
these steps lead from the leaf back to the root. Leaves that share the first
digits of their ranks share these steps, so proofs of all leaves cost little more
than the tree itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.operators.numbering import dense_positions
from dormetric.session import materialize

ARITY = 16
STEP = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """``root`` has one row, ``digest, item``. The levels hold ``digest, children``,
    lowest first; a child is ``digest, item``, and ``item`` has the columns kept
    with a leaf, null for other nodes. ``leaves`` has ``tree, at, id``: each
    leaf's source and rank."""

    root: DataFrame
    source_levels: list[DataFrame]
    leaf_levels: list[DataFrame]
    leaves: DataFrame


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row's values, told apart by their lengths: ``-`` for
    null, else the number of UTF-8 bytes, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(nodes: DataFrame, count: int) -> tuple[DataFrame, list[DataFrame]]:
    """Join ``nodes`` (``tree, at, digest, item``) until each tree has one, for
    trees of up to ``count`` nodes. A tree's only node stays as it is."""
    levels = []
    while count > 1:
        runs = nodes.groupBy("tree", F.floor(F.col("at") / ARITY).alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("run")
        )
        alone = (F.col("at") == 0) & (F.size("run") == 1)
        joined = F.sha2(F.array_join("run.digest", ""), 256)
        runs = materialize(runs.withColumn("digest", F.when(alone, F.col("run")[0]["digest"]).otherwise(joined)))
        children = F.transform("run", lambda c: F.struct(c["digest"].alias("digest"), c["item"].alias("item")))
        # Equal nodes have equal children, so one record serves them all.
        levels.append(runs.where(~alone).groupBy("digest").agg(F.first(children).alias("children")))
        # What is kept with a tree's only leaf goes up with it.
        item = F.when(alone, F.col("run")[0]["item"])
        nodes = runs.select("tree", "at", "digest", item.alias("item"))
        count = -(-count // ARITY)
    return nodes, levels


def build_manifest(rows: DataFrame, source: str = "source", id: str = "doc_id", digest: str = "digest", keep: tuple[str, ...] = ()) -> Manifest:
    """The manifest of ``rows``, each with its leaf ``digest``.

    Leaves are in order of ``id`` within their ``source``, sources in order of
    their UTF-8 bytes; null comes first in both. Columns in ``keep`` stay with
    the leaf. Repeated rows are leaves of their own, next to each other. An empty
    table has a manifest without a root.
    """
    leaves = materialize(rows.select(F.col(source).alias("source"), F.col(id).alias("id"), F.col(digest).alias("digest"), F.struct(F.col(id).alias("id"), *keep).alias("item")))
    ranked = dense_positions(leaves, [F.asc_nulls_first("id"), F.asc("digest")], group=["source"])
    sources = dense_positions(leaves.select("source").distinct(), [F.asc_nulls_first("source")], name="tree")
    sources = materialize(sources.withColumnRenamed("source", "name"))
    nodes = materialize(
        ranked.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
            F.col("tree") - 1, (F.col("position") - 1).alias("at"), "digest", "item", "id"
        ).toDF("tree", "at", "digest", "item", "id")
    )
    largest, trees = nodes.agg(F.max("at") + 1, F.max("tree") + 1).first()
    subroots, leaf_levels = _levels(nodes.drop("id"), largest or 0)
    # One more tree, whose leaves are the subroots.
    root, source_levels = _levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "digest", "item"), trees or 0)
    return Manifest(root.select("digest", "item"), source_levels, leaf_levels, nodes.select("tree", "at", "id"))


def _descend(found: DataFrame, levels: list[DataFrame], wanted: DataFrame | None, position: str) -> DataFrame:
    """From the nodes ``found`` to the lowest of ``levels``, keeping those on the
    way to a ``wanted`` position (all, if None)."""
    for height, level in reversed(list(enumerate(levels))):
        before = lambda i: F.array_join(F.slice("children.digest", F.lit(1), i), "")
        after = lambda i: F.array_join(F.slice("children.digest", i + 2, F.lit(ARITY)), "")
        below = F.transform(
            "children",
            lambda c, i: F.struct(
                c["digest"].alias("digest"),
                c["item"].alias("item"),
                (F.col(position) * ARITY + i).alias("next"),
                F.array(F.struct(before(i).alias("left"), after(i).alias("right"))).alias("step"),
            ),
        )
        # A tree that ends below this level has no record here: its node stays, at position 0.
        stay = F.struct("digest", "item", F.col(position).alias("next"), F.array().cast(STEP).alias("step"))
        others = [c for c in found.columns if c not in ("digest", "item", "path", position)]
        found = (
            found.join(level, "digest", "left")
            .select(*others, "path", F.explode(F.coalesce(below, F.array(stay))).alias("b"))
            .select(*others, "b.digest", "b.item", F.col("b.next").alias(position), F.concat("path", "b.step").alias("path"))
        )
        if wanted is not None:
            on_the_way = wanted.select(F.floor(F.col(position) / ARITY**height).alias(position), *[c for c in wanted.columns if c in others])
            found = found.join(on_the_way.distinct(), on_the_way.columns, "left_semi")
    return found


def proofs(manifest: Manifest, ids: DataFrame | None = None) -> DataFrame:
    """``item, leaf, subroot, root, path`` of every leaf, or of those whose id is
    in the column ``id`` of ``ids``. ``path`` holds a step per level from the leaf
    up: the digests to its ``left`` and ``right``, concatenated."""
    leaves = None if ids is None else materialize(manifest.leaves.join(ids.select("id").distinct(), "id", "left_semi").select("tree", "at"))
    root = manifest.root.select(
        "digest", "item", F.col("digest").alias("root"), F.lit(0).cast("long").alias("tree"), F.array().cast(STEP).alias("path")
    )
    subroots = _descend(root, manifest.source_levels, None if leaves is None else leaves.select("tree"), "tree")
    found = subroots.withColumns({"subroot": F.col("digest"), "at": F.lit(0).cast("long")})
    found = _descend(found, manifest.leaf_levels, leaves, "at")
    return found.select("item", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("path"))


def siblings_digest(path: Column) -> Column:
    """One digest (hex) of all the siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by a proof. It is the manifest's root
    exactly if the leaf is the one that was proved."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
