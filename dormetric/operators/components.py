"""Connected components with the alternating large-star / small-star method.

Each step is one aggregation and one join over the edge list; the number of
rounds grows with the logarithm of the component size, not its diameter, so
long chains converge quickly. Edges are checkpointed after every round to
keep the plan short. The label of a component is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.operators.numbering import dense_positions
from dormetric.session import ensure_checkpoint_dir, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node around ``u``.

    The smallest neighbours are written before the join: between two plain
    shuffles, adaptive execution splits the rows of a node with many edges.
    """
    d = _both_ways(edges)
    low = materialize(d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (
        d.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = materialize(d.groupBy("u").agg(F.min("v").alias("m")))
    members = d.select("u", F.col("v").alias("w")).unionByName(low.select("u", F.col("u").alias("w")))
    return (
        members.join(low, "u")
        .where(F.col("w") != F.col("m"))
        .select(F.col("w").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether the edges (each ``u > v``) form disjoint stars around their
    smallest nodes: every leaf has one centre and no centre is a leaf. Then
    each star is a whole component and the rounds are done."""
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    clash = roles.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
    return clash.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))).isEmpty()


def integer_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (integer columns ``u, v``).

    The component is its smallest node. Self-loops and repeated edges are
    ignored, so a node with nothing but a self-loop is left out.
    """
    # Every edge is kept as (larger, smaller): a leaf and its candidate centre.
    e = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _are_stars(e):
        e = materialize(_small_star(materialize(_large_star(e))))
    centres = e.select(F.col("v").alias("node")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``node, component, component_size`` for every node of ``nodes``.

    ``nodes`` has a ``node`` column; ``edges`` has ``u, v`` columns of the
    same type; edge endpoints outside ``nodes`` are helper nodes that join
    components. ``component_size`` counts the nodes of ``counted`` (default
    every node). Self-loops and repeated edges are ignored. Nodes are first
    numbered densely in their own order, so the rounds aggregate fixed-width
    ids with hash aggregation and the smallest id is the smallest node. Rounds
    go on until every component is a star, however long its chains are.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    every = nodes.select("node").unionByName(edges.select(F.col("u").alias("node"))).unionByName(
        edges.select(F.col("v").alias("node"))
    )
    ids = dense_positions(every.where(F.col("node").isNotNull()).distinct(), [F.asc("node")], name="nid")
    a = ids.select(F.col("node").alias("u"), F.col("nid").alias("a"))
    b = ids.select(F.col("node").alias("v"), F.col("nid").alias("b"))
    label = integer_components(edges.join(a, "u").join(b, "v").select(F.col("a").alias("u"), F.col("b").alias("v"))).select(
        F.col("node").alias("nid"), F.col("component").alias("cid")
    )
    out = materialize(
        ids.join(label, "nid", "left")
        .withColumn("cid", F.coalesce("cid", "nid"))
        .join(ids.select(F.col("nid").alias("cid"), F.col("node").alias("component")), "cid")
    )
    wanted = nodes.select("node").distinct()
    members = out if counted is None else out.join(counted.select("node").distinct(), "node", "left_semi")
    sizes = materialize(members.groupBy("cid").agg(F.count(F.lit(1)).alias("component_size")))
    return out.join(sizes, "cid").join(wanted, "node", "left_semi").select("node", "component", "component_size")
