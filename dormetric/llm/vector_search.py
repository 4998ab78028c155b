"""Exact search for the largest inner products, with a table of pivot distances.

Distances from every vector to a few dozen pivots are computed once. By the
triangle inequality they bound the distance between a query and a candidate
from below, and so their inner product from above. Candidates are evaluated
from the highest bound down, and a query stops where no bound reaches its k-th
score any more. Vectors are kept in blocks around their nearest pivot: each
query first searches the blocks around its own, which sets a high mark for all
the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormetric.session import materialize

SAMPLE = 1_000  # vectors the pivots are chosen from
BLOCK = 500
CHUNK = 128
_MEMBER = "struct<id:bigint,v:array<bigint>,far:array<double>>"


def quantized(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null where a component is null,
    infinite or not a number."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.Array, columns: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), columns)


def choose_pivots(sample: list[list[int]], pivots: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    x = np.array(sample, dtype=float)
    chosen = [0]
    distance = np.linalg.norm(x - x[0], axis=1)
    while len(chosen) < min(pivots, len(x)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(x - x[chosen[-1]], axis=1))
    return x[chosen]


def _pivot_distances(v: Column, pivots: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def distances(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, pivots.shape[1], float)
        far = np.column_stack([np.linalg.norm(x - p, axis=1) for p in pivots]) if len(x) else np.zeros((0, len(pivots)))
        ends = np.arange(0, far.size + 1, len(pivots), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(far.ravel()))

    return distances(v)


def _search(k: int):
    """The best ``k`` of a block for each query of a pack, of those reaching its mark."""

    @F.arrow_udf("array<struct<query_id:bigint,vec_id:bigint,score:bigint>>")
    def best(packs: pa.Array, marks: pa.Array, blocks: pa.Array) -> pa.Array:
        ends, found = [0], []
        for pack, mark, block in zip(packs, marks, blocks):
            (q_ids, q, q_far), (ids, x, far) = (_members(m.values) for m in (pack, block))
            exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(x.shape[1], 1) < 2**53
            q, x = (q.astype(float), x.astype(float)) if exact else (q, x)
            apart = np.zeros((len(q), len(x)))
            for i in range(far.shape[1]):
                np.maximum(apart, np.abs(q_far[:, i, None] - far[None, :, i]), out=apart)
            square = lambda m: (m.astype(float) ** 2).sum(axis=1)
            bound = (square(q)[:, None] + square(x)[None, :] - apart**2) / 2
            bound += 1 + 1e-9 * np.abs(bound)  # rounding must not hide a candidate
            bound[q_ids[:, None] == ids[None, :]] = -np.inf
            for i, least in enumerate(mark.as_py()):
                least = -np.inf if least is None else least
                order = np.flatnonzero((bound[i] >= least) & (bound[i] > -np.inf))
                order = order[np.argsort(-bound[i, order], kind="stable")]
                top: list[tuple[int, int]] = []
                for at in range(0, len(order), CHUNK):
                    some = order[at : at + CHUNK]
                    if bound[i, some[0]] < least:
                        break
                    scores = x[some] @ q[i]
                    top += [(-int(s), int(v)) for s, v in zip(scores, ids[some]) if s >= least]
                    top = sorted(top)[:k]
                    if len(top) == k:
                        least = max(least, -top[-1][0])
                found += [(int(q_ids[i]), v, -s) for s, v in top]
            ends.append(len(found))
        columns = list(zip(*found)) or [[], [], []]
        values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return best


def _members(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    v, far = rows.field("v"), rows.field("far")
    return rows.field("id").to_numpy(), _matrix(v, len(v[0]), np.int64), _matrix(far, len(far[0]), float)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner
    product for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has an integer ``id`` and ``v``, an ``array<bigint>``. A row is
    no candidate for its own id. Ties go to the smaller id; a query with fewer
    than ``k`` candidates gets them all. Rows with a null id or vector, or one
    of another length than most of a small sample, take no part. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.where("id is not null and v is not null and size(v) > 0").select("id", "v", is_query.alias("asks"))
    sample = [r["v"] for r in usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    lengths = [len(v) for v in sample]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n))
    chosen = choose_pivots([v for v in sample if len(v) == length], pivots)
    placed = materialize(
        usable.where(F.size("v") == length).withColumn("far", _pivot_distances(F.col("v"), chosen))
        .withColumn("cell", F.array_position("far", F.array_min("far")))
    )
    # Large cells are dealt over several blocks.
    sizes = materialize(placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asking")))
    dealt = placed.join(sizes, "cell")
    member = F.struct("id", "v", "far").cast(_MEMBER)

    def packed(rows: DataFrame, count: str, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col(count) / BLOCK))
        return materialize(rows.groupBy("cell", part.alias("part")).agg(F.collect_list(member).alias(name)))

    blocks = packed(dealt, "rows", "block")
    packs = packed(dealt.where("asks"), "asking", "pack")
    no_mark = F.transform("pack", lambda m: F.lit(None).cast("bigint"))
    search = _search(k)
    near = materialize(
        _best(packs.join(blocks.drop("part"), "cell").select(F.inline(search(F.col("pack"), no_mark, F.col("block")))), k)
    )
    # Every pack then meets the blocks of all other cells, which are dealt over slots.
    marks = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("mark"))
    asked = (
        packs.select("cell", "part", F.inline("pack")).join(marks, "id", "left")
        .groupBy("cell", "part").agg(F.collect_list(F.struct(F.struct("id", "v", "far").alias("m"), "mark")).alias("pack"))
        .select("cell", F.transform("pack", lambda p: p["m"]).alias("pack"), F.transform("pack", lambda p: F.coalesce(p["mark"], F.lit(-(2**62)))).alias("marks"))
    )
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = materialize(asked).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    others = blocks.select(F.col("cell").alias("other"), "block", F.pmod(F.xxhash64("cell", "part"), F.lit(slots)).cast("int").alias("slot"))
    # A pack stands in every slot, so together they are too large to broadcast, small as their file is.
    far = asked.hint("merge").join(others, "slot").where("cell <> other").select(F.inline(search(F.col("pack"), F.col("marks"), F.col("block"))))
    return _best(near.drop("rank").unionByName(far), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
