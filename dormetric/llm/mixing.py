"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. Within its source, the running sum of these expectations plus one
random offset is laid on the number line, and a document is taken once for
every integer its stretch crosses. Documents are ordered by size, so each size
is taken in proportion and the words taken stay within about one document of
the target. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormetric.operators.numbering import dense_positions
from dormetric.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, size``).

    Sources in code-point order, null last, take the ``weights`` in turn,
    repeating. Together they share the size of the whole corpus by weight, but
    none gets more than ``max_repeat`` times its own size; what is cut off is
    shared again by weight. The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = per_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
    # Filling up: from the source that reaches its limit first, each takes its
    # limit until the level (size per weight) left for the others stays below theirs.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = limited.withColumn("level", level)
    target = F.least(F.col("most"), F.col("weight") * F.max("level").over(every))
    return leveled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeat: float = 3,
    seed: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``id, source, size, source_size, target, copies``, one row per document.

    ``size`` counts the words of the text (null and blank texts: 0) and
    ``copies`` says how often the mix takes the document, at most
    ``max_repeat`` times rounded up. A null source is a source of its own. The
    result depends on ids, sizes, sources and ``seed`` only, not on how rows
    are partitioned. Rows repeating an id are documents of their own. A source
    without words has target 0 and is not taken. An empty table stays empty;
    other columns are ignored.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    targets = source_targets(sized.select("source", "size"), weights, max_repeat).select(
        F.col("source").alias("named"), "source_size", "target"
    )
    placed = dense_positions(sized, [F.desc("size"), F.asc("id")], group=["source"], name="position")
    # From the whole unit interval, so each document's chance is its expected number of copies.
    offset = random.Random(seed).random()
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    crossed = F.floor(expected * F.col("position") + offset) - F.floor(expected * (F.col("position") - 1) + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("named"))).select(
        "id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it,
    with all its columns. Ids must be unique."""
    taken = mix_sources(docs, id_col=id_col, **options).where("copies > 0").select(F.col("id").alias(id_col), "copies")
    repeated = docs.select(F.col(id_col), F.struct("*").alias("document")).join(taken, id_col)
    return repeated.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
