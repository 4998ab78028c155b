"""Dense, partition-independent numbering of rows in a total order.

A plain ``row_number()`` over a window without ``partitionBy`` (or with a hot
partition key) runs in a single task. Here rows are range-partitioned on the
order, so even a group holding a third of all rows spreads over many tasks;
each task numbers its rows locally, and per-(task, group) row counts, a table
no larger than groups plus tasks, turn local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormetric.session import ensure_checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def range_partition(df: DataFrame, keys, partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``keys``. Without a count, adaptive execution
    may merge neighbouring ranges, which keeps the order intact."""
    if partitions is None:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(partitions, *keys)


def dense_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column) so that the numbering does not depend on partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g) for g in group] + list(order)
    # Reliable checkpoint: the local numbers are computed once and both uses
    # below read the same materialized rows.
    ranged = (
        range_partition(df, keys, partitions)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .transform(materialize)
    )
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid") - F.shiftleft(part, _LOCAL_BITS)
    ranged = ranged.withColumn("_part", part).withColumn("_local", local)
    blocks = ranged.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    # NULL is a group of its own, so group keys are matched null-safely.
    b = blocks.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_part").alias("_bpart"), "_offset", "_first")
    cond = F.col("_part") == F.col("_bpart")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (
        ranged.join(b, cond)
        .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
        .drop("_rid", "_part", "_local", "_offset", "_first", "_bpart", *[f"_g{i}" for i in range(len(group))])
    )


def running_totals(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    group: Sequence[str],
    name: str = "total",
    position: str = "position",
    block: int = 65_536,
) -> DataFrame:
    """Add ``position`` within each ``group`` following ``order`` and ``name``,
    the sum of ``value`` up to and including each row.

    A group of up to ``block`` rows is summed by one task. Only larger ones are
    summed in blocks, so the largest group is shared by many tasks.
    """
    df = materialize(df)
    # At most one row for every ``block`` rows of ``df``.
    large = materialize(
        df.groupBy(*[F.col(g).alias(f"_l{i}") for i, g in enumerate(group)])
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > block)
        .drop("_rows")
    )
    is_large = F.lit(True)
    for i, g in enumerate(group):
        is_large = is_large & F.col(g).eqNullSafe(F.col(f"_l{i}"))
    # Range partitioning goes over its input twice, so these rows are picked out before.
    in_blocks = _totals_in_blocks(
        materialize(df.join(large, is_large, "left_semi")), value, order, group, name, position, block
    )
    whole = Window.partitionBy(*group).orderBy(*order)
    return (
        df.join(large, is_large, "left_anti")
        .withColumn(position, F.row_number().over(whole).cast("long"))
        .withColumn(name, F.sum(value).over(whole.rowsBetween(Window.unboundedPreceding, 0)))
        .unionByName(in_blocks)
    )


def _totals_in_blocks(
    df: DataFrame, value: str, order: Sequence[Column], group: Sequence[str], name: str, position: str, block: int
) -> DataFrame:
    """:func:`running_totals` of large groups: each block of ``block`` rows
    starts from the sum of the blocks before it."""
    numbered = dense_positions(df, order, group, position).withColumn(
        "_block", F.floor((F.col(position) - 1) / block)
    )
    within = Window.partitionBy(*group, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        numbered.groupBy(*group, "_block")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_block").alias("_b"), "_before")
    )
    same = F.col("_block") == F.col("_b")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (
        numbered.withColumn("_within", F.sum(value).over(within))
        .join(before, same)
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_block", "_b", "_before", "_within", *[f"_g{i}" for i in range(len(group))])
    )


def earliest(df: DataFrame, keys: Sequence[str], first: str, then: str) -> DataFrame:
    """``keys, first, then`` of the earliest row per key, ordered by ``first``
    then ``then``. Two hash aggregations over fixed-width values, so partial
    aggregation runs map-side and no per-key sort is needed."""
    low = df.groupBy(*keys).agg(F.min(first).alias("_low"))
    return (
        df.join(low, list(keys))
        .where(F.col(first) == F.col("_low"))
        .groupBy(*keys, first)
        .agg(F.min(then).alias(then))
    )
