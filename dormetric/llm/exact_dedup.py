"""Exact duplicates of whole texts.

Texts are grouped by a 128-bit hash together with their bytes, so two texts
that merely share a hash fall into different groups. Counting happens map-side
first: a text copied into a third of all rows leaves each task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Texts are equal when their bytes are; nothing is normalised, and a null
    text counts as empty. Of equal texts the row with the largest id stays.
    A null id never stays while a group has another id. Rows repeating an id
    and its text count separately in ``group_size`` and are marked alike.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = (
        rows.groupBy(F.unhex(F.md5("text")).alias("hash"), "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        # The SHA-256, which the result carries anyway, tells texts that share the 128-bit hash apart.
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keyed = rows.select("id", F.unhex(F.md5("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return keyed.join(groups, ["hash", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Ids must be unique."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col("id").alias(id_col))
    return docs.join(kept.distinct(), id_col, "left_semi")
