"""Bounded samples of labelled documents, to fit classifiers from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def labelled_rows(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, label, text`` of at most ``per_class`` documents of each class, none
    longer than ``max_chars``, so any one task can hold them. Which ones is
    decided by a hash of the id and does not change between runs."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    picked = known.where("label = 1").orderBy(*order).limit(per_class).unionByName(
        known.where("label = 0").orderBy(*order).limit(per_class)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text").between(1, max_chars))
    return texts.join(F.broadcast(picked), "id").select("id", "label", "text")  # two ids per class limit


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> tuple[list[str], list[int]]:
    """The texts and 0/1 labels of :func:`labelled_rows`, in an order that does not change."""
    rows = labelled_rows(docs, labels, label, per_class, max_chars).collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
