"""From raw documents to training tokens, in stages that each read what the
one before wrote.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but
the last return the columns of ``docs``, without the rows they reject.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormetric.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from dormetric.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below 0.7, judged by a model learned from
    the folder's ``labels``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = toxicity.fit_from_tables(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group sharing four fifths of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, words=5, similarity=0.8)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target proportions; a document taken twice is two rows."""
    return mixing.take_mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text"), definition).alias("r"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.col("r.ids").alias("token_ids"),
        F.size("r.ids").alias("n_tokens"),
        (F.col("r.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
