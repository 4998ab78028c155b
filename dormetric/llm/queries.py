"""Jobs over a folder of corpus tables, each taking ``(spark, folder)``.

They run the operators of this package with production settings over whole
tables and reduce large results (texts, token lists) to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormetric.llm import bpe, exact_dedup, main_text, mixing, near_dedup, packing, quality, toxicity, vector_search, warc
from dormetric.llm import repeated_text as repeated
from dormetric.llm.labels import fold
from dormetric.session import materialize, new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeat=3)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all with its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of
    the text they decode to. ``tokenizer`` is a tokenizer file (default: the
    byte-level vocabulary in the folder named by ``TOKENIZER_DIR``)."""
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), definition).alias("r")).select("doc_id", "r.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts sharing four fifths of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2, similarity=0.8).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; every fifth stays out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.fit_from_tables(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; every third stays out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_from_tables(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with the page whose
    stored payload it repeats, if any."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, captured_at="2024-10-01T00:00:00Z")
    read = warc.captures(materialize(warc.read_records(spark, path, payload=False)))
    page = F.regexp_extract(F.col("metadata.body").cast("string"), r"page-id: (-?\d+)", 1).cast("long")
    pages = materialize(read.select("record_id", page.alias("page_id"), "response.type", "response.refers_to", "response.target_uri", "response.payload_digest", "response.payload_bytes"))
    stored = pages.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return pages.drop("record_id").join(stored, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("first_page").alias("refers_to"), "target_uri"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantized(F.col("embedding")).alias("v")
    )
    return vector_search.top_inner_products(vectors, F.col("id") % 50 == 0, k=5)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, with a digest of the rest."""
    cleaned = repeated.remove_repeated_text(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024
    tokens, with a checksum of its ids."""
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_texts(_table(spark, folder, "documents"), definition).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
