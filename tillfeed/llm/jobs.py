"""Ready-made jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.

Texts are large, so most jobs return lengths and digests of what an operator made
of them, one row for each document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.llm import (
    byte_bpe, clusters, html_text, importance, language, mixing, near_duplicates, passages, repeated_bytes, token_files,
    vector_search,
)
from tillfeed.sources import read_table
from tillfeed.workspace import new_folder

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return vector_search.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the others."""
    cut = passages.remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("kept_text", r"[ \t-\r]+", " "))
    return cut.select("doc_id", F.col("n_words").cast("long"), F.col("n_removed").cast("long"),
                      sha256(words).alias("kept_sha256"))


def held_out(doc_id: Column | str) -> Column:
    """A quarter of the documents, chosen by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~held_out("doc_id")))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256(byte_bpe.decimal_ids(F.col("ids"))).alias("ids_sha256"),
                        sha256("bytes").alias("decoded_sha256"))


def with_topics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``topic``: the class its label gives it (toxic, good, poor), or unrated."""
    topic = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    rated = labels.select("doc_id", topic.alias("topic")).dropDuplicates(["doc_id"])
    return docs.drop("topic").join(rated, "doc_id", "left").withColumn("topic", F.coalesce("topic", F.lit("unrated")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight and probability of every document, and whether it is in the mix."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang",
                                                         mixing.token_count("text").alias("n_tokens"))
    return mixing.sample_mix(with_topics(docs, read_table(spark, folder, "labels")))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to Arrow token files, read back from them."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    target = new_folder(spark, "token-files")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer, target, END_ID)
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document an earlier one holds in strings of 50, and a digest of the others."""
    cut = repeated_bytes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid, and a digest of that centroid."""
    found = clusters.cluster(read_table(spark, folder, "embeddings"))
    digest = sha256(F.array_join(F.col("centroid").cast("array<string>"), ","))
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's texts, among all of them."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("n_words")
