"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
the columns of ``documents``; the last returns their token ids.  Every stage's
result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.llm import byte_bpe, jobs, language, mixing
from tillfeed.llm.near_duplicates import near_duplicates
from tillfeed.llm.passages import remove_passages
from tillfeed.llm.storage import stored
from tillfeed.sources import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Most text that a task hands to Python at once.  A batch takes its size several times over, in the JVM and in Python.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable) -> Callable:
    """Let ``stage`` pass documents to Python in batches of BATCH_BYTES.

    The setting stays with the session, because Spark reads it when the result is used.
    """
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return prepared


@in_small_batches
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go."""
    model = language.fit(docs.filter(~jobs.held_out("doc_id")))
    found = language.identify(docs, model).withColumn("lang", F.col("language.lang"))
    return found.filter(F.col("lang") != language.UNKNOWN).select(COLUMNS)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with the longest text of each ``doc_id``; documents without an id go, as later stages need one."""
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = F.max(F.struct(F.length("text").alias("length"), "text", "lang", "source", "n_chars")).alias("row")
    return stored(docs.groupBy("doc_id").agg(row).select("doc_id", "row.*").select(COLUMNS), "documents-by-id")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more.

    At exactly 0.8, sixteen half keys miss a link with a probability of 0.0004.
    Of rows repeated with one ``doc_id``, only that with the longest text takes
    part; documents without a ``doc_id`` go.
    """
    docs = one_row_per_id(docs)
    groups = near_duplicates(docs, percent=80, half_keys=16)
    return docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


@in_small_batches
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that an earlier document holds out of the texts; documents left empty by that go."""
    cut = remove_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(COLUMNS)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and rated classes reach their target shares."""
    sizes = docs.select("doc_id", "source", "lang", mixing.token_count("text").alias("n_tokens"))
    mix = mixing.sample_mix(jobs.with_topics(sizes, read_table(spark, folder, "labels")))
    return docs.join(mix.filter("sampled").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
