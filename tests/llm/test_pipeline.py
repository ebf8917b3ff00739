"""Stages of the corpus pipeline on small made-up documents."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts], SCHEMA)


def test_near_duplicates_from_four_fifths_on(spark):
    # 64 words have 60 shingles; with the last k words changed, (60 - k) / (60 + k) of them are shared.
    words = [[f"w{t}x{k}" for k in range(64)] for t in range(8)]
    texts = [(t, " ".join(w)) for t, w in enumerate(words)]
    texts += [(10 + t, " ".join(w[:-6] + [f"new{k}" for k in range(6)])) for t, w in enumerate(words[:4])]
    texts += [(10 + t, " ".join(w[:-7] + [f"new{k}" for k in range(7)])) for t, w in enumerate(words) if t >= 4]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(8), 14, 15, 16, 17]


def test_one_row_for_each_id_and_none_without(spark):
    texts = [(1, "a short text"), (1, "another text, which is longer"), (1, None), (2, "same"), (2, "same"), (None, "no id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "another text, which is longer"), (2, "same")]


def test_documents_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 3_000, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"), F.lit("en").alias("lang"),
        F.lit("web").alias("source"), F.lit(4_000).cast("long").alias("n_chars"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    try:
        corpus_pipeline.drop_repeated_passages(spark, docs, "")
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(found) > 12_000_000 and max(found) < 5_000_000
