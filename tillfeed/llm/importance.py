"""Resampling of documents towards the texts of a target collection.

Each text is a bag of one- and two-word features, hashed into buckets by their
CRC-32.  A bucket's gain says how much more common it is in the target than in
the documents.  A document's weight is the mean gain of its features; random noise
from its id is added and the highest scores are drawn, which samples without
replacement in proportion to the exponential of the weight.

Checksums are computed for many features at once.  The distinct features of a slice
of text are grouped by length into matrices of bytes, one row each; all rows of a
matrix are updated column by column, and the buckets are scattered back to where the
features stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored
from tillfeed.llm.words import LOWER, grams, slices, words

BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
#: Longer features are rare and are checksummed one by one.
LONGEST_IN_MATRIX = 64

#: Bytes of words: ASCII letters and digits, and all of other characters.
IN_WORDS = np.zeros(256, bool)
IN_WORDS[[*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True


def crc_table() -> np.ndarray:
    """CRC-32 of each byte, from the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC = crc_table()


def crc32_rows(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(matrix), 0xFFFFFFFF, np.uint32)
    for column in matrix.T:
        crc = CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def checksums(data: np.ndarray, first: np.ndarray, first_size: np.ndarray,
              second: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """CRC-32 of features: a word of ``data`` or, where ``second_size`` is not 0, two joined by a space."""
    out = np.empty(len(first), np.uint32)
    length = first_size + np.where(second_size > 0, second_size + 1, 0)
    order = np.argsort(length, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        if not len(rows):
            continue
        size = int(length[rows[0]])
        if size > LONGEST_IN_MATRIX:
            for k in rows:
                one = data[first[k]:first[k] + first_size[k]].tobytes()
                two = data[second[k]:second[k] + second_size[k]].tobytes()
                out[k] = zlib.crc32(one + b" " + two if two else one)
            continue
        column, cut = np.arange(size), first_size[rows, None]
        at = np.where(column < cut, first[rows, None] + column, second[rows, None] + column - cut - 1)
        out[rows] = crc32_rows(np.where(column == cut, np.uint8(ord(" ")), data[np.minimum(at, len(data) - 1)]))
    return out


class Features(NamedTuple):
    """Buckets of all features of several texts, the text of each, and the number of words in each text."""
    buckets: np.ndarray
    texts: np.ndarray
    n_words: np.ndarray


def features(texts: pa.LargeStringArray, buckets: int) -> Features:
    found = words(texts, lower=True, inside_words=IN_WORDS)
    n_words = np.diff(found.first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    if not len(text):
        return Features(np.zeros(0, np.int64), text, n_words)
    size = np.add.reduceat(IN_WORDS[found.data].astype(np.int64), found.starts)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    _, one, back_one = np.unique(found.hashes, return_index=True, return_inverse=True)
    _, two, back_two = np.unique(grams(found.hashes, 2)[pairs], return_index=True, return_inverse=True)
    two = pairs[two]
    first, second = np.concatenate([one, two]), np.concatenate([one, two + 1])
    second_size = np.concatenate([np.zeros(len(one), np.int64), size[two + 1]])
    bucket = checksums(LOWER[found.data], found.starts[first], size[first], found.starts[second], second_size) % buckets
    bucket = bucket.astype(np.int64)
    return Features(np.concatenate([bucket[:len(one)][back_one], bucket[len(one):][back_two]]),
                    np.concatenate([text, text[pairs]]), n_words)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch["text"]):
                total += np.bincount(features(part, buckets).buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counts = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n long")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the source, floored."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``id`` and ``text``."""
    def weights(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in slices(texts):
            found = features(part, len(gains))
            n = np.bincount(found.texts, minlength=len(part))
            total = np.zeros(len(part), np.int64)
            np.add.at(total, found.texts, gains[found.buckets])
            rows.append((found.n_words, n, total // np.maximum(n, 1)))
        columns = [np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    found = F.arrow_udf(weights, "n_words long, n_features long, weight long")
    return docs.select("id", found("text").alias("found")).select("id", "found.*")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The ids of ``docs`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, for every row.

    Of the documents with ``least_words`` words or more, the given percentage with the
    highest scores is drawn; ``rank`` numbers them from 1, ties by smaller id, and is
    null for all others.  Null texts have no words and a weight of 0.  Repeated rows
    have equal scores and take a rank each; rows without an id share one noise value.
    An empty target favours documents with rare features.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = weigh(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains)
    scored = stored(scored.withColumn("score", F.col("weight") + noise), "importance-scores")

    # Scores are whole numbers, so few of them are distinct: ranks start from counts for each score.
    able = scored.filter(F.col("n_words") >= least_words)
    counts = able.groupBy("score").agg(F.count("*").alias("n"))
    drawn = (able.count() * percent) // 100
    before = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    before = counts.select("score", before.alias("before")).filter(F.col("before") < drawn)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("id"))) + F.col("before")
    ranked = able.join(before, "score").withColumn("rank", place)
    columns = [F.col("id").alias(id_col), "n_words", "n_features", "weight", "score"]
    others = (scored.filter(F.col("n_words") < least_words)
              .unionByName(able.join(before, "score", "left_anti").select(scored.columns)))
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
            .unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank"))))
