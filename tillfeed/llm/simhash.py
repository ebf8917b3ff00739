"""SimHash fingerprints of documents, and search within a Hamming distance.

Each term (five consecutive words) votes on 64 bits with its hash, once for every
time it occurs; the majority of the votes sets each bit.  Texts that share most of
their terms differ in few bits.

To find all fingerprints within a distance, the bits are cut into more blocks than
bits may differ.  Some blocks are then equal whatever bits differ, so each choice
of that many blocks gives a table whose keys, the fingerprints with only those
blocks left, must agree.  All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_WORDS = 5
BITS = 64
DISTANCE = 3
BLOCKS = 5
SPACE = " \t\n\x0b\x0c\r"


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text",
                 term_words: int = TERM_WORDS) -> DataFrame:
    """One row per value of ``keys`` with its ``fingerprint`` (long).

    A text shorter than a term is one term.  Null and wordless texts have the
    fingerprint 0.  Rows with equal keys vote together.
    """
    words = F.transform(F.split(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(SPACE)), r"[ \t-\r]+"),
                        lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (term_words - 1), F.lit(1)))
    terms = (docs.select(*keys, F.btrim(F.coalesce(text_col, F.lit("")), F.lit(SPACE)).alias("_text"), words.alias("_words"))
             .select(*keys, F.when(F.col("_text") == "", F.array().cast("array<long>")).otherwise(
                 F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at, term_words)))).alias("_terms"))
             .select(*keys, F.explode_outer("_terms").alias("_term")))
    # Each sum counts two bits: bit i in its lower half, bit i + 32 in its upper half.
    half = BITS // 2
    pair = F.lit((1 << half) + 1)
    counts = [F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(pair)).alias(f"_{i}") for i in range(half)]
    votes = terms.groupBy(*keys).agg(F.count("_term").alias("_n"), *counts)
    ones = [F.col(f"_{i}").bitwiseAND(F.lit((1 << half) - 1)) for i in range(half)]
    ones += [F.shiftrightunsigned(f"_{i}", half) for i in range(half)]
    bits = [F.when(2 * count > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
            for i, count in enumerate(ones)]
    return votes.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def differing_bits(a: Column | str, b: Column | str) -> Column:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated cosine similarity of the terms of two texts, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(3.141592653589793 / BITS)))


def _masks(distance: int, blocks: int) -> list[int]:
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def find_within(queries: DataFrame, prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Every pair ``query``, ``fingerprint`` at most ``distance`` bits apart, once.

    Both inputs have a ``fingerprint`` column; repeats count once, so large
    groups of equal texts cost no more than one.  ``blocks`` must exceed
    ``distance``; more blocks give more tables with longer keys, which suits
    larger collections.
    """
    masks = _masks(distance, blocks)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))
        return (rows.select("fingerprint").dropna().distinct()
                .select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "key")))

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)))
    left, right = tables(queries, "query"), tables(prints, "fingerprint")
    near = (F.bit_count(differing) <= distance) & (first == left["table"])
    return (left.join(right, (left["table"] == right["table"]) & (left["key"] == right["key"]) & near)
            .select("query", "fingerprint"))


def count_within(prints: DataFrame, chosen: Column, distance: int = DISTANCE) -> DataFrame:
    """``prints`` with ``n_near``: for chosen rows, how many others have a fingerprint within ``distance``."""
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = (find_within(prints.filter(chosen), prints, distance).join(sizes, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near")))
    return (prints.join(near, "fingerprint", "left")
            .withColumn("n_near", F.when(chosen, F.col("n_near"))))
