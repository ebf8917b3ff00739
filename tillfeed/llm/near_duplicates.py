"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when the sets of their five-word shingles have a Jaccard
similarity of 0.85 or more.  A table key of 2r MinHash values for each of m * m
tables would need 2r * m * m values.  Here two small collections hold m half keys
of r values each, and every pair of half keys, one from either collection, is the
key of one table: m * m tables from only 2 * m * r values.

Half keys that no other text has cannot meet in any table, so most texts leave
before the pairs are formed.  Texts with equal shingle sets are one class from
the start.  In each table, every member is compared with the first; only members
that are still in different groups afterwards are compared with each other, and only
if the shingles that neither has for itself alone would suffice for a link.  So a
large family of edited copies costs far fewer comparisons than it has pairs.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.components import components
from tillfeed.llm.storage import stored
from tillfeed.llm.words import grams, mixed, slices, words

SHINGLE = 5
PERCENT = 85
HALF_KEYS = 12
VALUES = 4


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    found = words(texts, lower=True)
    count = np.diff(found.first)
    text = np.repeat(np.arange(len(count)), count)
    hashes = grams(found.hashes, size)
    whole = text[:len(hashes)] == text[size - 1:] if len(hashes) else np.zeros(0, bool)
    hashes, owner = hashes[whole], text[:len(hashes)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    extra = [mixed(grams(found.hashes[found.first[t]:found.first[t + 1]], int(count[t])) + np.uint64(count[t]))[0]
             for t in short]
    hashes = np.concatenate([hashes, np.array(extra, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def signatures(docs: DataFrame, half_keys: int = HALF_KEYS, values: int = VALUES) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (equal for equal sets) and the half keys ``left`` and ``right`` of each text."""
    factors = np.random.default_rng(20_240_501).integers(0, 2**63, 2 * half_keys * values, dtype=np.uint64) * 2 + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"]):
                hashes, first = shingles(part)
                count = np.diff(first)
                some = np.flatnonzero(count)
                keys = np.zeros((len(count), 2 * half_keys), np.uint64)
                same = np.zeros((len(count), 2), np.uint64)
                if len(some):
                    at = first[:-1][some]
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(mixed(hashes * factor), at)
                        keys[some, k // values] = mixed(keys[some, k // values] ^ least) + np.uint64(k)
                    same[some, 0] = np.add.reduceat(mixed(hashes), at)
                    same[some, 1] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5DEECE66D)), at)
                ids = batch["id"].slice(begin, len(part))
                ends = np.arange(len(count) + 1, dtype=np.int32)
                both = [pa.ListArray.from_arrays(ends * half_keys, pa.array(side.astype(np.int64).ravel()))
                        for side in (keys[:, :half_keys], keys[:, half_keys:])]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(count), pa.array([x.tobytes() for x in same], pa.binary()), *both],
                    ["id", "n_shingles", "same", "left", "right"])

    return docs.select("id", "text").mapInArrow(
        sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, same binary, "
              "left array<long>, right array<long>")


def table_keys(signed: DataFrame) -> DataFrame:
    """``key``, ``id`` for every table in which a text may meet another one, and its half keys' numbers ``i``, ``j``."""
    halves = signed.select("id", F.explode(F.expr(
        "concat(transform(left, (x, i) -> struct(i AS no, x AS half)),"
        " transform(right, (x, i) -> struct(-1 - i AS no, x AS half)))")).alias("h")).select("id", "h.no", "h.half")
    shared = halves.groupBy("no", "half").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    kept = (halves.join(shared, ["no", "half"], "left_semi").groupBy("id")
            .agg(F.collect_list(F.when(F.col("no") >= 0, F.struct("no", "half"))).alias("left"),
                 F.collect_list(F.when(F.col("no") < 0, F.struct("no", "half"))).alias("right")))
    return kept.select("id", F.explode(F.expr(
        "flatten(transform(left, x -> transform(right, y -> struct("
        "xxhash64(x.no, x.half, y.no, y.half) AS key, x.no AS i, -1 - y.no AS j))))")).alias("t")).select("id", "t.*")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for (_, a), (_, b) in zip(slices(left, 0), slices(right, 0)):
            x, y = shingles(a)[0], shingles(b)[0]
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    a, b = (texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")) for name in "ab")
    return pairs.join(a, "a").join(b, "b").filter(similar("text_a", "text_b")).select("a", "b")


def _shared_shingles(texts: DataFrame) -> DataFrame:
    """``id``, ``n`` (set size) and ``shared``: how many shingles of a text any other of ``texts`` has too."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"]):
                hashes, first = shingles(part)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(begin, len(part)).take(pa.array(owner)),
                                                  pa.array(hashes.view(np.int64))], ["id", "shingle"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.select("id", "text").mapInArrow(split, f"id {kind}, shingle long")
    own = (found.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("texts")).filter("texts = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    return (found.groupBy("id").agg(F.count("*").alias("n")).join(own, "id", "left")
            .select("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                    half_keys: int = HALF_KEYS, values: int = VALUES) -> DataFrame:
    """The group of each text: the id column, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that can be reached over links, and
    ``kept`` marks the text that has it.  Null and wordless texts have no
    shingles and no links.  Rows repeated with the same id share one group.
    Other columns are ignored.  At a similarity of exactly 0.85 a link is missed
    with a probability of 0.0003; at 0.9, below 0.00001.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(docs, half_keys, values), "minhash-signatures")
    classes = signed.filter("n_shingles > 0").groupBy("same").agg(F.min("id").alias("class"))
    firsts = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    tables = stored(table_keys(firsts.dropDuplicates(["id"])), "minhash-tables")

    heads = tables.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    stars = stored(tables.join(heads, "key").filter("id > a").select("a", F.col("id").alias("b")).distinct(),
                   "minhash-pairs")
    met = tables.join(heads, "key", "left_semi").select("id").distinct()
    texts = stored(docs.join(met, "id", "left_semi").dropDuplicates(["id"]), "minhash-texts")
    groups = components(_confirmed(stars, texts, percent))

    placed = tables.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    mixed_keys = (placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                  .filter("low < high").select("key"))
    open_keys = stored(placed.join(mixed_keys, "key", "left_semi"), "minhash-open-tables")
    shared = (_shared_shingles(texts.join(open_keys.select("id").distinct(), "id", "left_semi"))
              .join(signed.select("id", "left", "right").dropDuplicates(["id"]), "id"))
    x, y = (open_keys.join(shared, "id").select(F.col("key"), *(F.col(c).alias(f"{c}_{name}") for c in (
        "id", "group", "i", "j", "n", "shared", "left", "right"))) for name in "ab")
    # Two texts may meet in many tables; the pair counts only in that of their first equal half keys.
    first = F.expr("array_position(zip_with(left_a, left_b, (p, q) -> p = q), true) = i_a + 1"
                   " AND array_position(zip_with(right_a, right_b, (p, q) -> p = q), true) = j_a + 1")
    most = F.least("shared_a", "shared_b")
    possible = (F.col("group_a") < F.col("group_b")) & (100 * most >= percent * (F.col("n_a") + F.col("n_b") - most))
    rest = (x.join(y, (x["key"] == y["key"]) & possible & first)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "group_a", "group_b")
            .join(stars.select(F.col("a").alias("b"), F.col("b").alias("a")).unionByName(stars), ["a", "b"], "left_anti"))
    rest = stored(rest, "minhash-late-pairs")
    late = (_confirmed(rest.select("a", "b"), texts, percent)
            .join(rest, ["a", "b"]).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    merged = components(late).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    groups = (groups.join(merged, "component", "full")
              .select(F.coalesce("id", "component").alias("class"), F.coalesce("merged", "component").alias("component")))
    return (signed.join(classes, "same", "left").join(groups, "class", "left")
            .select("id", "n_shingles", F.coalesce("component", "class", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col))
