"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

One more component makes all vectors equally long, so that the largest inner
product becomes the smallest distance.  K-means on a sample splits the vectors
into lists, and each query looks into as many of the lists nearest to it as the
sample shows to be needed.  Within a list, the
vectors are rotated at random and scanned in blocks of columns: since a few rotated
columns already estimate the whole distance, a hypothesis test drops a candidate as
soon as its partial distance is too large to reach the best found so far.  What is
left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
TRAINING_ROWS = 20_000
MOST_LISTS = 4_096
RECALL = 0.96
TEST_QUERIES = 500
LIST_PART = 16_384
QUERY_SLICE = 256
COLUMNS = 16
#: Width of the hypothesis test; 2.1 drops a true neighbour in about one of a thousand cases.
DOUBT = 2.1


class Index(NamedTuple):
    """Centres of the lists, in rotated space, and into how many parts each list is dealt."""
    rotation: np.ndarray
    longest: float
    centres: np.ndarray
    vector_parts: np.ndarray
    query_parts: np.ndarray
    probed: int


def usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _rotated(vectors: np.ndarray, index: Index, query: bool = False) -> np.ndarray:
    """Vectors in rotated space; the added component evens out lengths and is 0 for queries."""
    vectors = vectors.astype(np.float64)
    rest = index.longest ** 2 - (vectors ** 2).sum(1, keepdims=True)
    added = np.zeros_like(rest) if query else np.sqrt(np.maximum(rest, 0))
    return (np.hstack([vectors, added]) @ index.rotation).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(1)


def _lists_to_probe(sample: np.ndarray, index: Index, own: np.ndarray, neighbours: int) -> int:
    """How many lists hold the wanted share of the true neighbours of some sampled vectors within the sample."""
    tests = slice(0, TEST_QUERIES)
    products = sample[tests] @ sample.T
    products[np.arange(len(products)), np.arange(len(products))] = -np.inf
    count = min(neighbours, len(sample) - 1)
    if not count:
        return len(index.centres)
    nearest = np.argpartition(-products, count - 1, 1)[:, :count]
    order = _distances(_rotated(sample[tests], index, True), index.centres).argsort(1).argsort(1)
    return int(np.quantile(np.take_along_axis(order, own[nearest], 1), RECALL)) + 1


def fit_index(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, training_rows: int = TRAINING_ROWS, seed: int = 7) -> Index:
    """Fit the lists on about ``training_rows`` of ``vectors`` (``id``, ``vector``), picked by a hash of the id.

    The same rows show how many lists a query must look into to find the share
    ``RECALL`` of its true neighbours.
    """
    stats = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
                        F.max(F.size("vector"))).first()
    rows, square, size = stats[0], stats[1] or 1.0, stats[2] or 1
    share = min(1.0, training_rows / max(rows, 1))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = vectors.filter(picked).select("vector").limit(2 * training_rows).toArrow()["vector"]
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(size + 1, size + 1)))[0]
    index = Index(rotation, float(np.sqrt(square)), np.zeros((1, size + 1), np.float32), np.ones(1, int),
                  np.ones(1, int), 1)
    if not len(sample):
        return index
    points = _rotated(_matrix(sample), index)
    lists = int(min(max(1, 2 * np.sqrt(rows)), MOST_LISTS, max(1, len(points) // 4)))
    centres = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(10):
        nearest = _distances(points, centres).argmin(1)
        held = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres, dtype=np.float64)
        np.add.at(sums, nearest, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres).astype(np.float32)
    own = _distances(points, centres).argmin(1)
    expected = np.bincount(own, minlength=lists) / len(points)
    probed = _lists_to_probe(_matrix(sample), index._replace(centres=centres), own, neighbours)
    return index._replace(
        centres=centres, probed=probed, vector_parts=np.ceil(expected * rows / LIST_PART).clip(1).astype(int),
        query_parts=np.ceil(expected * queries.count() * probed / LIST_PART).clip(1).astype(int))


def _deal(index: Index, query: bool):
    """Rows with the lists (and the parts of lists) that each vector is stored in or each query looks into."""
    own, other = ((index.query_parts, index.vector_parts) if query else (index.vector_parts, index.query_parts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distances = _distances(_rotated(_matrix(batch["vector"]), index, query), index.centres)
            count = index.probed if query else 1
            lists = np.argpartition(distances, count - 1, 1)[:, :count].ravel()
            row = np.repeat(np.arange(batch.num_rows), count)
            mine = (row * 7919 + lists) % own[lists]
            copies = other[lists]
            at = np.repeat(np.arange(len(lists)), copies)
            theirs = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            parts = (mine[at], theirs) if query else (theirs, mine[at])
            rows = batch.take(pa.array(row[at]))
            keys = [pa.array(x.astype(np.int32)) for x in (lists[at], *parts)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *keys], ["id", "vector", "list", "query_part", "part"])
    return deal


def _survivors(asked: np.ndarray, stored: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among a query's nearest, found by column blocks and early tests."""
    size, first = asked.shape[1], min(len(stored), 4 * neighbours)
    distances = _distances(asked, stored[:first])
    limit = np.full(len(asked), np.inf)
    if first > neighbours:
        limit = np.partition(distances, neighbours - 1, 1)[:, neighbours - 1]
    seen = min(COLUMNS, size)
    partial = _distances(asked[:, :seen], stored[:, :seen])
    query, vector = np.nonzero(partial <= _reach(limit, seen, size)[:, None])
    partial = partial[query, vector]
    while seen < size:
        part = slice(seen, seen + COLUMNS)
        partial = partial + ((asked[query, part] - stored[vector, part]) ** 2).sum(1)
        seen = min(seen + COLUMNS, size)
        keep = partial <= _reach(limit, seen, size)[query]
        query, vector, partial = query[keep], vector[keep], partial[keep]
    return query, vector


def _reach(limit: np.ndarray, seen: int, size: int) -> np.ndarray:
    """Largest partial distance over ``seen`` of ``size`` columns that the test lets pass."""
    scale = seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < size else 1.0
    return limit * scale * 1.0001 + 1e-5


def _scan(index: Index, neighbours: int):
    def scan(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            original, ids = _matrix(vectors["vector"]), vectors["id"].to_numpy()
            asked, query_ids = _matrix(queries["vector"]), queries["id"].to_numpy()
            stored, turned = _rotated(original, index), _rotated(asked, index, True)
            for begin in range(0, len(asked), QUERY_SLICE):
                query, vector = _survivors(turned[begin:begin + QUERY_SLICE], stored, neighbours + 1)
                query += begin
                other = ids[vector] != query_ids[query]
                query, vector = query[other], vector[other]
                score = (original[vector].astype(np.float64) * asked[query].astype(np.float64)).sum(1)
                order = np.lexsort((ids[vector], -score, query))
                query, vector, score = query[order], vector[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
                out.append((query_ids[query[best]], ids[vector[best]], score[best]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])
    return scan


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the nearest rows found for each row that ``queries`` selects.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  A row is never its own neighbour.  Vectors that are null, zero, of
    another length than most, or hold null or non-finite components take no part.
    """
    rows = (vectors.filter(usable(vector_col))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (lengths["n"] if lengths else 0))
    stored, asking = rows.select("id", "vector"), rows.filter("asks").select("id", "vector")
    index = fit_index(stored, asking, neighbours)
    schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, list int, query_part int, part int"
    keys = ["list", "query_part", "part"]
    found = (asking.mapInArrow(_deal(index, True), schema).groupBy(*keys)
             .cogroup(stored.mapInArrow(_deal(index, False), schema).groupBy(*keys))
             .applyInArrow(_scan(index, neighbours), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
