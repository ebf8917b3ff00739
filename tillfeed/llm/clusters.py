"""Clusters of vectors around centroids, exact in whole numbers.

Vectors are scaled and floored to whole numbers, so that distances, ties and means
come out alike on every machine.  The nearest centroid is found by Orchard's search.
Every centroid has a list of all others, nearest first.  A vector walks down the list
of the best centroid so far, moves to another list whenever it finds a closer
centroid, and never measures one twice.  A centroid more than twice as far from the
best one as the vector is cannot be closer, so the walk ends there.

Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored

#: Larger whole numbers could give distances that do not fit a long.
LARGEST = 2**27
SLICE = 2_048


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, all centroids by distance, and those squared distances."""
    apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray,
            apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; ties go to the smaller number."""
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(vectors), len(centroids)), bool)
    seen[:, 0] = True
    step = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while True:
        walking = walking[step[walking] < len(centroids)]
        # Strictly beyond twice the distance: at exactly twice, a centroid may still tie.
        walking = walking[apart[best[walking], step[walking]] <= 4 * distance[walking]]
        if not len(walking):
            return best, distance
        other = order[best[walking], step[walking]]
        step[walking] += 1
        new = ~seen[walking, other]
        at, other = walking[new], other[new]
        seen[at, other] = True
        found = ((vectors[at] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
        at = at[closer]
        best[at], distance[at], step[at] = other[closer], found[closer], 0


def whole_numbers(column: pa.Array, scale: int, length: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, length)


def usable(vector: str, length: int, scale: int) -> Column:
    """Whether a vector has ``length`` finite components that are small enough."""
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == length) & small, F.lit(False))


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ids of ``vectors`` with ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    The first centroids are the vectors with the smallest SHA-256 of seed and id (all
    of them, if there are fewer than ``clusters``).  Each round moves every centroid to
    the floored mean of its vectors; one without vectors stays.  Vectors that are null,
    have another length, hold null or non-finite components, or components of 2**27 or
    more after scaling, are left out.  Repeated rows count each; rows without an id are
    clustered like others.  Other columns are left out.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable("vector", length, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(draw, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = whole_numbers(first, scale, length)

    def assignments(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        lists = neighbour_lists(centroids)
        for batch in batches:
            for begin in range(0, len(batch), SLICE):
                part = batch.slice(begin, SLICE)
                found = whole_numbers(part["vector"], scale, length)
                yield part["id"], found, *nearest(found, centroids, *lists)

    def means(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), length + 1), np.int64)
            for _, found, number, _ in assignments(batches, centroids):
                np.add.at(total, number, np.column_stack([found, np.ones(len(found), np.int64)]))
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["place", "total"])

        total = np.zeros(len(centroids) * (length + 1), object)
        exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        for row in kept.select("id", "vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(exact).collect():
            total[row["place"]] = int(row["total"])
        total = total.reshape(len(centroids), length + 1)
        return np.array([[t // row[-1] for t in row[:-1]] if row[-1] else old
                         for row, old in zip(total, centroids.tolist())], np.int64)

    for _ in range(rounds if len(centroids) else 0):
        centroids = means(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in assignments(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = kept.schema["id"].dataType.simpleString()
    assigned = stored(kept.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: int(row["total"]) for row in
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    table = [(k, sums.get(k, 0), sum(sums.values()), c) for k, c in enumerate(centroids.tolist())]
    table = assigned.sparkSession.createDataFrame(
        table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(table), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
