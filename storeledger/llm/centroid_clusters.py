"""Cluster vectors around centroids in exact integer arithmetic, by Orchard's search.

Components are scaled and rounded down to integers, so sums, distances and ties
come out the same however the table is cut into tasks.

Each centroid has a list of all centroids, nearest first. The search for a
vector's nearest centroid walks the list of the best one so far. When it meets a
closer centroid it goes on with that one's list; centroids already compared are
skipped. It stops at the first one that lies more than twice the vector's current
distance from the current centroid, as neither that nor any later one can be
nearer or as near.

A round sends the centroids to all tasks and brings back one sum per component
and centroid, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vectors searched at once inside a task.
BLOCK = 8_192


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, vectors)``: the usable vectors of a list column as ``floor(scale * x)``, and their rows.

    Left out are null vectors, those of another length, with a component that is
    null or not finite, or too large for squared distances in 64 bits.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(values.reshape(-1, dimensions) * scale)
    usable = (np.abs(scaled) <= isqrt((1 << 59) // dimensions)).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


def _squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


class OrchardSearch:
    """Finds the nearest of some integer centroids; of equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([_squared(centroids, c) for c in centroids])
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(centroid, squared distance)`` of every vector."""
        count = len(self.centroids)
        nearest = np.zeros(len(vectors), np.int64)
        distance = _squared(vectors, self.centroids[nearest])
        seen = np.zeros((len(vectors), count), bool)
        seen[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        active = np.arange(len(vectors))
        while len(active):
            at = nearest[active], place[active]
            # Twice the distance is four times its square.
            within = self.apart[at] <= 4 * distance[active]
            active, other = active[within], self.lists[at][within]
            place[active] += 1
            new = ~seen[active, other]
            rows, other = active[new], other[new]
            seen[rows, other] = True
            found = _squared(vectors[rows], self.centroids[other])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < nearest[rows]))
            moved = rows[closer]
            nearest[moved], distance[moved], place[moved] = other[closer], found[closer], 0
            active = active[place[active] < count]
        return nearest, distance


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            rows, vectors = integer_vectors(block.column("vector"), dimensions, scale)
            if len(rows):
                yield block.column("id").take(pa.array(rows)), vectors


def _first_centroids(vectors: DataFrame, count: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, smallest first."""
    schema = T.StructType([vectors.schema["id"], T.StructField("vector", T.ArrayType(T.LongType()))])

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, dimensions, scale):
            ends = np.arange(len(block) + 1, dtype=np.int32) * dimensions
            yield pa.record_batch([ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(block.ravel()))], names=schema.names)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chosen = vectors.mapInArrow(usable, schema).orderBy(F.sha2(name, 256), "vector").limit(count).collect()
    return np.array([row["vector"] for row in chosen], np.int64).reshape(-1, dimensions)


def _moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    count, dimensions = centroids.shape

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch(centroids)
        # The last column counts the vectors.
        sums = np.zeros((count, dimensions + 1), np.int64)
        for _, block in _blocks(batches, dimensions, scale):
            nearest = search(block)[0]
            order = np.argsort(nearest, kind="stable")
            found, starts = np.unique(nearest[order], return_index=True)
            sums[found] += np.add.reduceat(np.column_stack([block, np.ones(len(block), np.int64)])[order], starts)
        cluster, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], names=["cluster", "place", "total"])

    sums = vectors.mapInArrow(partial_sums, "cluster bigint, place bigint, total bigint").groupBy("cluster", "place")
    totals = {(row["cluster"], row["place"]): int(row["total"]) for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    moved = centroids.copy()
    for cluster in range(count):
        if members := totals.get((cluster, dimensions)):
            moved[cluster] = [totals.get((cluster, place), 0) // members for place in range(dimensions)]
    return moved


def centroid_clusters(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """``(assignment, centroids)`` after some rounds of moving centroids to the mean of their vectors.

    The centroids start as the vectors whose ``seed:id`` has the smallest SHA-256;
    with fewer vectors there are fewer of them. ``assignment`` holds ``id_col``,
    ``cluster`` (the centroid's number) and ``distance`` (squared, in scaled
    units), one row per usable vector row; ``integer_vectors`` says which are
    usable. Repeated rows all count. Without usable vectors both are empty.
    """
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    centroids = _first_centroids(found, clusters, seed, dimensions, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved_centroids(found, centroids, scale)
    schema = T.StructType([found.schema["id"], *T.StructType.fromDDL("cluster int, distance bigint")])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch(centroids) if len(centroids) else None
        for ids, block in _blocks(batches, dimensions, scale):
            nearest, distance = search(block)
            yield pa.record_batch([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], names=schema.names)

    return found.mapInArrow(assign, schema).withColumnRenamed("id", id_col), centroids


def with_inertia(assignment: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assignment`` with ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Inertia is the sum of squared distances, over the cluster and over all
    vectors; null if it does not fit 64 bits. The digest is that of the
    centroid's components as decimal integers joined by commas.
    """
    digests = [(number, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for number, c in enumerate(centroids)]
    summed = assignment.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    sums = {row["cluster"]: int(row["total"]) for row in summed}
    total = sum(sums.values())
    fits = {n: n if n < 1 << 63 else None for n in (*sums.values(), total)}
    facts = [(number, fits[sums[number]], fits[total], digest) for number, digest in digests if number in sums]
    spark = assignment.sparkSession
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each centroid.
    return assignment.join(F.broadcast(table), "cluster").select(*assignment.columns, "cluster_inertia", "inertia", "centroid_sha256")
