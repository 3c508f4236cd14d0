"""k-means over integer vectors, with most distances decided by an n-simplex projection.

The distances of a vector to a few pivots are worked out once and kept as the
coordinates of an apex over the simplex that the pivots span.  The Euclidean
distance between two apexes is a lower bound of the distance between their
vectors, and with one apex mirrored an upper bound.  Centroids whose lower bound
exceeds another's upper bound are ruled out; the exact integer distances of the
rest decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.llm.storage import stored

#: Squared distances of components below this fit 64 bits up to 1,024 dimensions.
LARGEST = 1 << 25
#: Room for rounding in the bounds, as a share of the squared lengths.
SLACK = 1e-9


@dataclass
class Simplex:
    """Pivots, and the lower triangular coordinates of their simplex around the first one."""

    pivots: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, candidates: np.ndarray, most: int) -> Simplex:
        """Build a simplex from candidates in turn, leaving out those that add no dimension."""
        simplex = cls(candidates[:1], np.zeros((0, 0)))
        for vector in candidates[1:]:
            if len(simplex.pivots) > most - 1:
                break
            apex = simplex.project(vector[None])[0]
            if apex[-1] ** 2 > 1e-6 * max(1.0, float((apex**2).sum())):
                size = len(simplex.edges)
                edges = np.zeros((size + 1, size + 1))
                edges[:size, :size], edges[size] = simplex.edges, apex
                simplex = cls(np.vstack([simplex.pivots, vector]), edges)
        return simplex

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of vectors, from their distances to the pivots alone; the last is the height."""
        squares = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1).astype(np.float64)
        apex = np.zeros((len(vectors), len(self.pivots)))
        for i, edge in enumerate(self.edges):
            known = (squares[:, 0] - squares[:, i + 1] + (edge**2).sum()) / 2
            apex[:, i] = (known - apex[:, :i] @ edge[:i]) / edge[i]
        apex[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (apex[:, :-1] ** 2).sum(axis=1), 0))
        return apex


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of the nearest centroid; the smaller number wins ties."""
    base = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(axis=2)
    lower = base + (apexes[:, None, -1] - centroid_apexes[None, :, -1]) ** 2
    upper = base + (apexes[:, None, -1] + centroid_apexes[None, :, -1]) ** 2
    slack = SLACK * (1 + (apexes**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1))
    possible = lower - slack <= (upper + slack).min(axis=1)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.zeros(len(vectors), np.int64)
    for c in range(len(centroids)):
        rows = np.flatnonzero(possible[:, c])
        distance = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], number[rows[closer]] = distance[closer], c
    return number, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def integer_vectors(df: DataFrame, dimensions: int, scale: int, vector: str = "embedding") -> DataFrame:
    """Replace vectors by their components times ``scale``, rounded down.

    Vectors that are null, of another length or hold a null or non-finite component
    are left out, and so are those with a component beyond 2^25 once scaled, whose
    distances would not fit 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    in_range = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return df.where((F.size(vector) == dimensions) & in_range).withColumn(vector, whole)


def cluster_vectors(df: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, pivots: int = 12, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    Vectors are made integers by ``integer_vectors``.  The first centroids are those
    whose key has the smallest SHA-256 with the ``seed`` before it (equal keys: by
    vector); there are fewer if there are fewer vectors.  A centroid without vectors
    stays where it is.

    Gives ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distance summed over the cluster and over all vectors) and the digest
    of the centroid's components.  Repeated rows all count.  An empty table gives none.
    """
    spark = df.sparkSession
    whole = integer_vectors(df.select(F.col(key), F.col(vector)), dimensions, scale, vector)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = [r[0] for r in whole.orderBy(order, vector).limit(max(clusters, pivots)).select(vector).collect()]
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return _with_totals(spark.createDataFrame([], schema), [], key)
    candidates = np.array(first, np.int64)
    simplex, centroids = Simplex.over(candidates, pivots), candidates[:clusters]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.project(_matrix(batch.column(vector), np.int64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [key, vector, "apex"])

    kind = f"`{key}` {df.schema[key].dataType.simpleString()}, `{vector}` array<long>, apex array<double>"
    points = stored(whole.mapInArrow(project, kind), "apexes")
    for _ in range(rounds):
        centroids = _moved(points, simplex, centroids, vector)
    now, their = centroids, simplex.project(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_matrix(batch.column(vector), np.int64), _matrix(batch.column("apex"), np.float64), now, their)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(number, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    return _with_totals(stored(points.mapInArrow(assign, schema), "clusters"), centroids, key)


def _moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray, vector: str) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down.

    Each task sends one sum for each centroid and component.
    """
    their = simplex.project(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(vector), np.int64)
            number, _ = nearest(vectors, _matrix(batch.column("apex"), np.float64), centroids, their)
            np.add.at(total, number, np.append(vectors, np.ones((len(vectors), 1), np.int64), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

    found = points.select(vector, "apex").mapInArrow(sums, "place int, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for place, value in found:
        total.flat[place] = value
    filled = total[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = total[filled, :-1] // total[filled, -1:]
    return moved


def _with_totals(assigned: DataFrame, centroids: np.ndarray | list, key: str) -> DataFrame:
    """Add the inertia of each row's cluster and of all, and its centroid's digest."""
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def pick(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    of_cluster = pick([sums.get(c, 0) for c in range(len(centroids))] or [0], "long")
    return assigned.select(key, "cluster", "distance", of_cluster.alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"), pick(digests or [""], "string").alias("centroid_sha256"))
