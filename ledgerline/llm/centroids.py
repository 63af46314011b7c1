"""Centroid clustering whose nearest-centroid search stops early and stays exact.

Each component has its own sorted list of the centroids' values.  A vector
walks all lists outward from its own values at once and measures every
centroid that it meets.  A centroid not met yet is at least as far away in each
component as the walk has come, so once those distances together exceed the
best one found, no other centroid can be nearer or equally near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import list_column, matrix, scaled_vectors, summed
from ledgerline.workspace import cut_lineage

# Vectors that walk together; their working tables stay in the processor's cache.
WALKERS = 1024
FAR = np.int64(1) << 62


class NearestCentroid:
    """Exact nearest centroids; of equally near ones the lowest number wins."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def _walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dimensions = self.centroids.shape
        component = np.arange(dimensions)
        above = np.stack([np.searchsorted(self.values[:, j], x[:, j]) for j in component], axis=1)
        below = above - 1
        best, number = np.full(len(x), FAR), np.full(len(x), k)
        met = np.zeros((len(x), k), bool)
        walking = np.arange(len(x))
        for _ in range(k):
            here = x[walking]
            up = np.where(above < k, self.values[np.minimum(above, k - 1), component] - here, FAR)
            down = np.where(below >= 0, here - self.values[np.maximum(below, 0), component], FAR)
            rises = up <= down
            step = np.minimum(up, down)
            found = self.order[np.where(rises, above, below), component]
            above, below = above + rises, below - ~rises

            new = np.zeros((len(walking), k), bool)
            new[np.arange(len(walking))[:, None], found] = True
            new &= ~met[walking]
            met[walking] |= new
            row, centroid = np.nonzero(new)
            distance = np.full((len(walking), k), FAR)
            gap = here[row] - self.centroids[centroid]
            distance[row, centroid] = np.einsum("ij,ij->i", gap, gap)
            nearest = distance.argmin(axis=1)
            least = distance[np.arange(len(walking)), nearest]
            better = (least < best[walking]) | ((least == best[walking]) & (nearest < number[walking]))
            best[walking[better]], number[walking[better]] = least[better], nearest[better]

            onward = (step * step).sum(axis=1) <= best[walking]
            walking, above, below = walking[onward], above[onward], below[onward]
            if not len(walking):
                break
        return number, best

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row, and the squared distance."""
        parts = [self._walk(x[at : at + WALKERS]) for at in range(0, len(x), WALKERS)]
        return tuple(np.concatenate([np.empty(0, np.int64), *(p[i] for p in parts)]) for i in (0, 1))


def cluster_totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Per non-empty cluster: the number of its vectors, then their sum by component."""
    dimensions = centroids.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        totals = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            x = matrix(batch, dimensions)
            number = nearest.assign(x)[0]
            for cluster in np.unique(number):
                own = x[number == cluster]
                totals[cluster] += np.concatenate([[len(own)], own.sum(axis=0)])
        filled = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), list_column(totals[filled])], ["cluster", "sums"])

    totals = {}
    for row in sorted(summed(vectors.select("x").mapInArrow(partial, "cluster int, sums array<long>"), "cluster").collect()):
        totals.setdefault(row.cluster, []).append(row.value)
    return totals


def clustered_vectors(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    seed_order: Column,
    *,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
) -> DataFrame:
    """Every vector with its cluster after some rounds of moving centroids to their vectors' means.

    Components count as whole numbers floor(scale * component), so that results are exact.  Centroids start
    as the vectors that come first by ``seed_order`` (ties by value; where it is null, never); fewer such
    vectors give fewer clusters, and none give no rows.  A mean is rounded down, and a centroid without vectors stays.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.
    Vectors that are null, hold a null or non-finite component or have another length are left out;
    repeated rows and null ids stay.  Squared distances must fit 64 bits.
    """
    start = scaled_vectors(vectors, vector_col, dimensions, scale, seed=seed_order).where("seed IS NOT NULL")
    centroids = np.array([row.x for row in start.orderBy("seed", "x").limit(clusters).collect()], np.int64)
    kept = cut_lineage(scaled_vectors(vectors, vector_col, dimensions, scale, id=F.col(id_col)))
    if not len(centroids):
        kept, centroids = kept.limit(0), np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        for cluster, (n, *sums) in cluster_totals(kept, centroids).items():
            centroids[cluster] = [total // n for total in sums]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            number, distance = nearest.assign(matrix(batch, dimensions))
            columns = [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    schema = f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"
    placed = cut_lineage(kept.mapInArrow(assigned, schema))
    # One row per cluster.
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    clusters_seen = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return placed.join(F.broadcast(clusters_seen), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
