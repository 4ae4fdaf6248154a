"""k-means over integer vectors by equal-average equal-variance nearest-neighbour search.

Centroids are sorted by the sum of their components.  A vector starts at its own
sum and looks at centroids further and further away on both sides.  With ``k``
components, sums ``s`` and ``k`` times the norm of the deviations ``v``, the
squared distance times ``k`` is at least ``(s - s')^2 + (v - v')^2``.  A side ends
where the sums alone rule out all that follow, and a centroid is skipped where
both terms rule it out.  Distances of the others are exact integers.

Only ``k`` sums leave each task in a round, so a cluster may hold any share of
the vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Components are held within these bounds, so that squared distances fit 64 bits.
LARGEST = 1 << 25
_SLICE = 4096


def integer_vectors(vectors: DataFrame, scale: int = 256, size: int = 64) -> DataFrame:
    """``vec_id, items`` of the vectors with ``size`` finite components, each ``floor(scale * x)``.

    Vectors of another length, null ones, and those with a null, NaN or infinite component are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v.cast("double") * scale))).cast("int"))
    return vectors.where((F.size(x) == size) & finite).select("vec_id", whole.alias("items"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 2) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, one row each; fewer if there are fewer vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select(key.alias("key"), "items").orderBy(F.asc_nulls_last("key"), "items").limit(clusters).collect()
    return np.array([r["items"] for r in rows], np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each point; the smaller number wins a tie."""
    size = centroids.shape[1]
    deviation = lambda x, total: np.sqrt(np.maximum(size * (x.astype(np.float64) ** 2).sum(axis=1) - total.astype(np.float64) ** 2, 0))
    sums, own = centroids.sum(axis=1), points.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, spread, spread_own = sums[order], deviation(centroids, centroids.sum(axis=1))[order], deviation(points, own)
    best, number = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(centroids))
    right = np.searchsorted(sums, own)
    left = right - 1
    active = np.arange(len(points))
    while len(active):
        far_left = np.where(left[active] >= 0, own[active] - sums[left[active]], np.inf)
        far_right = np.where(right[active] < len(sums), sums[np.minimum(right[active], len(sums) - 1)] - own[active], np.inf)
        gap = np.minimum(far_left, far_right)
        # Bounds are rounded, so they must be beaten by more than their error.
        bound = size * best[active].astype(np.float64) * (1 + 1e-9) + 1
        near = gap**2 <= bound
        active, gap, bound, go_left = active[near], gap[near], bound[near], (far_left <= far_right)[near]
        active, gap, bound, go_left = (x[np.isfinite(gap)] for x in (active, gap, bound, go_left))
        at = np.where(go_left, left[active], right[active])
        left[active] -= go_left
        right[active] += ~go_left
        kept = gap**2 + (spread_own[active] - spread[at]) ** 2 * (1 - 1e-9) <= bound
        who, what = active[kept], order[at[kept]]
        distance = ((points[who] - centroids[what]) ** 2).sum(axis=1)
        better = (distance < best[who]) | ((distance == best[who]) & (what < number[who]))
        best[who[better]], number[who[better]] = distance[better], what[better]
    return number, best


def _parts(batches, size: int):
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            yield part, part.column("items").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Replace each centroid by the floor of its vectors' mean; one without vectors stays."""
    count, size = centroids.shape

    def add(batches):
        total = np.zeros((count, size + 1), np.int64)
        for _, points in _parts(batches, size):
            number, _ = nearest(points, centroids)
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            total[found, :size] += np.add.reduceat(points[order], first)
            total[found, size] += np.diff(np.append(first, len(order)))
        at = np.flatnonzero(total)
        yield pa.record_batch({"place": at, "total": total.ravel()[at]})

    # At most one row for each component of each centroid comes back.
    rows = vectors.select("items").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(count * (size + 1), np.int64)
    for row in rows:
        total[row["place"]] = row["total"]
    total = total.reshape(count, size + 1)
    filled = total[:, size] > 0
    return np.where(filled[:, None], total[:, :size] // np.maximum(total[:, size:], 1), centroids)


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every integer vector.

    ``vectors`` holds ``vec_id, items``, all of one length.  ``distance`` is squared; the inertias sum it
    over a cluster and over all vectors.  The hash is that of the final
    centroid's components, joined by commas.  Repeated rows count as often as they occur.
    Without vectors the result is empty.
    """
    vectors = stored(vectors, "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids)

    def assign(batches):
        for part, points in _parts(batches, centroids.shape[1]):
            number, distance = nearest(points, centroids)
            yield pa.record_batch({"vec_id": part.column("vec_id"), "cluster": pa.array(number, pa.int32()), "distance": distance})

    placed = stored(vectors.select(F.col("vec_id").cast("long"), "items").mapInArrow(assign, schema), "vectors")
    sums = {r["cluster"]: r["n"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, n, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, n in sums.items()]
    facts = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
