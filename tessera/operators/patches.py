"""Features from small patterns that are learned from the images themselves.

Every image gives 49 patches of 8x8 luma values, four pixels apart.  K-means over the patches of
the training images finds the commonest patterns, and an image is described by how often each
of them occurs in each quarter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tessera.functions.images import SLICE, image_kernel

SIDE, PATCH, STEP = 32, 8, 4
_CORNERS = [(y, x) for y in range(0, SIDE - PATCH + 1, STEP) for x in range(0, SIDE - PATCH + 1, STEP)]


def patches_of(pixels: np.ndarray) -> np.ndarray:
    """All patches of images (n, 1024), as (n, 49, 64), with mean 0 and deviation 1; even ones are zeros."""
    images = pixels.reshape(-1, SIDE, SIDE)
    found = np.stack([images[:, y : y + PATCH, x : x + PATCH].reshape(len(images), -1) for y, x in _CORNERS], axis=1)
    flat = found.max(axis=2, keepdims=True) == found.min(axis=2, keepdims=True)
    found = found - found.mean(axis=2, keepdims=True)
    return np.where(flat, 0.0, found / np.where(flat, 1.0, found.std(axis=2, keepdims=True)))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def learn_patterns(images: DataFrame, count: int = 64, seed: int = 42) -> np.ndarray:
    """Centroids of k-means over all patches of ``pixels``; no rows without images."""
    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = patches_of(_matrix(batch.column(0).slice(at, SLICE)))
                rows = part.reshape(-1, PATCH * PATCH)
                yield pa.record_batch({"patch": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * PATCH * PATCH, pa.int32()), pa.array(rows.ravel()))})

    rows = images.select("pixels").mapInArrow(cut, "patch array<double>").select(array_to_vector("patch").alias("features"))
    if rows.isEmpty():
        return np.zeros((0, PATCH * PATCH))
    return np.array(KMeans(k=count, seed=seed).fit(rows).clusterCenters())


def pattern_counts(patterns: np.ndarray):
    """Column function of ``pixels``: how many patches of each quarter are nearest to each pattern."""
    @image_kernel("array<double>")
    def counts(pixels: pa.Array) -> pa.Array:
        quarter = np.array([(y >= SIDE // 2) * 2 + (x >= SIDE // 2) for y, x in _CORNERS])
        size, part = 4 * max(1, len(patterns)), patches_of(_matrix(pixels))
        distance = (patterns**2).sum(axis=1) - 2 * part @ patterns.T
        nearest = distance.argmin(axis=2) if len(patterns) else np.zeros(part.shape[:2], int)
        place = np.arange(len(part))[:, None] * size + quarter * (size // 4) + nearest
        found = np.bincount(place.ravel(), minlength=len(part) * size).astype(float)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * size, pa.int32()), pa.array(found))

    return counts
