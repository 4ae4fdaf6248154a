"""Exact similarity join of images: which differ by at most a tolerance at every pixel.

Nine pixels spread over the image are put into coarse cells.  Every image stands in its own
cell and looks into all cells that these pixels could reach, so no near pair is missed.
Single pixels differ more from image to image than means of blocks do, which keeps cells small.

Images near the first one of their cell are linked to it and not compared with
each other, so a picture with very many near copies costs one comparison a copy.  Only the
others are compared with all images of a cell.  Before all pixels are read, sixty-four
block means rule out most pairs, as no mean of near images differs by more than the tolerance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import kernels
from tessera.functions.images import image_kernel
from tessera.operators.components import connected_components
from tessera.session import work_dir

#: Width of a cell in luma steps, pixels along each side that decide the cell, and blocks along each side for means.
CELL, SPOTS, FINE = 32, 3, 8
#: Means are kept in parts of a luma step.
PARTS = 16


def _block_sums(images: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over about ``side`` x ``side`` blocks of images (n, height, width), and each block's number of pixels."""
    _, height, width = images.shape
    rows, columns = (np.unique(np.arange(side) * n // side) for n in (height, width))
    sums = np.add.reduceat(np.add.reduceat(images, rows, axis=1, dtype=np.int64), columns, axis=2)
    sizes = np.outer(np.diff(np.append(rows, height)), np.diff(np.append(columns, width)))
    return sums.reshape(len(images), -1), sizes.ravel()


def _spots(images: np.ndarray, side: int) -> np.ndarray:
    """The middle pixels of about ``side`` x ``side`` blocks of images (n, height, width)."""
    rows, columns = (np.unique((2 * np.arange(side) + 1) * n // (2 * side)) for n in images.shape[1:])
    return images[:, rows[:, None], columns].reshape(len(images), -1).astype(np.int64)


def _cells(spots: np.ndarray, tolerance: int, shape: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The cell of each image, and all cells where an image near it could stand."""
    # Grids are shifted against each other, or an even image would lie on all borders at once.
    n = spots.shape[1]
    shifted = spots + np.arange(n) * CELL // n
    salt = np.random.default_rng(1).integers(1, 1 << 62, n, dtype=np.int64) | 1
    name = lambda x: (x // CELL + 1) * salt
    with np.errstate(over="ignore"):
        own = name(shifted).sum(axis=1) + shape
        low, high = name(shifted - tolerance), name(shifted + tolerance)
        reach = []
        for a, b in zip(low, high - low, strict=True):
            cells = np.array([a.sum() + shape])
            for step in b[b != 0]:
                cells = np.concatenate([cells, cells + step])
            reach.append(cells)
    return own, reach


def image_cells(tolerance: int):
    """Column function of ``height, width, gray``: struct of the own ``cell``, the cells in ``reach`` and block ``means``."""

    @image_kernel("struct<cell: long, reach: array<long>, means: array<int>>")
    def cells(height: pa.Array, width: pa.Array, gray: pa.Array) -> pa.Array:
        h, w = height.to_numpy(zero_copy_only=False), width.to_numpy(zero_copy_only=False)
        own, reach, means = np.zeros(len(gray), np.int64), [None] * len(gray), [None] * len(gray)
        for a, b in {(int(a), int(b)) for a, b in zip(h, w, strict=True)}:
            at = np.flatnonzero((h == a) & (w == b))
            pixels, _ = kernels.fixed_matrix(gray.take(pa.array(at)), a * b)
            pixels = pixels.reshape(-1, a, b)
            own[at], found = _cells(_spots(pixels, SPOTS), tolerance, a << 20 ^ b)
            sums, sizes = _block_sums(pixels, FINE)
            for i, some, fine in zip(at.tolist(), found, sums * PARTS // sizes, strict=True):
                reach[i], means[i] = some, fine
        return pa.StructArray.from_arrays(
            [pa.array(own), pa.array(reach, pa.list_(pa.int64())), pa.array(means, pa.list_(pa.int32()))], ["cell", "reach", "means"])

    return cells


def within(tolerance: int):
    """Column function of two gray images of equal size: whether no pixel differs by more than ``tolerance``."""

    @image_kernel("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [np.abs(np.frombuffer(x, np.uint8).astype(np.int16) - np.frombuffer(y, np.uint8)).max(initial=0) <= tolerance
                 for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)]
        return pa.array(found, pa.bool_())

    return near


def near_links(images: DataFrame, tolerance: int = 4) -> DataFrame:
    """``src, dst``: enough links between near images to reach every image that near pairs connect.

    ``images`` holds ``node, height, width, gray``: one row for each content, with a node that can be ordered.
    """
    spark, folder = images.sparkSession, work_dir(images.sparkSession, "near_images")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    cells = image_cells(tolerance)("height", "width", "gray").alias("c")
    placed = stored(images.select("node", "height", "width", "gray", cells).select("node", "height", "width", "gray", "c.*"), "images")
    own = placed.select("cell", "node", "height", "width", "means")
    looks = placed.select(F.explode("reach").alias("cell"), "node", "height", "width", "means")

    def alike(a: str, b: str):
        step = tolerance * PARTS + 1
        same = (F.col(f"{a}.height") == F.col(f"{b}.height")) & (F.col(f"{a}.width") == F.col(f"{b}.width"))
        return same & F.forall(F.zip_with(f"{a}.means", f"{b}.means", lambda x, y: F.abs(x - y) <= step), lambda ok: ok)

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs of ``src, dst`` that are near in every pixel."""
        left, right = placed.select(F.col("node").alias("src"), F.col("gray").alias("a")), placed.select(F.col("node").alias("dst"), F.col("gray").alias("b"))
        return pairs.join(left, "src").join(right, "dst").where(within(tolerance)("a", "b")).select("src", "dst")

    facts = F.struct("node", "height", "width", "means")
    first = own.groupBy("cell").agg(F.min(facts).alias("first"))
    met = looks.alias("x").join(first.alias("f"), "cell").select("cell", F.struct("x.node", "x.height", "x.width", "x.means").alias("a"), F.col("first").alias("b"))
    met = met.where("a.node != b.node").where(alike("a", "b")).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
    to_first = stored(checked(met.distinct()), "to_first")

    leads = first.select("cell", F.col("first.node").alias("lead"))
    known = to_first.select(F.col("src").alias("node"), F.col("dst").alias("lead"), F.lit(True).alias("joined"))

    def judged(rows: DataFrame) -> DataFrame:
        found = rows.join(leads, "cell").join(known, ["node", "lead"], "left")
        return found.select("cell", F.struct("node", "height", "width", "means").alias("image"), (F.col("joined").isNotNull() | (F.col("node") == F.col("lead"))).alias("joined"))

    own, looks = stored(judged(own), "own"), stored(judged(looks), "looks")
    pairs = None
    for a, b in ((looks.where("not joined"), own), (looks.where("joined"), own.where("not joined"))):
        part = a.select("cell", F.col("image").alias("a")).join(b.select("cell", F.col("image").alias("b")), "cell").where("a.node != b.node").where(alike("a", "b"))
        part = part.select(F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst"))
        pairs = part if pairs is None else pairs.unionByName(part)
    return to_first.unionByName(checked(pairs.distinct()))


def near_groups(images: DataFrame, tolerance: int = 4) -> DataFrame:
    """``node, group`` of every image: the smallest node that near pairs connect it with, itself included.

    ``images`` holds ``node, height, width, gray``.  Images with equal pixels are one content and always share
    a group; rows with a null in any column are left out.
    """
    images = images.dropna()
    content = ["height", "width", F.sha2("gray", 256).alias("digest")]
    named = images.select("node", *content)
    contents = images.select("node", *content, "gray").groupBy("height", "width", "digest").agg(F.min(F.struct("node", "gray")).alias("first"))
    links = near_links(contents.select("first.node", "height", "width", "first.gray"), tolerance)
    reached = connected_components(links).select(F.col("node").alias("low"), "component")
    lows = named.groupBy("height", "width", "digest").agg(F.min("node").alias("low"))
    placed = named.join(lows, ["height", "width", "digest"]).join(reached, "low", "left")
    return placed.select("node", F.coalesce("component", "low").alias("group"))
