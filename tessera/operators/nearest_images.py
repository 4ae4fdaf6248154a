"""Search for the images that look most like each of many others.

A hash-chosen share of the stored images, about twice the square root of their number, serve as
landmarks.  Every image belongs to its nearest landmark, and a search looks at the images of its
nearest few.  Landmarks are drawn from the images themselves, so a kind of picture that is common
gets many, and none of them gathers much more than its share.

Equal images are searched for, and found, as one content.  A landmark with many images or searches
is split into blocks that are compared one by one, so no task holds more than two blocks.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.functions import kernels
from tessera.session import work_dir

#: Fewest landmarks to draw, and landmarks for the square root of the number of images.
LANDMARKS, PER_ROOT = 64, 2
#: Landmarks whose images a search looks at.
PROBES = 16
#: Images, and searches, of a block.
BLOCK = 2048
#: Distances that a task works out at once.
AT_ONCE = 1 << 22


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between the rows of two matrices of bytes."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _lowest(distances: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` smallest values of each row, in ascending order; equal ones by column."""
    count = min(count, distances.shape[1])
    some = np.sort(np.argpartition(distances, count - 1, axis=1)[:, :count], axis=1)
    return np.take_along_axis(some, np.argsort(np.take_along_axis(distances, some, axis=1), axis=1, kind="stable"), axis=1)


def nearest_landmarks(landmarks, size: int, count: int):
    """Column function of a gray image of ``size`` bytes: its ``count`` nearest landmarks, the nearest first."""

    @arrow_udf("array<int>")
    def nearest(gray: pa.Array) -> pa.Array:
        known, rows = landmarks.value, []
        pixels, _ = kernels.fixed_matrix(gray, size)
        step = max(1, AT_ONCE // len(known))
        for at in range(0, len(pixels), step):
            rows.extend(_lowest(squared_distances(pixels[at : at + step], known), count).astype(np.int32))
        return pa.array(rows, pa.list_(pa.int32()))

    return nearest


def _searched(size: int, count: int):
    """Compare a block of searches with a block of images and keep the best ``count`` of each search."""

    def search(searches: pa.Table, images: pa.Table) -> pa.Table:
        found = {"search": pa.array([], pa.binary()), "content": pa.array([], pa.binary()), "squared": pa.array([], pa.int64())}
        if searches.num_rows and images.num_rows:
            a, b = (kernels.fixed_matrix(t.column("gray"), size)[0] for t in (searches, images))
            distances = squared_distances(a, b)
            best = _lowest(distances, count)
            found = {
                "search": searches.column("digest").take(pa.array(np.repeat(np.arange(len(a)), best.shape[1]))),
                "content": images.column("digest").take(pa.array(best.ravel())),
                "squared": pa.array(np.take_along_axis(distances, best, axis=1).ravel().astype(np.int64))}
        return pa.table(found)

    return search


def nearest_images(searches: DataFrame, images: DataFrame, size: int, count: int = 5) -> DataFrame:
    """``node, rank, similar, distance``: for each search the ``count`` images at the smallest distance found.

    Both tables hold ``node, gray``, with gray images of ``size`` bytes and each node once; rows with a null or
    another size are left out.  ``distance`` is the exact Euclidean distance of the pixels.  Images equal to the
    search are always found; farther ones may be missed for others that are about as near.  A search gets fewer
    than ``count`` rows only where there are fewer images.  Which of several images at equal distance it gets is open.
    """
    spark, folder = images.sparkSession, work_dir(images.sparkSession, "nearest_images")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def first(table: DataFrame, by: str, *order: str) -> DataFrame:
        """The first ``count`` rows of each group with their ``rank``; tasks drop the others before they are sent."""
        return table.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= count)

    digest = F.unhex(F.sha2("gray", 256)).alias("digest")
    fits = F.col("node").isNotNull() & (F.length("gray") == size)
    copies = stored(first(images.where(fits).select("node", digest, "gray"), "digest", "node"), "copies")
    contents = copies.where("rank = 1").select("digest", "gray")
    named = stored(searches.where(fits).select("node", digest, "gray"), "searches")

    total = contents.count()
    share = min(1.0, max(LANDMARKS, PER_ROOT * sqrt(total)) / max(1, total))
    drawn = F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("long") < int(share * (1 << 48))
    chosen = [bytes(r.gray) for r in contents.where(drawn).select("gray").collect()]
    if not chosen:
        return named.select("node", F.lit(0).alias("rank"), F.col("node").alias("similar"), F.lit(0.0).alias("distance")).limit(0)
    landmarks = spark.sparkContext.broadcast(np.frombuffer(b"".join(chosen), np.uint8).reshape(-1, size))

    def placed(table: DataFrame, probes: int, name: str) -> DataFrame:
        near = nearest_landmarks(landmarks, size, probes)("gray")
        return stored(table.select("digest", "gray", near.alias("near")), name).select("digest", "gray", F.explode("near").alias("landmark"))

    there = placed(contents, 1, "placed")
    wanted = placed(named.dropDuplicates(["digest"]), PROBES, "wanted")
    blocks = [t.groupBy("landmark").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)) for t, name in ((there, "n_there"), (wanted, "n_wanted"))]
    blocks = stored(blocks[0].join(blocks[1], "landmark"), "blocks")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        row = table.join(blocks, "landmark").withColumn(own, F.pmod(F.xxhash64("digest"), F.col(own)).cast("int"))
        return row.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("landmark", "n_there", "n_wanted", "digest", "gray")

    key = ["landmark", "n_there", "n_wanted"]
    pairs = dealt(wanted, "n_wanted", "n_there").groupBy(key).cogroup(dealt(there, "n_there", "n_wanted").groupBy(key))
    found = pairs.applyInArrow(_searched(size, count), "search binary, content binary, squared long")
    best = stored(first(found, "search", "squared", "content").drop("rank"), "best")
    known = copies.select(F.col("digest").alias("content"), F.col("node").alias("similar"))
    ranked = stored(first(best.join(known, "content"), "search", "squared", "similar").drop("content"), "ranked")
    result = named.select("node", F.col("digest").alias("search")).join(ranked, "search")
    return result.select("node", "rank", "similar", F.sqrt("squared").alias("distance"))
