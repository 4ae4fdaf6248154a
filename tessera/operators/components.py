"""Connected components of an edge table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    joined = edges.join(lowest, "src")
    return joined.select(F.explode(F.array(
        F.struct("src", F.col("low").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
    )).alias("e")).select("e.src", "e.dst").where("src > dst")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``(node, component)``: each linked node with the smallest node reachable from it.

    Edges are undirected.  Loops and rows with a null end are ignored, and a
    node without an edge is not returned.  Every round reduces neighbourhoods
    with map-side minima and writes its edges to the shared folder, so a node
    with very many neighbours stays spread over tasks and lineage stays short.
    """
    spark = edges.sparkSession
    base = work_dir(spark, "components")
    current = edges.select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))).distinct()
    seen, n = None, 0
    while True:
        path = f"{base}/{n}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, n = state, n + 1
        current = _small_star(_large_star(current)).distinct()
    roots = current.select("dst").distinct().select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
