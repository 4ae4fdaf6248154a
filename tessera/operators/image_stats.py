"""Pixel statistics per class from per-image summaries.

Summaries (see ``tessera.functions.images.decode_summary``) carry per-image
channel sums and a 256-bin luma histogram, so class-level means, histograms
and quantiles are aggregations of small rows: nothing explodes pixels, and
histogram bins combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def channel_means(summaries: DataFrame, label: str = "label") -> DataFrame:
    """n_images and mean R, G, B byte value (0-255) over all pixels, per label."""
    pixels = F.col("height") * F.col("width")
    return summaries.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_images"),
        (F.sum("sum_r") / F.sum(pixels)).alias("mean_r"),
        (F.sum("sum_g") / F.sum(pixels)).alias("mean_g"),
        (F.sum("sum_b") / F.sum(pixels)).alias("mean_b"),
    )


def luma_histogram(summaries: DataFrame, label: str = "label") -> DataFrame:
    """Pixels per (label, luma value) for values that occur.

    Each image's 256-bin histogram is exploded into (value, count) rows
    inside the same code-generated stage as the partial aggregation, so the
    rows are combined map-side into at most (labels x 256) entries per task
    and never shuffled one by one.  Counts are summed as exact integers.
    """
    bins = summaries.select(label, F.posexplode("luma_hist").alias("value", "count")).where(F.col("count") > 0)
    return bins.groupBy(label, F.col("value").cast("int").alias("value")).agg(F.sum("count").alias("n_pixels"))


def luma_quantiles(histogram: DataFrame, quantiles=QUANTILES, label: str = "label") -> DataFrame:
    """Per label and q, the smallest luma v with share(luma <= v) >= q.

    Computed exactly from the 256-value histogram, which is within any rank
    error bound; each label's window spans at most 256 rows.
    """
    w = Window.partitionBy(label).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(label)
    cum = histogram.withColumn("cum", F.sum("n_pixels").over(w)).withColumn("total", F.sum("n_pixels").over(total))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_q = cum.select(label, "value", "cum", "total", F.explode(qs).alias("q"))
    hit = per_q.where(F.col("cum") >= F.col("q") * F.col("total"))
    return hit.groupBy(label, "q").agg(F.min("value").cast("int").alias("value"))
