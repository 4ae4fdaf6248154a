"""Dataset preparation jobs over the gray feature table's eligible uploads:
keyed and random splits, class balance, stratified samples, feature statistics.

Splits and samples only need ids and labels, so they read per-image decode
summaries rather than building feature vectors.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import featurize as ft
from tessera.operators.split import hashed_sample, hashed_split, keyed_split
from tessera.plans.uploads import build_gray_feature_table, eligible_gray


def split_dataset_keyed(spark: SparkSession, tables: str) -> DataFrame:
    """Train/test membership by md5 of the image id: the same on any layout."""
    return keyed_split(eligible_gray(spark, tables, fields=())).select("image_id", "h", "split")


def split_dataset_random(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled image to train with probability 0.8, seeded by 42, independent of content."""
    return hashed_split(eligible_gray(spark, tables, fields=()), seed=42, train_fraction=0.8).select("image_id", "split")


def class_balance_by_split(spark: SparkSession, tables: str) -> DataFrame:
    """Images per class on each side of the keyed split, with the class share of the side."""
    rows = keyed_split(eligible_gray(spark, tables, fields=()))
    counts = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def stratified_sample_by_class(spark: SparkSession, tables: str, fraction: float = 0.1) -> DataFrame:
    """A seeded sample keeping each labelled image with probability ``fraction``.

    Every row is kept independently of the others, so each class is sampled
    at the same rate; the decision depends only on the image id and the seed.
    """
    return hashed_sample(eligible_gray(spark, tables, fields=()), fraction, seed=42).select("image_id", "label")


def feature_stats(train: DataFrame, n_features: int = 1024) -> DataFrame:
    """n, mean, sample standard deviation, min and max of each feature position.

    Uses MLlib's vector Summarizer, a single partial-then-final aggregation
    over dense vectors: per-partition accumulation, no explode of positions.
    """
    vecs = ft.with_vectors(train.select("features"))
    summary = vecs.select(Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("features")).alias("s"))
    from pyspark.ml.functions import vector_to_array

    arrays = summary.select(
        F.col("s.count").alias("n"),
        vector_to_array("s.mean").alias("mean"),
        vector_to_array("s.variance").alias("var"),
        vector_to_array("s.min").alias("min"),
        vector_to_array("s.max").alias("max"),
    )
    pos = arrays.select("*", F.posexplode("mean").alias("position", "m"))
    return pos.select(
        F.col("position").cast("int"),
        F.col("n").cast("long").alias("n"),
        F.col("m").alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.get("var", F.col("position")))).alias("stddev"),
        F.get("min", F.col("position")).alias("min"),
        F.get("max", F.col("position")).alias("max"),
    )


def gray_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, spread and range of each of the 1,024 gray features over the keyed training set."""
    table = ft.labelled(build_gray_feature_table(spark, tables))
    train = keyed_split(table).where(F.col("split") == "train")
    return feature_stats(train)


def rgb_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, spread and range of each of the 3,072 colour features over the keyed training set."""
    from tessera.plans.uploads import build_rgb_feature_table

    table = ft.labelled(build_rgb_feature_table(spark, tables))
    train = keyed_split(table).where(F.col("split") == "train")
    return feature_stats(train, 3072)
