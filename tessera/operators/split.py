"""Reproducible train/test splits and samples.

The keyed split decides membership from md5('<seed>:<id>'), the random split
and the sample from a seeded 64-bit hash of the id.  Neither depends on
partitioning, row order or retries, so recomputing a lost partition assigns
rows exactly as before and repeated rows of one id always land together.
``random_split`` keeps Spark's ``randomSplit`` for callers that want it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_hash, keyed_threshold, uniform


def keyed_split(df: DataFrame, id_col: str = "image_id", seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Add h (keyed hash) and split ('train' when h is below the threshold, else 'test')."""
    h = keyed_hash(id_col, seed)
    bound = keyed_threshold(train_fraction)
    return df.withColumn("h", h).withColumn("split", F.when(F.col("h") < bound, "train").otherwise("test"))


def hashed_split(df: DataFrame, id_col: str = "image_id", seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Add split: each row trains independently with probability ``train_fraction``."""
    u = uniform(seed, F.lit("split"), F.col(id_col))
    return df.withColumn("split", F.when(u < train_fraction, "train").otherwise("test"))


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Spark's ``randomSplit``; membership depends on partitioning."""
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train, test


def hashed_sample(df: DataFrame, fraction: float, id_col: str = "image_id", seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its id."""
    return df.where(uniform(seed, F.lit("sample"), F.col(id_col)) < fraction)


def train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of a DataFrame carrying a ``split`` column."""
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
