"""One stored feature table from batch files, deliveries and uploads, and jobs that train from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.operators import featurize as ft
from tessera.operators import models as ml
from tessera.operators.io import write_partitioned
from tessera.operators.split import keyed_split
from tessera.operators.union import union_all
from tessera.plans import batch_ingest, deliveries
from tessera.session import read_table, work_dir

ORIGINS = ["file", "delivery", "upload"]


def current_batch_rows(files: DataFrame, path: str) -> DataFrame:
    """Image rows of all valid batch files that no valid resend replaces; tables go under ``path``."""
    rows, _, report = batch_ingest.ingest_batch_files_to(files, path)
    resend = r"/resend/(data_batch_[0-9]+)$"
    replaced = report.where((F.col("status") == "ok") & F.col("path").rlike(resend)).select(F.regexp_replace("path", resend, "/$1").alias("source"))
    return rows.join(replaced, "source", "left_anti")


def pool_images(images: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write one row for each content whose images agree on a label, and a quarantine of the others.

    ``images`` holds ``origin, label, gray``.  The table has ``content_key, label, features, n_copies,
    origins, split``; the quarantine ``content_key, labels, n_copies, origins``.  Contents with very many copies are
    reduced before they are shuffled.
    """
    contents = images.groupBy(F.sha2("gray", 256).alias("content_key")).agg(
        F.min("gray").alias("gray"), F.sort_array(F.collect_set("label")).alias("labels"), F.count("*").alias("n_copies"), F.sort_array(F.collect_set("origin")).alias("origins"))
    table = keyed_split(contents, "content_key").select(
        "content_key", "labels", F.when(F.size("labels") == 1, fx.scale_pixels("gray")).alias("features"), "n_copies", "origins", "split")
    parts = write_partitioned(table, path, "outcome", {"table": "size(labels) = 1"}, default="quarantine")
    pooled = parts["table"].select("content_key", F.col("labels")[0].alias("label"), "features", "n_copies", "origins", "split")
    return pooled, parts["quarantine"].select("content_key", "labels", "n_copies", "origins")


def pooled_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled picture of batch files, deliveries and uploads once, ready to train on."""
    path = work_dir(spark, "pooled_training_table")
    files = current_batch_rows(read_table(spark, tables, "batch_files"), f"{path}/batch_files")
    landed = deliveries.upsert_image_batches(spark, tables)
    g = fx.decode_gray("image_data").alias("g")
    uploaded = ft.unique_uploads(read_table(spark, tables, "png_images"), ["image_id", "label", "image_data"])
    uploaded = ft.labelled(uploaded).select("label", g).where("g.status = 'ok' and g.height = 32 and g.width = 32")
    images = union_all([
        *[ft.labelled(rows).select(F.lit(origin).alias("origin"), "label", fx.planar_gray("planar").alias("gray")) for origin, rows in (("file", files), ("delivery", landed))],
        uploaded.select(F.lit("upload").alias("origin"), "label", "g.gray")])
    return pool_images(images, f"{path}/pooled")[0]


def cross_source_accuracy_of(pooled: DataFrame) -> DataFrame:
    """Train a forest on each origin of a pooled table and on all, and test each on every origin."""
    data = ml.prepare(pooled)
    results = []
    for origin in [*ORIGINS, "all"]:
        train = data.where("split = 'train'")
        train = train if origin == "all" else train.where(F.array_contains("origins", origin))
        n_train = train.count()
        if n_train == 0:
            continue
        scored = ml.score(ml.random_forest(10, 5, 42).fit(train), data.where("split = 'test'"))
        hit = (F.col("prediction") == F.col("label")).cast("long")
        tested = scored.select(F.explode("origins").alias("test_origin"), hit.alias("hit")).groupBy("test_origin").agg(F.count("*").alias("n_test"), F.sum("hit").alias("n_correct"))
        results.append(tested.select(
            F.lit(origin).alias("train_origin"), "test_origin", F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy")))
    schema = "train_origin string, test_origin string, n_train long, n_test long, n_correct long, accuracy double"
    return union_all(results) if results else pooled.sparkSession.createDataFrame([], schema)


def cross_source_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a forest trained on one image source also works on the others."""
    return cross_source_accuracy_of(pooled_training_table(spark, tables))
