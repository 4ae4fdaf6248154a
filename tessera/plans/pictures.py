"""Jobs that know the same picture again although it was re-encoded or slightly edited.

Pictures come from PNG uploads and from the phone app.  Both are reduced to luma once, in a
stored table, and grouped by near copies.  Labels and train/test splits then go by picture
instead of by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.functions.keys import keyed_hash, keyed_threshold
from tessera.operators import featurize as ft
from tessera.operators import models as ml
from tessera.operators.near_images import near_groups
from tessera.operators.nearest_images import nearest_images
from tessera.plans import uploads
from tessera.session import read_table, work_dir


def gray_pictures(spark: SparkSession, tables: str) -> DataFrame:
    """``origin, image_id, status, height, width, gray`` of all uploads and app images, decoded once and stored."""
    path = work_dir(spark, "gray_pictures")
    for origin, table in (("upload", "png_images"), ("app", "app_uploads")):
        rows = ft.unique_uploads(read_table(spark, tables, table), ["image_id", "image_data"])
        decoded = rows.select("image_id", fx.decode_gray("image_data").alias("g")).select("image_id", "g.status", "g.height", "g.width", "g.gray")
        decoded.write.parquet(f"{path}/origin={origin}")
    return spark.read.parquet(path)


def picture_groups(pictures: DataFrame, tolerance: int = 4) -> DataFrame:
    """``origin, image_id, group_origin, group_image_id`` of every decoded image, alone or not."""
    node = F.struct("image_id", F.col("origin").cast("string").alias("origin"))
    groups = near_groups(pictures.where("status = 'ok'").select(node.alias("node"), "height", "width", "gray"), tolerance)
    return groups.select("node.origin", "node.image_id", F.col("group.origin").alias("group_origin"), F.col("group.image_id").alias("group_image_id"))


def near_duplicate_images(spark: SparkSession, tables: str) -> DataFrame:
    """All images that have a near copy among uploads and app images, with the first image of their group."""
    path = work_dir(spark, "near_duplicate_images")
    picture_groups(gray_pictures(spark, tables)).write.parquet(path)
    groups = spark.read.parquet(path)
    name = ["group_origin", "group_image_id"]
    sizes = groups.groupBy(name).agg(F.count("*").alias("group_size")).where("group_size > 1")
    return groups.join(sizes, name).select("origin", "image_id", *name, "group_size")


def leak_free_forest_test(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test the gray forest with all near copies of a picture on one side of the split."""
    path = work_dir(spark, "leak_free_forest_test")
    groups = near_duplicate_images(spark, tables).where("origin = 'upload'").select("image_id", "group_image_id")
    rows = ft.labelled(uploads.build_gray_feature_table(spark, tables)).select("image_id", "label", "features").join(groups, "image_id", "left")
    rows = rows.withColumn("picture_id", F.coalesce("group_image_id", "image_id")).drop("group_image_id")
    side = F.when(keyed_hash("picture_id") < keyed_threshold(0.8), "train").otherwise("test")
    rows.withColumn("split", side).write.parquet(path)
    data = ml.prepare(spark.read.parquet(path))
    train, columns = data.where("split = 'train'"), ["image_id", "label", "picture_id", "split"]
    if train.isEmpty():
        return data.select(*columns, F.lit(None).cast("double").alias("prediction"))
    scored = ml.score(ml.random_forest(10, 5, 42).fit(train), data.where("split = 'test'"))
    return scored.select(*columns, "prediction").unionByName(train.select(*columns, F.lit(None).cast("double").alias("prediction")))


def label_app_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """A class for every app image: that of its labelled copies, or the gray forest's where they don't settle it.

    App images that are null, corrupt, unsupported or not 32x32 go to a quarantine table beside the result.
    """
    path = work_dir(spark, "label_app_uploads")
    pictures = gray_pictures(spark, tables)
    app = pictures.where("origin = 'app'")
    fits = (F.col("status") == "ok") & (F.col("height") == 32) & (F.col("width") == 32)
    reason = F.when(F.col("status") == "ok", "wrong_size").otherwise(F.col("status"))
    app.where(~fits).select("image_id", reason.alias("reason")).write.parquet(f"{path}/quarantine")

    labels = ft.labelled(read_table(spark, tables, "png_images").select("image_id", "label").dropDuplicates(["image_id"]))
    picture_groups(pictures).write.parquet(f"{path}/groups")
    groups, name = spark.read.parquet(f"{path}/groups"), ["group_origin", "group_image_id"]
    told = groups.where("origin = 'upload'").join(labels, "image_id").groupBy(name).agg(
        F.count("*").alias("n_copies"), F.min("label").alias("low"), F.max("label").alias("high"))
    copies = groups.where("origin = 'app'").join(told, name).select("image_id", "n_copies", F.when(F.col("low") == F.col("high"), F.col("low")).alias("copy_label"))

    known = ml.prepare(pictures.where((F.col("origin") == "upload") & fits).join(labels, "image_id").select("label", fx.scale_pixels("gray").alias("features")))
    wanted = ml.prepare(app.where(fits).select("image_id", fx.scale_pixels("gray").alias("features")))
    if known.isEmpty():
        scored = wanted.withColumn("prediction", F.lit(None).cast("double"))
    else:
        known.write.parquet(f"{path}/training")
        scored = ml.score(ml.random_forest(10, 5, 42).fit(spark.read.parquet(f"{path}/training")), wanted)
    joined = scored.select("image_id", "prediction").join(copies, "image_id", "left")
    return joined.select("image_id", F.coalesce("n_copies", F.lit(0)).alias("n_copies"), "copy_label", "prediction", F.coalesce("copy_label", F.col("prediction").cast("long")).alias("label"))


def similar_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """The five uploads that look most like each app image, nearest first, with the distance of their luma values.

    Images of 32x32 pixels take part.
    """
    fits = gray_pictures(spark, tables).where("status = 'ok' and height = 32 and width = 32").select("origin", F.col("image_id").alias("node"), "gray")
    app, uploaded = (fits.where(F.col("origin") == origin).drop("origin") for origin in ("app", "upload"))
    found = nearest_images(app, uploaded, 32 * 32)
    return found.select(F.col("node").alias("image_id"), "rank", F.col("similar").alias("similar_image_id"), "distance")
