"""Jobs over uploaded PNG images (png_images).

Uploads may repeat a row (same image_id); every job counts an image_id once.
Jobs that need pixels deduplicate first and decode once; reports that only
need per-image facts decode every row to a small summary on the executors and
deduplicate the summaries, so image bytes are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.functions.sql import register_image_functions
from tessera.operators import featurize as ft
from tessera.operators import image_stats
from tessera.session import read_table, work_dir

SUMMARY_FIELDS = ["status", "height", "width", "channels", "digest", "sum_r", "sum_g", "sum_b", "luma_hist"]


def upload_summaries(png_images: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """One row per image_id with ``columns`` and the chosen summary ``fields``."""
    s = fx.decode_summary("image_data")
    staged = png_images.select("image_id", *columns, s.alias("s"))
    flat = staged.select("image_id", *columns, *[F.col(f"s.{f}").alias(f) for f in fields])
    return flat.dropDuplicates(["image_id"])


def _uploads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "png_images")


def decode_png(spark: SparkSession, tables: str) -> DataFrame:
    """Each upload decoded to pixels and classified ok, null, corrupt or unsupported."""
    uploads = ft.unique_uploads(_uploads(spark, tables), ["image_id", "image_data"])
    d = uploads.select("image_id", fx.decode_png("image_data").alias("d"))
    return d.select("image_id", "d.status", "d.height", "d.width", "d.channels", "d.data")


def to_grayscale(spark: SparkSession, tables: str) -> DataFrame:
    """Decodable uploads reduced to one 8-bit luma channel (gray passes through)."""
    uploads = ft.unique_uploads(_uploads(spark, tables), ["image_id", "image_data"])
    g = uploads.select("image_id", fx.decode_gray("image_data").alias("g")).where(F.col("g.status") == "ok")
    return g.select("image_id", "g.height", "g.width", "g.gray")


def normalize_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Luma of every decodable upload, any size, scaled to [0, 1] as n / 255.0 in double precision."""
    gray = to_grayscale(spark, tables)
    return gray.select("image_id", "height", "width", fx.scale_pixels("gray").alias("pixels"))


def gray_feature_table(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Write the gray feature table and its quarantine; return both."""
    uploads = ft.unique_uploads(_uploads(spark, tables), ["image_id", "label", "image_data"])
    return ft.feature_table_to(uploads, work_dir(spark, "gray_feature_table"), "gray")


def build_gray_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Gray PNG and 1,024 normalized luma features per decodable 32x32 upload."""
    return gray_feature_table(spark, tables)[0]


def rgb_feature_table(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    uploads = ft.unique_uploads(_uploads(spark, tables), ["image_id", "label", "image_data"])
    return ft.feature_table_to(uploads, work_dir(spark, "rgb_feature_table"), "rgb")


def build_rgb_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """3,072 interleaved normalized colour features per 32x32 RGB upload."""
    return rgb_feature_table(spark, tables)[0]


def png_decode_report(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads per folder by decode status, kind and size."""
    s = upload_summaries(_uploads(spark, tables), ["source"], ["status", "channels", "height", "width"])
    return s.groupBy("source", "status", "channels", "height", "width").agg(F.count(F.lit(1)).alias("n"))


def _ok_digests(spark: SparkSession, tables: str, columns=()) -> DataFrame:
    s = upload_summaries(_uploads(spark, tables), list(columns), ["status", "digest"])
    return s.where(F.col("status") == "ok").drop("status")


def duplicates_of(digests: DataFrame) -> DataFrame:
    """image_id, group_id (smallest id) and group_size for contents held by 2+ ids."""
    groups = digests.groupBy("digest").agg(
        F.min("image_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") > 1)
    return digests.join(groups, "digest").select("image_id", "group_id", "group_size")


def duplicate_image_content(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads whose decoded pixels are identical although their ids differ."""
    return duplicates_of(_ok_digests(spark, tables))


def eligible_gray(spark: SparkSession, tables: str, fields=("digest",)) -> DataFrame:
    """image_id and label of uploads the gray feature table keeps with a 0-9 label."""
    s = upload_summaries(_uploads(spark, tables), ["label"], ["status", "height", "width", *fields])
    ok = (F.col("status") == "ok") & (F.col("height") == 32) & (F.col("width") == 32)
    return ft.labelled(s.where(ok)).select("image_id", "label", *fields)


def train_test_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of identical images split across train and test by the keyed rule."""
    from tessera.operators.split import keyed_split

    rows = keyed_split(eligible_gray(spark, tables))
    train = rows.where(F.col("split") == "train").select(
        "digest", F.col("image_id").alias("train_image_id"), F.col("label").alias("train_label")
    )
    test = rows.where(F.col("split") == "test").select(
        "digest", F.col("image_id").alias("test_image_id"), F.col("label").alias("test_label")
    )
    return train.join(test, "digest").select("train_image_id", "test_image_id", "train_label", "test_label")


def train_test_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """How many keyed test images have an identical copy in the training side.

    One row: n_test, n_leaked (test images whose decoded content also occurs
    among training images) and leaked_share.  A semi join on content digests
    answers this without listing pairs, so a very common content costs one
    row per image, not one per pair.
    """
    from tessera.operators.split import keyed_split

    rows = keyed_split(eligible_gray(spark, tables))
    train_digests = rows.where(F.col("split") == "train").select("digest").distinct()
    test = rows.where(F.col("split") == "test").select("image_id", "digest")
    leaked = test.join(train_digests, "digest", "left_semi").select("image_id").withColumn("leaked", F.lit(1))
    flagged = test.join(leaked, "image_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum("leaked"), F.lit(0)).cast("long").alias("n_leaked")
    ).withColumn("leaked_share", F.when(F.col("n_test") > 0, F.col("n_leaked") / F.col("n_test")))


def channel_means_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Mean red, green and blue byte value per class over labelled 32x32 colour uploads."""
    s = upload_summaries(_uploads(spark, tables), ["label"], ["status", "height", "width", "channels", "sum_r", "sum_g", "sum_b"])
    ok = (F.col("status") == "ok") & (F.col("channels") == 3) & (F.col("height") == 32) & (F.col("width") == 32)
    return image_stats.channel_means(ft.labelled(s.where(ok)))


def _luma_hist_rows(spark: SparkSession, tables: str) -> DataFrame:
    s = upload_summaries(_uploads(spark, tables), ["label"], ["status", "height", "width", "luma_hist"])
    ok = (F.col("status") == "ok") & (F.col("height") == 32) & (F.col("width") == 32)
    return ft.labelled(s.where(ok))


def luma_histogram_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Pixels per class and 8-bit luma value over labelled 32x32 uploads."""
    return image_stats.luma_histogram(_luma_hist_rows(spark, tables))


def approx_luma_quantiles_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Luma percentiles (1, 25, 50, 75, 99) per class over all pixels of labelled uploads."""
    hist = image_stats.luma_histogram(_luma_hist_rows(spark, tables))
    return image_stats.luma_quantiles(hist)


def approx_distinct_images(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Exact count of decodable uploads and a HyperLogLog estimate of distinct contents."""
    d = _ok_digests(spark, tables)
    agg = d.agg(F.count(F.lit(1)).alias("n_images"), F.approx_count_distinct("digest", rsd).alias("est"))
    return agg.select("n_images", F.least(F.col("est"), F.col("n_images")).alias("distinct_estimate"))


def sql_image_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Featurize uploads from SQL with the registered image functions."""
    register_image_functions(spark)
    _uploads(spark, tables).createOrReplaceTempView("uploads")
    return spark.sql(
        """
        SELECT image_id, png_gray_features(image_data) AS features
        FROM (SELECT image_id, any_value(image_data) AS image_data FROM uploads GROUP BY image_id)
        """
    )
