"""Jobs over landed pickled batch files (batch_files).

The central job, ``ingest_batch_files``, scans every listed file once on the
executors and writes two tables in the same pass: validated image rows
(source, row_index, label, planar) and one quarantine record per rejected
batch file.  The other jobs in this module work from those image rows:
checksums, layout changes, per-image user functions, PNG encoding, label
checks and the union with landed deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.operators import featurize as ft
from tessera.operators.io import write_partitioned
from tessera.session import read_table, work_dir
from tessera.sources import batch_files as bf
from tessera.sources.export import write_batch_files


def ingest_batch_files_to(files: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scan ``files`` once and write image rows, quarantine and the file report under ``path``.

    Returns (image rows, quarantine, file report) read back from the written
    tables.  Quarantine holds one (path, reason) record per rejected batch
    file; files that are not batches give no rows and no quarantine.
    """
    scan = bf.scan_batch_files(files)
    parts = write_partitioned(scan, f"{path}/scan", "kind", {"image": "record = 'image'"}, default="file")
    rows = bf.batch_images(parts["image"])
    report = bf.batch_file_report(parts["file"])
    report.where(F.col("status") == "rejected").select("path", "reason").write.mode("errorifexists").parquet(f"{path}/quarantine")
    spark = files.sparkSession
    return rows, spark.read.parquet(f"{path}/quarantine"), report


def ingest_batch_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validated labelled planar images from every valid landed batch file."""
    rows, _, _ = ingest_batch_files_to(read_table(spark, tables, "batch_files"), work_dir(spark, "ingest_batch_files"))
    return rows


def batch_file_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: ok, not_batch or rejected (with the first failing rule)."""
    return bf.batch_file_report(bf.scan_batch_files(read_table(spark, tables, "batch_files"), records=("file",)))


def batch_rows(spark: SparkSession, tables: str, pixels: bool = True) -> DataFrame:
    """Image rows of all valid batch files, computed without writing a table."""
    return bf.batch_images(bf.scan_batch_files(read_table(spark, tables, "batch_files"), records=("image",), pixels=pixels))


def read_image_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled planar image rows scanned from the landed batch files on the executors (no table written)."""
    return batch_rows(spark, tables)


def read_label_names(spark: SparkSession, tables: str) -> DataFrame:
    """Class names from the batches.meta files beside the batch files."""
    return bf.label_names(read_table(spark, tables, "batch_files"))


def resend_label_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Label positions that a resent batch file changed compared with its first copy."""
    return bf.resend_label_changes(read_table(spark, tables, "batch_files"))


def image_checksums_of(rows: DataFrame) -> DataFrame:
    sums = fx.planar_checksums("planar")
    return rows.select("source", "row_index", "label", sums.alias("s")).select(
        "source", "row_index", "label", F.col("s.sum_luma").alias("sum_luma"), F.col("s.checksum").alias("checksum")
    )


def image_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Position-weighted luma checksum of each batch image, to verify layouts at scale."""
    return image_checksums_of(batch_rows(spark, tables))


def planar_to_interleaved_of(rows: DataFrame) -> DataFrame:
    img = fx.planar_to_interleaved("planar")
    return rows.select("source", "row_index", img.alias("img")).select(
        "source", "row_index", "img.height", "img.width", "img.channels", "img.data"
    )


def planar_to_interleaved(spark: SparkSession, tables: str) -> DataFrame:
    """Channel-major batch images reordered into pixel-major RGB image structs."""
    return planar_to_interleaved_of(batch_rows(spark, tables))


def map_images(rows: DataFrame, fn, name: str, column: str = "planar") -> DataFrame:
    """Apply a per-image column function ``fn`` (Column -> Column) to ``column``."""
    return rows.withColumn(name, fn(F.col(column)))


def negative(images):
    """Photographic negative of a stack of uint8 images."""
    return 255 - images


def map_images_invert(spark: SparkSession, tables: str) -> DataFrame:
    """The photographic negative of each batch image, through the user-function map."""
    invert = fx.image_udf(negative, returns="binary", batched=True)
    out = map_images(batch_rows(spark, tables), invert, "inverted")
    return out.select("source", "row_index", "label", "inverted")


def encode_png_table_of(rows: DataFrame) -> DataFrame:
    return rows.select("source", "row_index", "label", fx.planar_png("planar").alias("image_data"))


def encode_png_table(spark: SparkSession, tables: str) -> DataFrame:
    """Validated batch images as the (PNG bytes, label) image table classifiers read."""
    return encode_png_table_of(batch_rows(spark, tables))


def invalid_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads and batch rows whose label is missing or outside the ten classes."""
    reason = F.when(F.col("label").isNull(), "missing").when(~F.col("label").between(0, 9), "out_of_range")
    uploads = (
        read_table(spark, tables, "png_images")
        .select("image_id", "label")
        .dropDuplicates(["image_id"])
        .select(F.lit("upload").alias("origin"), F.col("image_id").cast("string").alias("ref"), "label", reason.alias("reason"))
    )
    batches = batch_rows(spark, tables, pixels=False).select(
        F.lit("batch").alias("origin"),
        F.concat("source", F.lit("#"), F.col("row_index").cast("string")).alias("ref"),
        "label",
        reason.alias("reason"),
    )
    return uploads.unionByName(batches).where(F.col("reason").isNotNull())


def union_image_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Batch-file rows and landed delivery rows in one labelled table, duplicates kept."""
    from tessera.operators.union import union_all
    from tessera.sources import deliveries as dv

    files = batch_rows(spark, tables).select(
        F.lit("file").alias("origin"), "source", F.lit(None).cast("long").alias("batch_id"), "row_index", "label", "planar"
    )
    landed = dv.landed_rows(dv.land_deliveries(read_table(spark, tables, "image_batches"))).select(
        F.lit("delivery").alias("origin"), "source", "batch_id", "row_index", "label", "planar"
    )
    return union_all([files, landed])


def batch_label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Images per label in each valid batch file, with the label's share of its file.

    Shows whether batches are balanced before they are pooled for training.
    The share window spans one file's label counts (one row per label).
    """
    from pyspark.sql import Window

    counts = batch_rows(spark, tables, pixels=False).groupBy("source", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))


def export_batch_files(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled colour uploads written as batch files of 250 images, in order of id."""
    rows = ft.unique_uploads(read_table(spark, tables, "png_images"), ["image_id", "label", "image_data"])
    planar = ft.labelled(rows).select("image_id", "label", fx.png_planar("image_data").alias("planar")).where("planar is not null")
    return write_batch_files(planar, work_dir(spark, "export_batch_files"))
