"""Structured Streaming versions of the ingest, landing, featurizing and
monitoring jobs.

Every job reads a folder of files as a stream (``readStream``), keeps its
progress in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into ``<out>/log/batch=<id>``, overwriting that batch's
folder.  Spark replays a micro-batch with the same id and the same input
after a failure, so a restart at any point, even between writing a batch and
recording it as done, rewrites the same folder: no row is lost or doubled.

State lives where it scales:

- "each id once" uses the stream's own deduplication state (``dropDuplicates``
  on the id), kept in the checkpoint;
- windowed counts use native streaming aggregation without a watermark, so
  late rows reopen and update their window; each update carries the window's
  full totals, and the result keeps the newest update per window;
- the newest delivery per source is tracked by a small key index written next
  to the rows, so image arrays are never held in state.

Queries read the final table back from the log.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.operators import featurize as ft
from tessera.session import work_dir
from tessera.sources import batch_files as bf
from tessera.sources import deliveries as dv
from tessera.sources.predictions import is_correct

#: Files of one micro-batch, so that a backlog is worked off in steps.
MAX_FILES = 1000


def stream_source(spark: SparkSession, folder: str, glob: str, max_files: int = MAX_FILES, schema=None) -> DataFrame:
    """Files in ``folder`` matching ``glob`` as a stream, oldest files first.

    The schema is taken from the files present now unless given.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_files(tables: str, name: str) -> tuple[str, str]:
    """Folder and glob of all files of the stored table ``name``, be it one file or a folder of them.

    Spark streams a single file only where a pattern names it.
    """
    return f"{tables.rstrip('/')}/{{{name}.parquet}}", "*"


def _log_writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``batch`` number."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append", max_batches: int | None = None) -> None:
    """Process everything available now through ``sink`` and stop.

    With ``max_batches`` the query is stopped after that many micro-batches,
    which is how tests interrupt a job before it has caught up.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
            if query.exception():
                raise query.exception()
    finally:
        query.stop()


def _latest_update(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the values written by the newest micro-batch that touched it."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch", *value_cols)).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------- batch files


def ingest_batch_files_stream_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest landed batch-file rows as they arrive; returns (image rows, quarantine).

    Each micro-batch is scanned once and written partitioned into image rows
    and file records; each file is judged only on its own content.
    """
    files = stream_source(spark, folder, glob, max_files)

    def scan(batch: DataFrame, batch_id: int) -> DataFrame:
        return bf.scan_batch_files(batch)

    run_available(files, _log_writer(f"{out}/log", scan), f"{out}/checkpoint", max_batches=max_batches)
    return _ingested(spark, out)


def _ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(image rows, quarantine) from an ingest stream's micro-batch log."""
    log = read_log(spark, f"{out}/log", StructType(bf.SCAN_SCHEMA.fields + [StructField("batch", LongType())]))
    rows = bf.batch_images(log)
    quarantine = bf.batch_file_report(log).where(F.col("status") == "rejected").select("path", "reason")
    return rows, quarantine


def ingest_landing_stream_to(spark: SparkSession, root: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest batch files landing under ``root`` (any depth) as they arrive.

    Uses Spark's ``binaryFile`` streaming source, which hands files over
    oldest first by modification time; paths are made relative to ``root``.
    Returns (image rows, quarantine), as the table-fed stream does.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(root)

    def scan(batch: DataFrame, batch_id: int) -> DataFrame:
        return bf.scan_batch_files(batch.withColumn("path", bf.relative_to("path", root)))

    run_available(files, _log_writer(f"{out}/log", scan), f"{out}/checkpoint", max_batches=max_batches)
    return _ingested(spark, out)


def ingest_batch_files_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Batch files ingested continuously into the validated image table."""
    rows, _ = ingest_batch_files_stream_to(spark, *table_files(tables, "batch_files"), work_dir(spark, "ingest_batch_files_stream"))
    return rows


# ------------------------------------------------------------ batch deliveries

INDEX_SCHEMA = "source string, batch_id bigint, arrived_at timestamp"
ROWS_SCHEMA = "source string, row_index int, batch_id bigint, arrived_at timestamp, label bigint, planar binary"


def upsert_stream_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> DataFrame:
    """Apply deliveries as a stream, keeping each source's newest valid delivery.

    Per micro-batch, the newest valid delivery of each source is compared
    with the key index of deliveries already applied; only deliveries that
    beat it are written (rows and index entry).  A delivery arriving after a
    newer one for its source is never applied.  Returns the current table.
    """
    deliveries = stream_source(spark, folder, glob, max_files)
    index_path, rows_path = f"{out}/index", f"{out}/rows"
    # Empty, typed seeds let every micro-batch (and the final read) find both logs.
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(f"{index_path}/batch=-1")
    spark.createDataFrame([], ROWS_SCHEMA).write.mode("ignore").parquet(f"{rows_path}/batch=-1")

    def apply(batch: DataFrame, batch_id: int) -> None:
        candidates = dv.newest_valid(batch)
        applied = read_log(spark, index_path, INDEX_SCHEMA + ", batch long").where(F.col("batch") < batch_id)
        best = applied.groupBy("source").agg(F.max(F.struct("arrived_at", "batch_id")).alias("b"))
        best = best.select("source", F.col("b.arrived_at").alias("best_at"), F.col("b.batch_id").alias("best_id"))
        newer = F.col("best_at").isNull() | (F.struct("arrived_at", "batch_id") > F.struct("best_at", "best_id"))
        winners = candidates.join(best, "source", "left").where(newer).select("source", "batch_id", "arrived_at")
        winners = winners.persist()
        winners.write.mode("overwrite").parquet(f"{index_path}/batch={batch_id}")
        rows = dv.delivery_rows(batch.join(winners.select("batch_id"), "batch_id", "left_semi"))
        rows.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        winners.unpersist()

    run_available(deliveries, apply, f"{out}/checkpoint", max_batches=max_batches)
    return current_upserted(spark, out)


def current_upserted(spark: SparkSession, out: str) -> DataFrame:
    """The merged image table: rows of each source's newest applied delivery."""
    index = read_log(spark, f"{out}/index", INDEX_SCHEMA + ", batch long")
    current = index.groupBy("source").agg(F.max(F.struct("arrived_at", "batch_id")).alias("b")).select(
        "source", F.col("b.batch_id").alias("batch_id")
    )
    rows = read_log(spark, f"{out}/rows", ROWS_SCHEMA + ", batch long").drop("batch")
    return rows.join(current, ["source", "batch_id"], "left_semi").select(*dv.CURRENT_COLUMNS)


def stream_upsert_image_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries applied as a stream into one current image table per source and position."""
    return upsert_stream_to(spark, *table_files(tables, "image_batches"), work_dir(spark, "stream_upsert_image_batches"))


BATCH_ARRIVALS_DAILY_SQL = """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
       count(*) AS deliveries,
       sum(coalesce(len(data), 0)) AS images,
       count(DISTINCT source) AS sources
FROM image_batches GROUP BY 1
"""


def _utc_day(col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def arrivals_daily_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> DataFrame:
    """Daily deliveries, images and distinct sources from the delivery stream.

    Each micro-batch writes its additive partial counts and its distinct
    (day, source) pairs; late rows add to their own day.
    """
    deliveries = stream_source(spark, folder, glob, max_files).select(
        _utc_day("arrived_at").alias("day"), "source", F.coalesce(F.size("data"), F.lit(0)).alias("images")
    ).withColumn("images", F.greatest(F.col("images"), F.lit(0)))

    def partial(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("day", "source").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("images").alias("images"))

    run_available(deliveries, _log_writer(f"{out}/log", partial), f"{out}/checkpoint", max_batches=max_batches)
    log = read_log(spark, f"{out}/log")
    return log.groupBy("day").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("images").cast("long").alias("images"),
        F.countDistinct("source").alias("sources"),
    )


def stream_batch_arrivals_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily volume of batch deliveries and images from the delivery stream."""
    return arrivals_daily_to(spark, *table_files(tables, "image_batches"), work_dir(spark, "stream_batch_arrivals_daily"))


# -------------------------------------------------------------------- uploads


CLASS_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', uploaded_at)) AS window_start, label, count(*) AS n
FROM (SELECT DISTINCT ON (image_id) image_id, label, uploaded_at FROM png_images)
GROUP BY 1, 2
"""


def class_counts_hourly_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> DataFrame:
    """New uploads per UTC hour and label, each image_id counted at its first appearance."""
    uploads = stream_source(spark, folder, glob, max_files).select("image_id", "label", "uploaded_at")
    counts = uploads.dropDuplicates(["image_id"]).groupBy(F.window("uploaded_at", "1 hour"), "label").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("window.start").alias("window_start"), "label", "n")
    run_available(counts, _log_writer(f"{out}/log"), f"{out}/checkpoint", output_mode="update", max_batches=max_batches)
    return _latest_update(read_log(spark, f"{out}/log"), ["window_start", "label"])


def stream_class_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly counts of new uploads by label from the upload stream."""
    return class_counts_hourly_to(spark, *table_files(tables, "png_images"), work_dir(spark, "stream_class_counts_hourly"))


def decode_uploads_stream_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Featurize each new upload once into the gray feature table; returns (table, quarantine)."""
    uploads = stream_source(spark, folder, glob, max_files).select("image_id", "label", "image_data").dropDuplicates(["image_id"])

    def featurize(batch: DataFrame, batch_id: int) -> DataFrame:
        return ft.featurize_uploads(batch, "gray")

    run_available(uploads, _log_writer(f"{out}/log", featurize), f"{out}/checkpoint", max_batches=max_batches)
    log = read_log(spark, f"{out}/log")
    table = log.where(F.col("status") == "ok").select(*ft.GRAY_COLUMNS)
    quarantine = log.where(F.col("status") != "ok").select("image_id", "label", F.col("status").alias("reason"))
    return table, quarantine


def stream_decode_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads featurized continuously into the gray feature table."""
    table, _ = decode_uploads_stream_to(spark, *table_files(tables, "png_images"), work_dir(spark, "stream_decode_uploads"))
    return table


def score_uploads_stream_to(spark: SparkSession, model_path: str, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Score each new upload once with a saved featurizing pipeline; returns (scores, quarantine)."""
    from tessera.plans.training import score_featurized

    model = PipelineModel.load(model_path)
    featurizer = model.stages[0]
    uploads = stream_source(spark, folder, glob, max_files).select("image_id", "image_data").dropDuplicates(["image_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        feats = featurizer.transform(batch).persist()
        scored = score_featurized(model, feats.where(F.col(featurizer.getOutputCol()).isNotNull()))
        scored.write.mode("overwrite").parquet(f"{out}/scores/batch={batch_id}")
        feats.where(F.col(featurizer.getOutputCol()).isNull()).select("image_id").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )
        feats.unpersist()

    run_available(uploads, score, f"{out}/checkpoint", max_batches=max_batches)
    scores = read_log(spark, f"{out}/scores", "image_id bigint, prediction double, probability array<double>, batch long").drop("batch")
    quarantine = read_log(spark, f"{out}/quarantine", "image_id bigint, batch long").drop("batch")
    return scores, quarantine


def stream_score_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Uploads scored continuously with the saved gray-forest pipeline."""
    from tessera.plans.training import saved_model_path

    model_path = saved_model_path(spark, tables)
    scores, _ = score_uploads_stream_to(spark, model_path, *table_files(tables, "png_images"), work_dir(spark, "stream_score_uploads"))
    return scores


# ---------------------------------------------------------------- predictions


HOURLY_ACCURACY_SQL = """
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id) AS copy_no FROM predictions
    ) WHERE copy_no = 1 AND label IS NOT NULL AND prediction IS NOT NULL
)
SELECT run_id, date_trunc('hour', timezone('UTC', scored_at)) AS window_start, count(*) AS n,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM uniq GROUP BY 1, 2
"""


def hourly_accuracy_to(spark: SparkSession, folder: str, glob: str, out: str, max_files: int = MAX_FILES, max_batches: int | None = None) -> DataFrame:
    """Accuracy per run and UTC hour of scoring time; late rows update their hour."""
    preds = stream_source(spark, folder, glob, max_files).select("prediction_id", "run_id", "label", "prediction", "scored_at")
    scored = preds.dropDuplicates(["prediction_id"]).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    windows = scored.groupBy("run_id", F.window("scored_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(is_correct(), 1).otherwise(0)).cast("long").alias("n_correct")
    ).select("run_id", F.col("window.start").alias("window_start"), "n", "n_correct")
    run_available(windows, _log_writer(f"{out}/log"), f"{out}/checkpoint", output_mode="update", max_batches=max_batches)
    latest = _latest_update(read_log(spark, f"{out}/log"), ["run_id", "window_start"])
    return latest.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def stream_hourly_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's accuracy per hour of scoring time, from a stream of predictions."""
    return hourly_accuracy_to(spark, *table_files(tables, "predictions"), work_dir(spark, "stream_hourly_accuracy"))
