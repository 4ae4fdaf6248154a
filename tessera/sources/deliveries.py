"""Batch deliveries landed as array rows (image_batches).

Each row is one delivery of a named batch: ``data`` (array of planar images)
and ``labels`` (array of class labels) paired by position.  A source may be
delivered more than once; a later delivery repairs labels or images.

Everything here is a narrow transformation over delivery rows (explode,
per-element checks with higher-order functions) except choosing the newest
delivery per source, which aggregates only the light (source, arrived_at,
batch_id) keys and then selects the winning deliveries with a semi join, so
image arrays are never shuffled by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLANAR_BYTES = 3072

ROW_COLUMNS = ["batch_id", "source", "row_index", "label", "planar"]
CURRENT_COLUMNS = ["source", "row_index", "batch_id", "arrived_at", "label", "planar"]


def _paired():
    return F.col("data").isNotNull() & F.col("labels").isNotNull() & (F.size("data") == F.size("labels"))


def explode_batches(deliveries: DataFrame) -> DataFrame:
    """One row per position of every delivery whose arrays pair up, uncleaned.

    Deliveries with a null array or arrays of different lengths give no rows
    (positions are never padded with nulls).
    """
    zipped = deliveries.where(_paired()).select(
        "batch_id", "source", F.posexplode(F.arrays_zip("data", "labels")).alias("pos", "pair")
    )
    return zipped.select(
        "batch_id",
        "source",
        F.col("pos").cast("int").alias("pos"),
        F.col("pair.labels").alias("label"),
        F.col("pair.data").alias("image"),
    )


def _delivery_reason():
    return (
        F.when(F.col("data").isNull(), "null_data")
        .when(F.col("labels").isNull(), "null_labels")
        .when(F.size("data") != F.size("labels"), "length_mismatch")
    )


def land_deliveries(deliveries: DataFrame, planar_bytes: int = PLANAR_BYTES) -> DataFrame:
    """Explode every delivery in one pass, tagging each output with ``reason``.

    Usable deliveries give one record per position; unusable ones give a
    single record with row_index null.  ``reason`` is null for good image
    rows, else one of null_data, null_labels, length_mismatch (delivery) or
    null_image, bad_length, null_label (position).
    """
    empty_pair = F.array(
        F.struct(F.lit(None).cast("binary").alias("data"), F.lit(None).cast("long").alias("labels"))
    )
    tagged = deliveries.select(
        "batch_id",
        "source",
        _delivery_reason().alias("delivery_reason"),
        F.when(_paired(), F.arrays_zip("data", "labels")).otherwise(empty_pair).alias("pairs"),
    )
    exploded = tagged.select(
        "batch_id", "source", "delivery_reason", F.posexplode("pairs").alias("pos", "pair")
    )
    reason = (
        F.when(F.col("delivery_reason").isNotNull(), F.col("delivery_reason"))
        .when(F.col("pair.data").isNull(), "null_image")
        .when(F.length("pair.data") != planar_bytes, "bad_length")
        .when(F.col("pair.labels").isNull(), "null_label")
    )
    return exploded.select(
        "batch_id",
        "source",
        F.when(F.col("delivery_reason").isNull(), F.col("pos").cast("int")).alias("row_index"),
        F.col("pair.labels").alias("label"),
        F.col("pair.data").alias("planar"),
        reason.alias("reason"),
    )


def landed_rows(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("reason").isNull()).select(*ROW_COLUMNS)


def landed_quarantine(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("reason").isNotNull()).select("batch_id", "source", "row_index", "reason")


def valid_delivery(planar_bytes: int = PLANAR_BYTES):
    """Arrays pair up, every image is non-null with ``planar_bytes`` bytes, every label is non-null."""
    return (
        _paired()
        & F.forall("data", lambda x: x.isNotNull() & (F.length(x) == planar_bytes))
        & F.forall("labels", lambda x: x.isNotNull())
    )


def newest_valid(deliveries: DataFrame, planar_bytes: int = PLANAR_BYTES) -> DataFrame:
    """(source, batch_id, arrived_at) of each source's newest valid delivery (ties: larger batch_id)."""
    keys = deliveries.where(valid_delivery(planar_bytes)).select("source", "arrived_at", "batch_id")
    best = keys.groupBy("source").agg(F.max(F.struct("arrived_at", "batch_id")).alias("best"))
    return best.select("source", F.col("best.batch_id").alias("batch_id"), F.col("best.arrived_at").alias("arrived_at"))


def delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Rows of whole deliveries: source, row_index, batch_id, arrived_at, label, planar."""
    exploded = deliveries.select(
        "source", "batch_id", "arrived_at", F.posexplode(F.arrays_zip("data", "labels")).alias("pos", "pair")
    )
    return exploded.select(
        "source",
        F.col("pos").cast("int").alias("row_index"),
        "batch_id",
        "arrived_at",
        F.col("pair.labels").alias("label"),
        F.col("pair.data").alias("planar"),
    )


def applied_deliveries(applied: DataFrame | None, deliveries: DataFrame, planar_bytes: int = PLANAR_BYTES) -> DataFrame:
    """source, batch_id, arrived_at of the newest valid delivery of each source, those without images included."""
    known = newest_valid(deliveries, planar_bytes).select("source", "batch_id", "arrived_at")
    if applied is not None:
        known = known.unionByName(applied)
    newest = known.groupBy("source").agg(F.max(F.struct("arrived_at", "batch_id")).alias("w"))
    return newest.select("source", "w.batch_id", "w.arrived_at")


def merge_deliveries(
    current: DataFrame | None, deliveries: DataFrame, planar_bytes: int = PLANAR_BYTES, applied: DataFrame | None = None
) -> DataFrame:
    """Merge new deliveries into a current image table keyed by (source, row_index).

    For every source the newest valid delivery, among those already applied
    and the new ones, supplies all of the source's rows; positions the winner
    lacks disappear.  ``applied`` records what was applied before
    (``applied_deliveries``).  ``current`` alone cannot tell, since a delivery
    without images leaves no rows.  The result does not
    depend on the order in which deliveries are merged.
    """
    candidates = newest_valid(deliveries, planar_bytes).withColumn("from_current", F.lit(False))
    if current is not None:
        if applied is None:
            applied = current.select("source", "batch_id", "arrived_at").dropDuplicates(["source"])
        candidates = candidates.unionByName(applied.withColumn("from_current", F.lit(True)))
    winners = candidates.groupBy("source").agg(
        F.max(F.struct("arrived_at", "batch_id", "from_current")).alias("w")
    ).select("source", F.col("w.batch_id").alias("batch_id"), F.col("w.from_current").alias("from_current"))
    fresh = delivery_rows(
        deliveries.join(winners.where(~F.col("from_current")).select("batch_id"), "batch_id", "left_semi")
    )
    if current is None:
        return fresh.select(*CURRENT_COLUMNS)
    kept = current.join(winners.where(F.col("from_current")).select("source", "batch_id"), ["source", "batch_id"], "left_semi")
    return kept.select(*CURRENT_COLUMNS).unionByName(fresh.select(*CURRENT_COLUMNS))
