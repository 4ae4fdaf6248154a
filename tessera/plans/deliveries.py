"""Jobs over batch deliveries (image_batches): explode, land and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.io import write_partitioned
from tessera.session import read_table, work_dir
from tessera.sources import deliveries as dv

EXPLODE_BATCHES_SQL = """
WITH ok AS (
    SELECT * FROM image_batches
    WHERE data IS NOT NULL AND labels IS NOT NULL AND len(data) = len(labels) AND len(data) > 0
),
pos AS (SELECT batch_id, source, data, labels, generate_subscripts(data, 1) AS i FROM ok)
SELECT batch_id, source, CAST(i - 1 AS INTEGER) AS pos, labels[i] AS label, data[i] AS image FROM pos
"""


def explode_batches(spark: SparkSession, tables: str) -> DataFrame:
    """One row per position of each delivered batch, image i paired with label i, uncleaned."""
    return dv.explode_batches(read_table(spark, tables, "image_batches"))


LAND_IMAGE_BATCHES_SQL = """
WITH ok AS (
    SELECT * FROM image_batches
    WHERE data IS NOT NULL AND labels IS NOT NULL AND len(data) = len(labels) AND len(data) > 0
),
pos AS (SELECT batch_id, source, data, labels, generate_subscripts(data, 1) AS i FROM ok)
SELECT batch_id, source, CAST(i - 1 AS INTEGER) AS row_index, labels[i] AS label, data[i] AS planar
FROM pos
WHERE data[i] IS NOT NULL AND octet_length(data[i]) = 3072 AND labels[i] IS NOT NULL
"""


def land_image_batches_to(deliveries: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Land deliveries at ``path`` in one pass: image rows and quarantine records.

    Returns (rows, quarantine) read back from the written tables.
    """
    landed = dv.land_deliveries(deliveries)
    out = write_partitioned(landed, path, "outcome", {"rows": "reason IS NULL"}, default="quarantine")
    rows = dv.landed_rows(out["rows"])
    quarantine = dv.landed_quarantine(out["quarantine"])
    return rows, quarantine


def land_image_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivery exploded to labelled image rows, malformed parts quarantined."""
    rows, _ = land_image_batches_to(read_table(spark, tables, "image_batches"), work_dir(spark, "land_image_batches"))
    return rows


UPSERT_IMAGE_BATCHES_SQL = """
WITH valid AS (
    SELECT * FROM image_batches
    WHERE data IS NOT NULL AND labels IS NOT NULL AND len(data) = len(labels)
      AND len(list_filter(data, lambda x: x IS NULL OR octet_length(x) <> 3072)) = 0
      AND len(list_filter(labels, lambda x: x IS NULL)) = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY arrived_at DESC, batch_id DESC) AS pos
    FROM valid
),
win AS (SELECT * FROM ranked WHERE pos = 1 AND len(data) > 0),
ex AS (SELECT source, batch_id, arrived_at, data, labels, generate_subscripts(data, 1) AS i FROM win)
SELECT source, CAST(i - 1 AS INTEGER) AS row_index, batch_id, timezone('UTC', arrived_at) AS arrived_at,
       labels[i] AS label, data[i] AS planar
FROM ex
"""


def upsert_image_batches_into(previous: str | None, deliveries: DataFrame, path: str) -> DataFrame:
    """Merge ``deliveries`` into the table version at ``previous`` and write the new version to ``path``.

    A version holds the current ``rows`` and the ``applied`` deliveries, so that
    merging in any order, or again, gives the same rows.
    """
    read = deliveries.sparkSession.read.parquet
    current, applied = (read(f"{previous}/rows"), read(f"{previous}/applied")) if previous else (None, None)
    dv.merge_deliveries(current, deliveries, applied=applied).write.mode("errorifexists").parquet(f"{path}/rows")
    dv.applied_deliveries(applied, deliveries).write.mode("errorifexists").parquet(f"{path}/applied")
    return read(f"{path}/rows")


def upsert_image_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Current image table: per source, the rows of its newest valid delivery."""
    return upsert_image_batches_into(None, read_table(spark, tables, "image_batches"), work_dir(spark, "upsert_image_batches") + "/v1")
