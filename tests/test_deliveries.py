from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tessera.plans import deliveries as jobs
from tessera.session import read_table
from tessera.sources import deliveries as dv


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_explode_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.explode_batches(spark, tables), tables, jobs.EXPLODE_BATCHES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_land_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.land_image_batches(spark, tables), tables, jobs.LAND_IMAGE_BATCHES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.upsert_image_batches(spark, tables), tables, jobs.UPSERT_IMAGE_BATCHES_SQL)


def test_land_quarantine_accounts_for_everything(spark, odd, tmp_path):
    deliveries = read_table(spark, odd, "image_batches")
    rows, quarantine = jobs.land_image_batches_to(deliveries, str(tmp_path / "landed"))
    reasons = {r.reason for r in quarantine.collect()}
    assert reasons <= {"null_data", "null_labels", "length_mismatch", "null_image", "bad_length", "null_label"}
    usable = deliveries.where(F.col("data").isNotNull() & F.col("labels").isNotNull() & (F.size("data") == F.size("labels")))
    positions = usable.select(F.sum(F.size("data"))).first()[0]
    per_position = quarantine.where(F.col("row_index").isNotNull()).count()
    assert rows.count() + per_position == positions


def test_upsert_in_steps_equals_all_at_once(spark, odd, tmp_path):
    deliveries = read_table(spark, odd, "image_batches")
    ids = sorted(r.batch_id for r in deliveries.select("batch_id").collect())
    late_first = deliveries.where(F.col("batch_id") >= ids[len(ids) // 2])
    early = deliveries.where(F.col("batch_id") < ids[len(ids) // 2])
    jobs.upsert_image_batches_into(None, late_first, str(tmp_path / "v1"))
    step2 = jobs.upsert_image_batches_into(str(tmp_path / "v1"), early, str(tmp_path / "v2"))
    again = jobs.upsert_image_batches_into(str(tmp_path / "v2"), deliveries, str(tmp_path / "v3"))
    whole = dv.merge_deliveries(None, deliveries)
    key = ["source", "row_index", "batch_id", "label", "planar"]
    want = sorted(tuple(r) for r in whole.select(*key).collect())
    assert sorted(tuple(r) for r in step2.select(*key).collect()) == want
    assert sorted(tuple(r) for r in again.select(*key).collect()) == want


def test_explode_never_pads(spark):
    # made-up deliveries: one with a label too many, one empty, one good
    df = spark.createDataFrame(
        [(1, "s/a", [b"x", b"y"], [1, 2, 3]), (2, "s/b", [], []), (3, "s/c", [b"z", None], [4, None])],
        "batch_id long, source string, data array<binary>, labels array<bigint>",
    )
    out = sorted(tuple(r) for r in dv.explode_batches(df).collect())
    assert out == [(3, "s/c", 0, 4, b"z"), (3, "s/c", 1, None, None)]


def test_an_empty_newest_delivery_is_remembered(spark, tmp_path):
    # made-up deliveries: the newer one of the same source has no images
    schema = "batch_id long, source string, arrived_at timestamp, data array<binary>, labels array<bigint>"
    old = spark.createDataFrame([(1, "s/a", datetime(2026, 3, 1), [b"x" * 3072], [1])], schema)
    new = spark.createDataFrame([(2, "s/a", datetime(2026, 3, 2), [], [])], schema)
    jobs.upsert_image_batches_into(None, new, str(tmp_path / "v1"))
    assert jobs.upsert_image_batches_into(str(tmp_path / "v1"), old, str(tmp_path / "v2")).count() == 0
    assert jobs.upsert_image_batches_into(None, old, str(tmp_path / "w1")).count() == 1
    assert jobs.upsert_image_batches_into(str(tmp_path / "w1"), new, str(tmp_path / "w2")).count() == 0
