"""Near copies, the pooled table and jobs that train from it, on small images that the tests make up."""

import pickle
import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.functions.keys import KEYED_TRAIN_THRESHOLD
from tessera.operators import models as ml
from tessera.operators import near_images, nearest_images, patches
from tessera.plans import batch_ingest, model_quality, pictures, pooled, training
from tessera.sources import batch_files as bf
from tessera.sources import export
from test_training import commonest_share, keyed_h


def groups_by_all_pairs(images, tolerance=4):
    """Smallest node of each image's group, by comparing every pair."""
    root = {n: n for n, *_ in images}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, h, w, a in images:
        for m, g, v, b in images:
            if (h, w) == (g, v) and np.abs(np.frombuffer(a, np.uint8).astype(int) - np.frombuffer(b, np.uint8)).max(initial=0) <= tolerance:
                low, high = sorted((find(n), find(m)))
                root[high] = low
    return {n: find(n) for n in root}


@pytest.fixture(scope="module")
def near():
    rng = np.random.default_rng(5)
    gray = lambda x: np.clip(x, 0, 255).astype(np.uint8).tobytes()
    base = rng.integers(0, 256, (3, 1024))
    images = [(k, 32, 32, gray(b)) for k, b in enumerate(base)]
    images += [(10 + k, 32, 32, gray(base[0] + 4 * k)) for k in range(1, 8)]  # a chain: only neighbours are near
    images += [(20, 32, 32, gray(base[1] + 5))]  # just too far
    images += [(30 + k, 32, 32, gray(base[2] + rng.integers(-2, 3, 1024))) for k in range(40)]  # a picture with many faint copies
    images += [(80 + k, 32, 32, gray(np.full(1024, v))) for k, v in enumerate((0, 0, 0, 4, 8, 13, 31, 32, 33, 255))]  # even images on cell borders
    images += [(100, 28, 28, gray(np.zeros(784))), (101, 28, 28, gray(np.full(784, 3))), (102, 1, 784, gray(np.zeros(784))), (103, 1, 1, b"\x05"), (104, 1, 1, b"\x09")]
    order = rng.permutation(len(images))
    return [images[k] for k in order]


def test_near_groups_equal_all_pairs(spark, near):
    table = spark.createDataFrame([*near, (999, 32, 32, None)], "node long, height int, width int, gray binary").repartition(5)
    got = {r.node: r.group for r in near_images.near_groups(table).collect()}
    assert got == groups_by_all_pairs(near)


def test_pictures_of_equal_brightness_stand_in_many_cells(spark):
    """Noise made up for the test: all block means are about equal, and only single pixels tell images apart."""
    noise = np.random.default_rng(6).integers(0, 256, (1000, 1024)).astype(np.uint8)
    table = spark.createDataFrame([(32, 32, x.tobytes()) for x in noise], "height int, width int, gray binary")
    cells = table.select(near_images.image_cells(4)("height", "width", "gray").alias("c")).groupBy("c.cell").count()
    assert cells.agg(F.max("count")).first()[0] <= 5


def test_near_groups_of_no_images(spark):
    assert near_images.near_groups(spark.createDataFrame([], "node long, height int, width int, gray binary")).collect() == []


def test_many_copies_of_a_picture_are_linked_once_each(spark, near):
    copies = [r for r in near if 30 <= r[0] < 70]
    links = near_images.near_links(spark.createDataFrame(copies, "node long, height int, width int, gray binary"))
    assert links.distinct().count() < 3 * len(copies)


def test_near_duplicates_of_uploads_and_app_images(spark, odd):
    rows = pictures.gray_pictures(spark, odd).where("status = 'ok'").collect()
    want = groups_by_all_pairs([((r.image_id, r.origin), r.height, r.width, bytes(r.gray)) for r in rows])
    sizes = Counter(want.values())
    got = {(r.image_id, r.origin): ((r.group_image_id, r.group_origin), r.group_size) for r in pictures.near_duplicate_images(spark, odd).collect()}
    assert got == {n: (g, sizes[g]) for n, g in want.items() if sizes[g] > 1} and got


def true_distances(searches, images, count=5):
    """The smallest distances of each search, by comparing it with every image."""
    pixels = np.array([np.frombuffer(g, np.uint8) for _, g in images], np.int64).reshape(len(images), -1)
    return {n: np.sqrt(np.sort(((pixels - np.frombuffer(g, np.uint8)) ** 2).sum(axis=1))[:count]) for n, g in searches}


def check_found(found, searches, images, count=5):
    """Whether rows are complete and their distances right; returns how many are at most 1.1 times the true distance."""
    gray, known, true = dict(searches), dict(images), true_distances(searches, images, count)
    rows = {}
    for r in sorted(found, key=lambda r: (r.node, r["rank"])):
        rows.setdefault(r.node, []).append(r)
        pair = [np.frombuffer(x, np.uint8).astype(int) for x in (gray[r.node], known[r.similar])]
        assert abs(r.distance - np.linalg.norm(pair[0] - pair[1])) < 1e-9
    assert set(rows) == (set(gray) if images else set())
    for n, some in rows.items():
        assert [r["rank"] for r in some] == list(range(1, min(count, len(images)) + 1)) and len({r.similar for r in some}) == len(some)
        assert [r.distance for r in some] == sorted(r.distance for r in some)
        assert all(r.distance == 0 for r, d in zip(some, true[n], strict=True) if d == 0)
    return np.mean([r.distance <= 1.1 * d for n, some in rows.items() for r, d in zip(some, true[n], strict=True)])


PLAIN = "node long, gray binary"


def test_nearest_images_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_images, "BLOCK", 3)  # so that small groups are split too
    rng = np.random.default_rng(8)
    some = [bytes(x) for x in rng.integers(0, 256, (20, 64), np.uint8)]
    images = [(k, some[k % 12]) for k in range(30)] + [(100 + k, some[0]) for k in range(20)]
    searches = [(k, some[k]) for k in range(20)] + [(50 + k, some[0]) for k in range(9)]
    odd = [(900, None), (901, b"short"), (None, some[1])]
    for stored in (images, images[:3], []):
        found = nearest_images.nearest_images(spark.createDataFrame(searches + odd, PLAIN), spark.createDataFrame(stored + odd, PLAIN), 64).collect()
        assert found == [] if not stored else check_found(found, searches, stored) == 1.0


def test_nearest_images_among_many_kinds(spark):
    rng = np.random.default_rng(9)
    kinds = rng.integers(40, 216, (150, 64))
    # made-up pictures: kinds of very different frequency, a third of all images being one kind
    pick = lambda n: np.where(rng.random(n) < 0.33, 0, rng.integers(0, 150, n))
    images, searches = ([(k, bytes(x)) for k, x in enumerate(np.clip(kinds[pick(n)] + rng.normal(0, 12, (n, 64)), 0, 255).astype(np.uint8))] for n in (12000, 400))
    found = nearest_images.nearest_images(spark.createDataFrame(searches, PLAIN), spark.createDataFrame(images, PLAIN), 64).collect()
    assert check_found(found, searches, images) >= 0.95


def test_similar_uploads_of_app_images(spark, odd):
    rows = pictures.gray_pictures(spark, odd).where("status = 'ok' and height = 32 and width = 32").collect()
    app, uploaded = ([(r.image_id, bytes(r.gray)) for r in rows if r.origin == origin] for origin in ("app", "upload"))
    found = pictures.similar_uploads(spark, odd).withColumnsRenamed({"image_id": "node", "similar_image_id": "similar"}).collect()
    assert app and check_found(found, app, uploaded) >= 0.95


def test_no_picture_is_on_both_sides(spark, sf001):
    rows = pictures.leak_free_forest_test(spark, sf001).collect()
    groups = {r.image_id: r.group_image_id for r in pictures.near_duplicate_images(spark, sf001).where("origin = 'upload'").collect()}
    assert rows and all(r.picture_id == groups.get(r.image_id, r.image_id) for r in rows)
    assert all(r.split == ("train" if keyed_h(r.picture_id) < KEYED_TRAIN_THRESHOLD else "test") for r in rows)
    assert all((r.prediction is None) == (r.split == "train") for r in rows)


def test_app_labels_come_from_copies_first(spark, sf001):
    rows = {r.image_id: r for r in pictures.label_app_uploads(spark, sf001).collect()}
    decoded = pictures.gray_pictures(spark, sf001).where("origin = 'app' and status = 'ok' and height = 32 and width = 32")
    assert set(rows) == {r.image_id for r in decoded.select("image_id").collect()}
    assert any(r.n_copies for r in rows.values())
    assert all(r.label == (r.prediction if r.copy_label is None else r.copy_label) and 0 <= r.label <= 9 for r in rows.values())


def test_pool_quarantines_contents_with_two_labels(spark, tmp_path):
    a, b, c = (bytes([k]) * 1024 for k in range(3))
    rows = [("file", 1, a), ("upload", 1, a), ("upload", 1, a), ("file", 2, b), ("delivery", 3, b), ("delivery", 9, c)]
    table, quarantine = pooled.pool_images(spark.createDataFrame(rows, "origin string, label long, gray binary"), str(tmp_path / "pool"))
    got = sorted((r.label, r.features[5], len(r.features), r.n_copies, r.origins) for r in table.collect())
    assert got == [(1, 0.0, 1024, 3, ["file", "upload"]), (9, 2 / 255.0, 1024, 1, ["delivery"])]
    assert [(r.labels, r.n_copies, r.origins) for r in quarantine.collect()] == [([2, 3], 2, ["delivery", "file"])]


def test_resent_files_replace_their_first_copies(spark, tmp_path):
    batch = lambda value, labels: pickle.dumps({b"data": np.full((2, 3072), value, np.uint8), b"labels": labels})
    files = [("x/data_batch_1", batch(1, [1, 1])), ("x/resend/data_batch_1", batch(1, [2, 2])), ("x/data_batch_2", batch(2, [3, 3])), ("x/resend/data_batch_2", b"cut off"), ("y/data_batch_1", batch(3, [4, 4]))]
    rows = pooled.current_batch_rows(spark.createDataFrame(files, "path string, content binary"), str(tmp_path / "files")).collect()
    assert Counter(r.source for r in rows) == {"x/resend/data_batch_1": 2, "x/data_batch_2": 2, "y/data_batch_1": 2}


def test_sources_are_compared_from_the_stored_table(spark, sf001):
    table = pooled.pooled_training_table(spark, sf001)
    rows = table.select("label", "origins", "split").collect()
    got = {(r.train_origin, r.test_origin): (r.n_train, r.n_test) for r in pooled.cross_source_accuracy_of(table).collect()}
    count = lambda origin, split: sum(r.split == split and (origin == "all" or origin in r.origins) for r in rows)
    assert got == {(a, b): (count(a, "train"), count(b, "test")) for a in [*pooled.ORIGINS, "all"] for b in pooled.ORIGINS if count(a, "train") and count(b, "test")}
    assert "Python" not in table._jdf.queryExecution().toString()  # no image is decoded again


def test_exported_files_give_back_each_image(spark, sf001):
    files = batch_ingest.export_batch_files(spark, sf001)
    rows = bf.scan_batch_files(files.select("path", "content"), records=("image",)).collect()
    uploads = spark.read.parquet(f"{sf001}/png_images.parquet").dropDuplicates(["image_id"])
    from tessera.functions import images as fx

    want = sorted(uploads.where("label between 0 and 9").select("image_id", "label", fx.png_planar("image_data").alias("p")).where("p is not null").collect())
    got = sorted(rows, key=lambda r: (int(r.source.rsplit("_", 1)[1]), r.row_index))
    assert [(r.label, r.planar) for r in got] == [(r.label, r.p) for r in want] and want
    first = bf.safe_load(files.where("path = 'export/data_batch_1'").first().content)
    assert first[b"filenames"] == [f"{r.image_id}.png".encode() for r in want[:250]]


def test_numbers_follow_the_order_over_all_partitions(spark):
    rows = spark.range(0, 3000, 3).withColumn("id", F.col("id") * 7 % 3001).repartition(7)
    got = sorted((r.id, r.number) for r in export.numbered(rows, "id").collect())
    assert [n for _, n in got] == list(range(1000))


def test_images_without_usable_label_are_scored(spark, sf001):
    scan = bf.scan_batch_files(spark.read.parquet(f"{sf001}/batch_files.parquet"), records=("image", "unlabelled")).collect()
    want = {(r.source, r.row_index) for r in scan if r.label is None or not 0 <= r.label <= 9}
    rows = training.score_unlabelled_batches(spark, sf001).collect()
    assert {(r.source, r.row_index) for r in rows} == want and len(rows) == len(want)
    assert all(len(r.probability) == 10 and abs(sum(r.probability) - 1) < 1e-9 and r.prediction == np.argmax(r.probability) for r in rows)


def test_planar_model_predicts_the_same_after_reloading(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(float(k % 2), bytes(rng.integers(100 * (k % 2), 100 * (k % 2) + 90, 3072).astype(np.uint8))) for k in range(40)]
    table = spark.createDataFrame(rows, f"{ml.LABEL} double, planar binary")
    from tessera.operators.featurize import PlanarFeaturizer

    stage = PlanarFeaturizer(inputCol="planar", outputCol=ml.FEATURES)
    model = PipelineModel(stages=[stage, ml.random_forest(3, 2, 42).fit(stage.transform(table))])
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    predictions = [[r.prediction for r in m.transform(table).select("prediction").collect()] for m in (model, again)]
    assert predictions[0] == predictions[1] == [r[0] for r in rows]


def test_backtest_weeks_begin_on_monday(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    rows = [(k % 2, [float(k % 2), 0.5], t) for k, t in enumerate([at(1, 23)] * 6 + [at(2)] * 4 + [at(8, 23)] * 2 + [at(23)] * 3)]
    spark.createDataFrame(rows, "label long, features array<double>, uploaded_at timestamp").write.parquet(str(tmp_path / "rows"))
    got = sorted((r.week_start.isoformat(), r.n_train, r.n_test, r.accuracy, r.stale_accuracy) for r in training.backtest_by_week(spark.read.parquet(str(tmp_path / "rows"))).collect())
    assert got == [("2026-03-02", 6, 6, 1.0, 1.0), ("2026-03-23", 12, 3, 1.0, 1.0)]


def test_patches_are_normalized():
    images = np.random.default_rng(2).random((3, 1024))
    images[1] = 0.4
    found = patches.patches_of(images)
    assert found.shape == (3, 49, 64) and not found[1].any()
    corner = images[2].reshape(32, 32)[4:12, 24:32].ravel()
    assert np.allclose(found[2, 1 * 7 + 6], (corner - corner.mean()) / corner.std())


def test_patch_features_beat_the_commonest_label(spark, sf001):
    r = training.patch_feature_accuracy(spark, sf001).first()
    from tessera.operators import featurize as ft
    from tessera.plans import uploads

    labels = [x.label for x in ft.labelled(uploads.build_gray_feature_table(spark, sf001)).collect() if keyed_h(x.image_id) >= KEYED_TRAIN_THRESHOLD]
    assert r.n_test == len(labels) and r.accuracy > commonest_share(labels)


def pooled_means(points):
    """Isotonic regression by pooling neighbours: the value at each distinct confidence."""
    blocks = []
    for x in sorted({c for c, _ in points}):
        hits = [y for c, y in points if c == x]
        blocks.append([sum(hits), len(hits), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            s, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: s / n for s, n, xs in blocks for x in xs}


def test_confidence_is_calibrated_by_run(spark, tmp_path):
    rng = np.random.default_rng(4)
    fit = [(1, "fit", round(float(c), 2), float(rng.random() < c)) for c in rng.random(60)]
    rows = [*fit, (1, "apply", 0.0, 0.0), (1, "test", 1.0, 1.0), (1, "apply", 0.505, 0.0), (2, "apply", 0.5, 1.0)]
    spark.createDataFrame(rows, "run_id long, role string, confidence double, correct double").write.parquet(str(tmp_path / "rows"))
    got = {(r.run_id, r.confidence): r.calibrated_confidence for r in model_quality.calibrate(spark.read.parquet(str(tmp_path / "rows"))).collect()}
    known = pooled_means([(c, y) for _, _, c, y in fit])
    xs = sorted(known)
    assert got.pop((2, 0.5)) is None
    assert all(abs(y - np.interp(x, xs, [known[k] for k in xs])) < 1e-9 for (_, x), y in got.items())


def test_parallel_fits_run_in_threads_of_their_own(spark):
    sc = spark.sparkContext

    def task(k):
        def run():
            sc.setLocalProperty("tessera.test", str(k))
            spark.range(10).count()
            return sc.getLocalProperty("tessera.test")

        return run

    assert ml.in_threads([task(k) for k in range(12)], 4) == [str(k) for k in range(12)]
    assert type(ml.gbt_one_vs_rest())._fit is ml.OneVsRestInThreads._fit
