import collections
import hashlib

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tessera.functions.keys import KEYED_TRAIN_THRESHOLD
from tessera.operators import featurize as ft
from tessera.operators import models as ml
from tessera.plans import batch_ingest, training, uploads


def keyed_h(image_id):
    return int(hashlib.md5(f"42:{image_id}".encode()).hexdigest()[:8], 16)


def commonest_share(labels):
    return max(collections.Counter(labels).values()) / len(labels)


@pytest.fixture(scope="module")
def gray(spark, sf001):
    return {r.image_id: r for r in ft.labelled(uploads.build_gray_feature_table(spark, sf001)).collect()}


def test_forest_from_pngs_beats_majority(spark, sf001, gray):
    r = training.gray_forest_accuracy_pngs(spark, sf001).first()
    test_ids = [i for i in gray if keyed_h(i) >= KEYED_TRAIN_THRESHOLD]
    assert r.n_test == len(test_ids) and r.n_train == len(gray) - len(test_ids)
    assert r.accuracy == r.n_correct / r.n_test
    assert r.accuracy > commonest_share([gray[i].label for i in test_ids])


def test_forest_from_batch_files(spark, sf001):
    n = batch_ingest.batch_rows(spark, sf001).where(F.col("label").between(0, 9)).count()
    for job in (training.gray_forest_accuracy, training.rgb_forest_accuracy):
        r = job(spark, sf001).first()
        assert r.n_train + r.n_test == n
        assert abs(r.n_test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
        assert 0 <= r.accuracy <= 1 and r.n_correct <= r.n_test


def test_scoring_pipeline_round_trip(spark, sf001, tmp_path):
    scores = training.score_unlabelled_images(spark, sf001).collect()
    unlabelled = {r.image_id for r in uploads.build_gray_feature_table(spark, sf001).collect() if r.label is None}
    assert {r.image_id for r in scores} == unlabelled
    for r in scores:
        assert len(r.probability) == 10 and abs(sum(r.probability) - 1) < 1e-9
        assert r.prediction == max(range(10), key=lambda k: (r.probability[k], -k))
    model = training.train_scoring_pipeline(ft.labelled(uploads.build_gray_feature_table(spark, sf001)), str(tmp_path / "m"))
    from pyspark.ml import PipelineModel

    again = PipelineModel.load(str(tmp_path / "m"))
    uploaded = ft.unique_uploads(spark.read.parquet(f"{sf001}/png_images.parquet"), ["image_id", "image_data"])
    a = {r.image_id: r.prediction for r in training.score_uploads(model, uploaded).collect()}
    b = {r.image_id: r.prediction for r in training.score_uploads(again, uploaded).collect()}
    assert a == b and a


def test_logistic_regression_objective(spark, sf001, gray):
    import math

    r = training.train_logistic_regression(spark, sf001).first()
    assert r.n_test == sum(1 for i in gray if keyed_h(i) >= KEYED_TRAIN_THRESHOLD)
    assert r.train_objective < math.log(10)
    assert 0 <= r.accuracy <= 1


def test_learning_curve_nested(spark, sf001, gray):
    rows = sorted(training.learning_curve_forest(spark, sf001).collect(), key=lambda r: r.fraction)
    assert [r.fraction for r in rows] == [0.1, 0.2, 0.4, 0.8]
    for r in rows:
        assert r.n_train == sum(1 for i in gray if keyed_h(i) < int(r.fraction * 2**32))
    assert len({r.n_test for r in rows}) == 1


def test_feature_importance(spark, sf001):
    rows = training.forest_feature_importance(spark, sf001).collect()
    assert 0 < len(rows) <= 20
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.x == r.position % 32 and r.y == r.position // 32 for r in rows)
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    assert sum(r.importance for r in rows) <= 1 + 1e-9


def test_cross_validation_choice(spark, sf001, gray):
    r = training.cross_validate_forest(spark, sf001).first()
    assert (r.best_num_trees, r.best_max_depth) in {(10, 5), (10, 8), (30, 5), (30, 8)}
    assert r.n_test == sum(1 for i in gray if keyed_h(i) >= KEYED_TRAIN_THRESHOLD)
    assert 0 <= r.cv_accuracy <= 1 and 0 <= r.test_accuracy <= 1


def test_compare_settings_share_splits(spark, sf001):
    runs = {r.run_id: r for r in spark.read.parquet(f"{sf001}/model_runs.parquet").collect()}
    res = {r.run_id: r for r in training.compare_model_settings(spark, sf001).collect()}
    assert set(res) == set(runs)
    groups = collections.defaultdict(set)
    for run_id, r in res.items():
        run = runs[run_id]
        groups[(run.features.strip().lower(), run.train_fraction, run.split_seed or 42)].add((r.n_train, r.n_test))
    assert all(len(v) == 1 for v in groups.values())
    assert res[max(runs)].family == runs[max(runs)].family.strip().lower().replace(" ", "_")


def test_evaluate_empty_test_set(spark):
    empty = spark.createDataFrame([], "label bigint, prediction double")
    r = ml.evaluate(empty).first()
    assert (r.n_test, r.n_correct, r.accuracy) == (0, 0, None)


def test_forest_test_predictions_and_class_metrics(spark, sf001, gray):
    preds = training.forest_test_predictions(spark, sf001).collect()
    test_ids = {i for i in gray if keyed_h(i) >= KEYED_TRAIN_THRESHOLD}
    assert {r.image_id for r in preds} == test_ids
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in preds)
    metrics = {r["class"]: r for r in training.forest_per_class_metrics(spark, sf001).collect()}
    assert set(metrics) == set(range(10))
    assert sum(m.tp for m in metrics.values()) + sum(m.fn for m in metrics.values()) == len(preds)


def test_one_vs_rest_sends_statistics_from_no_more_partitions_than_cores(spark, monkeypatch):
    fit, seen = GBTClassifier.fit, []
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, data, params=None: seen.append(data.rdd.getNumPartitions()) or fit(self, data, params))
    rows = [(Vectors.dense([k % 2, k]), float(k % 2)) for k in range(60)]
    cores = spark.sparkContext.defaultParallelism
    model = ml.gbt_one_vs_rest(1, 1, 42).fit(spark.createDataFrame(rows, ["features", "label_index"]).repartition(3 * cores))
    assert len(model.models) == len(seen) == 2 and max(seen) <= cores


def test_gbt_one_vs_rest_predicts_highest_margin(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    labelled = {r.image_id: r.label for r in ft.labelled(uploads.build_gray_feature_table(spark, tables)).collect()}
    r = training.train_gbt_one_vs_rest(spark, tables).first()
    assert r.n_test == sum(1 for i in labelled if keyed_h(i) >= KEYED_TRAIN_THRESHOLD)
    assert r.n_correct <= r.n_test and (r.accuracy is None or 0 <= r.accuracy <= 1)
    data = training._keyed_gray(spark, tables)
    model = ml.gbt_one_vs_rest(3, 2, 42).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test")).collect()
    for row in scored:
        margins = row.rawPrediction.toArray()
        assert row.prediction == min(range(len(margins)), key=lambda k: (-margins[k], k))


def test_to_feature_vector(spark, sf001, gray):
    rows = {r.image_id: r for r in training.to_feature_vector(spark, sf001).collect()}
    assert set(rows) == set(gray)
    for i, r in rows.items():
        assert r.features.size == 1024 and list(r.features.toArray()) == gray[i].features and r.label == gray[i].label


def test_split_importances_weigh_splits_by_their_rows(spark):
    rows = [(float(i % 4), Vectors.dense([i % 4, i % 7, i % 2])) for i in range(200)]
    data = spark.createDataFrame(rows, ["label", "features"])

    def fitted(trees):
        forest = RandomForestClassifier(numTrees=trees, maxDepth=3, seed=5, featureSubsetStrategy="onethird").fit(data)
        return forest, {r.position: r.importance for r in ml.split_importances(forest).collect()}

    one, found = fitted(1)
    assert found == pytest.approx({k: w for k, w in enumerate(one.featureImportances.toArray()) if w > 0})
    several, found = fitted(4)
    assert sum(found.values()) == pytest.approx(1)
    assert found != pytest.approx({k: w for k, w in enumerate(several.featureImportances.toArray()) if w > 0})
