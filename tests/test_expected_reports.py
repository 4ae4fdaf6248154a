"""All prediction reports on one small table whose results were worked out by hand."""

import datetime as dt

import pytest

from tessera.plans import model_quality as mq

T = dt.datetime(2026, 3, 2, 12)


def scores(**classes):
    """Ten probabilities: the given ones (c3=0.5 is class 3) and 0 elsewhere."""
    return [classes.get(f"c{k}", 0.0) for k in range(10)]


# made-up scorings: run 1 scores four images, one of them twice; run 2 scores four, one without a label and one without a prediction; run 3 scores one
PREDICTIONS = [
    (1, 1, 10, 3, 3.0, scores(c3=0.8, c5=0.2), T),
    (2, 1, 11, 3, 5.0, scores(c3=0.25, c5=0.75), T),
    (3, 1, 12, 5, 3.0, scores(c3=0.9, c5=0.1), T),
    (4, 1, 12, 5, 5.0, scores(c3=0.5, c5=0.5), T + dt.timedelta(hours=1)),
    (4, 1, 12, 5, 5.0, scores(c3=0.5, c5=0.5), T + dt.timedelta(hours=1)),
    (5, 1, 13, 7, 0.0, scores(c0=0.5, c1=0.25, c2=0.25), T),
    (6, 2, 10, 3, 3.0, scores(c3=1.0), T),
    (7, 2, 11, 3, 5.0, scores(c5=0.5, c3=0.5), T),
    (8, 2, 14, None, 1.0, scores(c1=1.0), T),
    (9, 2, 12, 5, None, None, T),
    (10, 3, 11, 3, 5.0, scores(c5=1.0), T),
]
IMAGES = [(10, "a", 3), (11, "a", 3), (12, "b", 5), (13, "b", 7), (14, "b", None), (14, "b", None)]
RUNS = [(1, " Random_Forest", "gray", 10, 5), (2, "naive_bayes", "gray", None, None), (3, "decision_tree", "rgb", None, 5)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(PREDICTIONS, "prediction_id long, run_id long, image_id long, label long, prediction double, probability array<double>, scored_at timestamp").write.parquet(f"{folder}/predictions.parquet")
    images = spark.createDataFrame(IMAGES, "image_id long, source string, label long")
    images.selectExpr("*", "cast(null as binary) image_data", "image_id || '.png' path", "timestamp'2026-03-01' uploaded_at").write.parquet(f"{folder}/png_images.parquet")
    runs = spark.createDataFrame(RUNS, "run_id long, family string, features string, num_trees int, max_depth int")
    runs.selectExpr("*", "cast(null as int) max_iter", "cast(null as double) reg_param", "42L seed", "0.8D train_fraction", "42L split_seed", "timestamp'2026-03-01' created_at", "cast(null as string) note").write.parquet(f"{folder}/model_runs.parquet")
    return folder


NEVER = 34.538776394910684  # -ln(1e-15)
EXPECTED = {
    "accuracy_by_run": [(1, 4, 2, 0.5), (2, 2, 1, 0.5), (3, 1, 0, 0.0)],
    "accuracy_by_source": [(1, "a", 2, 1, 0.5), (1, "b", 2, 1, 0.5), (2, "a", 2, 1, 0.5), (3, "a", 1, 0, 0.0)],
    "confusion_matrix": [(1, 3, 3, 1), (1, 3, 5, 1), (1, 5, 5, 1), (1, 7, 0, 1), (2, 3, 3, 1), (2, 3, 5, 1), (3, 3, 5, 1)],
    "per_class_metrics": [
        (1, 0, 0, 1, 0, 0.0, None, None), (1, 3, 1, 0, 1, 1.0, 0.5, 2 / 3), (1, 5, 1, 1, 0, 0.5, 1.0, 2 / 3), (1, 7, 0, 0, 1, None, 0.0, None),
        (2, 3, 1, 0, 1, 1.0, 0.5, 2 / 3), (2, 5, 0, 1, 0, 0.0, None, None), (3, 3, 0, 0, 1, None, 0.0, None), (3, 5, 0, 1, 0, 0.0, None, None)],
    "weighted_metrics_by_run": [(1, 0.625, 0.5, 0.5), (2, 1.0, 0.5, 2 / 3), (3, 0.0, 0.0, 0.0)],
    "log_loss_by_run": [(1, 4, (0.2231435513142097 + 1.3862943611198906 + 0.6931471805599453 + NEVER) / 4), (2, 2, 0.6931471805599453 / 2), (3, 1, NEVER)],
    "top3_accuracy_by_run": [(1, 4, 3, 0.75), (2, 2, 2, 1.0), (3, 1, 0, 0.0)],
    "most_confused_pairs": [(1, 1, 3, 5, 1), (1, 2, 7, 0, 1), (2, 1, 3, 5, 1), (3, 1, 3, 5, 1)],
    "confidence_calibration": [(1, 5, 2, 0.5, 0.5), (1, 7, 1, 0.75, 0.0), (1, 8, 1, 0.8, 1.0), (2, 5, 1, 0.5, 0.0), (2, 9, 1, 1.0, 1.0), (3, 9, 1, 1.0, 0.0)],
    "latest_predictions": [
        (1, 10, 1, 3, 3.0, T, 1), (1, 11, 2, 3, 5.0, T, 1), (1, 12, 4, 5, 5.0, T + dt.timedelta(hours=1), 2), (1, 13, 5, 7, 0.0, T, 1),
        (2, 10, 6, 3, 3.0, T, 1), (2, 11, 7, 3, 5.0, T, 1), (2, 12, 9, 5, None, T, 1), (2, 14, 8, None, 1.0, T, 1), (3, 11, 10, 3, 5.0, T, 1)],
    "run_pair_agreement": [(1, 2, 2, 1.0), (1, 3, 1, 1.0), (2, 3, 1, 1.0)],
    "suspect_labels": [(11, 3, 5, 3)],
    "model_leaderboard": [(1, "random_forest", "gray", 10, 5, 4, 0.5, 1), (2, "naive_bayes", "gray", None, None, 2, 0.5, 1), (3, "decision_tree", "rgb", None, 5, 1, 0.0, 3)],
    "label_counts_by_source": [("a", 3, 2), ("b", 5, 1), ("b", 7, 1), ("b", None, 1)],
    "score_drift_by_source": [
        (1, "a", 3, 1, 2, 0.5, 0.25, 0.25), (1, "a", 5, 1, 2, 0.5, 0.5, 0.0), (1, "b", 0, 1, 2, 0.5, 0.25, 0.25), (1, "b", 5, 1, 2, 0.5, 0.5, 0.0),
        (2, "a", 3, 1, 2, 0.5, 1 / 3, 1 / 6), (2, "a", 5, 1, 2, 0.5, 1 / 3, 1 / 6), (2, "b", 1, 1, 1, 1.0, 1 / 3, 2 / 3), (3, "a", 5, 1, 1, 1.0, 1.0, 0.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, name):
    rounded = lambda rows: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)
    rows = getattr(mq, name)(spark, tables).collect()
    if name == "per_class_metrics":
        assert len(rows) == 30  # every class of every run
        rows = [r for r in rows if r.tp or r.fp or r.fn]
    assert rounded(rows) == rounded(EXPECTED[name])
