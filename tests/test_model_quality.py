import pytest

from compare import assert_same
from tessera.plans import model_quality as mq

CASES = [
    (mq.accuracy_by_run, mq.ACCURACY_BY_RUN_SQL),
    (mq.accuracy_by_source, mq.ACCURACY_BY_SOURCE_SQL),
    (mq.confusion_matrix, mq.CONFUSION_MATRIX_SQL),
    (mq.per_class_metrics, mq.PER_CLASS_METRICS_SQL),
    (mq.weighted_metrics_by_run, mq.WEIGHTED_METRICS_BY_RUN_SQL),
    (mq.log_loss_by_run, mq.LOG_LOSS_BY_RUN_SQL),
    (mq.top3_accuracy_by_run, mq.TOP3_ACCURACY_BY_RUN_SQL),
    (mq.most_confused_pairs, mq.MOST_CONFUSED_PAIRS_SQL),
    (mq.confidence_calibration, mq.CONFIDENCE_CALIBRATION_SQL),
    (mq.latest_predictions, mq.LATEST_PREDICTIONS_SQL),
    (mq.run_pair_agreement, mq.RUN_PAIR_AGREEMENT_SQL),
    (mq.suspect_labels, mq.SUSPECT_LABELS_SQL),
    (mq.model_leaderboard, mq.MODEL_LEADERBOARD_SQL),
    (mq.label_counts_by_source, mq.LABEL_COUNTS_BY_SOURCE_SQL),
    (mq.score_drift_by_source, mq.SCORE_DRIFT_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_confusion_sums_to_accuracy(spark, sf001):
    acc = {r.run_id: (r.n, r.n_correct) for r in mq.accuracy_by_run(spark, sf001).collect()}
    cells = mq.confusion_matrix(spark, sf001).collect()
    for run, (n, n_correct) in acc.items():
        assert sum(c.n for c in cells if c.run_id == run) == n
        assert sum(c.n for c in cells if c.run_id == run and c.label == c.prediction) == n_correct


def test_weighted_recall_equals_accuracy(spark, odd):
    acc = {r.run_id: r.accuracy for r in mq.accuracy_by_run(spark, odd).collect()}
    for r in mq.weighted_metrics_by_run(spark, odd).collect():
        assert abs(r.weighted_recall - acc[r.run_id]) < 1e-12


def test_tuning_report(spark, sf001):
    rows = mq.tuning_report(spark, sf001).collect()
    acc = {r.run_id: r.accuracy for r in mq.accuracy_by_run(spark, sf001).collect()}
    runs = {r.run_id for r in spark.read.parquet(f"{sf001}/model_runs.parquet").collect()}
    assert {r.run_id for r in rows} == set(acc) & runs
    base = [r for r in rows if r.settings == "10 trees, depth 5" and r.family == "random_forest" and r.features == "gray"]
    assert base and all(r.baseline_accuracy is not None for r in rows)
    for r in rows:
        assert abs(r.delta - (r.accuracy - r.baseline_accuracy)) < 1e-12 and r.finding


def test_merging_scorings_in_any_order_or_again_gives_the_same_table(spark, odd, tmp_path):
    predictions = spark.read.parquet(f"{odd}/predictions.parquet")
    early = predictions.where("prediction_id % 3 = 0")
    late = predictions.where("prediction_id % 3 > 0 or prediction_id is null")
    expected = sorted(map(str, mq.merge_latest_predictions(None, predictions, str(tmp_path / "all")).collect()))
    for name, parts in {"a": (early, late, predictions), "b": (late, late, early)}.items():
        previous = None
        for k, part in enumerate(parts):
            got = mq.merge_latest_predictions(previous, part, str(tmp_path / f"{name}{k}"))
            previous = str(tmp_path / f"{name}{k}")
        assert sorted(map(str, got.collect())) == expected
