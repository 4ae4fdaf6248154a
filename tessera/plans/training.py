"""Training jobs: the standard forest job and its variants, model comparison,
cross-validation, learning curves, other model families, importances and
scoring of unlabelled uploads with a saved featurizing pipeline.

Feature tables are written once (see ``tessera.operators.featurize``) and
read back, so every fit, score and evaluation starts from columnar files
rather than re-running PNG decoding; training and test sets are held out by
hash rules before any fit.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.functions.keys import KEYED_TRAIN_THRESHOLD, uniform
from tessera.operators import featurize as ft
from tessera.operators import models as ml
from tessera.operators import patches
from tessera.operators.split import keyed_split
from tessera.plans import batch_ingest, uploads
from tessera.plans.model_quality import normalised_family
from tessera.session import read_table, work_dir
from tessera.sources import batch_files as bf


def _batch_features(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    rows, _, _ = batch_ingest.ingest_batch_files_to(read_table(spark, tables, "batch_files"), work_dir(spark, "ingest_batch_files"))
    rows = ft.labelled(rows)
    feats = fx.planar_gray_features("planar") if mode == "gray" else fx.planar_rgb_features("planar")
    split = F.when(uniform(42, F.lit("split"), "source", "row_index") < 0.8, "train").otherwise("test")
    return rows.select("source", "row_index", "label", feats.alias("features"), split.alias("split"))


def forest_accuracy_from_batches(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    """Ingest batch files, featurize, split 80/20 (seed 42), fit the 10-tree forest, score held-out rows."""
    path = work_dir(spark, f"{mode}_batch_features")
    _batch_features(spark, tables, mode).write.mode("errorifexists").parquet(path)
    data = ml.prepare(spark.read.parquet(path))
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    return ml.fit_and_evaluate(ml.random_forest(10, 5, 42), train, test)


def gray_forest_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """The standard job end to end: batch files to gray features, 80/20 split, 10-tree forest, accuracy."""
    return forest_accuracy_from_batches(spark, tables, "gray")


def rgb_forest_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """The standard job with 3,072 interleaved colour features instead of gray."""
    return forest_accuracy_from_batches(spark, tables, "rgb")


def _keyed_gray(spark: SparkSession, tables: str) -> DataFrame:
    table = ft.labelled(uploads.build_gray_feature_table(spark, tables))
    return ml.prepare(keyed_split(table))


def to_feature_vector(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled gray feature rows as (image_id, label, ML vector of 1,024 features), the input MLlib reads."""
    table = ft.labelled(uploads.build_gray_feature_table(spark, tables))
    return ft.with_vectors(table.select("image_id", "label", "features"))


def gray_forest_accuracy_pngs(spark: SparkSession, tables: str) -> DataFrame:
    """The standard job from PNG uploads: gray features, keyed 80/20 split, 10-tree forest."""
    data = _keyed_gray(spark, tables)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    return ml.fit_and_evaluate(ml.random_forest(10, 5, 42), train, test)


def train_scoring_pipeline(labelled_table: DataFrame, path: str) -> PipelineModel:
    """Fit the gray forest on a feature table and save it with the PNG featurizer in front.

    The saved pipeline scores raw PNG bytes (column ``image_data``).
    """
    forest = ml.random_forest(10, 5, 42).fit(ml.prepare(labelled_table))
    pipeline = PipelineModel(stages=[ft.PngFeaturizer(inputCol="image_data", outputCol=ml.FEATURES, mode="gray"), forest])
    pipeline.write().save(path)
    return PipelineModel.load(path)


def score_featurized(model: PipelineModel, featurized: DataFrame) -> DataFrame:
    """Apply the model stages after the featurizer to rows that already carry features."""
    scored = PipelineModel(stages=model.stages[1:]).transform(featurized)
    return scored.select("image_id", "prediction", vector_to_array("probability").alias("probability"))


def score_uploads(model: PipelineModel, uploads_df: DataFrame) -> DataFrame:
    """image_id, prediction and the ten class probabilities for each decodable upload."""
    featurized = model.stages[0].transform(uploads_df.select("image_id", "image_data"))
    return score_featurized(model, featurized.where(F.col(ml.FEATURES).isNotNull()))


def score_unlabelled_images(spark: SparkSession, tables: str) -> DataFrame:
    """Train on all labelled uploads, save the model, score every unlabelled upload."""
    root = work_dir(spark, "score_unlabelled_images")
    model = train_scoring_pipeline(ft.labelled(uploads.build_gray_feature_table(spark, tables)), f"{root}/model")
    unlabelled = read_table(spark, tables, "png_images").where(F.col("label").isNull())
    pending = ft.unique_uploads(unlabelled, ["image_id", "label", "image_data"])
    score_uploads(model, pending).write.mode("errorifexists").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def saved_model_path(spark: SparkSession, tables: str) -> str:
    """Train and save the scoring pipeline; return where it was saved."""
    path = work_dir(spark, "gray_forest_model") + "/model"
    train_scoring_pipeline(ft.labelled(uploads.build_gray_feature_table(spark, tables)), path)
    return path


def compare_model_settings(spark: SparkSession, tables: str, parallelism: int = 4) -> DataFrame:
    """Fit and test every setting in model_runs; runs sharing (features, fraction, seed) share one split.

    A split is a pure function of (image_id, seed, fraction), defined once
    per distinct key and handed to every run that shares it, so those runs
    see exactly the same rows whatever the layout.  Settings are fitted
    ``parallelism`` at a time from driver threads (as MLlib's tuning does),
    each fit itself a distributed job.  The list of runs is small and
    bounded by the settings table.
    """
    runs = read_table(spark, tables, "model_runs").withColumn("family_norm", normalised_family()).collect()
    tables_by_kind = {}
    splits = {}
    jobs = []
    for run in sorted(runs, key=lambda r: r.run_id):
        kind = run.features.strip().lower()
        if kind not in tables_by_kind:
            table = uploads.build_gray_feature_table(spark, tables) if kind == "gray" else uploads.build_rgb_feature_table(spark, tables)
            tables_by_kind[kind] = ml.prepare(ft.labelled(table))
        seed = 42 if run.split_seed is None else int(run.split_seed)
        key = (kind, float(run.train_fraction), seed)
        if key not in splits:
            u = uniform(seed, F.lit("split"), F.col("image_id"))
            splits[key] = tables_by_kind[kind].withColumn("split", F.when(u < key[1], "train").otherwise("test"))
        jobs.append((run, splits[key]))

    def fit_one(job):
        run, data = job
        train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
        est = ml.estimator_for(run.family_norm, run.num_trees, run.max_depth, run.max_iter, run.reg_param, run.seed)
        if est is None:
            return (run.run_id, run.family_norm, train.count(), test.count(), None)
        row = ml.fit_and_evaluate(est, train, test).first()
        return (run.run_id, run.family_norm, row.n_train, row.n_test, row.accuracy if row.n_test else None)

    results = ml.in_threads([partial(fit_one, job) for job in jobs], parallelism)
    return spark.createDataFrame(results, "run_id bigint, family string, n_train bigint, n_test bigint, accuracy double")


def _fold_column(seed: int, folds: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col("image_id")), F.lit(folds)).cast("int")


def cross_validate_forest(spark: SparkSession, tables: str, folds: int = 3) -> DataFrame:
    """Pick forest trees and depth by 3-fold cross-validation on the keyed training rows."""
    data = _keyed_gray(spark, tables)
    train = data.where(F.col("split") == "train").withColumn("fold", _fold_column(42, folds))
    test = data.where(F.col("split") == "test")
    grid = [(trees, depth) for trees in (10, 30) for depth in (5, 8)]

    def fold_accuracy(trees: int, depth: int, fold: int):
        kept, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        return lambda: ml.fit_and_evaluate(ml.random_forest(trees, depth, 42), kept, held).first()["accuracy"] or 0.0

    scores = ml.in_threads([fold_accuracy(*setting, k) for setting in grid for k in range(folds)], 4)
    metrics = [sum(scores[i * folds : (i + 1) * folds]) / folds for i in range(len(grid))]
    best = min(range(len(grid)), key=lambda i: (-metrics[i], grid[i]))
    best_model = ml.random_forest(*grid[best], 42).fit(train)
    result = ml.evaluate(ml.score(best_model, test))
    return result.select(
        F.lit(grid[best][0]).cast("int").alias("best_num_trees"),
        F.lit(grid[best][1]).cast("int").alias("best_max_depth"),
        F.lit(metrics[best]).cast("double").alias("cv_accuracy"),
        "n_test",
        F.col("accuracy").alias("test_accuracy"),
    )


def learning_curve_forest(spark: SparkSession, tables: str, fractions=(0.1, 0.2, 0.4, 0.8)) -> DataFrame:
    """Held-out accuracy of the standard forest for nested training sets of growing size."""
    path = work_dir(spark, "learning_curve")
    _keyed_gray(spark, tables).write.mode("errorifexists").parquet(path)
    data = spark.read.parquet(path)
    test = data.where(F.col("h") >= KEYED_TRAIN_THRESHOLD)
    out = None
    for f in fractions:
        train = data.where(F.col("h") < int(f * (1 << 32)))
        row = ml.fit_and_evaluate(ml.random_forest(10, 5, 42), train, test).select(
            F.lit(float(f)).alias("fraction"), "n_train", "n_test", "accuracy"
        )
        out = row if out is None else out.unionByName(row)
    return out


def train_logistic_regression(spark: SparkSession, tables: str, reg_param: float = 0.1, max_iter: int = 10) -> DataFrame:
    """Multinomial logistic regression on gray features: held-out accuracy and final training objective."""
    data = _keyed_gray(spark, tables)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = ml.logistic_regression(max_iter, reg_param).fit(train)
    objective = ml.softmax_objective(model, train, reg_param).first()["train_objective"]
    acc = ml.evaluate(ml.score(model, test))
    return acc.select("n_test", "accuracy", F.lit(objective).cast("double").alias("train_objective"))


def train_gbt_one_vs_rest(spark: SparkSession, tables: str) -> DataFrame:
    """One boosted-tree model per class on gray features; the highest-scoring class is predicted."""
    data = _keyed_gray(spark, tables)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = ml.gbt_one_vs_rest(20, 5, 42).fit(train)
    return ml.evaluate(ml.score(model, test))


def forest_feature_importance(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The pixel positions that matter most to the standard gray forest."""
    data = _keyed_gray(spark, tables)
    model = ml.random_forest(10, 5, 42).fit(data.where(F.col("split") == "train"))
    best = ml.split_importances(model).where("importance > 0").orderBy(F.desc("importance"), "position").limit(top)
    # At most one row for each of the 1,024 positions is ranked.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "position"))
    return best.select("position", (F.col("position") % 32).alias("x"), F.floor(F.col("position") / 32).cast("int").alias("y"), "importance", rank.alias("rank"))


def forest_test_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out scorings of the standard gray forest: image_id, label, prediction, probability.

    The same rows the quality reports read from stored predictions, produced
    for a freshly trained model on the keyed test split.
    """
    data = _keyed_gray(spark, tables)
    model = ml.random_forest(10, 5, 42).fit(data.where(F.col("split") == "train"))
    scored = ml.score(model, data.where(F.col("split") == "test"))
    return scored.select("image_id", "label", "prediction", "probability")


def forest_per_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 of each class 0-9 for the standard gray forest on the keyed test split."""
    from tessera.operators.metrics import per_class_metrics

    scored = forest_test_predictions(spark, tables).withColumn("run_id", F.lit(0).cast("long"))
    return per_class_metrics(scored).drop("run_id")


def score_unlabelled_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Train the gray forest on labelled batch-file images, save it, and classify those without a usable label.

    The saved pipeline scores raw planar bytes.  Without any labelled image nothing is scored.
    """
    root = work_dir(spark, "score_unlabelled_batches")
    scan = bf.scan_batch_files(read_table(spark, tables, "batch_files"), records=("image", "unlabelled"))
    usable = F.coalesce(F.col("label").between(0, 9), F.lit(False))
    rows = scan.select("source", "row_index", "label", "planar", usable.alias("usable"))
    rows.write.partitionBy("usable").parquet(f"{root}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/rows")
    train = rows.where("usable").select(F.col("label").cast("double").alias(ml.LABEL), "planar")
    featurizer = ft.PlanarFeaturizer(inputCol="planar", outputCol=ml.FEATURES)
    if train.isEmpty():
        return spark.createDataFrame([], "source string, row_index int, prediction double, probability array<double>")
    featurizer.transform(train).drop("planar").write.parquet(f"{root}/features")
    forest = ml.random_forest(10, 5, 42).fit(spark.read.parquet(f"{root}/features"))
    PipelineModel(stages=[featurizer, forest]).write().save(f"{root}/model")
    scored = ml.score(PipelineModel.load(f"{root}/model"), rows.where("not usable").select("source", "row_index", "planar"))
    # The forest knows as many classes as the largest label it saw.
    ten = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda k: F.coalesce(F.get("probability", k), F.lit(0.0)))
    scored.select("source", "row_index", "prediction", ten.alias("probability")).write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def backtest_by_week(rows: DataFrame) -> DataFrame:
    """Per week, accuracy of a forest trained on all earlier weeks and of the first one, never trained again.

    ``rows`` is a stored table of ``label, features, uploaded_at``.  Weeks begin on Monday, 00:00 UTC.  One fit for
    each week, four at a time.
    """
    # Day 0 was a Thursday.
    monday = F.floor((F.floor(F.unix_seconds("uploaded_at") / 86400) + 3) / 7) * 7 - 3
    day = F.date_add(F.lit("1970-01-01").cast("date"), monday.cast("int"))
    data = ml.prepare(rows.select("label", "features", day.alias("week_start")))
    weeks = sorted(r["week_start"] for r in data.select("week_start").distinct().collect())
    schema = "week_start date, n_train long, n_test long, accuracy double, stale_accuracy double"
    if len(weeks) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    fit = lambda week: lambda: ml.random_forest(10, 5, 42).fit(data.where(F.col("week_start") < F.lit(week)))
    models = ml.in_threads([fit(week) for week in weeks[1:]], 4)
    hits = lambda model, test: ml.evaluate(ml.score(model, test)).first()
    found = []
    for week, model in zip(weeks[1:], models, strict=True):
        test = data.where(F.col("week_start") == F.lit(week))
        fresh, stale = hits(model, test), hits(models[0], test)
        found.append((week, data.where(F.col("week_start") < F.lit(week)).count(), fresh["n_test"], fresh["accuracy"], stale["accuracy"]))
    return rows.sparkSession.createDataFrame(found, schema)


def weekly_retraining_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How the gray forest does on each week's new uploads, retrained weekly or never."""
    path = work_dir(spark, "weekly_retraining_backtest")
    times = read_table(spark, tables, "png_images").select("image_id", "uploaded_at").dropDuplicates(["image_id"])
    labelled = ft.labelled(uploads.build_gray_feature_table(spark, tables)).select("image_id", "label", "features")
    labelled.join(times, "image_id").write.parquet(path)
    return backtest_by_week(spark.read.parquet(path))


def patch_feature_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of a logistic regression on counts of small patterns learned from the training images."""
    path = work_dir(spark, "patch_features")
    data = _keyed_gray(spark, tables).select("image_id", "label", "split", F.col("features").alias("pixels"))
    data.write.parquet(f"{path}/pixels")
    data = spark.read.parquet(f"{path}/pixels").withColumn("pixels", vector_to_array("pixels"))
    patterns = patches.learn_patterns(data.where("split = 'train'").select("pixels"), 64, 42)
    counted = data.select("image_id", "label", "split", patches.pattern_counts(patterns)("pixels").alias("features"))
    counted.write.parquet(f"{path}/counts")
    counted = ml.prepare(spark.read.parquet(f"{path}/counts"))
    return ml.fit_and_evaluate(ml.logistic_regression(100, 0.01), counted.where("split = 'train'"), counted.where("split = 'test'"))
