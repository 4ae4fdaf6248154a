"""Model quality reports from stored predictions.

Each job reads the predictions table (and, where needed, png_images or
model_runs) from a folder of Parquet tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables;
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import KEYED_TRAIN_THRESHOLD, keyed_hash
from tessera.operators import metrics
from tessera.operators.models import in_threads
from tessera.operators.union import union_all
from tessera.session import read_table, work_dir
from tessera.sources.predictions import current_scorings, latest_scorings

# Current scorings in SQL: one copy per prediction_id, newest per (run, image),
# then rows with a label and a prediction.
_CURRENT_SQL = """
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id) AS copy_no FROM predictions
    ) WHERE copy_no = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, image_id ORDER BY scored_at DESC, prediction_id DESC) AS pos
    FROM uniq
),
latest AS (SELECT * FROM ranked WHERE pos = 1),
cur AS (SELECT * FROM latest WHERE label IS NOT NULL AND prediction IS NOT NULL)
"""


def _current(spark: SparkSession, tables: str, with_probability: bool = False) -> DataFrame:
    return current_scorings(read_table(spark, tables, "predictions"), with_probability)


ACCURACY_BY_RUN_SQL = _CURRENT_SQL + """
SELECT run_id, count(*) AS n,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM cur GROUP BY run_id
"""


def accuracy_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Share of current scorings whose predicted class equals the label, per run."""
    return metrics.accuracy(_current(spark, tables), ["run_id"])


ACCURACY_BY_SOURCE_SQL = _CURRENT_SQL + """,
img AS (SELECT DISTINCT image_id, source FROM png_images)
SELECT cur.run_id, img.source, count(*) AS n,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM cur JOIN img ON cur.image_id = img.image_id
GROUP BY cur.run_id, img.source
"""


def accuracy_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy per run and upload folder (source text compared exactly)."""
    uploads = read_table(spark, tables, "png_images").select("image_id", "source").dropDuplicates(["image_id"])
    joined = _current(spark, tables).join(uploads, "image_id")
    return metrics.accuracy(joined, ["run_id", "source"])


CONFUSION_MATRIX_SQL = _CURRENT_SQL + """
SELECT run_id, label, CAST(prediction AS BIGINT) AS prediction, count(*) AS n
FROM cur GROUP BY run_id, label, CAST(prediction AS BIGINT)
"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count of current scorings per (run, true label, predicted class)."""
    return metrics.confusion_cells(_current(spark, tables))


PER_CLASS_METRICS_SQL = _CURRENT_SQL + """,
runs AS (SELECT DISTINCT run_id FROM cur),
classes AS (SELECT range AS class FROM range(10)),
grid AS (SELECT run_id, class FROM runs, classes),
counts AS (
    SELECT g.run_id, g.class,
        count(*) FILTER (WHERE c.label = g.class AND c.prediction = g.class) AS tp,
        count(*) FILTER (WHERE c.prediction = g.class AND c.label <> g.class) AS fp,
        count(*) FILTER (WHERE c.label = g.class AND c.prediction <> g.class) AS fn
    FROM grid g LEFT JOIN cur c ON c.run_id = g.run_id
    GROUP BY g.run_id, g.class
),
pr AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
    FROM counts
)
SELECT run_id, CAST(class AS INTEGER) AS class, tp, fp, fn, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def per_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 of each class 0-9, per run."""
    return metrics.per_class_metrics(_current(spark, tables))


WEIGHTED_METRICS_BY_RUN_SQL = _CURRENT_SQL + """,
tot AS (SELECT run_id, count(*) AS n FROM cur GROUP BY run_id),
labs AS (SELECT run_id, label AS class, count(*) AS n_label,
                count(*) FILTER (WHERE CAST(prediction AS BIGINT) = label) AS tp
         FROM cur GROUP BY run_id, label),
preds AS (SELECT run_id, CAST(prediction AS BIGINT) AS class, count(*) AS n_pred FROM cur GROUP BY 1, 2),
per AS (
    SELECT l.run_id, l.n_label, l.tp,
           CASE WHEN coalesce(p.n_pred, 0) > 0 THEN l.tp / p.n_pred ELSE 0.0 END AS pr,
           l.tp / l.n_label AS rc
    FROM labs l LEFT JOIN preds p ON p.run_id = l.run_id AND p.class = l.class
)
SELECT per.run_id,
       sum(n_label * pr) / max(tot.n) AS weighted_precision,
       sum(n_label * rc) / max(tot.n) AS weighted_recall,
       sum(n_label * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END) / max(tot.n) AS weighted_f1
FROM per JOIN tot ON tot.run_id = per.run_id
GROUP BY per.run_id
"""


def weighted_metrics_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Label-frequency-weighted precision, recall and F1 per run."""
    return metrics.weighted_metrics(_current(spark, tables))


LOG_LOSS_BY_RUN_SQL = _CURRENT_SQL + """
SELECT run_id, count(*) AS n,
       avg(-ln(greatest(probability[label + 1], 1e-15))) AS log_loss
FROM cur WHERE probability IS NOT NULL AND label BETWEEN 0 AND 9
GROUP BY run_id
"""


def log_loss_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Mean negative log-probability of the true class, per run."""
    return metrics.log_loss(_current(spark, tables, with_probability=True))


TOP3_ACCURACY_BY_RUN_SQL = _CURRENT_SQL + """,
rows AS (SELECT * FROM cur WHERE probability IS NOT NULL),
ranks AS (
    SELECT r.run_id, r.image_id, r.label, u.cls - 1 AS cls,
           row_number() OVER (PARTITION BY r.run_id, r.image_id ORDER BY u.p DESC, u.cls ASC) AS rk
    FROM rows r, unnest(r.probability) WITH ORDINALITY AS u(p, cls)
),
hits AS (
    SELECT run_id, image_id, max(CASE WHEN rk <= 3 AND cls = label THEN 1 ELSE 0 END) AS hit
    FROM ranks GROUP BY run_id, image_id
)
SELECT run_id, count(*) AS n, sum(hit) AS n_hit, sum(hit) / count(*) AS top3_accuracy
FROM hits GROUP BY run_id
"""


def top3_accuracy_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Share of scorings whose label is among the three most probable classes, per run."""
    return metrics.top_k_accuracy(_current(spark, tables, with_probability=True), 3)


MOST_CONFUSED_PAIRS_SQL = _CURRENT_SQL + """,
cells AS (
    SELECT run_id, label, CAST(prediction AS BIGINT) AS prediction, count(*) AS n
    FROM cur WHERE CAST(prediction AS BIGINT) <> label GROUP BY 1, 2, 3
),
top_cells AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label ASC, prediction ASC) AS rank
    FROM cells
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, label, prediction, n FROM top_cells WHERE rank <= 5
"""


def most_confused_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The five most frequent wrong (label, prediction) pairs for each run."""
    return metrics.most_confused(_current(spark, tables), 5)


CONFIDENCE_CALIBRATION_SQL = _CURRENT_SQL + """,
rows AS (SELECT *, list_max(probability) AS confidence FROM cur WHERE probability IS NOT NULL)
SELECT run_id, CAST(least(9, floor(10 * confidence)) AS INTEGER) AS bin, count(*) AS n,
       avg(confidence) AS mean_confidence,
       avg(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM rows GROUP BY 1, 2
"""


def confidence_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Stated confidence against observed accuracy in ten bins, per run."""
    return metrics.calibration(_current(spark, tables, with_probability=True), 10)


LATEST_PREDICTIONS_SQL = """
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id) AS copy_no FROM predictions
    ) WHERE copy_no = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, image_id ORDER BY scored_at DESC, prediction_id DESC) AS pos,
        count(*) OVER (PARTITION BY run_id, image_id) AS n_scorings
    FROM uniq
)
SELECT run_id, image_id, prediction_id, label, prediction, timezone('UTC', scored_at) AS scored_at, n_scorings
FROM ranked WHERE pos = 1
"""


def latest_predictions_table(predictions: DataFrame) -> DataFrame:
    """Current prediction per (run, image) with the number of distinct scorings."""
    return latest_scorings(predictions, with_counts=True, columns=["label", "prediction"]).select(
        "run_id", "image_id", "prediction_id", "label", "prediction", "scored_at", "n_scorings"
    )


def merge_latest_predictions(previous: str | None, predictions: DataFrame, path: str) -> DataFrame:
    """Merge scorings into the table version at ``previous`` and write the new version to ``path``.

    A version holds the ``current`` rows and the ids of all ``counted`` scorings, so
    that merging in any order, or the same scorings again, gives the same rows.
    ``path`` must not exist yet.
    """
    read = predictions.sparkSession.read.parquet
    ids = predictions.select("prediction_id").dropna().distinct()
    if previous:
        counted = read(f"{previous}/counted")
        ids = ids.join(counted, "prediction_id", "left_anti").unionByName(counted)
        merged = read(f"{previous}/current").unionByName(latest_predictions_table(predictions.join(counted, "prediction_id", "left_anti")))
        newest = F.max(F.struct("scored_at", "prediction_id", "label", "prediction")).alias("latest")
        current = merged.groupBy("run_id", "image_id").agg(newest, F.sum("n_scorings").alias("n_scorings")).select(
            "run_id", "image_id", "latest.prediction_id", "latest.label", "latest.prediction", "latest.scored_at", "n_scorings")
    else:
        current = latest_predictions_table(predictions)
    current.write.mode("errorifexists").parquet(f"{path}/current")
    ids.write.mode("errorifexists").parquet(f"{path}/counted")
    return read(f"{path}/current")


def latest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Current prediction per (run, image), newest scoring winning, written as a table."""
    return merge_latest_predictions(None, read_table(spark, tables, "predictions"), work_dir(spark, "latest_predictions") + "/v1")


RUN_PAIR_AGREEMENT_SQL = """
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id) AS copy_no FROM predictions
    ) WHERE copy_no = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, image_id ORDER BY scored_at DESC, prediction_id DESC) AS pos
    FROM uniq
),
latest AS (SELECT run_id, image_id, prediction FROM ranked WHERE pos = 1 AND prediction IS NOT NULL)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
       avg(CASE WHEN a.prediction = b.prediction THEN 1.0 ELSE 0.0 END) AS agreement
FROM latest a JOIN latest b ON a.image_id = b.image_id AND a.run_id < b.run_id
GROUP BY 1, 2
"""


def run_pair_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """How often two runs predict the same class for the images both scored.

    After reduction to one row per (run, image), an image joins itself at most
    once per pair of runs that scored it, so the join emits at most
    R*(R-1)/2 rows per image for R runs, independent of the table's size.
    """
    latest = latest_scorings(read_table(spark, tables, "predictions"), columns=["prediction"]).where(F.col("prediction").isNotNull())
    slim = latest.select("run_id", "image_id", "prediction")
    a = slim.select(F.col("run_id").alias("run_a"), "image_id", F.col("prediction").alias("pred_a"))
    b = slim.select(F.col("run_id").alias("run_b"), "image_id", F.col("prediction").alias("pred_b"))
    pairs = a.join(b, "image_id").where(F.col("run_a") < F.col("run_b"))
    return pairs.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.avg(F.when(F.col("pred_a") == F.col("pred_b"), 1.0).otherwise(0.0)).alias("agreement"),
    )


SUSPECT_LABELS_SQL = _CURRENT_SQL + """
SELECT image_id, max(label) AS label, CAST(min(prediction) AS BIGINT) AS agreed_prediction, count(*) AS n_runs
FROM cur GROUP BY image_id
HAVING count(*) >= 3 AND min(prediction) = max(prediction) AND min(prediction) <> max(label)
"""


def suspect_labels(spark: SparkSession, tables: str, min_runs: int = 3) -> DataFrame:
    """Images whose label is probably wrong: at least ``min_runs`` runs agree on another class."""
    per_image = _current(spark, tables).groupBy("image_id").agg(
        F.max("label").alias("label"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    flagged = per_image.where(
        (F.col("n_runs") >= min_runs) & (F.col("lo") == F.col("hi")) & (F.col("lo") != F.col("label").cast("double"))
    )
    return flagged.select("image_id", "label", F.col("lo").cast("long").alias("agreed_prediction"), "n_runs")


def normalised_family(col="family"):
    """Model family text trimmed, lower-cased, spaces turned into underscores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.trim(c)), " ", "_")


MODEL_LEADERBOARD_SQL = _CURRENT_SQL + """,
acc AS (
    SELECT run_id, count(*) AS n,
           sum(CASE WHEN label BETWEEN 0 AND 9 AND prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
    FROM cur GROUP BY run_id
)
SELECT acc.run_id, replace(lower(trim(m.family)), ' ', '_') AS family, m.features,
       m.num_trees, m.max_depth, acc.n, acc.accuracy,
       CAST(rank() OVER (ORDER BY acc.accuracy DESC) AS INTEGER) AS rank
FROM acc JOIN model_runs m ON m.run_id = acc.run_id
"""


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded runs ranked by accuracy, with their settings; ties share a rank.

    The ranking window spans all runs but holds one row per run.
    """
    acc = metrics.accuracy(_current(spark, tables), ["run_id"])
    runs = read_table(spark, tables, "model_runs").select(
        "run_id", normalised_family().alias("family"), "features", "num_trees", "max_depth"
    )
    joined = acc.join(runs, "run_id")
    ranked = joined.withColumn("rank", F.rank().over(Window.orderBy(F.col("accuracy").desc())).cast("int"))
    return ranked.select("run_id", "family", "features", "num_trees", "max_depth", "n", "accuracy", "rank")


LABEL_COUNTS_BY_SOURCE_SQL = """
SELECT source, label, count(*) AS n
FROM (SELECT DISTINCT image_id, source, label FROM png_images)
GROUP BY source, label
"""


def label_counts_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Uploaded images per folder and label (null label is its own group)."""
    uploads = read_table(spark, tables, "png_images").select("image_id", "source", "label").dropDuplicates(["image_id"])
    return uploads.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n"))


def _settings_text():
    parts = [
        F.when(F.col("num_trees").isNotNull(), F.format_string("%d trees", "num_trees")),
        F.when(F.col("max_depth").isNotNull(), F.format_string("depth %d", "max_depth")),
        F.when(F.col("max_iter").isNotNull(), F.format_string("%d iterations", "max_iter")),
        F.when(F.col("reg_param").isNotNull(), F.format_string("reg %s", F.col("reg_param").cast("string"))),
    ]
    return F.concat_ws(", ", *parts)


def tuning_report(spark: SparkSession, tables: str) -> DataFrame:
    """A brief report on which settings and model families improve accuracy.

    One row per recorded run with current scorings: its family, features and
    settings, accuracy, the change against the baseline (the earliest gray
    random forest with 10 trees and depth 5), and a one-line finding.  Rows
    come ranked best first.  The ranking windows hold one row per run.
    """
    acc = metrics.accuracy(_current(spark, tables), ["run_id"])
    runs = read_table(spark, tables, "model_runs").select(
        "run_id", normalised_family().alias("family"), F.lower(F.trim("features")).alias("features"),
        "num_trees", "max_depth", "max_iter", "reg_param", "created_at", "note",
    )
    rows = acc.join(runs, "run_id")
    is_base = (F.col("family") == "random_forest") & (F.col("features") == "gray") & (F.col("num_trees") == 10) & (F.col("max_depth") == 5)
    everyone = Window.partitionBy()
    base = F.min_by(F.when(is_base, F.col("accuracy")), F.when(is_base, F.struct("created_at", "run_id"))).over(everyone)
    rows = rows.withColumn("baseline_accuracy", base).withColumn("delta", F.col("accuracy") - F.col("baseline_accuracy"))
    verdict = (
        F.when(F.col("delta").isNull(), "no baseline to compare")
        .when(F.abs(F.col("delta")) < 0.01, "about the same as the baseline")
        .when(F.col("delta") > 0, F.format_string("better than the baseline by %.3f", "delta"))
        .otherwise(F.format_string("worse than the baseline by %.3f", F.abs("delta")))
    )
    finding = F.format_string(
        "%s on %s features (%s): accuracy %.3f over %d scorings, %s",
        "family", "features", _settings_text(), "accuracy", "n", verdict,
    )
    ranked = rows.withColumn("rank", F.rank().over(Window.orderBy(F.col("accuracy").desc())).cast("int"))
    return ranked.select(
        "rank", "run_id", "family", "features", _settings_text().alias("settings"), "n", "accuracy",
        "baseline_accuracy", "delta", finding.alias("finding"),
    )


SCORE_DRIFT_BY_SOURCE_SQL = """
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id) AS copy_no FROM predictions
    ) WHERE copy_no = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, image_id ORDER BY scored_at DESC, prediction_id DESC) AS pos
    FROM uniq
),
latest AS (SELECT run_id, image_id, CAST(prediction AS BIGINT) AS class FROM ranked WHERE pos = 1 AND prediction IS NOT NULL),
img AS (SELECT DISTINCT image_id, source FROM png_images),
j AS (SELECT l.run_id, i.source, l.class FROM latest l JOIN img i ON i.image_id = l.image_id),
cell AS (SELECT run_id, source, class, count(*) AS n FROM j GROUP BY 1, 2, 3),
src AS (SELECT run_id, source, count(*) AS n_source FROM j GROUP BY 1, 2),
runc AS (SELECT run_id, class, count(*) AS n_class FROM j GROUP BY 1, 2),
run AS (SELECT run_id, count(*) AS n_run FROM j GROUP BY 1)
SELECT c.run_id, c.source, c.class, c.n, s.n_source,
       c.n / s.n_source AS share, r2.n_class / r.n_run AS run_share,
       c.n / s.n_source - r2.n_class / r.n_run AS drift
FROM cell c
JOIN src s ON s.run_id = c.run_id AND s.source = c.source
JOIN runc r2 ON r2.run_id = c.run_id AND r2.class = c.class
JOIN run r ON r.run_id = c.run_id
"""


def score_drift_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and upload folder, how the share of each predicted class departs from the run's overall share.

    Folders whose inputs differ from what a model saw in training show up as
    large positive or negative drift.  Uses each (run, image)'s newest
    scoring with a prediction; labels are not needed.  Run-level shares come
    from grouped totals joined back, and the only window spans one run and
    folder's class counts (at most one row per class).
    """
    latest = latest_scorings(read_table(spark, tables, "predictions"), columns=["prediction"]).where(F.col("prediction").isNotNull())
    uploads = read_table(spark, tables, "png_images").select("image_id", "source").dropDuplicates(["image_id"])
    joined = latest.join(uploads, "image_id").select("run_id", "source", F.col("prediction").cast("long").alias("class"))
    cells = joined.groupBy("run_id", "source", "class").agg(F.count(F.lit(1)).alias("n"))
    run_class = cells.groupBy("run_id", "class").agg(F.sum("n").alias("n_class"))
    run_total = run_class.groupBy("run_id").agg(F.sum("n_class").alias("n_run"))
    shares = run_class.join(run_total, "run_id").select(
        "run_id", "class", (F.col("n_class") / F.col("n_run")).alias("run_share")
    )
    per_source = Window.partitionBy("run_id", "source")
    out = cells.withColumn("n_source", F.sum("n").over(per_source)).withColumn("share", F.col("n") / F.col("n_source"))
    out = out.join(shares, ["run_id", "class"])
    return out.withColumn("drift", F.col("share") - F.col("run_share")).select(
        "run_id", "source", "class", "n", "n_source", "share", "run_share", "drift"
    )


def calibrate(scorings: DataFrame) -> DataFrame:
    """Add ``calibrated_confidence`` to a stored table of ``run_id, role, confidence, correct``.

    For each run, isotonic regression on the rows of role ``fit`` gives the non-decreasing function of
    confidence with the least squared error.  Runs without such rows get null.  One fit for each run.
    """
    runs = [r["run_id"] for r in scorings.select("run_id").distinct().collect()]
    known = {r["run_id"] for r in scorings.where("role = 'fit'").select("run_id").distinct().collect()}
    regression = IsotonicRegression(featuresCol="confidence", labelCol="correct", predictionCol="calibrated_confidence")
    fit = lambda run: lambda: regression.fit(scorings.where((F.col("run_id") == run) & (F.col("role") == "fit")).select("confidence", "correct"))
    fitted = sorted(known)
    models = dict(zip(fitted, in_threads([fit(run) for run in fitted], 4), strict=True))
    parts = [models[run].transform(scorings.where(F.col("run_id") == run)) for run in runs if run in models]
    rest = scorings.where(~F.col("run_id").isin(fitted)) if fitted else scorings
    return union_all([*parts, rest.withColumn("calibrated_confidence", F.lit(None).cast("double"))])


def calibrated_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """Each current scoring's confidence, corrected by held-out scorings of the same run."""
    path = work_dir(spark, "calibrated_confidence")
    current = latest_scorings(read_table(spark, tables, "predictions"), columns=["label", "prediction", "probability"])
    h = keyed_hash("image_id")
    held = F.coalesce(F.col("label").between(0, 9), F.lit(False)) & (h >= KEYED_TRAIN_THRESHOLD)
    role = F.when(held, F.when(h % 2 == 0, "fit").otherwise("test")).otherwise("apply")
    correct = F.coalesce((F.col("prediction") == F.col("label")).cast("double"), F.lit(0.0))
    rows = current.where("prediction is not null and probability is not null").select(
        "run_id", "image_id", role.alias("role"), F.array_max("probability").alias("confidence"), correct.alias("correct"))
    rows.write.parquet(path)
    return calibrate(spark.read.parquet(path)).select("run_id", "image_id", "role", "confidence", "calibrated_confidence")
