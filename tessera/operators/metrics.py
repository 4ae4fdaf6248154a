"""Classification metrics over scored rows (label, prediction[, probability]).

All metrics are plain aggregations keyed by run (or by run and class), so
they combine map-side and scale with the number of scorings, not with the
size of any one run.  Functions take current scorings (see
``tessera.sources.predictions``) or any table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.predictions import is_correct

N_CLASSES = 10


def accuracy(scored: DataFrame, keys: list[str]) -> DataFrame:
    """n, n_correct and accuracy = n_correct / n per group of ``keys``."""
    hit = F.when(is_correct(), 1).otherwise(0)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(hit).cast("long").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def overall_accuracy(scored: DataFrame) -> DataFrame:
    """One row: n, n_correct, accuracy (null when there are no rows)."""
    hit = F.when(is_correct(), 1).otherwise(0)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("n_correct"))
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")))


def confusion_cells(scored: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Counts per (run, label, prediction as a whole number); empty cells are absent."""
    return scored.groupBy(
        run_col, "label", F.col("prediction").cast("long").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def _class_grid(cells: DataFrame, run_col: str) -> DataFrame:
    """Zero rows for every class 0-9 of every run, so classes never seen still report."""
    return cells.select(run_col).distinct().select(
        run_col, F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1))).alias("class")
    )


def per_class_metrics(scored: DataFrame, run_col: str = "run_id") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 for classes 0-9 of every run."""
    cells = confusion_cells(scored, run_col)
    same = F.col("label") == F.col("prediction")
    as_pred = cells.select(
        run_col,
        F.col("prediction").cast("int").alias("class"),
        F.when(same, F.col("n")).otherwise(0).alias("tp"),
        F.when(~same, F.col("n")).otherwise(0).alias("fp"),
        F.lit(0).cast("long").alias("fn"),
    )
    as_label = cells.where(~same & F.col("label").between(0, N_CLASSES - 1)).select(
        run_col,
        F.col("label").cast("int").alias("class"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.col("n").alias("fn"),
    )
    zeros = _class_grid(cells, run_col).select(
        run_col, "class", *[F.lit(0).cast("long").alias(c) for c in ("tp", "fp", "fn")]
    )
    counts = (
        as_pred.unionByName(as_label)
        .unionByName(zeros)
        .where(F.col("class").between(0, N_CLASSES - 1))
        .groupBy(run_col, "class")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn")])
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull(),
        F.when(
            F.col("precision") + F.col("recall") == 0, F.lit(0.0)
        ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    )
    return out.withColumn("f1", f1).select(run_col, F.col("class").cast("int"), "tp", "fp", "fn", "precision", "recall", "f1")


def weighted_metrics(scored: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Label-frequency-weighted precision, recall and F1 per run.

    Every label value occurring in a run is a class (any integer).  A class no
    row predicts has precision 0; F1 is 0 when precision + recall is 0.
    """
    cells = confusion_cells(scored, run_col)
    same = F.col("label") == F.col("prediction")
    by_label = cells.select(
        run_col,
        F.col("label").alias("class"),
        F.col("n").alias("n_label"),
        F.when(same, F.col("n")).otherwise(0).alias("tp"),
        F.lit(0).cast("long").alias("n_pred"),
    )
    by_pred = cells.select(
        run_col,
        F.col("prediction").alias("class"),
        F.lit(0).cast("long").alias("n_label"),
        F.lit(0).cast("long").alias("tp"),
        F.col("n").alias("n_pred"),
    )
    per = (
        by_label.unionByName(by_pred)
        .groupBy(run_col, "class")
        .agg(*[F.sum(c).alias(c) for c in ("n_label", "tp", "n_pred")])
        .where(F.col("n_label") > 0)
    )
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.col("tp") / F.col("n_label")
    per = per.withColumn("p", p).withColumn("r", r)
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    per = per.withColumn("f", f1)
    return per.groupBy(run_col).agg(
        (F.sum(F.col("n_label") * F.col("p")) / F.sum("n_label")).alias("weighted_precision"),
        (F.sum(F.col("n_label") * F.col("r")) / F.sum("n_label")).alias("weighted_recall"),
        (F.sum(F.col("n_label") * F.col("f")) / F.sum("n_label")).alias("weighted_f1"),
    )


def log_loss(scored: DataFrame, run_col: str = "run_id", floor: float = 1e-15) -> DataFrame:
    """Mean of -ln(max(probability[label], floor)) per run, over rows with a 0-9 label."""
    rows = scored.where(F.col("probability").isNotNull() & F.col("label").between(0, N_CLASSES - 1))
    p_true = F.greatest(F.get(F.col("probability"), F.col("label").cast("int")), F.lit(floor))
    return rows.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("n"), F.avg(-F.log(p_true)).alias("log_loss")
    )


def top_k_hits(k: int = 3):
    """True when the label ranks among the k most probable classes (ties: smaller index first)."""
    rank = F.expr(
        "size(filter(sequence(0, size(probability) - 1), "
        "j -> probability[j] > probability[cast(label as int)] "
        "or (probability[j] = probability[cast(label as int)] and j < cast(label as int))))"
    )
    in_range = F.col("label").between(0, N_CLASSES - 1) & (F.col("label") < F.size("probability"))
    return F.when(in_range, rank < k).otherwise(False)


def top_k_accuracy(scored: DataFrame, k: int = 3, run_col: str = "run_id") -> DataFrame:
    rows = scored.where(F.col("probability").isNotNull())
    return rows.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(top_k_hits(k), 1).otherwise(0)).cast("long").alias("n_hit"),
    ).withColumn(f"top{k}_accuracy", F.col("n_hit") / F.col("n"))


def calibration(scored: DataFrame, bins: int = 10, run_col: str = "run_id") -> DataFrame:
    """Confidence (largest probability) against accuracy in equal-width bins."""
    rows = scored.where(F.col("probability").isNotNull())
    conf = F.array_max("probability")
    rows = rows.withColumn("confidence", conf).withColumn(
        "bin", F.least(F.lit(bins - 1), F.floor(F.col("confidence") * bins)).cast("int")
    )
    return rows.groupBy(run_col, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.when(is_correct(), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def most_confused(scored: DataFrame, top: int = 5, run_col: str = "run_id") -> DataFrame:
    """The ``top`` most frequent wrong (label, prediction) cells per run.

    A run has at most (distinct labels x classes) cells, so ranking within a
    run sorts a bounded set.
    """
    cells = confusion_cells(scored, run_col).where(F.col("label") != F.col("prediction"))
    w = Window.partitionBy(run_col).orderBy(F.col("n").desc(), F.col("label").asc(), F.col("prediction").asc())
    ranked = cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(run_col, F.col("rank").cast("int"), "label", "prediction", "n")
