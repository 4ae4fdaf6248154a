"""Stored scorings of images by model runs.

The predictions table may repeat a row (same prediction_id) and may hold
several scorings of one image by one run.  The *current* scoring of a
(run_id, image_id) pair is its latest by scored_at, ties going to the larger
prediction_id.

Both rules are applied in a single aggregation keyed by (run_id, image_id):
``max`` of a struct led by (scored_at, prediction_id) picks the newest row
and, since repeated rows are identical, collapses copies at the same time.
The aggregate combines map-side before the shuffle, so a run or image that
holds a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORING_COLUMNS = ["prediction_id", "label", "prediction", "probability", "scored_at"]


def latest_scorings(predictions: DataFrame, with_counts: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per (run_id, image_id): its newest scoring, nulls kept as stored.

    ``columns`` limits the carried scoring columns (the default carries all),
    so reports that do not need ``probability`` never read or shuffle it.
    With ``with_counts``, adds n_scorings, the number of distinct
    prediction_id values seen for the pair.
    """
    wanted = SCORING_COLUMNS if columns is None else ["prediction_id", "scored_at", *columns]
    cols = [c for c in SCORING_COLUMNS if c in predictions.columns and c in wanted]
    ordered = ["scored_at", "prediction_id"] + [c for c in cols if c not in ("scored_at", "prediction_id")]
    aggs = [F.max(F.struct(*ordered)).alias("latest")]
    if with_counts:
        aggs.append(F.countDistinct("prediction_id").alias("n_scorings"))
    grouped = predictions.groupBy("run_id", "image_id").agg(*aggs)
    out = grouped.select("run_id", "image_id", *[F.col(f"latest.{c}").alias(c) for c in cols], *(["n_scorings"] if with_counts else []))
    return out


def current_scorings(predictions: DataFrame, with_probability: bool = True) -> DataFrame:
    """Latest scoring per (run_id, image_id), dropping rows with null label or prediction."""
    columns = None if with_probability else ["label", "prediction"]
    latest = latest_scorings(predictions, columns=columns)
    return latest.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def is_correct(label="label", prediction="prediction"):
    """True when the predicted class equals a label in 0-9, compared as numbers."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return lab.between(0, 9) & (pred == lab.cast("double"))
