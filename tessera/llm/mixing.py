"""Mixing sources to target weights, as a subset-sum budget over document lengths.

Whole passes over a source come first.  The rest of its budget is spread over
the document lengths in proportion to their counts, and a bounded-knapsack
dynamic programme over length counts closes the last gap.  Only then are
documents picked, by a seeded hash within each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Words that the dynamic programme closes; a longer gap is first narrowed by whole documents.
GAP = 1 << 15
#: Documents of one source and length that are ranked together.
RANKED = 500


def count_words(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words between white space; a null text has none."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def share_out(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What is above a limit goes to the others by weight, until none is above.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * rate >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * rate
            left -= targets[i]
        open_ -= full or open_
    return targets


def _close(lengths: np.ndarray, spare: np.ndarray, gap: int) -> np.ndarray:
    """Bounded knapsack: how many of each length sum to ``gap``, or come closest below it."""
    picks, within = np.zeros(len(lengths), np.int64), (1 << (gap + 1)) - 1
    reached, steps = [1], []
    for i in np.flatnonzero((lengths > 0) & (lengths <= gap) & (spare > 0)):
        count, left = 1, min(int(spare[i]), gap // int(lengths[i]))
        while left and not reached[-1] >> gap & 1:
            count = min(count, left)
            steps.append((i, count))
            reached.append((reached[-1] | reached[-1] << count * int(lengths[i])) & within)
            left, count = left - count, count * 2
        if reached[-1] >> gap & 1:
            break
    at = reached[-1].bit_length() - 1
    for (i, count), before in zip(reversed(steps), reversed(reached[:-1]), strict=True):
        if not before >> at & 1:
            picks[i] += count
            at -= count * int(lengths[i])
    return picks


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget`` or just below."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    exact = counts * (budget / total)
    picks = np.minimum(np.floor(exact).astype(np.int64), counts)
    gap = budget - int((lengths * picks).sum())
    for i in np.argsort(picks - exact, kind="stable"):
        if gap <= GAP:
            break
        if picks[i] < counts[i] and 0 < lengths[i] <= gap:
            picks[i] += 1
            gap -= int(lengths[i])
    return picks + _close(lengths, counts - picks, gap) if gap > 0 else picks


def mix(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size, target, taken`` to ``sizes`` (``doc_id, source, size``).

    ``targets`` holds ``source, source_size, target`` with one row for each
    source, the null source included.  ``taken`` is the document's size times
    the number of times that the mix repeats it.  A document's repeats differ by
    at most one within its source.  Picks depend on ``seed`` and the ids alone,
    so a rerun takes the same documents.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        source, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = int(target // source) if source else 0
        picks = fit_counts(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), round(target) - passes * source)
        return group.assign(passes=passes, picks=picks)

    lengths = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).alias("l")
    same = F.col("l.source").eqNullSafe(F.col("t.source"))
    counted = lengths.join(targets.alias("t"), same).select("l.*", "t.source_size", "t.target")
    plan = counted.groupBy("source").applyInPandas(
        fit, "source string, size long, n long, source_size long, target double, passes long, picks long")

    draw = F.xxhash64(F.lit(seed), "doc_id")
    both = F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.size") == F.col("p.size"))
    planned = sizes.withColumn("draw", draw).alias("s").join(plan.alias("p"), both).select(
        "s.*", "p.source_size", "p.target", "p.passes", "p.picks",
        F.pmod(F.shiftrightunsigned("draw", 20), F.ceil(F.col("p.n") / RANKED)).alias("part"))
    parts = planned.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    starts = parts.select("source", "size", "part", before.alias("before")).alias("b")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    ranked = planned.withColumn("rank", rank).alias("r")
    where = F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.size") == F.col("b.size")) & (F.col("r.part") == F.col("b.part"))
    repeats = F.col("passes") + (F.col("rank") + F.col("before") <= F.col("picks")).cast("long")
    return ranked.join(starts, where).select("doc_id", "r.source", "r.size", "source_size", "target", (F.col("r.size") * repeats).alias("taken"))
