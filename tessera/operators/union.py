"""Combining image tables (UNION ALL)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping duplicates.

    Names come from the first table; Spark widens types where they differ
    (for example long with double gives double).  Adjacent unions collapse
    into one ``Union`` node, so N inputs cost no shuffle and one stage.
    """
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, frames)
