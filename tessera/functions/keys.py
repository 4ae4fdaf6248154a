"""Deterministic row keys and hash-based sampling expressions.

Membership decided by a hash of a row's key never depends on partitioning,
row order or task retries, so a split or sample recomputed after an executor
loss assigns every row exactly as before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Train when the keyed hash is below floor(0.8 * 2^32).
KEYED_TRAIN_THRESHOLD = 3435973836
_MANTISSA = (1 << 53) - 1


def keyed_hash(id_col, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned 32-bit number."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keyed_threshold(fraction: float) -> int:
    """Hash bound below which a row trains, for a training share ``fraction``."""
    return int(fraction * (1 << 32)) if fraction != 0.8 else KEYED_TRAIN_THRESHOLD


def uniform(seed: int, *cols) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the row's key columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *parts)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
