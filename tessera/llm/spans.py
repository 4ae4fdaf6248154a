"""Finding repeated places of documents: bitmaps of repeated seeds, and spans joined back to their documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap of repeated seeds (16 MB).  With more seeds than bits it lets more through, at more cost and with the same result.
FILTER_BITS = 27
#: Stands for a null document id: such a row comes after all others.
NO_ID = (1 << 63) - 1


def named(documents: DataFrame) -> DataFrame:
    """``doc, row, text``: each row's place in the order of ids, and a key of its text."""
    return documents.select(order_of("doc_id").alias("doc"), row_key().alias("row"), "text")


def order_of(doc_id: str) -> Column:
    """The document's place in the order of ids."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def row_key() -> Column:
    """Tells apart rows that share an id; equal rows share the key."""
    return F.xxhash64("text")


def texts_of(batch: pa.RecordBatch) -> list[bytes | None]:
    """The texts of a batch as bytes."""
    return batch.column("text").cast(pa.binary()).to_pylist()


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """A bitmap with a bit for the upper ``FILTER_BITS`` bits of each ``seed``, a signed 32-bit integer."""
    bit = F.shiftrightunsigned("seed", 32 - FILTER_BITS).cast("long") + 1
    maps = seeds.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in maps.toLocalIterator():
        at = (row["block"] - 1) * 4096
        found[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)[: len(found) - at]
    return found


def in_bitmap(filled: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Whether each seed, a signed 32-bit integer, has its bit set."""
    bit = seeds.view(np.uint32) >> np.uint32(32 - FILTER_BITS)
    return filled[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1 != 0


def with_seeds(rows: DataFrame, filled: np.ndarray, inside: bool = True) -> DataFrame:
    """The rows whose ``seed`` is in a bitmap, or the others."""
    shared = rows.sparkSession.sparkContext.broadcast(filled)

    def choose(batches):
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(shared.value, batch.column("seed").to_numpy()) == inside))

    return rows.mapInArrow(choose, rows.schema)


def with_spans(documents: DataFrame, found: DataFrame, replaced: list[str]) -> tuple[DataFrame, list[Column]]:
    """``others, text, spans`` of all documents, and the columns that restore the input from ``others`` and ``text``.

    ``found`` is a stored table of ``doc, row, spans``.  Only documents that have spans are moved to them.
    Input columns named in ``replaced`` are left out.
    """
    names = [c for c in documents.columns if c not in replaced]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names if c != "text"]).alias("others")
    half = F.shiftright("row", 32).cast("int").alias("seed")
    keyed = documents.select(order_of("doc_id").alias("doc"), row_key().alias("row"), "text", others).select("*", half)
    filled, columns = seed_bitmap(found.select(half)), ["others", "text", "spans"]
    whole = with_seeds(keyed, filled, inside=False).withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType))
    marked = with_seeds(keyed, filled).join(found, ["doc", "row"], "left").select(columns).unionByName(whole.select(columns))
    return marked, [F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in names]
