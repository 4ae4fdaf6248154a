"""Benchmark decontamination: find short test items inside long documents.

An item leaks into a document when at least ``containment`` of its distinct
five-word shingles stand in the document.  Each item is kept as a MinHash
sketch, its ``m`` smallest shingle hashes.  Items are partitioned by size, and
``m`` follows from the size: with ``m = n - ceil(containment * n) + 1`` a leaking
document must hold at least one hash of the sketch, however long it is.  So no
leak is missed, and only documents that meet a sketch are compared in full.
An item of fewer than five words is one sequence, which must stand in the document as it is.

Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import sliced
from tessera.llm.words import byte_class, shingle_hashes, shingle_set, word_hashes

SHINGLE = 5
#: All ASCII characters but digits and letters.
GAPS = byte_class(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FILTER_BITS = 22


class ItemIndex:
    """Sketches and whole shingle sets of one block of items.

    ``parts`` are its plain arrays and lists, which travel to the tasks.
    """

    def __init__(self, parts: dict):
        self.__dict__.update(parts)

    @classmethod
    def build(cls, items: list[tuple[int, str]], containment: float) -> ItemIndex:
        """Index ``item_id, text`` of a block."""
        self = cls({})
        words, at = word_hashes([text.encode() for _, text in items], GAPS)
        sketches, owners, self.items, short = [], [], [], {}
        for k, (item_id, _) in enumerate(items):
            if at[k + 1] - at[k] >= SHINGLE:
                shingles = shingle_set(words[at[k] : at[k + 1]], SHINGLE)
                need = int(np.ceil(round(containment * len(shingles), 9)))
                sketches.append(shingles[: len(shingles) - need + 1])
                owners.append(np.full(len(sketches[-1]), len(self.items)))
                self.items.append((item_id, shingles, need))
            elif at[k + 1] > at[k]:
                short.setdefault(int(at[k + 1] - at[k]), []).append((int(shingle_hashes(words[at[k] : at[k + 1]], int(at[k + 1] - at[k]))[0]), item_id))
        self.short = {size: (np.array([h for h, _ in sorted(found)], np.uint64), [i for _, i in sorted(found)]) for size, found in short.items()}
        hashes = np.concatenate([np.zeros(0, np.uint64), *sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        return self

    def search(self, texts: list[bytes | None]) -> list[tuple[int, int, int, int]]:
        """``(text's position, item_id, shared shingles, item's shingles)`` for every leak."""
        words, bounds = word_hashes(texts, GAPS)
        shingles = shingle_hashes(words, SHINGLE)
        near = np.flatnonzero(self.filter[(shingles >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        near = near[np.isin(shingles[near], self.hashes)]
        row = np.searchsorted(bounds, near, side="right") - 1
        inside = near + SHINGLE <= bounds[row + 1]
        found = []
        for k in np.unique(row[inside]):
            own = shingle_set(words[bounds[k] : bounds[k + 1]], SHINGLE)
            met = np.isin(self.hashes, shingles[near[inside & (row == k)]])
            for i in np.unique(self.owners[met]):
                item_id, wanted, need = self.items[i]
                shared = int(np.isin(wanted, own, assume_unique=True).sum())
                if shared >= need:
                    found.append((int(k), item_id, shared, len(wanted)))
        for size, (hashes, ids) in self.short.items():
            runs = shingle_hashes(words, size)
            met = np.flatnonzero(np.isin(runs, hashes))
            row = np.searchsorted(bounds, met, side="right") - 1
            for k, run in {(int(k), int(runs[at])) for k, at in zip(row, met, strict=True) if at + size <= bounds[k + 1]}:
                a, b = np.searchsorted(hashes, np.uint64(run)), np.searchsorted(hashes, np.uint64(run), side="right")
                found += [(k, item_id, 1, 1) for item_id in ids[a:b]]
        return found


def _blocks(benchmark: DataFrame, containment: float, most: int):
    """Index the items in blocks of at most ``most`` characters (or one item)."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().orderBy("item_id", "text").toLocalIterator():
        if block and size + len(row["text"]) > most:
            yield ItemIndex.build(block, containment)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield ItemIndex.build(block, containment)


def find_leaks(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, block: int = 16_000_000) -> DataFrame:
    """``doc_id, item_id, shared, n_shingles, containment`` for every item that leaks into a document.

    ``benchmark`` holds ``item_id, text``.  It is broadcast in blocks of at most
    ``block`` characters, with one pass over the documents for each, so its
    size has no limit.  Null texts and items without words match nothing.  Repeated documents are each reported.
    """
    spark = documents.sparkSession
    found = None
    for index in _blocks(benchmark, containment, block):
        shared = spark.sparkContext.broadcast(vars(index))

        def search(batches, shared=shared):
            items = ItemIndex(shared.value)
            for batch in sliced(batches):
                hits = items.search(batch.column("text").cast(pa.binary()).to_pylist())
                ids = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.record_batch({
                    "doc_id": ids, "item_id": pa.array([h[1] for h in hits], pa.int64()),
                    "shared": pa.array([h[2] for h in hits], pa.int64()), "n_shingles": pa.array([h[3] for h in hits], pa.int64())})

        part = documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, shared long, n_shingles long")
        found = part if found is None else found.unionByName(part)
    return found.withColumn("containment", F.col("shared") / F.col("n_shingles"))


def drop_leaking(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, block: int = 16_000_000) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns and without a shuffle."""
    for index in _blocks(benchmark, containment, block):
        shared = documents.sparkSession.sparkContext.broadcast(vars(index))

        def clean(batches, shared=shared):
            items = ItemIndex(shared.value)
            for batch in sliced(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[h[0] for h in items.search(batch.column("text").cast(pa.binary()).to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
