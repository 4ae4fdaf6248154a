"""Jaccard self-join on word shingles by partitions of the shingle universe.

Shingles are hashed, and their range is cut into segments, as many as the size
band of the set asks for.  Two sets within the threshold differ in at most H
shingles, so all but H segments are equal (the pigeonhole principle), and a
set needs keys for H + 1 segments only.  It sends half as many again, and later gives
up those that turn out the most common.  Which ones it sends is a matter of cost:
segments that hold a shingle outside the corpus's frequent ones come first,
empty ones last.  That order is the same for all sets, so two similar sets
always keep a common segment.  In the band of the smallest sets, where H is at
most 1, the keys are the whole set and its one-deletion neighbourhood.

Pairs that share a key are first held against short parity sketches, whose
difference is never larger than that of the sets, and then verified on the
whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.setgroups import group_similar
from tessera.llm.tables import sized, sliced, stored
from tessera.llm.words import mix, shingle_hashes, shingle_set, word_hashes

#: Each size band ends at this many times its start; it has half as many segments as the largest set has shingles.
BAND = 4
#: Cells of the hash range that count in how many documents their shingles stand, and cells sent in one row.
CELLS, SENT = 1 << 22, 1 << 12
#: Shingles are frequent that stand in one of so many documents, and in no fewer than ``LEAST``.
FREQUENT, LEAST = 2_500, 4


class Bands:
    """Size bands for one threshold in percent: how sets of each size are keyed."""

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, frequent
        small = max(n for n in range(1, 400) if (100 - percent) * 2 * n < 2 * (100 + percent))
        self.ends = [small + 1]
        while self.ends[-1] < 1 << 40:
            self.ends.append(self.ends[-1] * BAND)

    def _frequent(self, items: np.ndarray) -> np.ndarray:
        cells = items & np.uint64(CELLS - 1)
        return self.frequent[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 != 0

    def of(self, size: int) -> list[int]:
        """The set's own band, and the next one if a similar set can lie there."""
        band = next(k for k, end in enumerate(self.ends) if size < end)
        return [band, band + 1] if size * 100 // self.percent >= self.ends[band] else [band]

    def _sent(self, size: int) -> int:
        """How many keys a set of this size has: half as many again as it needs."""
        return 3 * (size * (100 - self.percent) // self.percent + 1) // 2

    def spare(self, size: int) -> list[int]:
        """How many keys of an even and an odd band a set may give up and still share one with every similar set."""
        least = -(-size * self.percent // 100)
        left = max(0, self._sent(least) - size * (100 - self.percent) // self.percent - 1)
        found = [0, 0]
        for band in self.of(size):
            found[band % 2] = left if band else 0
        return found

    def keys(self, items: np.ndarray) -> np.ndarray:
        """Keys of one set (sorted distinct hashes); the lowest bit is that of the band."""
        mixed, found = mix(items), []
        for band in self.of(len(items)):
            salt = np.uint64((band + 1) * 0xA24BAED4963EE407 % (1 << 64))
            if band == 0:
                whole = mixed.sum(dtype=np.uint64)
                found.append(mix(np.append(whole - mixed, whole) + salt) & ~np.uint64(1))
                continue
            segments = self.ends[band] // 2
            need = self._sent(len(items))
            at = ((items >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            rare = np.logical_or.reduceat(~self._frequent(items), starts)
            sums = np.add.reduceat(mixed, starts)
            names = at[starts]
            if need > len(starts):
                empty = np.setdiff1d(np.arange(segments), names)
                names, sums = np.append(names, empty), np.append(sums, np.zeros(len(empty), np.uint64))
                rare = np.append(rare.astype(int) + 1, np.zeros(len(empty), int))
            keys = mix(sums + mix(names.astype(np.uint64) + salt)) & ~np.uint64(1) | np.uint64(band % 2)
            found.append(keys[np.lexsort((keys, -rare.astype(int)))[:need]])
        return np.unique(np.concatenate(found))


def parity_sketch(items: np.ndarray) -> np.ndarray:
    """One bit for each cell of the hash range, about as many as items: whether an odd number of items falls in it."""
    cells = max(64, 1 << max(0, len(items) - 1).bit_length())
    odd = np.bincount((mix(items) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def frequent_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the cells of shingles that stand in many documents; they steer cost, not results.

    All documents are counted.  Shingles of one cell are counted together, so the counts take
    the same memory for a corpus of any size.
    """
    least = max(LEAST, documents.count() / FREQUENT)

    def count(batches):
        counts = np.zeros(CELLS, np.int32)
        for batch in sliced(batches):
            words, at = word_hashes(batch.column("text").cast(pa.binary()).to_pylist())
            sets = [shingle_set(words[a:b], size) for a, b in zip(at[:-1], at[1:], strict=True)]
            np.add.at(counts, (np.concatenate([np.zeros(0, np.uint64), *sets]) & np.uint64(CELLS - 1)).astype(np.int64), 1)
        parts = counts.reshape(-1, SENT)
        for at in range(0, len(parts), 64):
            some = at + np.flatnonzero(parts[at : at + 64].any(axis=1))
            yield pa.record_batch({"block": pa.array(some, pa.int32()), "counts": pa.array([parts[k].tobytes() for k in some], pa.binary())})

    def add(batches):
        sums = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        bits = [np.packbits(total >= least, bitorder="little").tobytes() for total in sums.values()]
        yield pa.record_batch({"block": pa.array(list(sums), pa.int32()), "bits": pa.array(bits, pa.binary())})

    counted = documents.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
    found = np.zeros((CELLS // SENT, SENT // 8), np.uint8)
    for row in counted.mapInArrow(add, "block int, bits binary").collect():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _keyed(documents: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, n_shingles, set_hash, sketch, spare, keys, held`` of every document.

    Of equal sets in a batch only the first is keyed, and a key goes out once for
    each batch; the others are held by the smallest id that has it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def make(batches):
        bands = Bands(percent, shared.value)
        for batch in sliced(batches):
            ids = batch.column("id").to_numpy()
            words, at = word_hashes(batch.column("text").cast(pa.binary()).to_pylist())
            sizes, hashes = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.uint64)
            seen, keys, sketches = set(), [np.zeros(0, np.uint64)] * len(ids), [None] * len(ids)
            for i in np.argsort(ids, kind="stable"):
                items = shingle_set(words[at[i] : at[i + 1]], size)
                sizes[i], hashes[i] = len(items), mix(items).sum(dtype=np.uint64)
                if len(items) and (hashes[i], sizes[i]) not in seen:
                    seen.add((hashes[i], sizes[i]))
                    keys[i] = bands.keys(items)
                    sketches[i] = parity_sketch(items)
            counts = np.array([len(k) for k in keys])
            flat, owner = np.concatenate([np.zeros(0, np.uint64), *keys]), np.repeat(np.arange(len(ids)), counts)
            order = np.lexsort((ids[owner], flat))
            first = np.flatnonzero(np.diff(flat[order], prepend=flat[order][:1] + np.uint64(1)))
            low = np.empty(len(flat), np.int64)
            low[order] = np.repeat(ids[owner[order[first]]], np.diff(np.append(first, len(flat))))
            free = low == ids[owner]
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": sizes, "set_hash": hashes.view(np.int64), "sketch": pa.array(sketches, pa.list_(pa.int64())),
                "spare": pa.array([bands.spare(n) if n else [0, 0] for n in sizes.tolist()], pa.list_(pa.int64())),
                "keys": _lists(pa.array(flat[free].view(np.int64)), owner[free], len(ids)),
                "held": _lists(pa.StructArray.from_arrays([pa.array(flat[~free].view(np.int64)), pa.array(low[~free])], ["key", "low"]), owner[~free], len(ids))})

    return documents.mapInArrow(make, "id long, n_shingles long, set_hash long, sketch array<long>, spare array<long>, keys array<long>, held array<struct<key: long, low: long>>")


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when the Jaccard similarity of their distinct shingles
    of ``size`` words (between white space, A-Z as a-z) is at least
    ``percent``.  ``component_id`` is the smallest id that links reach.  A text
    of fewer words is one shingle; a null or empty one is linked with nothing.
    Rows that repeat a ``doc_id`` share their links, and a row without an id has none and is not returned.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    keyed = stored(_keyed(texts, size, percent, frequent_shingles(documents, size)), "shingles")
    sets = keyed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    sets = sized(stored(sets.drop("n"), "shingles"))
    copies = stored(keyed.select("id", "set_hash", "n_shingles").join(sets, ["set_hash", "n_shingles"]).where("id != first").select("id", "first"), "shingles")

    def load(ids: DataFrame) -> DataFrame:
        def read(batches):
            for batch in sliced(batches):
                words, at = word_hashes(batch.column("text").cast(pa.binary()).to_pylist())
                found = [shingle_set(words[a:b], size).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.record_batch({"id": batch.column("id"), "items": pa.array(found, pa.list_(pa.int64()))})

        return texts.join(sized(ids), "id").mapInArrow(read, "id long, items array<long>")

    groups = group_similar(keyed.withColumnRenamed("n_shingles", "n"), copies, load, percent)
    placed = keyed.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
    return placed.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
