"""Removal of repeated word sequences by a compacted De Bruijn graph.

Every window of ``size`` consecutive words is an edge of the graph.  Edges
that can't be repeated are left out first: each window has a seed, the smallest
hash among its short shingles, and equal windows have equal seeds.  Seeds that
stand in one document only are dropped by a bitmap of fixed size.

Neighbouring edges with the same seed form a path without a branch, and a path
travels as one row.  Equal paths of all documents are compacted into one, which
knows its source, the document with the smallest id.  Where a seed lies on several
paths the graph branches: copies begin, end or differ there.  Only the edges of these
paths are joined one by one.  Joined back to the documents, each path tells which of
its windows stand in an earlier document.

A path is known by two independent hashes, of 64 and 32 bits, and so is an edge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.spans import in_bitmap, named, seed_bitmap, texts_of, with_seeds, with_spans
from tessera.llm.tables import discard, sliced, stored
from tessera.llm.words import mix, shingle_hashes, word_hashes
from tessera.session import work_dir

#: Words of the shingles that are a window's seeds.
SEED = 7


def _windows(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of every window of ``size`` words, and the hash of its seed."""
    words, bounds = word_hashes(texts, fold=False)
    edges = shingle_hashes(words, size)
    seeds = shingle_hashes(words, min(SEED, size))
    span, have = size - min(SEED, size) + 1, 1
    while have < span:
        step = min(have, span - have)
        seeds = np.minimum(seeds[: len(seeds) - step], seeds[step:])
        have += step
    at = np.arange(len(edges))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(edges)]
    inside = at + size <= bounds[text + 1]
    return text[inside], (at - bounds[text])[inside], edges[inside], seeds[: len(edges)][inside]


def repeated_seeds(documents: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the seeds that stand in two or more documents.

    Each slice of documents sends a seed at most twice, with the smallest and the
    largest document that has it, so a seed of very many documents stays small.
    """
    def collect(batches):
        for batch in sliced(batches):
            text, _, _, seeds = _windows(texts_of(batch), size)
            doc = batch.column("doc").to_numpy()[text]
            new = np.flatnonzero((np.diff(seeds, prepend=seeds[:1] + np.uint64(1)) != 0) | (np.diff(text, prepend=-1) != 0))
            seeds, doc = seeds[new], doc[new]
            order = np.lexsort((doc, seeds))
            seeds, doc = seeds[order], doc[order]
            edge = np.diff(seeds, prepend=seeds[:1] + np.uint64(1)) != 0
            first, last = np.flatnonzero(edge), np.flatnonzero(np.append(edge[1:], np.ones(min(1, len(edge)), bool)))
            last = last[doc[last] != doc[first]]
            sent = np.concatenate([first, last])
            yield pa.record_batch({"seed": seeds[sent].view(np.int64), "doc": doc[sent]})

    # Nearly all seeds are new, so they are dealt out before they are counted.
    seeds = named(documents).select("doc", "text").mapInArrow(collect, "seed long, doc long").repartition("seed")
    shared = seeds.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    return seed_bitmap(shared.select(F.shiftright("seed", 32).cast("int").alias("seed")))


def find_paths(documents: DataFrame, size: int) -> DataFrame:
    """``path, seed, doc, row, start, n, edges`` of all paths whose seed is repeated.

    A path has at most eight edges.  Within a slice of documents only the first of
    equal paths carries its edges.
    """
    shared = documents.sparkSession.sparkContext.broadcast(repeated_seeds(documents, size))

    def collect(batches):
        for batch in sliced(batches):
            text, start, edges, seeds = _windows(texts_of(batch), size)
            seeds = (seeds >> np.uint64(32)).astype(np.uint32).view(np.int32)
            kept = in_bitmap(shared.value, seeds)
            text, start, edges, seeds = text[kept], start[kept], edges[kept], seeds[kept]
            new = np.ones(len(edges), bool)
            new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1) | (seeds[1:] != seeds[:-1])
            run = np.flatnonzero(new)
            place = np.arange(len(edges)) - np.repeat(run, np.diff(np.append(run, len(edges))))
            first = np.flatnonzero(place % 8 == 0)
            n = np.diff(np.append(first, len(edges)))
            salted = mix(edges + (place % 8).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
            path = np.add.reduceat(salted, first) if len(first) else salted
            doc = batch.column("doc").to_numpy()[text[first]]
            order = np.lexsort((doc, path))
            told = np.zeros(len(path), bool)
            told[order] = np.diff(path[order], prepend=path[order][:1] + np.uint64(1)) != 0
            offsets = np.concatenate([[0], np.cumsum(np.where(told, n, 0))])
            carried = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(edges[np.repeat(told, n)].view(np.int64)), mask=pa.array(~told))
            yield pa.record_batch({
                "path": path.view(np.int64), "seed": seeds[first], "doc": doc, "row": batch.column("row").to_numpy()[text[first]],
                "start": pa.array(start[first], pa.int32()), "n": pa.array(n, pa.int32()), "edges": carried})

    return named(documents).mapInArrow(collect, "path long, seed int, doc long, row long, start int, n int, edges array<long>")


def repeated_windows(documents: DataFrame, size: int = 13) -> DataFrame:
    """``doc, row, spans`` of each row with windows that also start in a document with a smaller id.

    ``spans`` lists ``start, windows``: a bit is set in ``windows`` for each such
    window, the lowest bit for the one that begins with word ``start``.
    """
    spark, key = documents.sparkSession, ["path", "seed"]
    folder = work_dir(spark, "paths")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    paths = written(find_paths(documents, size), "paths")
    compact = written(paths.groupBy(key).agg(F.min("doc").alias("source"), F.max("doc").alias("last")), "compact")
    branching = compact.groupBy("seed").count().where("count > 1").select("seed")
    told = with_seeds(paths.where("edges is not null").select(*key, "doc", "edges"), seed_bitmap(branching))
    edges = told.groupBy(key).agg(F.min("doc").alias("source"), F.max("edges").alias("edges")).select(*key, "source", F.posexplode("edges").alias("place", "edge"))
    edges = written(edges, "edges")
    crossing = edges.groupBy("edge", "seed").agg(F.min("source").alias("first"), F.max("source").alias("last")).where("first < last").select("edge", "seed", "first")
    earlier = edges.join(crossing, ["edge", "seed"]).where("first < source").groupBy(key).agg(F.bit_or(F.expr("shiftleft(1, place)")).alias("earlier"))
    repeated = compact.join(earlier, key, "left").where("earlier is not null or last > source").select(*key, "source", F.coalesce("earlier", F.lit(0)).alias("earlier"))
    windows = F.when(F.col("doc") > F.col("source"), F.expr("shiftleft(1, n) - 1")).otherwise(F.col("earlier"))
    found = paths.select(*key, "doc", "row", "start", "n").join(repeated, key).select("doc", "row", "start", windows.alias("windows"))
    spans = stored(found.where("windows != 0").groupBy("doc", "row").agg(F.collect_set(F.struct("start", "windows")).alias("spans")), "spans")
    discard(spark, folder)
    return spans


def kept_words(text: bytes, spans: list[dict[str, int]], size: int, block: int = 1 << 20) -> tuple[bytes, int, int]:
    """The words outside all marked windows joined by one space, the number of all words, and of those left out."""
    starts = np.array([s["start"] + k for s in spans for k in range(8) if s["windows"] >> k & 1], np.int64)
    kept, n, removed, at = [], 0, 0, 0
    turns = np.sort(np.concatenate([starts * 2 + 1, (starts + size) * 2])) if len(starts) else starts
    depth = np.cumsum(np.where(turns % 2, 1, -1))
    while at < len(text):
        end = at + block
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end = min((x for x in (text.find(c, end) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")) if x >= 0), default=len(text))
        words = text[at:end].split()
        if len(starts):
            covered = np.searchsorted(turns, np.arange(n, n + len(words)) * 2 + 1, side="right")
            gone = np.where(covered > 0, depth[covered - 1], 0) > 0
            removed += int(gone.sum())
            kept += [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        else:
            kept += words
        n, at = n + len(words), end
    return b" ".join(kept), n, removed


def drop_repeated_words(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove from ``text`` each word in a window of ``size`` words that also starts in a document with a smaller id.

    Words are what stands between white space, unchanged; those kept are joined by one
    space.  ``n_words`` and ``n_removed`` are added, and replace input columns of these
    names.  All windows are judged on the input.  All rows and other columns stay.  Rows with equal
    ``doc_id`` are one document; a row without an id comes after all others.
    A null text stays null and has no words.  Shorter texts have no window and lose nothing.
    """
    marked, names = with_spans(documents, repeated_windows(documents.select("doc_id", "text"), size), ["n_words", "n_removed"])

    def cut(batches):
        for batch in sliced(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist(), strict=True):
                some, n, gone = kept_words(text or b"", spans or [], size)
                texts.append(None if text is None else some)
                counts.append(n)
                removed.append(gone)
            yield pa.record_batch({"others": batch.column("others"), "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    result = StructType([marked.schema["others"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return marked.mapInArrow(cut, result).select(*names, "n_words", "n_removed")
