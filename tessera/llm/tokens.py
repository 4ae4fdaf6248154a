"""Token ids in flat binary files with 64-bit document offsets.

Each task of a range-partitioned write makes three files that share a name:

- ``.ids``: the token ids of its documents, one after the other, as unsigned
  little-endian integers of 16 bits, or of 32 where the vocabulary needs them;
- ``.offsets``: one 64-bit integer for each document, where it starts in
  ``.ids``, and a last one for its end;
- ``.docs``: the documents' ids as 64-bit integers.

The manifest, a Parquet table, lists the files in order of document id with
their ``base``: how many ids stand before them, from a prefix sum over the
files.  A repeated task writes under new names, and only the files of the task
that counted are listed, so lost executors leave no half-read data.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import sliced
from tessera.session import work_dir

_MARK = " \x01 "
_JOINED = 50
_KNOWN = 600_000
#: Groups of joined words that are encoded at once, and words whose ids are looked up at once.
_GROUPS, _LOOKED_UP = 200, 1 << 18
NO_ID = -(1 << 63)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    It is for tokenizers that drop white space and never join what it parts,
    and gives the same ids as encoding whole texts.  It keeps up to 600,000
    known words for the next texts.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.starts, self.pool, self._made = np.zeros(1, np.int64), np.zeros(0, np.uint32), getattr(self, "_made", None)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self._made is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._made = Tokenizer.from_str(self.tokenizer)
        return [x.ids for x in self._made.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Encode new words, many in one text with a mark between them."""
        mark = self._encode([_MARK])[0]
        alone = pc.match_substring(words, "\x01" if len(mark) == 1 else "")
        plain, marked = words.filter(pc.invert(alone)).to_pylist(), words.filter(alone).to_pylist()
        groups = [_MARK.join(plain[i : i + _JOINED]) for i in range(0, len(plain), _JOINED)]
        parts, sizes = [], []
        for k in range(0, len(groups), _GROUPS):
            ids = np.fromiter(chain.from_iterable(x + mark for x in self._encode(groups[k : k + _GROUPS])), np.uint32)
            marks = ids == mark[0]
            sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
            parts.append(ids[~marks])
        for ids in self._encode(marked):
            sizes.append(np.array([len(ids)]))
            parts.append(np.array(ids, np.uint32))
        self.known = pa.concat_arrays([self.known, pa.array(plain + marked, pa.large_string())])
        ends = self.starts[-1] + np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))
        self.starts, self.pool = np.concatenate([self.starts, ends]), np.concatenate([self.pool, *parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the bounds of each text; a null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        found = pc.index_in(words.dictionary, value_set=self.known)
        if len(self.known) + found.null_count > _KNOWN:
            self._forget()
            found = pa.nulls(len(found), pa.int32())
        if found.null_count:
            before = len(self.known)
            self._learn(words.dictionary.filter(found.is_null()))
            found = pc.coalesce(found, pc.add(pc.index_in(words.dictionary, value_set=self.known[before:]), pa.scalar(before, pa.int32())))
        code = found.to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
        ends = np.zeros(len(code) + 1, np.int64)
        np.cumsum(np.diff(self.starts)[code], out=ends[1:])
        ids = np.empty(ends[-1], np.uint32)
        for a in range(0, len(code), _LOOKED_UP):
            some, at = code[a : a + _LOOKED_UP], ends[a : a + _LOOKED_UP + 1]
            ids[at[0] : at[-1]] = self.pool[np.arange(at[0], at[-1]) + np.repeat(self.starts[some] - at[:-1], np.diff(at))]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, vocabulary: int, folder: str | None = None) -> DataFrame:
    """Encode ``text`` of all documents, write the files under ``folder``, and return the manifest.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space,
    ``vocabulary`` its number of ids.  Every document ends with ``end_id``, also
    an empty or null text.  Repeated ids are written as often as they occur; a
    null id comes first.  ``folder`` must be new and shared by all executors.
    The manifest has ``file, first_doc, n_docs, n_tokens, width, base``.
    """
    spark = documents.sparkSession
    folder = folder or work_dir(spark, "tokens")
    shared = spark.sparkContext.broadcast(tokenizer)
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches):
        encoder = WordEncoder(shared.value)
        store, top = _open(folder)
        store.create_dir(top, recursive=True)
        name, docs, offsets, size = uuid.uuid4().hex, [], [np.zeros(1, np.int64)], 0
        with store.open_output_stream(f"{top}/{name}.ids") as out:
            for batch in sliced(batches):
                ids, bounds = encoder.encode(batch.column("text"))
                ends = np.insert(ids, bounds[1:], end_id)
                out.write(ends.astype(f"<u{width}").tobytes())
                offsets.append(size + bounds[1:] + np.arange(1, len(bounds)))
                size += len(ends)
                docs.append(pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy().astype("<i8"))
        docs = np.concatenate([np.zeros(0, np.int64), *docs])
        for kind, values in (("offsets", np.concatenate(offsets)), ("docs", docs)):
            with store.open_output_stream(f"{top}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        if len(docs):
            yield pa.record_batch({"file": [f"{folder}/{name}"], "first_doc": docs[:1], "n_docs": [len(docs)], "n_tokens": [size], "width": [width]})

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = f"{folder}/written"
    ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long, width long").write.parquet(written)
    files = spark.read.parquet(written)
    base = F.sum("n_tokens").over(Window.orderBy("first_doc")) - F.col("n_tokens")
    files.withColumn("base", base).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _load(path: str, kind: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the folder is mounted, else read from its store."""
    store, inner = _open(path)
    if store.get_file_info(inner).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, kind, "r")
    with store.open_input_file(inner) as file:
        return np.frombuffer(file.read(), kind)


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, one task for each file.

    ``start`` counts the ids before the document over all files; the checksum
    is over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = _load(row["file"] + ".ids", f"<u{row['width']}")
                at = np.asarray(_load(row["file"] + ".offsets", "<i8"))
                docs = np.asarray(_load(row["file"] + ".docs", "<i8"))
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.record_batch({
                    "doc_id": pa.array(docs, mask=docs == NO_ID), "start": row["base"] + at[:-1],
                    "n_tokens": np.diff(at), "ids_crc32": pa.array(sums, pa.int64())})

    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_vocabulary(path: str) -> tuple[str, int]:
    """The JSON text of a tokenizer file and the number of its ids."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        text = file.read()
    return text, Tokenizer.from_str(text).get_vocab_size()


def encode_tokens(spark: SparkSession, documents: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write all documents as token files and read them back."""
    text, size = read_vocabulary(tokenizer_file)
    return read_tokens(write_tokens(documents, text, end_id, size))
