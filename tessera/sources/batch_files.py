"""Scan landed pickled batch files into labelled planar image rows.

A landing folder holds batch files (``.../data_batch_N``: a pickled dict whose
``b'data'`` is an (N, 3072) uint8 array of planar images and ``b'labels'`` a
list of N ints), a ``batches.meta`` file with the class names, and other
files.  The files arrive as rows of a binary-file listing
(path, modificationTime, length, content): either ``spark.read.format
("binaryFile")`` over the landing root or a table with the same columns.

Parsing runs on executors inside ``mapInArrow``: a pickle cannot be split, so
parallelism comes from the number of files, and no pixel passes through the
driver.  Pickles are loaded with an allow-list of globals (NumPy array
reconstruction only), so a file naming any other global is refused before
anything in it runs.
"""

from __future__ import annotations

import io
import pickle
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.functions import kernels

PLANAR_BYTES = 3072

# Globals a batch pickle may name: NumPy array and dtype reconstruction, and
# the bytes codec that protocol-2 pickles use for raw buffers.
ALLOWED_GLOBALS = frozenset(
    {
        ("numpy", "ndarray"),
        ("numpy", "dtype"),
        ("numpy.core.multiarray", "_reconstruct"),
        ("numpy._core.multiarray", "_reconstruct"),
        ("_codecs", "encode"),
    }
)

BATCH_NAME = re.compile(r"(^|/)data_batch_[0-9]+$")
BATCH_NAME_SQL = r"(^|/)data_batch_[0-9]+$"

SCAN_SCHEMA = StructType(
    [
        StructField("record", StringType()),
        StructField("source", StringType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("n_rows", IntegerType()),
        StructField("row_index", IntegerType()),
        StructField("label", LongType()),
        StructField("planar", BinaryType()),
    ]
)

LABELS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("labels", ArrayType(LongType())),
    ]
)

META_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("label", LongType()),
        StructField("name", StringType()),
    ]
)

IMAGE_COLUMNS = ["source", "row_index", "label", "planar"]


class UnsafePickle(Exception):
    """The pickle names a global outside the allow-list."""


class _AllowListUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        if (module, name) not in ALLOWED_GLOBALS:
            raise UnsafePickle(f"{module}.{name}")
        return super().find_class(module, name)


_STRING_OPS = frozenset({"SHORT_BINUNICODE", "BINUNICODE", "BINUNICODE8", "UNICODE", "STRING", "BINSTRING", "SHORT_BINSTRING"})
_GET_OPS = frozenset({"GET", "BINGET", "LONG_BINGET"})
_PUT_OPS = frozenset({"PUT", "BINPUT", "LONG_BINPUT"})


def named_globals(content: bytes) -> list[tuple[str, str]]:
    """The (module, name) globals a pickle refers to, read from its opcodes without running it.

    Scanning stops quietly where the stream breaks (for example a truncated
    file), so globals named before the break are still reported.
    """
    import pickletools

    found, strings, memo = [], [], {}
    last_string = None
    try:
        for op, arg, _ in pickletools.genops(content):
            name = op.name
            if name in _STRING_OPS:
                last_string = arg if isinstance(arg, str) else str(arg)
                strings.append(last_string)
                continue
            if name == "MEMOIZE":
                memo[len(memo)] = last_string
            elif name in _PUT_OPS:
                memo[arg] = last_string
            elif name in _GET_OPS:
                last_string = memo.get(arg)
                strings.append(last_string)
                continue
            elif name in ("GLOBAL", "INST"):
                module, _, attr = str(arg).partition(" ")
                found.append((module, attr))
            elif name == "STACK_GLOBAL":
                module, attr = (strings[-2], strings[-1]) if len(strings) >= 2 else (None, None)
                found.append((str(module), str(attr)))
            last_string = None
    except Exception:
        pass
    return found


def safe_load(content: bytes):
    """Unpickle ``content`` with byte-string keys and the allow-list of globals."""
    return _AllowListUnpickler(io.BytesIO(content), encoding="bytes").load()


def _is_int(x) -> bool:
    return isinstance(x, (int, np.integer)) and not isinstance(x, (bool, np.bool_))


def validate_batch(content: bytes):
    """Return (status, reason, data, labels) for one batch file's bytes.

    Reasons are checked in this order: ``unsafe_pickle``, ``unreadable``,
    ``missing_key``, ``bad_shape``, ``label_count`` (not exactly one 64-bit integer
    for each image).  A file that fails on its labels alone still gives its data.
    """
    if any(g not in ALLOWED_GLOBALS for g in named_globals(content)):
        return "rejected", "unsafe_pickle", None, None
    try:
        obj = safe_load(content)
    except UnsafePickle:
        return "rejected", "unsafe_pickle", None, None
    except Exception:
        return "rejected", "unreadable", None, None
    if not isinstance(obj, dict) or b"data" not in obj:
        return "rejected", "missing_key", None, None
    data = obj[b"data"]
    shaped = isinstance(data, np.ndarray) and data.dtype == np.uint8 and data.ndim == 2 and data.shape[1] == PLANAR_BYTES
    if b"labels" not in obj:
        return "rejected", "missing_key", data if shaped else None, None
    if not shaped:
        return "rejected", "bad_shape", None, None
    try:
        labels = list(obj[b"labels"])
    except TypeError:
        labels = []
    if len(labels) != data.shape[0] or not all(_is_int(x) and -(1 << 63) <= int(x) < 1 << 63 for x in labels):
        return "rejected", "label_count", data, None
    return "ok", None, data, labels


def _scanner(records: frozenset[str], pixels: bool):
    """A partition function that gives the wanted records of each file."""
    schema = _arrow_scan_schema()

    def file_record(path, status, reason, n_rows):
        record = {"record": "file", "source": path, "status": status, "reason": reason, "n_rows": n_rows}
        return [pa.RecordBatch.from_pylist([record], schema=schema)] if "file" in records else []

    def scan(batches):
        for rb in batches:
            contents = rb.column("content")
            for i, path in enumerate(rb.column("path").to_pylist()):
                if not BATCH_NAME.search(path):
                    yield from file_record(path, "not_batch", None, None)
                    continue
                status, reason, data, labels = validate_batch(contents[i].as_py())
                yield from file_record(path, status, reason, len(data) if status == "ok" else None)
                kind = "image" if status == "ok" else "unlabelled"
                if kind not in records or data is None or len(data) == 0:
                    continue
                n = len(data)
                cols = {
                    "record": pa.array([kind] * n, pa.string()),
                    "source": pa.array([path] * n, pa.string()),
                    "status": pa.nulls(n, pa.string()),
                    "reason": pa.nulls(n, pa.string()),
                    "n_rows": pa.nulls(n, pa.int32()),
                    "row_index": pa.array(np.arange(n, dtype=np.int32)),
                    "label": pa.nulls(n, pa.int64()) if labels is None else pa.array([int(x) for x in labels], pa.int64()),
                    "planar": kernels.binary_from_matrix(np.ascontiguousarray(data), np.ones(n, dtype=bool)) if pixels else pa.nulls(n, pa.binary()),
                }
                yield pa.RecordBatch.from_arrays([cols[k] for k in schema.names], schema=schema)

    return scan


def _arrow_scan_schema() -> pa.Schema:
    return pa.schema(
        [
            ("record", pa.string()),
            ("source", pa.string()),
            ("status", pa.string()),
            ("reason", pa.string()),
            ("n_rows", pa.int32()),
            ("row_index", pa.int32()),
            ("label", pa.int64()),
            ("planar", pa.binary()),
        ]
    )


def relative_to(path, root: str):
    """The part of a listed file path below ``root``.

    Listed paths are fully qualified (scheme, absolute folder), so everything
    up to the first occurrence of the root folder is removed; a folder name
    repeated deeper in the tree is left alone.
    """
    tail = root.rstrip("/").split("://")[-1].removeprefix("file:").lstrip("/") + "/"
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(col, "^.*?" + re.escape(tail), "")


def read_landing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a landing folder as binary-file rows with paths relative to ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).withColumn("path", relative_to("path", root))


def scan_batch_files(files: DataFrame, partitions: int | None = None, records: tuple[str, ...] = ("file", "image"), pixels: bool = True) -> DataFrame:
    """Parse every listed file once into the wanted kinds of ``records``.

    Output schema: record, source (the path), status ('ok', 'rejected', 'not_batch'),
    reason, n_rows, row_index, label, planar.  Each file gives one 'file' record,
    each row of a valid batch one 'image' record, and each row of a file rejected for its
    labels alone one 'unlabelled' record.  Without ``pixels`` planar is null, and no
    image leaves the Python workers.  Files are parsed in the partitions they come in,
    or spread over ``partitions`` tasks.
    """
    files = files.select("path", "content")
    return (files.repartition(partitions, "path") if partitions else files).mapInArrow(_scanner(frozenset(records), pixels), SCAN_SCHEMA)


def batch_images(scan: DataFrame) -> DataFrame:
    """The validated image rows of a scan: source, row_index, label, planar."""
    return scan.where(F.col("record") == "image").select(*IMAGE_COLUMNS)


def unlabelled_images(scan: DataFrame) -> DataFrame:
    """source, row_index, planar of images in files rejected for their labels alone."""
    return scan.where(F.col("record") == "unlabelled").select("source", "row_index", "planar")


def batch_file_report(scan: DataFrame) -> DataFrame:
    """One row per listed file: path, status, n_rows, reason."""
    return scan.where(F.col("record") == "file").select(
        F.col("source").alias("path"), "status", "n_rows", "reason"
    )


def _labels_partition(batches):
    schema = pa.schema([("path", pa.string()), ("labels", pa.list_(pa.int64()))])
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        out_paths, out_labels = [], []
        for i, path in enumerate(paths):
            try:
                obj = safe_load(contents[i].as_py())
                labels = pa.array([int(x) for x in obj[b"labels"]], pa.int64()).to_pylist()
            except Exception:
                continue
            out_paths.append(path)
            out_labels.append(labels)
        yield pa.RecordBatch.from_arrays([pa.array(out_paths, pa.string()), pa.array(out_labels, pa.list_(pa.int64()))], schema=schema)


def batch_labels(files: DataFrame) -> DataFrame:
    """Labels of each batch file that loads under the allow-list and holds ``b'labels'``."""
    batches = files.where(F.col("path").rlike(BATCH_NAME_SQL)).select("path", "content")
    return batches.mapInArrow(_labels_partition, LABELS_SCHEMA)


def _meta_partition(batches):
    schema = pa.schema([("path", pa.string()), ("label", pa.int64()), ("name", pa.string())])
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        rows = []
        for i, path in enumerate(paths):
            try:
                names = [bytes(x).decode("utf-8") for x in safe_load(contents[i].as_py())[b"label_names"]]
            except Exception:
                continue
            rows.extend({"path": path, "label": k, "name": name} for k, name in enumerate(names))
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def label_names(files: DataFrame) -> DataFrame:
    """Class names from each ``batches.meta`` file: folder, label, name."""
    metas = files.where(F.col("path").endswith("/batches.meta")).select("path", "content")
    names = metas.mapInArrow(_meta_partition, META_SCHEMA)
    return names.select(
        F.regexp_replace("path", r"/[^/]*$", "").alias("folder"), "label", "name"
    )


def resend_label_changes(files: DataFrame) -> DataFrame:
    """Positions where a resent batch file's labels differ from its first copy.

    A resend is ``F/resend/data_batch_N`` and its original ``F/data_batch_N``.
    Labels are compared position by position up to the longer list, a missing
    entry counting as null.
    """
    labels = batch_labels(files)
    resends = labels.where(F.col("path").rlike(r"/resend/data_batch_[0-9]+$")).select(
        F.regexp_replace("path", r"/resend/(data_batch_[0-9]+)$", "/$1").alias("original"),
        F.col("labels").alias("new_labels"),
    )
    originals = labels.select(F.col("path").alias("original"), F.col("labels").alias("old_labels"))
    pairs = originals.join(resends, "original")
    span = F.greatest(F.size("old_labels"), F.size("new_labels"))
    exploded = pairs.select(
        "original",
        "old_labels",
        "new_labels",
        F.explode(F.sequence(F.lit(0), span - 1)).alias("row_index"),
    ).where(span > 0)
    return exploded.select(
        F.col("original").alias("path"),
        F.col("row_index").cast("int").alias("row_index"),
        F.get("old_labels", F.col("row_index")).alias("old_label"),
        F.get("new_labels", F.col("row_index")).alias("new_label"),
    ).where(~F.col("old_label").eqNullSafe(F.col("new_label")))
