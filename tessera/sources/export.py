"""Writing labelled images as batch files: pickled dicts in the format that ``batch_files`` reads.

Images are numbered over the whole table without a global sort in one task: they are
sorted by range, each range counts its rows, and a prefix sum over these counts gives
every range its first number.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir


def numbered(df: DataFrame, order: str, column: str = "number") -> DataFrame:
    """Add each row's 0-based place in the order of a unique column."""
    path = work_dir(df.sparkSession, "numbered")
    ordered = df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id())
    ordered.write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    # One row for each partition.
    parts = rows.groupBy("_part").agg(F.count("*").alias("n"))
    starts = parts.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), "_part").withColumn(column, place).drop("_part", "_at", "_start")


def batch_file(planar: list[bytes], labels: list[int], names: list[str]) -> bytes:
    """One batch file: planar images as rows of a uint8 array, with their labels and file names."""
    data = np.frombuffer(b"".join(planar), np.uint8).reshape(len(planar), -1)
    return pickle.dumps({b"data": data, b"labels": labels, b"filenames": [n.encode() for n in names]}, protocol=4)


def write_batch_files(images: DataFrame, folder: str, size: int = 250) -> DataFrame:
    """Write ``image_id, label, planar`` in order of id as files of ``size`` images under a new ``folder``.

    Returns ``path, n_images, content``, with paths ``export/data_batch_1`` and so on
    below the folder.  A repeated task writes the same bytes to the same file.
    """
    batches = numbered(images, "image_id").withColumn("batch", F.floor(F.col("number") / size) + 1)

    def write(table: pa.Table) -> pa.Table:
        rows = table.sort_by("number")
        name = f"export/data_batch_{rows['batch'][0].as_py()}"
        content = batch_file(rows["planar"].to_pylist(), rows["label"].to_pylist(), [f"{i}.png" for i in rows["image_id"].to_pylist()])
        store, top = fs.FileSystem.from_uri("/" + folder.removeprefix("file:").lstrip("/") if folder.startswith("file:") else folder)
        store.create_dir(f"{top}/export", recursive=True)
        with store.open_output_stream(f"{top}/{name}") as out:
            out.write(content)
        return pa.table({"path": [name], "n_images": pa.array([rows.num_rows], pa.int32()), "content": [content]})

    return batches.groupBy("batch").applyInArrow(write, "path string, n_images int, content binary")
