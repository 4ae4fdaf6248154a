"""Tables that jobs write on the way."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

#: Rows up to which a written table of small rows may be broadcast.
BROADCAST_ROWS = 500_000
#: Rows of a batch whose words are in memory at once.
SLICE = 500


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``SLICE`` rows.

    Before each, memory that Arrow has freed but kept goes back to the system: workers
    live on after a task, so it would add up over the steps of a job.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            pa.default_memory_pool().release_unused()
            yield batch.slice(at, SLICE)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the same run made with ``work_dir``, once no result needs it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sized(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few enough rows; else joins shuffle it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
