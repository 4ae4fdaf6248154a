"""The next document in order of id, without sorting all documents in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents that one window sorts, about; and the most windows.
SORTED, WINDOWS = 500, 50_000


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next larger ``doc_id``; after the last comes the first.

    ``documents`` has ``doc_id, text``; null texts become empty, and a null id
    sorts first.  Rows of equal id are ordered by text.  The ids are cut into
    ranges of about equal counts.  The first document of each range is also sent
    to the range before it, where it follows the last one.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    n = rows.count()
    if n == 0:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    parts = min(WINDOWS, n // SORTED + 1)
    cuts = rows.agg(F.percentile_approx("place", [k / parts for k in range(1, parts + 1)], 20 * parts)).first()[0]
    splits = [-float("inf"), *sorted({float(x) for x in cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows.withColumn("at", F.col("place").cast("double"))).drop("at")
    firsts = sorted((r["range"], r["first"]) for r in ranged.groupBy("range").agg(F.min("place").alias("first")).collect())
    guests = [(first, firsts[k - 1][0], k == 0) for k, (_, first) in enumerate(firsts)]
    # One row for each range, so its size is bounded by the number of windows.
    guests = F.broadcast(documents.sparkSession.createDataFrame(guests, "place long, range double, last boolean"))
    sent = rows.join(guests, "place").select("doc_id", "text", "place", "range", "last", F.lit(True).alias("guest"))
    both = ranged.select("doc_id", "text", "place", "range", F.lit(False).alias("last"), F.lit(False).alias("guest")).unionByName(sent)
    order = Window.partitionBy("range").orderBy("last", "place", "text")
    return both.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")
