"""URL filtering against lists that change over time.

Dated list entries become validity intervals.  Every capture is then judged by
the entries that were in force when it was fetched, so later changes of a list
do not change what an earlier crawl should have kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, category, since, until``: when each pattern was listed.

    ``entries`` holds ``pattern, category, changed_at`` and ``listed`` (true: put on
    the list, false: taken off).  A pattern is a domain, or a host with a path; case
    and a final slash do not count.  An entry holds from ``changed_at`` until the
    next change of the same pattern and category; ``until`` is null while it still
    holds.  Of changes at the same time, taking off wins.  Rows with a null in
    pattern, time or ``listed`` are left out.
    """
    changes = entries.select(F.regexp_replace(F.lower("pattern"), "/+$", "").alias("pattern"), "category", "changed_at", "listed").dropna(subset=["pattern", "changed_at", "listed"])
    changes = changes.groupBy("pattern", "category", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("pattern", "category").orderBy("changed_at")
    return changes.withColumn("until", F.lead("changed_at").over(order)).where("listed").select("pattern", "category", F.col("changed_at").alias("since"), "until")


def host_of(url: Column) -> Column:
    """A URL's host in lower case, without user, port and final dot; null if it has none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def patterns_of(url: Column) -> Column:
    """What may list a URL: its host, every parent domain, and the host with each beginning of its path, up to the whole URL with its query."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.array_remove(F.split(F.lower(F.regexp_extract(url, r"://[^/?#]*/([^?#]*)", 1)), "/"), "")
    paths = F.transform(parts, lambda _, k: F.concat_ws("/", host, F.slice(parts, F.lit(1), k + 1)))
    query = F.lower(F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1))
    whole = F.when(query != "", F.array(F.concat(F.concat_ws("/", host, parts), query))).otherwise(F.array().cast("array<string>"))
    return F.when(host.isNotNull(), F.concat(parents, paths, whole))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked, matched, category, listed_since`` to every capture (``url, fetched_at`` and any other columns).

    The longest pattern in force at ``fetched_at`` decides; of equal ones, the
    first category by name.  A capture without a readable host or time matches
    nothing.  Each pattern's intervals are one row, so a host with very many
    captures meets one row and stays spread over tasks.
    """
    listed = validity_intervals(entries).groupBy("pattern").agg(F.collect_list(F.struct("category", "since", "until")).alias("intervals"))
    captures = captures.drop("blocked", "matched", "category", "listed_since")
    keyed = captures.withColumn("capture_key", F.xxhash64("url", "fetched_at"))
    asked = keyed.select("capture_key", "url", "fetched_at").select("capture_key", "url", "fetched_at", F.explode(patterns_of(F.col("url"))).alias("pattern"))
    in_force = F.filter("intervals", lambda x: (x["since"] <= F.col("fetched_at")) & (x["until"].isNull() | (F.col("fetched_at") < x["until"])))
    hits = asked.join(listed, "pattern").select("capture_key", "url", "fetched_at", "pattern", F.array_min(in_force).alias("hit")).where("hit is not null")
    best = hits.groupBy("capture_key", F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at")).agg(
        F.max_by(F.struct("pattern", "hit"), F.struct(F.length("pattern"), "pattern")).alias("best"))
    same = (keyed["capture_key"] == best["capture_key"]) & (F.col("url") == F.col("hit_url")) & (F.col("fetched_at") == F.col("hit_at"))
    return keyed.join(best, same, "left").select(
        *[F.col(c) for c in captures.columns], F.col("best").isNotNull().alias("blocked"), F.col("best.pattern").alias("matched"),
        F.col("best.hit.category").alias("category"), F.col("best.hit.since").alias("listed_since"))
