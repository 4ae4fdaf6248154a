"""Groups of similar sets from shared keys, without listing all pairs of a group.

Two similar sets always share a key, even after each has given up a few of its
keys.  Which ones it gives up is a matter of cost: those that stand in most sets.
Under each key that is left, every member is compared with the smallest one
only.  Most members of a group of near copies are then connected, and comparing
them with each other could add nothing.  Where a key still holds members of
different components, these are compared across components in a second pass, so
no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import sized, stored
from tessera.operators.components import connected_components

#: How many of its keys a set carries, to tell under which key it meets another one first.
CARRIED = 16


def _sketches(keyed: DataFrame, name: str, sketch: str) -> DataFrame:
    """Size and parity sketch of every set, under the given column names."""
    return keyed.select(F.col("id").alias(name), F.struct("n", "sketch").alias(sketch))


def _may_match(one: str, other: str, percent: int) -> Column:
    """False if the sizes or parity sketches of two sets already differ too much."""
    a, b = F.col(f"{one}.sketch"), F.col(f"{other}.sketch")
    words = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)

    def fold(sketch: Column) -> Column:
        return F.when(F.size(sketch) > words, F.zip_with(F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words), xor)).otherwise(sketch)

    differ = F.aggregate(F.zip_with(fold(a), fold(b), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    sizes = F.col(f"{one}.n"), F.col(f"{other}.n")
    close = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return close & (differ * (100 + percent) <= (100 - percent) * (sizes[0] + sizes[1]))


def _linked(pairs: DataFrame, keyed: DataFrame, load: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The ``low, high`` pairs whose Jaccard similarity is at least ``percent``, checked on the whole sets."""
    known = pairs.join(_sketches(keyed, "low", "a"), "low").join(_sketches(keyed, "high", "b"), "high")
    pairs = stored(known.where(_may_match("a", "b", percent)).select("low", "high"), "pairs")
    ids = stored(pairs.select(F.explode(F.array("low", "high")).alias("id")).distinct(), "pairs")
    sets = stored(load(ids), "pairs")
    lows = stored(pairs.select(F.col("low").alias("id")).distinct(), "pairs")
    left = sets.join(sized(lows), "id").select(F.col("id").alias("low"), F.col("items").alias("a"))
    right = sets.join(sized(pairs), sets["id"] == pairs["high"]).select("low", "high", F.col("items").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    tested = left.join(right, "low").select("low", "high", shared.alias("shared"), (F.size("a") + F.size("b")).alias("both"))
    return stored(tested.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("low", "high"), "pairs")


def _members(keyed: DataFrame) -> DataFrame:
    """``key, id`` of the keys that more than one set has and that their sets do not give up."""
    rows = keyed.select("id", F.explode("keys").alias("key"))
    shared = stored(rows.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "keys")
    counts = stored(shared.select("key", "n").distinct(), "keys").withColumnRenamed("key", "counted")
    held = keyed.select("id", F.inline("held"))
    held = held.join(sized(counts), F.col("key") == F.col("counted"), "left").withColumn("n", F.coalesce("n", F.lit(1)))
    alone = held.where("n = 1").select("key", F.col("low").alias("id")).distinct()
    band = F.col("key").bitwiseAND(1).cast("int")
    rank = F.row_number().over(Window.partitionBy("id", band).orderBy(F.desc("n"), "key"))
    known = shared.select("id", "key", "n").unionByName(held.select("id", "key", "n")).withColumn("rank", rank)
    spare = sized(keyed.select("id", "spare"))
    return known.join(spare, "id").where((F.col("n") == 1) | (F.col("rank") > F.get("spare", band))).select("key", "id").unionByName(alone)


def group_similar(keyed: DataFrame, copies: DataFrame, load: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``node, component`` for every set that is linked with another; the component is its smallest id.

    ``keyed`` is a written table with a row for each set:

    - ``id``, and ``n``, the number of its items;
    - ``sketch``: the parity of the items in each cell of the hash range, 64 cells a
      number, with a power of two of numbers;
    - ``keys``, whose lowest bit tells the size band, and ``spare``, how many keys of
      each band the set may give up;
    - ``held``: further keys, each with a smaller id that stands for the set under
      that key (``key, low``), so that a key with very many members sends few rows.

    ``copies``, also written, links equal sets: ``id, first``, each but the first with the
    first.  Only first ones are compared.  ``load`` takes a table of ``id`` and returns
    ``id, items``, the whole sets.
    """
    firsts = sized(copies)
    members = _members(keyed).join(firsts, "id", "left").select("key", F.coalesce("first", "id").alias("id")).distinct()
    members = stored(members, "keys")
    lows = members.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    met = stored(members.join(lows, "key").where("low != id").select("key", "low", F.col("id").alias("high")), "keys")
    equal = copies.select(F.col("first").alias("low"), F.col("id").alias("high"))
    links = equal.unionByName(_linked(met.select("low", "high").distinct(), keyed, load, percent))
    groups = stored(connected_components(links, "low", "high"), "groups")

    def placed(table: DataFrame, column: str, name: str) -> DataFrame:
        """Add the component of an id; an id without links is its own."""
        of = groups.select(F.col("node").alias(column), F.col("component").alias(name))
        return table.join(of, column, "left").withColumn(name, F.coalesce(name, column))

    apart = placed(placed(met, "low", "main"), "high", "of").where("main != of")
    others = stored(apart.select("key", "main", F.col("high").alias("other"), F.col("of").alias("other_of")), "keys")
    if others.isEmpty():
        return groups
    keys = sized(stored(others.select("key").distinct(), "keys"))
    left = stored(members.join(keys, "key").select("key", "id"), "keys")
    carried = stored(left.groupBy("id").agg(F.slice(F.sort_array(F.collect_list("key")), 1, CARRIED).alias("carried")), "keys")
    others = others.join(_sketches(keyed, "other", "b"), "other").join(carried.withColumnRenamed("id", "other"), "other")
    rest = placed(left, "id", "of").join(_sketches(keyed, "id", "a"), "id").join(carried, "id")
    # Two sets that share many keys are compared under the first one that both carry, or under all if they carry none in common.
    first = F.coalesce(F.array_min(F.array_intersect("m.carried", "o.carried")), F.col("m.key")) == F.col("m.key")
    # The sketches are compared within the join, so pairs that cannot match are never made.
    apart = (F.col("of") != F.col("other_of")) & ((F.col("of") == F.col("main")) | (F.col("id") < F.col("other")))
    across = rest.alias("m").join(others.alias("o"), (F.col("m.key") == F.col("o.key")) & apart & first & _may_match("a", "b", percent))
    pairs = across.select(F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")).distinct()
    more = _linked(pairs.join(met.select("low", "high").distinct(), ["low", "high"], "left_anti"), keyed, load, percent)
    if more.isEmpty():
        return groups
    return stored(connected_components(links.unionByName(more), "low", "high"), "groups")
