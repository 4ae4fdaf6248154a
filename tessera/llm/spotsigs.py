"""SpotSigs fingerprints: chains of content words that follow common words.

Common words such as "the" or "der" stand evenly in running prose and rarely in
menus and other page furniture.  Each one, with the next two content words,
makes a signature, and a document's fingerprint is its set of signatures.
Tables, lists and texts in other languages have stretches without common words; there
every word starts a chain.  What starts a chain depends on the words beside it alone, so
an edit changes the signatures around it and no others.
Similar sets are found within partitions by set length, through the rarest
fifth of each set, and compared by their Jaccard similarity.  All steps are
built-in expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.licenses import words_of
from tessera.llm.setgroups import group_similar
from tessera.llm.tables import sized, stored

#: Common words of English, German, French and Spanish that start a chain and are skipped within one.
ANCHORS = sorted(set((
    "a an and are as at be by for from had has have in is it of on or said that the there this to was were will with "
    "als auf aus bei das dem den der des die ein eine einer für im in ist mit nicht sich und von zu "
    "au aux dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()))

#: After so many words that are all common, or all not, every further one of the kind starts a chain.
STRETCH = 6
#: Set lengths of one partition differ by this factor at most.
BAND = 2.0
#: Documents that are read to find frequent signatures, and in how many of them such a signature stands.
SAMPLED, FREQUENT = 5000, 10
_BITS = (1 << 40) - 1


def signatures(text: Column) -> Column:
    """A text's sorted distinct signatures, as 40-bit numbers.

    A chain starts at a text's first word, at each common word before a content word, and within
    long stretches of only common or only content words at every word.  A text without words,
    null or empty, is one signature of its own characters.
    """
    text = F.coalesce(text, F.lit(""))

    def chains(words: Column, common: Column) -> Column:
        def content(k: Column) -> Column:
            return F.when(~F.get(common, k), F.get(words, k))

        def starts(i: Column) -> Column:
            kind = F.get(common, i)
            stretch = reduce(and_, [F.get(common, i - k) == kind for k in range(1, STRETCH + 1)])
            return (i == 0) | (kind & ~F.get(common, i + 1)) | stretch

        return F.transform(F.filter(F.sequence(F.lit(0), F.size(words) - 1), starts), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.coalesce(*[content(i + k) for k in range(2, 6)], F.get(words, i + 2))).bitwiseAND(_BITS))

    # Words and their kinds are bound to variables, so that they are worked out once for each text.
    kinds = lambda words: F.array(F.transform(words, lambda w: w.isin(ANCHORS)))
    found = F.transform(F.array(words_of(text)), lambda words: F.when(
        F.size(words) > 0, F.transform(kinds(words), lambda common: F.sort_array(F.array_distinct(chains(words, common))))[0]))[0]
    return F.coalesce(found, F.array(F.xxhash64(text).bitwiseAND(_BITS)))


def as_string(signature_set: Column) -> Column:
    """The fingerprint as text: its signatures in order, separated by spaces."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, neither of them empty."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def parity_sketch(items: str) -> Column:
    """Whether an odd number of items falls in each cell of their range; about as many cells as items."""
    words = F.greatest(F.lit(1), F.pow(F.lit(2), F.ceil(F.log2(F.size(items) / 64)))).cast("int")
    return F.transform(F.sequence(F.lit(0), words - 1), lambda w: F.aggregate(
        F.filter(items, lambda x: F.shiftright(x, 6).bitwiseAND(words - 1) == w), F.lit(0).cast("long"),
        lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int")))))


def _frequent(prints: DataFrame) -> list[int]:
    """Signatures that stand in many documents of a bounded sample; they steer cost, not results."""
    share = SAMPLED / max(1, prints.count())
    draw = F.xxhash64(F.lit("frequent signatures"), "id").bitwiseAND((1 << 52) - 1) / float(1 << 52)
    counted = prints.where(draw < share).select(F.explode("items").alias("item")).groupBy("item").count()
    return [r["item"] for r in counted.where(F.col("count") >= FREQUENT).select("item").collect()]


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``node, component`` of every document that has a near copy; the component is its smallest id.

    Documents are linked when at least ``percent`` of the signatures of both are
    shared.  A set can only match sets of similar length, so each one is keyed in
    the partition of its length, and in the next one if it is close to it.  Two
    matching sets share one of their first ``n - percent * n + 1`` signatures in any
    fixed order; here frequent signatures come last, and half as many again are
    sent, so that the most common ones can be given up.  Rows without an id are left out.
    """
    prints = stored(documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), signatures(F.col("text")).alias("items")), "spotsigs")
    common = _frequent(prints)
    n = F.size("items")
    grouped = prints.select("id", F.xxhash64("items").alias("set_hash"), n.alias("n"))
    firsts = grouped.groupBy("set_hash", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(grouped.join(firsts, ["set_hash", "n"]).where("id != first").select("id", "first"), "spotsigs")

    rare = F.filter("items", lambda x: ~x.isin(common)) if common else F.col("items")
    often = F.filter("items", lambda x: x.isin(common)) if common else F.array().cast("array<long>")
    need = n - F.ceil(n * percent / 100).cast("int") + 2
    partition = F.floor(F.log(n.cast("double")) / F.log(F.lit(BAND)))
    reach = F.floor(F.log(n * 100 / percent + 1e-6) / F.log(F.lit(BAND)))
    keys = F.flatten(F.transform(F.sequence(partition, reach), lambda p: F.transform(
        "kept", lambda x: F.xxhash64(p, x).bitwiseAND(-2).bitwiseOR(p % 2))))
    unique = prints.join(sized(copies.select("id")), "id", "left_anti").withColumn("need", need)
    keyed = stored(unique.withColumn("kept", F.slice(F.concat(rare, often), F.lit(1), F.floor(F.col("need") * 1.5).cast("int"))).select(
        "id", n.alias("n"), parity_sketch("items").alias("sketch"), keys.alias("keys"),
        F.transform(F.array(F.lit(0), F.lit(1)), lambda _: F.greatest(F.size("kept") - F.col("need"), F.lit(0))).alias("spare"),
        F.array().cast("array<struct<key: bigint, low: bigint>>").alias("held")), "spotsigs")
    return group_similar(keyed, copies, lambda ids: prints.join(sized(ids), "id"), percent)
