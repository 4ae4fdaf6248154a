"""The operators with production settings over whole tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, centroids, decontaminate, kmergraph, language, licenses, mixing, neighbours, shinglejoin, spotsigs, tokens, toxicity
from tessera.llm.tables import sized, stored
from tessera.session import read_table

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def _held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` rows taught the model nothing."""
    documents = read_table(spark, tables, "documents")
    model = language.train(documents.where(~_held_out()))
    return language.identify(documents.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` rows taught the model nothing."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.train(documents, read_table(spark, tables, "labels").where(~_held_out()))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: all words shared over the sources, which weigh 5, 2, 1 and so on in order of name.

    A mix lists its sources with their weights, so this table is as short as
    such a list and is made on the driver.
    """
    totals = [(r["source"], int(r["n"])) for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    weights = [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(totals))]
    targets = mixing.share_out([n for _, n in totals], weights)
    return sizes.sparkSession.createDataFrame(
        [(s, n, t) for (s, n), t in zip(totals, targets, strict=True)], "source string, source_size long, target double")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    sizes = stored(mixing.count_words(read_table(spark, tables, "documents")), "mix")
    return mixing.mix(sizes, source_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases of every document: how many, where they first and last stand, and which licences they name."""
    found = licenses.find_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda x: x["base"])
    starts = F.transform("bases", lambda x: x["start"])
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda x: x["label"]))), ",")
    return found.withColumn("bases", base).select(
        "doc_id", "n_words", F.size("bases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("bases").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["match"])), F.lit(0.0)).alias("score"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token files, read back: each document's place, length and checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.encode_tokens(spark, read_table(spark, tables, "documents"), vocabulary)


def shingle_components(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by links of at least 90% equal three-word shingles."""
    return shinglejoin.similar_documents(read_table(spark, tables, "documents"), size=3, percent=90)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, how alike they are, and near copies.

    The edited form has its last quarter replaced by the start of the next
    document.  ``class_id`` is the smallest id among a document's near copies.
    """
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    groups = sized(spotsigs.similar_documents(documents))
    n = F.length("text")
    edited = F.concat(F.substr("text", F.lit(1), n - F.floor(n / 4)), F.substr("next_text", F.lit(1), F.floor(n / 4)))
    texts = neighbours.with_next_text(documents).select("doc_id", "text", "next_text", edited.alias("edited"))
    prints = texts.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *[spotsigs.signatures(F.col(c)).alias(name) for c, name in (("text", "own"), ("edited", "changed"), ("next_text", "following"))])
    return prints.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_chars", "edited_sha256", spotsigs.as_string(F.col("own")).alias("fingerprint"), spotsigs.as_string(F.col("changed")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("own"), F.col("changed")).alias("near_edited"), spotsigs.likeness(F.col("own"), F.col("following")).alias("near_next"),
        F.coalesce("component", "doc_id").alias("class_id"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's nearest of 40 centroids after five rounds of k-means, in whole numbers."""
    return centroids.cluster(centroids.integer_vectors(read_table(spark, tables, "embeddings")))


def without_repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without sequences of 13 words that an earlier document has."""
    kept = kmergraph.drop_repeated_words(read_table(spark, tables, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables, "documents")
    return alignment.align_tokenizers(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
