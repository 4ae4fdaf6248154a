"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and returns documents for the
next one; the last returns the token files' index.  ``run`` writes every
result as Parquet and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, mixing, shinglejoin, tokens
from tessera.llm.queries import source_targets
from tessera.llm.tables import sized, stored
from tessera.session import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter.

    If no document has a language to learn from, these are told by their characters alone.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).drop("lang_pred", "score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by five-word shingles that are 80% equal, keep the one with the smallest id.

    Of rows with equal ``doc_id`` and text one stays.  A document without an id takes
    part under a number made from its text, above all usual ids: it goes if a
    near copy has an id, and of near copies without ids one text stays, once.
    """
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    named = docs.withColumn("group_id", F.coalesce(F.col("doc_id").cast("long"), made)).withColumn("text_hash", F.xxhash64("text"))
    groups = shinglejoin.similar_documents(named.select(F.col("group_id").alias("doc_id"), "text"))
    extra = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("group_id")).distinct(), "extra")
    kept = named.join(sized(extra), "group_id", "left_anti")
    repeated = stored(kept.groupBy("group_id", "text_hash").count().where("count > 1").drop("count"), "extra")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    repeated, keys = sized(repeated), ["group_id", "text_hash"]
    once = kept.join(repeated, keys, "left_semi").dropDuplicates(["group_id", "text"])
    return kept.join(repeated, keys, "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, read_table(spark, tables, "benchmark"))


def take_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words.

    A document stands as often as the mix repeats it, up to three times.  Rows of
    equal ``doc_id`` and size are taken alike.  A document without words takes no part in a mix and goes.
    """
    sizes = stored(mixing.count_words(docs), "mix")
    repeats = mixing.mix(sizes, source_targets(sizes)).where("taken > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(F.expr("taken div size")).alias("mix_repeats"))
    planned = docs.join(sized(stored(repeats, "mix")), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return planned.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_repeats"))).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as token files and return each one's place in them."""
    return tokens.encode_tokens(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_readable),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", take_mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "pipeline")
    return docs
