"""Language identification: multinomial naive Bayes over hashed character n-grams.

``train`` counts the n-grams of a bounded sample of labelled documents with
Spark; ``identify`` broadcasts the log-probability matrix (languages x
buckets) and scores whole texts in numpy, one sum for each text and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.tables import sliced
from tessera.llm.words import mix

BITS = 16
GRAMS = (1, 2, 3)
UNDETERMINED = "und"
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log probabilities of each bucket (one row a language)."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket of every n-gram of the text, in blocks of bounded size that overlap by the longest n-gram."""
    step, most = _BLOCK, max(GRAMS)
    for at in range(0, len(text), step):
        last = at + step >= len(text)
        chars = np.frombuffer(text[at : at + step + most - 1].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        for n in GRAMS:
            size = len(chars) - n + 1 if last else step
            if size <= 0:
                continue
            grams = np.full(size, n, np.uint64)
            for k in range(n):
                grams = grams * np.uint64(0x110001) + chars[k : k + size]
            yield (mix(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def _count_grams(batches):
    """Counts of each language's buckets in a batch of labelled texts."""
    for batch in sliced(batches):
        counts: dict[str, np.ndarray] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            row = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
            for part in _buckets(text.lower()):
                row += np.bincount(part, minlength=1 << BITS)
        for lang, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at, "n": row[at]})


def train(labelled: DataFrame, documents_per_language: int = 2000) -> LanguageModel:
    """Fit on at most about ``documents_per_language`` rows of each language.

    ``labelled`` holds ``doc_id, text, lang``.  Rows with a null in any of them
    are left out.  The sample is decided by a hash of the document's id, so a
    rerun fits the same model.  Without labelled rows the model has no language.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BITS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)])[F.col("lang")]
    draw = F.xxhash64(F.lit("language sample"), "doc_id").bitwiseAND((1 << 52) - 1) / float(1 << 52)
    grams = rows.where(draw < share).mapInArrow(_count_grams, "lang string, bucket long, n long")
    table = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.full((len(languages), 1 << BITS), 0.1)
    np.add.at(counts, (table["lang"].map(languages.index).to_numpy(int), table["bucket"].to_numpy(int)), table["n"].to_numpy())
    weights = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[x] / total for x in languages]), weights.astype(np.float32))


def classify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of one text and its posterior probability."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    scores = model.priors.copy()
    for part in _buckets(text.lower()):
        for k, row in enumerate(model.weights):
            scores[k] += row[part].sum(dtype=np.float64)
    best = int(np.argmax(scores))
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``, from the whole of ``text``.

    A null text, and one without any letter, is ``und`` with score 0.  Columns
    of the input with these two names are replaced; all others are kept.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.weights))

    def score(batches):
        learned = LanguageModel(*shared.value)
        for batch in sliced(batches):
            found = [classify(text, learned) for text in batch.column("text").to_pylist()]
            columns = [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(score, StructType([*kept.schema.fields, *added]))
