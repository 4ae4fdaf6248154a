"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon of insult stems is learned from labelled documents.  It and a few
word lists turn each word into a symbol.  Small weighted transducers, one for
each rule of the grammar (a person addressed, a threat with its target, a
negation, reported speech), read these symbols and pass them on, changed and
reweighted.  They are composed into a single machine, which then reads every
clause that holds an insult or a threat.  A logistic model turns a document's
clause weights into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from tessera.llm.tables import sliced

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;\n]+")
STEMS = range(4, 9)

#: What a word can be to the grammar.  ATTACK is written by the machines alone: a threat that has found its target.
OTHER, TARGET, OBJECT, NEGATION, REPORT, THREAT, INSULT, ATTACK = SYMBOLS = range(8)

#: Words of each kind in English, German, French and Spanish.
WORDS = {
    # a person addressed
    TARGET: "you your yours du dein deine ihr tu ton ta votre usted tú tu ustedes",
    # the same as an object, which may stand before its verb
    OBJECT: "dich dir euch te toi vous ti os",
    NEGATION: "not never no nobody without nicht kein keine keinen nie niemals pas jamais aucun aucune sans nunca jamás ningún ninguna sin",
    # verbs that report what someone else said
    REPORT: "said says wrote called calls quoted claimed sagte sagt schrieb nannte zitierte disait dit écrivait appelait citait dijo dice escribió llamó citó",
    # verbs that threaten
    THREAT: "kill hurt destroy beat burn shoot stab strangle murder töten umbringen verletzen schlagen verprügeln erschießen tuer frapper détruire brûler égorger matar herir golpear quemar destruir",
}
KINDS = {word: kind for kind, words in WORDS.items() for word in words.split()}

#: A transducer: for each state and symbol read, the next state, the symbol written and a factor on its weight.  State 0 is the start.
Machine = list[list[tuple[int, int, float]]]


def window(openers: Collection[int], reach: int, changed: Collection[int], factor: float = 1.0, written: int | None = None) -> Machine:
    """The machine that changes symbols in the ``reach`` words after an opener.

    Symbols in ``changed`` get the factor there, or are written as ``written``,
    which closes the window.  Its state is the number of words still in reach.
    """
    machine = []
    for left in range(reach + 1):
        row = []
        for symbol in SYMBOLS:
            hit = left > 0 and symbol in changed
            after = reach if symbol in openers else 0 if hit and written is not None else max(left - 1, 0)
            row.append((after, written if hit and written is not None else symbol, factor if hit else 1.0))
        machine.append(row)
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that does what ``second`` does with the symbols that ``first`` writes."""
    numbers, pairs, machine = {(0, 0): 0}, [(0, 0)], []
    for a, b in pairs:  # grows as new pairs of states are reached
        row = []
        for symbol in SYMBOLS:
            next_a, middle, factor_a = first[a][symbol]
            next_b, written, factor_b = second[b][middle]
            pair = next_a, next_b
            if pair not in numbers:
                numbers[pair] = len(pairs)
                pairs.append(pair)
            row.append((numbers[pair], written, factor_a * factor_b))
        machine.append(row)
    return machine


#: The rules in the order in which they read a clause.
RULES = [
    window({TARGET, OBJECT}, 6, {INSULT}, factor=1.5),
    window({THREAT}, 4, {TARGET, OBJECT}, written=ATTACK),
    window({OBJECT}, 4, {THREAT}, written=ATTACK),
    window({NEGATION}, 3, {INSULT, ATTACK}, factor=0.4),
    window({REPORT}, 10, {INSULT, ATTACK}, factor=0.5),
]
ATTACK_WEIGHT = 2.0


def grammar() -> Machine:
    """All rules as a single machine."""
    return reduce(compose, RULES)


class Symbols(dict):
    """Each word's symbol and its weight as an insult, worked out when first asked for.

    A word weighs as much as its heaviest stem (its first 4 to 8 letters, or
    all of it and an end mark).  ``marked`` holds the words that can match.
    """

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.marked = lexicon, set()

    def __missing__(self, word: str) -> tuple[int, float]:
        stems = [word + "$", *(word[:k] for k in STEMS if k <= len(word))]
        weight = max(self.lexicon.get(s, 0.0) for s in stems)
        self[word] = found = (INSULT, weight) if weight else (KINDS.get(word, OTHER), 0.0)
        if found[0] in (INSULT, THREAT):
            self.marked.add(word)
        return found


def clause_weight(words: list[tuple[int, float]], machine: Machine) -> float:
    """The summed weight of the insults and attacks that the machine writes for a clause."""
    total, state = 0.0, 0
    for symbol, weight in words:
        state, written, factor = machine[state][symbol]
        if written == INSULT:
            total += weight * factor
        elif written == ATTACK:
            total += ATTACK_WEIGHT * factor
    return total


def clause_features(text: str | None, symbols: Symbols, machine: Machine) -> list[float]:
    """Weight of a document's matched clauses: for each hundred words, in all, and the largest one."""
    n, found = 0, [0.0]
    for clause in CLAUSE.split((text or "").lower()):
        words = WORD.findall(clause)
        n += len(words)
        read = [symbols[word] for word in words]
        if not symbols.marked.isdisjoint(words):
            found.append(clause_weight(read, machine))
    total = sum(found)
    return [float(np.log1p(100 * total / (n + 20))), float(np.log1p(total)), float(np.log1p(max(found)))]


def _count_stems(batches):
    """For each stem: how many toxic and other documents of a batch hold it, and how many different words of theirs have it."""
    for batch in batches:
        words, documents = (Counter(), Counter()), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            own = {w for w in WORD.findall((text or "").lower()) if len(w) > 3}
            stems = [s for w in own for s in (w + "$", *(w[:k] for k in STEMS if k <= len(w)))]
            words[toxic].update(stems)
            if toxic:
                documents.update(set(stems))
        stems = sorted(words[0].keys() | words[1].keys())
        counts = {"clean": words[0], "toxic": words[1], "documents": documents}
        yield pa.record_batch({"stem": pa.array(stems, pa.string())} | {name: pa.array([c[s] for s in stems], pa.int64()) for name, c in counts.items()})


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, and the logistic model over clause features."""

    lexicon: dict[str, float]
    coefficients: list[float]
    intercept: float


def _with_reading(documents: DataFrame, lexicon: dict[str, float], name: str, kind: DataType, finish) -> DataFrame:
    """Replace ``text`` by the column ``name``: ``finish`` of its clause features."""
    shared = documents.sparkSession.sparkContext.broadcast((lexicon, grammar()))

    def measure(batches):
        lexicon, machine = shared.value
        for batch in sliced(batches):
            symbols = Symbols(lexicon)
            found = [finish(clause_features(text, symbols, machine)) for text in batch.column("text").to_pylist()]
            kept = [k for k, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(found, out)], [*(batch.schema.names[k] for k in kept), name])

    out = pa.list_(pa.float64()) if isinstance(kind, ArrayType) else pa.float64()
    return documents.mapInArrow(measure, StructType([*documents.drop("text").schema.fields, StructField(name, kind)]))


def train(documents: DataFrame, labels: DataFrame, most: int = 2500, least_share: float = 0.01, ratio: float = 8.0) -> ToxicityModel:
    """Learn stems and weights from about ``most`` toxic and ``most`` other labelled documents.

    ``labels`` holds ``doc_id, toxic``; rows with a null are left out.  The sample
    follows a hash of the ids.  Equal texts count once, so that a text with
    many copies teaches no words of its own.  A stem enters the lexicon when it
    occurs in ``least_share`` of the toxic documents and toxic documents hold
    ``ratio`` times as many different words with it as others do, so that an
    inflected insult counts by all its forms.  Without both labels every score
    is the share of toxic rows.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna().where("toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, [0.0] * 3, 20.0 if 1 in sizes else -20.0)
    draw = F.xxhash64(F.lit("toxicity sample"), "doc_id").bitwiseAND((1 << 52) - 1) / float(1 << 52)
    wanted = labels.where(draw < F.when(F.col("toxic") == 1, most / sizes[1]).otherwise(most / sizes[0]))
    sample = documents.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").dropDuplicates(["text"]).select("text", "toxic").persist()
    try:
        n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        counts = ["clean", "toxic", "documents"]
        seen = sample.mapInArrow(_count_stems, "stem string, clean long, toxic long, documents long").groupBy("stem").agg(*[F.sum(c).alias(c) for c in counts])
        lift = (F.col("toxic") + 0.5) / (n.get(1, 0) + 1) / ((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
        stems = seen.where((F.col("documents") >= max(3, least_share * n.get(1, 0))) & (lift >= ratio))
        lexicon = {r["stem"]: r["weight"] for r in stems.select("stem", (F.log(lift) / 4).alias("weight")).collect()}
        features = _with_reading(sample, lexicon, "clauses", ArrayType(DoubleType()), list).select(
            array_to_vector("clauses").alias("features"), F.col("toxic").alias("label"),
            F.when(F.col("toxic") == 1, sizes[1] / n.get(1, 1)).otherwise(sizes[0] / n.get(0, 1)).alias("weight"))
        fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(features)
    finally:
        sample.unpersist()
    return ToxicityModel(lexicon, [float(x) for x in fitted.coefficients], float(fitted.intercept))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) from the whole of ``text``, which is dropped; a null text counts as empty.

    A column ``score`` of the input is replaced; all others stay as they are.
    """
    coefficients, intercept = model.coefficients, model.intercept

    def probability(features: list[float]) -> float:
        return 1 / (1 + exp(-intercept - sum(c * x for c, x in zip(coefficients, features, strict=True))))

    return _with_reading(documents.drop("score"), model.lexicon, "score", DoubleType(), probability)
