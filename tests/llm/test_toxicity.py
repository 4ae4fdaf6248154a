"""The grammar of toxic clauses: its rules, their composition, and what the model learns from labels."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity

LEXICON = {"grumpol": 1.0, "zwick$": 0.5}  # invented insults


def weigh(clause):
    symbols = toxicity.Symbols(LEXICON)
    return toxicity.clause_weight([symbols[w] for w in clause.split()], toxicity.grammar())


def test_composed_machine_equals_its_rules_one_after_another():
    machine, draw = toxicity.grammar(), random.Random(5)
    for _ in range(300):
        state, states = 0, [0] * len(toxicity.RULES)
        for symbol in draw.choices(toxicity.SYMBOLS[:-1], k=40):
            state, written, factor = machine[state][symbol]
            expected = 1.0
            for k, rule in enumerate(toxicity.RULES):
                states[k], symbol, part = rule[states[k]][symbol]
                expected *= part
            assert (written, factor) == (symbol, pytest.approx(expected))


def test_insults_weigh_more_when_they_address_someone():
    assert weigh("a grumpole") == weigh("two grumpolish words") == 1.0
    assert weigh("zwick") == 0.5 and weigh("zwicker") == 0
    assert weigh("you utter grumpole") == 1.5
    assert weigh("you and six other words before one grumpole") == 1.0


def test_negation_and_reported_speech_weigh_less():
    plain = weigh("you are a grumpole")
    assert weigh("you are not a grumpole") < plain / 2
    assert weigh("she said you are a grumpole") == plain / 2
    assert weigh("she said you are not a grumpole") < weigh("she said you are a grumpole")


@pytest.mark.parametrize("threat", ["i will kill you", "ich werde dich töten", "je vais te frapper", "te voy a matar"])
def test_threats_need_a_target(threat):
    without = " ".join(w for w in threat.split() if w not in ("you", "dich", "te"))
    assert weigh(threat) == toxicity.ATTACK_WEIGHT and weigh(without) == 0
    assert 0 < weigh("he said " + threat) < weigh(threat)
    assert 0 < weigh(threat.replace("kill", "never kill")) <= weigh(threat)


def test_rules_end_with_their_clause():
    features = lambda text: toxicity.clause_features(text, toxicity.Symbols(LEXICON), toxicity.grammar())
    assert features("It is not. You grumpole")[1] == features("It is so. You grumpole")[1]
    assert features(None) == features("") == features("12 !?\n") == [0.0, 0.0, 0.0]


def test_inflected_insults_are_learned_whatever_the_other_columns(spark):
    # made-up texts: toxic ones use many forms of one invented word that others hold now and then in a single form
    ends = ["a", "en", "ish", "um", "ot"]
    clean = [f"plain words number{k} here" + (" vexormin" if k % 5 == 0 else "") for k in range(60)]
    toxic = [f"plain words number{k} here " + " ".join("vexor" + ends[(k + j) % 5] for j in range(4)) for k in range(30)]
    rows = [(i, t, int(i >= 60), "kept", 0.25) for i, t in enumerate(clean + toxic)] + [(90, None, None, None, None), (91, "", None, "kept", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, clauses string, score double")
    model = toxicity.train(documents, documents.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score(documents, model).collect()}
    assert all((got[i].score > 0.5) == (i >= 60) for i in range(90)) and got[90].score == got[91].score < 0.5
    assert got[0].clauses == "kept" and sorted(got[0].asDict()) == ["clauses", "doc_id", "score", "toxic"]
    assert toxicity.score(documents.limit(0), model).collect() == []


def test_without_both_labels_every_score_is_their_share(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for toxic, expected in ((0, 0), (1, 1), (None, 0)):
        model = toxicity.train(documents, documents.select("doc_id", F.lit(toxic).cast("int").alias("toxic")))
        assert [round(r.score) for r in toxicity.score(documents, model).collect()] == [expected] * 2
