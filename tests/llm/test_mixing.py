"""The weighted mix: its sizes and targets against plain Python, and what it takes from each document."""

import random
from collections import defaultdict

from tessera.llm import mixing, queries


def plain_targets(totals, weights):
    """Share all words by weight; a source stops at three times its size and the excess goes to the others."""
    target, open_ = dict.fromkeys(totals, 0.0), {s for s, n in totals.items() if n}
    left = float(sum(totals.values()))
    while open_:
        shares = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if shares[s] > 3 * totals[s]}
        for s in full or open_:
            target[s] = 3.0 * totals[s] if full else shares[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(7)
    # made-up documents: a large source, a small one that is used up, one without words, and rows without source or text
    sources = ["big"] * 200 + ["a"] * 12 + ["none"] * 3 + [None] * 60
    texts = ["" if s == "none" else " \t".join(["w"] * draw.randrange(1, 60)) for s in sources]
    texts[5] = None
    rows = [(k, t, s) for k, (t, s) in enumerate(zip(texts, sources, strict=True))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def take():
        sizes = mixing.count_words(documents)
        return {r.doc_id: r for r in mixing.mix(sizes, queries.source_targets(sizes)).collect()}

    got, totals, taken = take(), defaultdict(int), defaultdict(int)
    assert len(got) == len(rows)
    for k, text, source in rows:
        assert got[k].size == len((text or "").split()) and 0 <= got[k].taken <= 3 * got[k].size
        totals[source] += got[k].size
        taken[source] += got[k].taken
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    target = plain_targets(totals, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)})
    for k, _, source in rows:
        assert got[k].source_size == totals[source] and abs(got[k].target - target[source]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 2 for s in totals), (taken, target)
    assert {k: r.taken for k, r in take().items()} == {k: r.taken for k, r in got.items()}
