"""Licence notices against a plain search for every phrase at every word."""

import random
import re

from tessera.llm import licenses


def plain_search(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    found = []
    for label, phrase, _ in licenses.NOTICES:
        key = phrase.split()
        found += [(label, k, licenses.BASE.get(label) == phrase) for k in range(len(words)) if words[k : k + len(key)] == key]
    return len(words), sorted(found)


def test_notices_equal_a_plain_search(spark):
    draw = random.Random(11)
    phrases = [p for notice in licenses.NOTICES for p in notice[1:]]
    words = sorted({w for p in phrases for w in p.split()}) + ["É", "ünder", "x1"]
    # made-up texts: whole notices, their words in any order, and other words between odd marks
    texts = [None, "", " \n", "CC", "by", "cc BY cc by CC-BY", "all rights reserved" * 2, "All  Rights\tReserved. all rights"]
    for _ in range(150):
        parts = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(30))]
        texts.append(draw.choice([" ", "-", ", ", "\n"]).join(p.upper() if draw.random() < 0.3 else p for p in parts))
    rows = [(k, t, "kept", 5) for k, t in enumerate(texts + texts[-3:])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, start int")
    got = licenses.find_notices(documents).collect()
    assert len(got) == len(rows) and all((r.label, r.start) == ("kept", 5) for r in got)
    for r in got:
        assert (r.n_words, sorted((x.label, x.start, x.base) for x in r.notices)) == plain_search(r.text), r.text
    assert licenses.find_notices(documents.limit(0)).collect() == []
