"""The text-corpus operators on small tables that the tests make up, checked against plain Python."""

import itertools
import os
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, licenses, mixing, neighbours, shinglejoin, spotsigs, tokens, toxicity, urllists
from tessera.llm.words import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{k}" for k in range(400)]


def prose(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (5, 60, 100)]
    return [" ".join(base), *near, " ".join(base), None, "", "  \n", "one", "ONE", "two words", "x " * 3000, *(prose(s) for s in range(2, 12))]


def components(sets, percent):
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_shingle_groups_equal_brute_force(spark, texts, size, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shinglejoin.similar_documents(table(spark, texts), size, percent).collect()}
    assert got == {i: (len(sets[i]), c) for i, c in components(sets, percent).items()}


def test_frequent_shingles_are_counted_over_all_documents(spark):
    """Of 12,500 documents, five make a shingle frequent and four do not."""
    text = F.when(F.col("id") % 2500 == 7, "found in five").when(F.col("id") % 3000 == 8, "only in four").otherwise(F.concat(F.lit("w"), "id"))
    documents = spark.range(12_500).where("id != 12008").select(F.col("id").alias("doc_id"), text.alias("text")).unionByName(spark.createDataFrame([(12_500, "alone")], "doc_id long, text string"))
    frequent = shinglejoin.Bands(80, shinglejoin.frequent_shingles(documents, 3))._frequent
    assert [frequent(shingle_set(word_hashes([t])[0], 3)).tolist() for t in (b"found in five", b"only in four", b"w1")] == [[True], [False], [False]]


def test_spotsig_groups_equal_brute_force(spark, texts):
    documents = table(spark, [(t or "").replace("w1", "the ") for t in texts])
    sets = {r.doc_id: set(r.s) for r in documents.select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()}
    found = {r.node: r.component for r in spotsigs.similar_documents(documents).collect()}
    assert {i: found.get(i, i) for i in sets} == components(sets, 80)


def test_texts_without_common_words_are_compared_whole(spark):
    header, rows = "name price stock ", [prose(k, 60) for k in (300, 301)]
    # made-up tables: one header over different rows, then a copy with another first word, and a few common words in a long list
    texts = [header + rows[0], header + rows[1], "title price stock " + rows[0], "the list " + prose(302, 200), "the list " + prose(303, 200)]
    sets = {r.doc_id: set(r.s) for r in table(spark, texts).select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()}
    like = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert like(0, 1) < 0.1 and like(3, 4) < 0.1 and like(0, 2) > 0.9
    assert {r.node: r.component for r in spotsigs.similar_documents(table(spark, texts)).collect() if r.node != r.component} == {2: 0}


def test_an_edit_changes_few_signatures(spark):
    # made-up texts with no, few and many common words, each also with three words added somewhere
    pairs = []
    for k, share in enumerate((0, 0, 0.02, 0.03, 0.05, 0.05, 0.1, 0.1, 0.3, 1)):
        rng = np.random.default_rng(400 + k)
        words = [str(rng.choice(["the", "of", "und", "la"] if rng.random() < share else WORDS)) for _ in range(110)]
        at = int(rng.integers(0, 110))
        pairs += [" ".join(words), " ".join([*words[:at], "the", "added", "words", *words[at:]])]
    sets = [set(r.s) for r in table(spark, pairs).orderBy("doc_id").select(spotsigs.signatures(F.col("text")).alias("s")).collect()]
    assert min(likeness := [len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True)]) > 0.8, likeness


def test_next_text_wraps_around(spark):
    rows = spark.createDataFrame([(7, "c"), (-3, "a"), (5, None)], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in neighbours.with_next_text(rows).collect()}
    assert got == {-3: "", 5: "c", 7: "a"}


def test_licence_places(spark):
    texts = ["All rights reserved. Licensed under CC BY-NC 4.0; cc by", "by cc", None, "", "the GNU General Public License, version 3"]
    got = [[(x.label, x.start) for x in r.notices if x.base] for r in licenses.find_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert [sorted(x) for x in got] == [[("cc-by", 5), ("cc-by", 10), ("reserved", 0)], [], [], [], [("gpl", 2)]]


def test_leaks_need_four_fifths_of_an_item(spark):
    item = prose(50, 40)
    part = " ".join(item.split()[:20])
    documents = table(spark, [prose(51, 3000) + " " + item + " " + prose(52), part + " " + prose(53), None, "", item.upper()])
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()} == {(0, 1), (4, 1)}
    assert {r.doc_id for r in decontaminate.drop_leaking(documents, benchmark).collect()} == {1, 2, 3}
    assert decontaminate.drop_leaking(documents, benchmark.limit(0)).count() == 5


def test_fit_counts_meets_the_budget():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = np.unique(rng.integers(1, 40, 8))
        counts = rng.integers(1, 5, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        picks = mixing.fit_counts(lengths, counts, budget)
        assert (picks >= 0).all() and (picks <= counts).all() and budget - 40 < (picks * lengths).sum() <= budget


def test_shares_stop_at_three_times_the_size():
    assert mixing.share_out([10, 100, 0], [5, 2, 1]) == [30, 80, 0]


def test_language_and_toxicity_learn_from_labels(spark):
    # made-up texts: two alphabets, and one invented insult
    known = table(spark, ["abc abd " * 20] * 5).unionByName(table(spark, ["xyz xzz " * 20] * 5, lang="xx"))
    model = language.train(known)
    got = language.identify(table(spark, ["abd abc", "xzz", None, "", "12 !"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "xx", "und", "und", "und"]
    assert language.train(known.limit(0)).languages == []
    documents = table(spark, [prose(k) + (" you grumpole" * 3 if k % 2 else "") for k in range(60)] + [None])
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 40")
    scores = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.train(documents, labels)).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(60)) and 0 <= scores[60] < 0.5


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a test, isn't it?", None, "", "Ünïcode x́ \x01 42", "<|endoftext|> end", "a" * 5000]
    encode, start = Tokenizer.from_file(path), 0
    got = tokens.encode_tokens(spark, table(spark, texts), path).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_known_words_are_encoded_once(monkeypatch):
    text, _ = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(tokens, "_KNOWN", 5)
    encoder, asked = tokens.WordEncoder(text), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    first = encoder.encode(pa.array(["one two three", "two four"]))[0].tolist()
    asked.clear()
    assert encoder.encode(pa.array(["one two three", "two four"]))[0].tolist() == first and not asked
    for words in ("five six one", "\x01 two", "one five", ""):
        assert [encoder.encode(pa.array([words]))[0].tolist()] == encode([words])


def test_captures_follow_the_list_of_their_day(spark):
    day = lambda d: datetime(2025, 1, d)
    entries = spark.createDataFrame([("bad.example", "spam", day(2), True), ("bad.example", "spam", day(5), False), (None, "x", day(1), True)],
                                    "pattern string, category string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://a.bad.example/x", day(1)), (2, "http://a.BAD.example:80/x", day(2)), (3, "https://bad.example", day(5)), (4, None, day(3)), (5, "http://notbad.example/", day(3))],
                                     "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in urllists.judge_captures(captures, entries).where("blocked").collect()} == {2}


def test_captures_match_every_beginning_of_their_path(spark):
    day = datetime(2025, 1, 1)
    # made-up list and captures
    listed = ["a.example/x/y", "b.example/x/y/z.html", "c.example/p?id=1", "D.example/x/y/", "e.example"]
    entries = spark.createDataFrame([(p, "spam", day, True) for p in listed], "pattern string, category string, changed_at timestamp, listed boolean")
    urls = {"http://a.example/x/y/z": "a.example/x/y", "http://a.example/x/yy": None, "http://a.example/x": None, "https://b.example/X/y/z.html?q#f": "b.example/x/y/z.html",
            "http://c.example/p?id=1#top": "c.example/p?id=1", "http://c.example/p?id=2": None, "http://d.example/x/y": "d.example/x/y", "http://www.e.example/": "e.example"}
    captures = spark.createDataFrame([(u, day) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.matched for r in urllists.judge_captures(captures, entries).collect()} == urls


def test_pipeline_keeps_clean_documents(spark, texts):
    import corpus_pipeline as steps

    documents = table(spark, texts)
    readable = steps.keep_readable(spark, documents, "")
    assert readable.columns == documents.columns and {r.doc_id for r in readable.collect()} == set(range(len(texts))) - {5, 6, 7}
    kept = {r.doc_id for r in steps.keep_one_of_each_group(spark, readable, "").collect()}
    assert kept == set(range(len(texts))) - {1, 2, 3, 4, 5, 6, 7, 9}
    mixed = steps.take_mix(spark, readable, "")
    assert mixed.columns == documents.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    import corpus_pipeline as steps

    documents = table(spark, [prose(1), None, "", "12 !", "\u00fc", "\u6587"], lang=None)
    assert {r.doc_id for r in steps.keep_readable(spark, documents, "").collect()} == {0, 4, 5}


def test_pipeline_keeps_one_of_repeated_rows_and_of_copies_without_id(spark):
    import corpus_pipeline as steps

    near = prose(2).replace(prose(2).split()[0], "changed", 1)
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(3)), (2, prose(2)), (None, near), (None, prose(4)), (None, prose(4)), (None, prose(5))]
    documents = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = steps.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, prose(1)), (1, prose(3)), (2, prose(2)), (0, prose(4)), (0, prose(5))])
