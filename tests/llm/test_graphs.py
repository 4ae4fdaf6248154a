"""Repeated word sequences, tokenizer alignment and centroids on small tables, against plain Python."""

import hashlib
import os
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import alignment, centroids, decontaminate, kmergraph, words

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = [f"w{k}" for k in range(300)]


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(NAMES, n))


def without_repeats(rows, size=13):
    """Kept text, words and removed words of each row, by comparing all windows."""
    rows = [(i, t, SPACES.findall(t or "")) for i, t in rows]
    order, first = lambda i: float("inf") if i is None else i, {}
    for i, _, w in rows:
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(first.get(key, float("inf")), order(i))
    found = []
    for i, t, w in rows:
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < order(i) for j in range(size)}
        found.append((i, None if t is None else " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    a, b, shared = prose(1), prose(2), prose(3, 20)
    return [
        (5, a), (3, b), (9, f"{prose(4)} {shared} {prose(5)}"), (7, f"{shared}\n{prose(6, 3)} {shared}"), (8, " ".join(shared.split()[:13])),
        (10, " ".join(shared.split()[:12])), (11, a), (11, a), (12, a.upper()), (-4, f"{prose(7)} {' '.join(b.split()[20:45])}"), (20, None), (21, ""), (22, " \n"),
        (23, "x " * 500), (24, "x " * 40), (11, f"other {a}"), (None, a), (None, prose(8)), (30, prose(8)), (31, " ".join(a.split())), (32, f"{a}  {b}"),
    ]


def test_repeated_sequences_equal_brute_force(spark, rows):
    documents = spark.createDataFrame([(i, t, 1, "kept") for i, t in rows], "doc_id long, text string, n_words int, spans string").repartition(3)
    got = kmergraph.drop_repeated_words(documents)
    assert got.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()), key=repr) == without_repeats(rows)
    assert {r.spans for r in got.collect()} == {"kept"}


def test_repeated_sequences_of_an_empty_table(spark):
    assert kmergraph.drop_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_kept_words_do_not_depend_on_blocks():
    text, spans = prose(1).encode(), [{"start": 3, "windows": 0b101}, {"start": 30, "windows": 1}]
    assert len({kmergraph.kept_words(text, spans, 13, block) for block in (5, 64, 1 << 20)}) == 1


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = [None, b"", b" a", b"x" * 300, prose(1).encode(), b"Abc abc\tABC ", "é ü".encode()]
    whole, bounds = words.word_hashes(texts)
    monkeypatch.setattr(words, "BLOCK", 17)
    cut, same = words.word_hashes(texts)
    assert (whole == cut).all() and (bounds == same).all()
    assert len(set(whole[bounds[5] : bounds[6]].tolist())) == 1 and len(set(words.word_hashes([texts[5]], fold=False)[0].tolist())) == 3


def brute_alignment(aligner, texts):
    """Facts of each text by walking both token lists side by side."""
    found, counts = [], Counter()
    for text in texts:
        ids = (aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)) if text else ([], [])
        raw = [b"".join(table[i] for i in some) for table, some in zip((aligner.bytes_a, aligner.bytes_b), ids, strict=True)]
        if not text or raw != [(" " + text).encode()] * 2:
            found.append(None)
            continue
        ends = [np.cumsum([len(table[i]) for i in some]).tolist() for table, some in zip((aligner.bytes_a, aligner.bytes_b), ids, strict=True)]
        spans = [list(zip([0, *e], e, some, strict=False)) for e, some in zip(ends, ids, strict=True)]
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in spans) for lo, hi in zip([0, *cuts], cuts, strict=False)]
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("common", [alignment.COMMON, 10])
def test_alignment_equals_brute_force(spark, tokenizer_files, common):
    texts = [
        None, "", " ", "The tokenizers disagree, unbelievably!", " leading  and double  spaces ", "tabs\tand\n\nlines\r\n", "zażółć gęślą jaźń 東京都 🙂🙂", "a▁b c", "a▁ b",
        "<|endoftext|> and <s> </s> are plain here", "it's we'll x y 　z", "The tokenizers disagree, unbelievably!", "word " * 300, "é ́x", "\x00 \x1c y", "trailing "]
    with open(tokenizer_files[0], encoding="utf-8") as a, open(tokenizer_files[1], "rb") as b:
        files = a.read(), b.read()
    aligned = alignment.align_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *files)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in alignment.score_links(aligned, common).collect()}
    want = brute_alignment(alignment.Aligner(*files), texts)
    assert got == dict(enumerate(want)) and want[8][0] == 0 < want[3][0]


@pytest.mark.parametrize(("narrow", "size"), [(True, 4), (False, 8)])
def test_packed_links_are_read_back(narrow, size):
    ids = [(0, 0), (65_535, 1), (2, 65_535), (49_999, 31_999)] + [(70_000, 90_000)] * (not narrow)
    pairs = np.array([a << 32 | b for a, b in ids], np.uint64)
    packed = [alignment.pack_links(pairs[:1], narrow), b"", alignment.pack_links(pairs[1:], narrow)]
    assert len(b"".join(packed)) == size * len(pairs)
    batch = pa.record_batch({"links": pa.array(packed, pa.binary()), "n_links": [1, 0, len(pairs) - 1]})
    assert alignment.unpack_links(batch).tolist() == pairs.tolist()


def test_alignment_of_an_empty_table(spark, tokenizer_files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files).collect() == []


def test_group_links_join_all_tokens_between_common_ends():
    ends_a, ends_b = np.array([2, 5, 6, 9]), np.array([3, 5, 9])
    assert [tuple(map(int, x)) for x in zip(*alignment.overlap_links(ends_a, ends_b), strict=True)] == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2)]
    assert [tuple(map(int, x)) for x in zip(*alignment.group_links(ends_a, ends_b), strict=True)] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (3, 2)]


@pytest.mark.parametrize("count", [1, 7, 40])
def test_nearest_centroid_equals_full_search(count):
    rng = np.random.default_rng(count)
    points, centers = rng.integers(-40, 40, (3000, 8)), rng.integers(-40, 40, (count, 8))
    centers[count // 2] = centers[0]  # a tie for every vector near it
    points[:count] = centers
    every = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
    number, distance = centroids.nearest(points, centers)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, rng.normal(size=4).round(3).tolist()) for k in range(60)]
    odd = [(100, None), (101, [1.0]), (102, [1.0, None, 1.0, 1.0]), (103, [float("nan")] * 4), (104, [float("inf")] * 4), (5, vectors[5][1]), (None, [0.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = centroids.cluster(centroids.integer_vectors(table, size=4), clusters=5, rounds=3).collect()
    points = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*vectors, odd[-1]]}
    ids = [*points, 5]
    order = sorted((i for i in ids if i is not None), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centers, data = np.array([points[i] for i in order[:5]]), np.array([points[i] for i in ids])
    for _ in range(4):
        every = ((data[:, None] - centers[None]) ** 2).sum(axis=2)
        number, last = every.argmin(axis=1), centers
        centers = np.array([data[number == k].sum(axis=0) // (number == k).sum() if (number == k).any() else centers[k] for k in range(5)])
    want = sorted(((i, int(k), int(d), int(every.min(axis=1).sum())) for i, k, d in zip(ids, number, every.min(axis=1), strict=True)), key=repr)
    assert sorted(((r.vec_id, r.cluster, r.distance, r.inertia) for r in got), key=repr) == want
    assert {r.centroid_sha256 for r in got} <= {hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last.tolist()}


def test_clusters_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(centroids.integer_vectors(empty)).collect() == []


def test_short_benchmark_items_are_found_as_they_stand(spark):
    documents = spark.createDataFrame([(1, "so the quick, Brown fox ran"), (2, "quick the brown fox"), (3, "brown"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Quick brown fox"), (8, "ran off"), (9, " "), (10, "the quick brown fox")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.containment) for r in decontaminate.find_leaks(documents, items).collect()} == {(1, 7, 1.0), (1, 10, 1.0)}


SCRIPT = """
import os, sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
from tessera.llm import alignment, decontaminate, kmergraph, language, shinglejoin, tokens, toxicity
docs = spark.createDataFrame([(k, "some words of text number %d here" % k, "en") for k in range(5)], "doc_id long, text string, lang string")
items = docs.selectExpr("doc_id as item_id", "text")
a, b, c = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
results = [decontaminate.find_leaks(docs, items), shinglejoin.similar_documents(docs), language.identify(docs, language.train(docs)),
           tokens.encode_tokens(spark, docs, a), kmergraph.drop_repeated_words(docs), alignment.align_tokenizers(docs, b, c),
           toxicity.score(docs, toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")))]
print("ROWS", [r.count() for r in results])
spark.stop()
"""


def test_operators_reach_workers_that_lack_the_package(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "ROWS [5, 5, 5, 5, 5, 5, 5]" in out.stdout, out.stderr[-3000:]
