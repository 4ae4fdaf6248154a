"""Alignment of two tokenizers over the same texts, by sparse incidence matrices.

Each tokenizer gives a matrix of tokens by bytes.  The product of one with the
transpose of the other links every two tokens that share a byte.  Bytes where
both end a token cut the text into groups, and the product of the two matrices
of tokens by groups links all tokens that share a group.  Matrices are in
compressed sparse row form, and products are made row by row, as Gustavson does.

Neither tokenizer joins anything across a single space between two other
characters, so both tokenize a text word by word, and each distinct word is
aligned once for many texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import sliced, stored

#: A single space between two characters that are no white space.
_CUT = re.compile(r" (?<=\S.)(?=\S)", re.S)
#: Characters that are worked on at once, words that are remembered, and words that are tokenized as one text.
_BLOCK, _KNOWN, _JOINED = 1 << 18, 100_000, 200
#: Pairs of ids whose counts are broadcast (24 MB); rarer pairs are joined.
COMMON = 2_000_000
FACTS = ["n_a", "n_b", "n_groups", "n_links"]


class Csr:
    """A 0/1 matrix in compressed sparse row form: the columns of row ``i`` are ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray):
        self.starts, self.columns = starts, columns

    def times(self, other: Csr) -> Csr:
        """The pattern of the product: a row holds the union of the other's rows that its columns name, in order."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - other.starts[self.columns], sizes)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(other.columns.max(initial=0)) + 1
        rows, columns = np.divmod(np.unique(rows * width + other.columns[at]), width)
        return Csr(np.searchsorted(rows, np.arange(len(self.starts))), columns)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(ends: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that follow one another and end at ``ends``."""
    return Csr(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))


def transposed_incidence(ends: np.ndarray) -> Csr:
    """Bytes by tokens: each byte lies in one token."""
    sizes = np.diff(ends, prepend=0)
    return Csr(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(ends)), sizes))


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens of A and B that share a byte."""
    product = incidence(ends_a).times(transposed_incidence(ends_b))
    return product.rows(), product.columns


def group_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens of A and B that lie between the same two common ends."""
    cuts = np.intersect1d(ends_a, ends_b)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    product = Csr(np.arange(len(ends_a) + 1), group_a).times(Csr(np.searchsorted(group_b, np.arange(len(cuts) + 1)), np.arange(len(ends_b))))
    return product.rows(), product.columns


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Aligns a byte-level tokenizer (A, JSON text) with a SentencePiece model (B, its bytes)."""

    def __init__(self, tokenizer: str, model: bytes):
        import os

        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        chars = _byte_level()
        names = {i: name for name, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [bytes(chars.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.facts, self.links, self.starts = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """Ids of both tokenizers for each text, which begins with a space, and whether both give back its bytes."""
        found = zip(texts, self.a.encode_batch_fast(texts, add_special_tokens=False), self.b.encode([t[1:] for t in texts], num_threads=1), strict=True)
        for text, a, b in found:
            raw = text.encode()
            yield a.ids, b, b"".join(map(self.bytes_a.__getitem__, a.ids)) == raw == b"".join(map(self.bytes_b.__getitem__, b))

    def _learn(self, words: list[str]) -> None:
        """Align new words, many in one text; words that begin or end with more white space are tokenized alone."""
        apart = [w for w in words if w[1:2].isspace() or w[-1].isspace()]
        plain = sorted(set(words).difference(apart))
        parts = [plain[k : k + _JOINED] for k in range(0, len(plain), _JOINED)]
        done, alone = [], apart
        for part, (a, b, same) in zip(parts, self._encode(["".join(p) for p in parts]), strict=True):
            if same:
                done.append((part, a, b))
            else:
                alone = alone + part
        bad = []
        for word, (a, b, same) in zip(alone, self._encode(alone), strict=True):
            if same:
                done.append(([word], a, b))
            else:
                bad.append(word)
        good = [w for part, _, _ in done for w in part]
        if good:
            self._add(good, *(np.concatenate([np.array(d[k], np.int64) for d in done]) for k in (1, 2)))
        for word in bad:
            self.known[word] = len(self.groups)
            self.groups.append(None)
        self.facts = np.concatenate([self.facts, np.zeros((len(bad), 4), np.int64)])
        self.starts = np.append(self.starts, np.full(len(bad), self.starts[-1]))

    def _add(self, words: list[str], ids_a: np.ndarray, ids_b: np.ndarray) -> None:
        """Cut the alignment of words that follow one another into that of each word."""
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = np.intersect1d(ends_a, ends_b)
        row, column = overlap_links(ends_a, ends_b)
        of = lambda at, of_ends: np.searchsorted(of_ends, at, side="right")
        last = [of(ends, x) for x in (ends_a, ends_b, cuts)]
        links = np.searchsorted(ends_a[row], ends, side="right")
        self.facts = np.concatenate([self.facts, np.stack([np.diff(x, prepend=0) for x in (*last, links)], axis=1)])
        self.links = np.concatenate([self.links, ids_a[row].astype(np.uint64) << np.uint64(32) | ids_b[column].astype(np.uint64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + links])
        names_a, names_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        to_a, to_b = of(cuts, ends_a).tolist(), of(cuts, ends_b).tolist()
        groups = [",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m]) for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b, strict=False)]
        for word, i, j in zip(words, [0, *last[2].tolist()], last[2].tolist(), strict=False):
            self.known[word] = len(self.groups)
            self.groups.append(";".join(groups[i:j]))

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, bytes, np.ndarray]]:
        """``(text's position, facts, groups, links)`` of a part of a text, in order; groups are None if the text can't be aligned."""
        waiting, size = [], 0
        for i, text in enumerate(texts):
            at = 0
            while text and at < len(text):
                cut = _CUT.search(text, at + _BLOCK) if len(text) > at + _BLOCK else None
                end = cut.start() if cut else len(text)
                waiting.append((i, [" " + w for w in _CUT.split(text[at:end])]))
                size, at = size + end - at, end + 1
                if size >= _BLOCK:
                    yield from self._look_up(waiting)
                    waiting, size = [], 0
        yield from self._look_up(waiting)

    def _look_up(self, waiting: list[tuple[int, list[str]]]) -> Iterator[tuple[int, np.ndarray, bytes | None, np.ndarray]]:
        words = set().union(*(w for _, w in waiting))
        new = words.difference(self.known)
        if len(self.known) + len(new) > _KNOWN:
            self._forget()
            new = words
        if new:
            self._learn(list(new))
        for i, parts in waiting:
            code = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            groups = list(map(self.groups.__getitem__, code.tolist()))
            if None in groups:
                yield i, np.zeros(4, np.int64), None, self.links[:0]
                continue
            sizes = self.facts[code, 3]
            ends = np.cumsum(sizes)
            yield i, self.facts[code].sum(axis=0), ";".join(groups).encode(), self.links[np.arange(ends[-1]) + np.repeat(self.starts[code] - ends + sizes, sizes)]


def pack_links(pairs: np.ndarray, narrow: bool) -> bytes:
    """Links as bytes: 4 for each if ids of both tokenizers have at most 16 bits, else 8."""
    return ((pairs >> np.uint64(16) | pairs & np.uint64(0xFFFF)).astype("<u4") if narrow else pairs.astype("<u8")).tobytes()


def unpack_links(batch: pa.RecordBatch) -> np.ndarray:
    """All links of a batch in order, with the id of A in the upper half and that of B in the lower."""
    packed, n = b"".join(batch.column("links").to_pylist()), int(batch.column("n_links").to_numpy().sum())
    if len(packed) == 8 * n:
        return np.frombuffer(packed, "<i8")
    pairs = np.frombuffer(packed, "<u4").astype(np.int64)
    return pairs >> 16 << 32 | pairs & 0xFFFF


def align_documents(documents: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links`` of every document.

    Texts are tokenized with a space before them.  ``links`` holds one unsigned integer for
    each link, the id of A in its upper half and that of B in the lower.  It has 32 bits, or
    64 where a vocabulary needs them; ``unpack_links`` reads both.
    ``groups_sha256`` is over ``a1,a2|b1;a3|b2,b3``, all ids in order.  A text that is null or empty,
    or whose bytes a tokenizer doesn't give back, has no tokens and an empty hash.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, model))

    def work(batches):
        aligner = Aligner(*shared.value)
        narrow = max(len(aligner.bytes_a), len(aligner.bytes_b)) <= 1 << 16
        for batch in sliced(batches):
            n = batch.num_rows
            facts, hashes, links, bad = np.zeros((n, 4), np.int64), [None] * n, [[] for _ in range(n)], set()
            for i, some, groups, pairs in aligner.align(batch.column("text").to_pylist()):
                if groups is None or i in bad:
                    bad.add(i)
                    continue
                if hashes[i] is None:
                    hashes[i] = hashlib.sha256()
                else:
                    hashes[i].update(b";")
                hashes[i].update(groups)
                facts[i] += some
                links[i].append(pack_links(pairs, narrow))
            for i in bad:
                facts[i], hashes[i], links[i] = 0, None, []
            columns = {"doc_id": batch.column("doc_id")} | {name: facts[:, k] for k, name in enumerate(FACTS)}
            yield pa.record_batch(columns | {"groups_sha256": pa.array([h.hexdigest() if h else "" for h in hashes]), "links": pa.array([b"".join(x) for x in links], pa.binary())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, " + ", ".join(f"{name} long" for name in FACTS) + ", groups_sha256 string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many links of the corpus hold each pair of ids."""
    def count(batches):
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in sliced(batches):
            new, times = np.unique(unpack_links(batch), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n, times]), len(pairs)).astype(np.int64)
            if len(pairs) > COMMON:
                yield pa.record_batch({"pair": pairs, "n": n})
                pairs, n = pairs[:0], n[:0]
        yield pa.record_batch({"pair": pairs, "n": n})

    return aligned.select("links", "n_links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, common: int = COMMON) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents and leave out ``links``.

    A link's count is how many links of the corpus hold its pair of ids.  ``n_best`` counts the links
    whose count is the highest for their id of B, and ``count_sum`` adds up all counts.  The counts of the
    commonest pairs, at most ``common``, are broadcast; links of rarer pairs are joined with theirs.
    """
    counts = stored(count_links(aligned), "alignment")
    # At most one row for each id of B, and one for each power of two.
    best = {r["b"]: r["n"] for r in counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("n")).collect()}
    sizes = sorted((r["bits"], r["count"]) for r in counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect())
    total, least = sum(n for _, n in sizes), 1
    for bits, n in sizes:
        if total <= common:
            break
        total, least = total - n, 1 << bits
    rows = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    highest = np.zeros(max(best, default=0) + 1, np.int64)
    highest[list(best)] = list(best.values())
    shared = aligned.sparkSession.sparkContext.broadcast((rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), highest))

    def score(batches):
        pairs, n, highest = shared.value
        for batch in sliced(batches):
            found = unpack_links(batch)
            ends = np.cumsum(np.concatenate([[0], batch.column("n_links").to_numpy()]))
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            hit = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            count = np.where(hit, n[at], 0) if len(pairs) else np.zeros(len(found), np.int64)
            tops = np.concatenate([[0], np.cumsum(hit & (count == highest[found & 0xFFFFFFFF]))])
            sums, missed = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(~hit)])
            rare = pa.ListArray.from_arrays(pa.array(missed[ends], pa.int32()), pa.array(found[~hit]))
            kept = {c: batch.column(c) for c in batch.schema.names if c != "links"}
            yield pa.record_batch(kept | {"n_best": np.diff(tops[ends]), "count_sum": np.diff(sums[ends]), "rare": rare})

    plain = aligned.drop("links")
    fields = ", ".join(f"{c} {kind}" for c, kind in plain.dtypes)
    scored = aligned.mapInArrow(score, fields + ", n_best long, count_sum long, rare array<long>")
    if least == 1:
        return scored.drop("rare")
    scored = stored(scored, "alignment")
    # Equal groups have equal links.
    links = scored.where(F.size("rare") > 0).dropDuplicates(["groups_sha256"]).select(F.col("groups_sha256").alias("text"), F.explode("rare").alias("pair"))
    top = (F.col("n") == F.element_at(F.lit(highest.tolist()), (F.col("pair").bitwiseAND(0xFFFFFFFF) + 1).cast("int"))).cast("long")
    rest = links.groupBy("text", "pair").agg(F.count("*").alias("times")).join(counts, "pair").groupBy("text").agg(
        F.sum(top * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more"))
    joined = scored.join(rest, F.col("groups_sha256") == F.col("text"), "left")
    return joined.select(*plain.columns, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def align_tokenizers(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align all documents with the tokenizers in two files and score their links."""
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        return score_links(stored(align_documents(documents, a.read(), b.read()), "alignment"))
