"""Licence notices in documents, found through a positional index of rare words.

Every known notice has a key phrase.  The corpus tells which word of a phrase
is the rarest in it.  Each document is searched for these words alone; a hit's
place gives the start that the phrase must have, the other words of the notice
are looked up at their places relative to it, and the phrase is then
verified word by word.  All of it is one pass of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: all ASCII but digits and small letters (capitals are made small before).
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always looked for: label and words.
BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Further notices: label, key phrase, and the notice that it stands in.
NOTICES = [
    ("cc-by", "cc by", "licensed under cc by"),
    ("gpl", "general public license", "licensed under the gnu general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("cc0", "cc0", "released under cc0"),
    ("gpl-2", "general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "general public license version 3", "gnu general public license version 3"),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("agpl", "affero general public license", "gnu affero general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("public-domain", "released into the public domain", "unencumbered software released into the public domain"),
]


def words_of(text: Column) -> Column:
    """The words of a text with A-Z made small; a null text has none."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(small, GAP), "")


def rarity(documents: DataFrame) -> dict[str, int]:
    """In how many documents each word of the key phrases occurs; as short as the list of notices."""
    wanted = sorted({w for _, phrase, _ in NOTICES for w in phrase.split()})
    present = F.explode(F.array_intersect(words_of(F.col("text")), F.lit(wanted)))
    counts = documents.select(present.alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(wanted, 0) | {r["word"]: r["count"] for r in counts}


def _index(counts: dict[str, int]) -> tuple[list[str], Column]:
    """The rare words to look up, and the postings: phrase, notice and their places relative to the rare word."""
    words, postings = set(), []
    for label, phrase, notice in NOTICES:
        key, whole = phrase.split(), notice.split()
        rare = min(key, key=lambda w: (counts[w], w))
        lead = next(i for i in range(len(whole)) if whole[i : i + len(key)] == key)
        words.add(rare)
        postings.append(F.struct(
            F.lit(label).alias("label"), F.lit(BASE.get(label) == phrase).alias("base"), F.lit(rare).alias("rare"),
            F.lit(key.index(rare)).alias("offset"), F.lit(key).alias("key"), F.lit(whole).alias("notice"), F.lit(lead).alias("lead")))
    return sorted(words), F.array(*postings)


def find_notices(documents: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``notices`` to every document.

    ``notices`` lists each verified key phrase in the text with its ``label``,
    ``base`` (whether it is one of the phrases in ``BASE``), ``start`` (its first
    word, from 0) and ``match`` (share of the notice's words at their places).
    Null and empty texts have no words.  Columns of the input with these names
    are replaced.
    """
    rare, postings = _index(rarity(documents))

    def verified(words: Column, at: Column, p: Column) -> Column:
        start = at - p["offset"]
        places = F.sequence(F.lit(0), F.size(p["notice"]) - 1)
        aligned = F.filter(places, lambda k: F.coalesce(F.get(words, start - p["lead"] + k) == F.get(p["notice"], k), F.lit(False)))
        holds = F.when(start >= 0, F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(p["key"])) == p["key"]).otherwise(F.lit(False))
        return F.when(holds, F.struct(p["label"].alias("label"), p["base"].alias("base"), start.cast("long").alias("start"), (F.size(aligned) / F.size(p["notice"])).alias("match")))

    def search(words: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.coalesce(F.get(words, i).isin(rare), F.lit(False)))
        found = F.flatten(F.transform(places, lambda i: F.transform(
            F.filter(postings, lambda p: p["rare"] == F.get(words, i)), lambda p: verified(words, i, p))))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_compact(found).alias("notices"))

    kept = documents.drop("n_words", "notices")
    # The words are bound to a variable, so that they are split once for each text.
    return kept.select("*", F.inline(F.transform(F.array(words_of(F.col("text"))), search)))
