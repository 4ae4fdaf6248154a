"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them with production settings to whole tables.  Documents are rows of
``doc_id, text, lang, source, n_chars``.  Tables that a job writes on the way
go to fresh folders under ``spark.checkpoint.dir``.
"""
