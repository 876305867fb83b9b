"""Operators that prepare text corpora for training language models: exact and
near deduplication, quality scoring, tokenising, packing, chat formatting, web
archives, text extraction and exact vector search.

Nothing outside this package imports it.
"""
