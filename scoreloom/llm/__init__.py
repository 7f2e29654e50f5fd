"""Preparing text corpora for language-model training: filtering, deduplication, redaction, tokenising.

Each module holds one operator with a general interface; ``reports`` has the
jobs over a folder of tables that apply them to whole ``documents``.
"""
