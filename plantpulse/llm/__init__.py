"""Operators for preparing training text at scale: language identification, quality and
language-model scores, near-duplicate and repeated-passage removal, benchmark decontamination,
license scans, source mixing, vector search and web archives.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them to
a folder of Parquet tables.
"""
