"""Preparation of text corpora for language-model training.

Each module holds one operator as a function of DataFrames: language identification,
quality scoring, exact, near and passage-level deduplication, benchmark decontamination,
chat formatting, language-model scoring and byte-pair encoding. `queries` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
