"""Preparation of text corpora for language-model training.

Operators that filter, de-duplicate, clean, mix and pack documents, and an index over web archives.
Each module holds one operator with parameters of its own; ``jobs`` applies the operators to whole
tables.  Nothing outside this package imports it.
"""
