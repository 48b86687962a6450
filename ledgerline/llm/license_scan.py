"""Licence notices in documents, found by the rarest words of known notices.

A word's rarity is measured over the whole corpus.  Each notice is looked up by its rarest words only: where their
places in a document agree on where the notice would begin, its mandatory phrases are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.session import prepare


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice, the label it stands for, and the phrases of it that must be there."""

    label: str
    words: str
    required: tuple[str, ...] = ()
    #: Part of the words that must stand in their places.
    least: float = 0.8


#: Short forms that count wherever they stand.
PHRASES = (
    Notice("mit", "under the mit license", least=1),
    Notice("apache-2", "apache license version 2", least=1),
    Notice("cc-by-nc", "cc by nc", least=1),
)
GPL = "gnu general public license"
#: Notices found by most of their words, with the phrases that tell similar ones apart.
NOTICES = (
    *(
        Notice(f"gpl-{version}", words, (GPL, f"version {version}"))
        for version, date in ((3, "29 june 2007"), (2, "june 1991"))
        for words in (
            f"licensed under the {GPL} version {version}",
            # Headers of source files: this version or later, and this version only.
            f"under the terms of the {GPL} as published by the free software foundation either version {version} of the license",
            f"under the terms of the {GPL} as published by the free software foundation version {version} of the license",
            f"under the terms of the {GPL} version {version} as published by the free software foundation",
            # The title of the licence itself.
            f"{GPL} version {version} {date}",
        )
    ),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("free of charge", "copy of this software")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
    Notice("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
)
COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def hashed(words: str) -> np.ndarray:
    return text.hash_words(pa.array([words]), text.ALPHANUMERIC).hashes


def document_frequencies(documents: DataFrame, words: list[str], text_column: str = "text") -> dict[str, int]:
    """In how many documents each of a few words occurs, over the whole table."""
    prepare(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = hashed(" ".join(words)), np.zeros(len(words), np.int64)
        order = np.argsort(known)
        for batch in text.parts(batches, text_column):
            seen = text.hash_words(batch.column(0), text.ALPHANUMERIC)
            place = np.minimum(np.searchsorted(known[order], seen.hashes), len(words) - 1)
            hit = np.flatnonzero(known[order][place] == seen.hashes)
            both = np.unique(seen.owners[hit] * len(words) + order[place[hit]])
            total += np.bincount(both % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total)], ["word", "n"])

    counted = documents.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    return {w: 0 for w in words} | {r[0]: r[1] for r in counted.collect()}


def find_notice(hashes: np.ndarray, ends: np.ndarray, owners: np.ndarray, notice: Notice, rare: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where a notice begins among the words of several texts, and the part of its words found there."""
    wanted = hashed(notice.words)
    starts, votes = np.unique(np.concatenate([np.flatnonzero(hashes == wanted[k]) - k for k in rare]), return_counts=True)
    starts = starts[(votes >= (len(rare) if notice.least == 1 else min(2, len(rare)))) & (starts >= 0) & (starts + len(wanted) <= len(hashes))]
    starts = starts[owners[starts] == owners[starts + len(wanted) - 1]] if len(starts) else starts
    same = hashes[starts[:, None] + np.arange(len(wanted))] == wanted
    good = same.mean(1) >= notice.least if len(starts) else np.zeros(0, bool)
    for phrase in notice.required:
        at = notice.words.split().index(phrase.split()[0]) if notice.words.startswith(phrase) else len(notice.words[: notice.words.index(f" {phrase}")].split())
        good &= same[:, at : at + len(phrase.split())].all(1)
    return starts[good], same[good].mean(1) if good.any() else np.zeros(0)


def scan(
    documents: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
    id_column: str = "doc_id", text_column: str = "text", rare_words: int = 3,
) -> DataFrame:
    """Find licence phrases and notices in whole texts; one row per document.

    Words are runs of letters, digits and non-ASCII characters, lower-cased; a null text has none.  ``n_base``,
    ``first_word`` and ``last_word`` describe the places of ``phrases``; ``labels`` joins their labels and those of
    ``notices``; ``score`` is the largest part of a phrase or notice found, 0 without any.
    """
    vocabulary = sorted({w for n in (*phrases, *notices) for w in n.words.split()})
    frequency = document_frequencies(documents, vocabulary, text_column)
    searched = []
    for n in (*phrases, *notices):
        words = n.words.split()
        searched.append((n, sorted(range(len(words)), key=lambda k: (frequency[words[k]], k))[:rare_words]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.parts(batches, text_column):
            seen, rows = text.hash_words(batch.column(1), text.ALPHANUMERIC), batch.num_rows
            owners, begins = seen.owners, seen.ends - seen.counts
            places, base, labels, score = [[] for _ in range(rows)], [set() for _ in range(rows)], [set() for _ in range(rows)], np.zeros(rows)
            for k, (notice, rare) in enumerate(searched):
                starts, parts = find_notice(seen.hashes, seen.ends, owners, notice, rare)
                for at, part in zip(starts.tolist(), parts.tolist(), strict=True):
                    i = owners[at]
                    labels[i].add(notice.label)
                    score[i] = max(score[i], part)
                    if k < len(phrases):
                        places[i].append(at - int(begins[i]))
                        base[i].add(notice.label)
            columns = [
                pa.array(seen.counts, pa.int64()), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]), pa.array(score),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, *(c.split()[0] for c in COLUMNS.split(", "))])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, {COLUMNS}")
