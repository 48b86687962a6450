"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Features are the words and word pairs of a text, and the same of the words' shapes (capitals, letters, digits and
signs by place), so that noise made of unseen words is recognised too.  All are hashed into one table of weights;
a score is a sparse dot product over a text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.session import prepare

#: The table has 2**BITS weights; the last one belongs to every text.
BITS = 18


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts as places in the table of weights, and the number of the text that each belongs to."""
    words, shapes = text.hash_words(column), text.hash_words(column, text.SHAPE)
    pairs, shape_pairs = text.ngrams(words, 2), text.ngrams(shapes, 2)
    owners, pair_owners = words.owners, pairs.owners
    echo = owners[1:][(words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])]
    # A one-letter word has the hash of its shape; other bits for shapes keep the two apart.
    kinds = [(words, 0), (pairs, 0), (shapes, 0x15A5A), (shape_pairs, 0x2C3C3)]
    places = [(found.hashes >> np.uint64(64 - BITS)) ^ np.uint64(bits) for found, bits in kinds]
    places = np.minimum(np.concatenate([*places, np.full(len(echo), 3, np.uint64)]).astype(np.int64), (1 << BITS) - 2)
    return places, np.concatenate([owners, pair_owners, owners, pair_owners, echo])


def train_weights(
    examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4
) -> np.ndarray:
    """Weights after per-example updates; each text's features are scaled to length 1, plus a constant one.

    Each weight has its own learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``, and is 0 until its
    accumulated gradient exceeds ``l1``.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i: np.ndarray) -> np.ndarray:
        pull = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[i])) / alpha + l2)

    prepared = [(*scaled(places), label) for places, label in examples]
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(prepared)):
            i, x, label = prepared[k]
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            step = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha
            z[i] += gradient - step * w
            n[i] += gradient**2
    return weights(np.arange(1 << BITS)).astype(np.float32)


def scaled(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features with their values: square roots of counts, scaled to length 1, and the constant."""
    i, counts = np.unique(places, return_counts=True)
    return np.append(i, (1 << BITS) - 1), np.append(np.sqrt(counts / max(1, len(places))), 1.0)


def train(documents: DataFrame, labels: DataFrame, label: str, text_column: str = "text", id_column: str = "doc_id", most: int = 8000) -> np.ndarray:
    """Fit the weights on at most ``most`` labelled rows, those with the smallest hashes of their ids.

    ``labels`` has the columns ``id_column`` and ``label``.  Rows with a null label are left out.  The bound keeps the
    sample in one task, and lets it be sent to the documents instead of sorting their texts; every label can be drawn.
    Without examples all weights are 0 and every text scores 0.5.
    """
    order = F.xxhash64(F.lit("sample"), F.col(id_column))
    drawn = labels.filter(F.col(label).isNotNull()).select(id_column, F.col(label).cast("int").alias("_label"), order.alias("_place"))
    drawn = F.broadcast(drawn.orderBy("_place", "_label").limit(most))
    sample = documents.select(id_column, F.col(text_column).alias("text")).join(drawn, id_column).select("text", F.col("_label").alias("label"), "_place")
    sample = sample.orderBy("_place", "label", F.xxhash64("text")).limit(most)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in text.parts(batches, "text"):
            places, owners = features(batch.column(0))
            ends = np.cumsum(np.bincount(owners, minlength=batch.num_rows))
            found += zip(np.split(places[np.argsort(owners, kind="stable")], ends[:-1]), batch.column(1).to_pylist(), strict=True)
        weights = train_weights(found)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    held = sample.coalesce(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(held[0][0], np.float32) if held else np.zeros(1 << BITS, np.float32)


def score(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability of label 1 for each whole text, as rows (id, score).  A null text counts as empty."""
    shared = prepare(documents.sparkSession).sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.parts(batches, text_column):
            places, owners = features(batch.column(1))
            keys, counts = np.unique((owners << BITS) | places, return_counts=True)
            owner, place = keys >> BITS, keys & ((1 << BITS) - 1)
            value = np.sqrt(counts / np.bincount(owners, minlength=batch.num_rows)[owner]) * shared.value[place]
            total = np.bincount(owner, value, minlength=batch.num_rows) + shared.value[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], [id_column, "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the ids, for testing: those whose text has a CRC-32 of 2 modulo 4."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 4 == 2
