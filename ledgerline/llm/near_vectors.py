"""Near copies among embeddings, found with an inverted multi-index.

Each half of the vectors has a codebook of its own; pairs of codes are the cells of a grid.  Every vector lies in
one cell and visits others in the order of their distance, the sum of its halves' distances to the codes.  How far it
goes is measured on the index sample: far enough to meet a vector at the similarity sought with the target recall.
Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import prepare, run_dir

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 4000
#: Vectors per cell, on average, and codes per half at most.
CELL_VECTORS = 32
MOST_CODES = 512
#: Vectors of a cell that are compared together in a task.
BLOCK = 1000
LINKS = "id long, links long, low long"


def nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each code."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1), 0)


def fit_codes(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Codes for a set of points by k-means, from a seeded start."""
    codes = points[np.random.default_rng(3).permutation(len(points))[:count]]
    for _ in range(rounds):
        own = nearest(points, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(codes))
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def traverse(first: np.ndarray, second: np.ndarray, visits: int) -> np.ndarray:
    """The cells nearest to each vector, nearest first, from its halves' distances to their codes.

    A cell at places (i, j) of the two sorted lists comes after all cells before it in both, so only those with
    (i + 1) * (j + 1) <= visits can be among the first.
    """
    a, b = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    reach = [(i, j) for i in range(min(visits, a.shape[1])) for j in range(min(visits // (i + 1), b.shape[1]))]
    i, j = np.array(reach).T
    rows = np.arange(len(a))[:, None]
    total = first[rows, a[:, i]] + second[rows, b[:, j]]
    order = total.argsort(1, kind="stable")[:, :visits]
    return a[rows, i[order]] * second.shape[1] + b[rows, j[order]]


def visits_for(sample: np.ndarray, codes: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """Cells to visit so that a vector at exactly ``cosine`` is met with a probability of ``recall``.

    The sample's vectors, on which the codes were not fitted, look for copies of themselves turned by that angle in a
    random direction.
    """
    noise = np.random.default_rng(4).normal(size=sample.shape)
    noise -= (noise * sample).sum(1)[:, None] * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    turned = cosine * sample + sqrt(1 - cosine**2) * noise
    home = traverse(*halves(turned, codes), 1)
    own, cells, most = traverse(*halves(sample, codes), 1), len(codes[0]) * len(codes[1]), 64
    while True:
        # A pair counts as met if either visits the other's cell.
        both = ((traverse(*halves(x, codes), most), cell) for x, cell in ((sample, home), (turned, own)))
        far = [np.where((path == cell).any(1), (path == cell).argmax(1), cells) for path, cell in both]
        visits = int(np.quantile(np.minimum(*far), recall, method="higher") + 1)
        if visits <= most or most >= cells:
            return min(visits, cells)
        most *= 2


def halves(vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    middle = codes[0].shape[1]
    return nearest(vectors[:, :middle], codes[0]), nearest(vectors[:, middle:], codes[1])


def unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(1)[:, None]
    return found / np.linalg.norm(found, axis=1)[:, None]


def stars(link: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links of a block, (a, b) where ``link``, as one row per vector to the smallest id that it reaches there."""
    low_a, low_b = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(low_a, np.where(link, low_b, top).min(1, initial=top))
        new_b = np.minimum(low_b, np.where(link, new_a[:, None], top).min(0, initial=top))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return np.unique(np.concatenate([np.stack([a, low_a], 1), np.stack([b, low_b], 1)]), axis=0)
        low_a, low_b = new_a, new_b


def links_of_length(usable: DataFrame, size: int, count: int, cosine: float, recall: float) -> DataFrame:
    """Links among ``count`` vectors of one length, as rows (id, links, low); a vector may have several rows."""
    spark = usable.sparkSession
    sample = unit(usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"])
    fitted, others = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    codes_each = max(1, min(MOST_CODES, len(fitted) // 2, ceil(sqrt(count / CELL_VECTORS))))
    middle = size // 2
    codes = fit_codes(fitted[:, :middle], codes_each), fit_codes(fitted[:, middle:], codes_each)
    visits = visits_for(others, codes, cosine, recall)
    shared = spark.sparkContext.broadcast(codes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                found = unit(part["vector"])
                yield pd.DataFrame({"id": part["id"], "vector": [v.tobytes() for v in found], "cells": list(traverse(*halves(found, shared.value), visits))})

    folder = run_dir(spark, "near_vectors")
    usable.mapInPandas(place, "id long, vector binary, cells array<long>").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed").withColumn("home", F.get("cells", F.lit(0)))
    # Each cell in blocks of residents and blocks of visitors, every pair of blocks compared once.
    homes = placed.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("home_blocks"))
    visited = placed.select("id", "vector", "cells", "home", F.explode("cells").alias("cell"))
    guests = visited.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("guest_blocks"))
    blocks = homes.join(guests, homes["home"] == guests["cell"]).select("cell", "home_blocks", "guest_blocks").checkpoint()
    own, others = F.pmod(F.xxhash64("id"), F.col("home_blocks")), F.pmod(F.xxhash64("id"), F.col("guest_blocks"))
    steps = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    residents = placed.join(blocks, placed["home"] == blocks["cell"]).select(
        "id", "vector", "cells", "home", "cell", own.alias("i"), F.explode(steps("guest_blocks")).alias("j"), F.lit(True).alias("resident")
    )
    visitors = visited.join(blocks, "cell").select(
        "id", "vector", "cells", "home", "cell", F.explode(steps("home_blocks")).alias("i"), others.alias("j"), F.lit(False).alias("resident")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        here, there = rows[rows["resident"]], rows[~rows["resident"]]
        if here.empty or there.empty:
            return pd.DataFrame({"id": [], "links": [], "low": []})
        a, b = there["id"].to_numpy(), here["id"].to_numpy()
        x, y = (np.stack([np.frombuffer(v) for v in part["vector"]]) for part in (there, here))
        link = (x @ y.T >= cosine) & (a[:, None] != b)
        # A pair that meets in the other's cell too is counted there for the other vector.
        homes, at = np.unique(there["home"].to_numpy(), return_inverse=True)
        again = np.stack([np.isin(homes, cells) for cells in here["cells"]])[:, at].T
        ids, low = stars(link, a, b).T
        links = pd.Series(np.concatenate([link.sum(1), (link & ~again).sum(0)]), np.concatenate([a, b])).groupby(level=0).sum()
        found = pd.DataFrame({"id": ids, "links": links.reindex(ids).to_numpy(), "low": low})
        return found[found["links"] + (found["id"] != found["low"]) > 0]

    return residents.unionByName(visitors).groupBy("cell", "i", "j").applyInPandas(compare, LINKS)


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95, recall: float = 0.99
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``; rows (id, n_links, component_id, kept), one per input row.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` tells whether that is the vector itself.  Vectors that are null or zero or hold null or non-finite
    values are linked with nothing, and only vectors of one length with each other.  Ids are integers and unique.

    The codebooks are fitted on at most ``SAMPLE`` vectors; all vectors are indexed and compared.  A cell with many
    vectors is compared in blocks, and its links leave a task as one count and one link per vector.
    """
    spark = prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.filter(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().collect()  # one length per model that made the vectors
    met = spark.createDataFrame([], LINKS)
    for size, count in lengths:
        met = met.unionAll(links_of_length(usable.filter(F.size("vector") == size), size, count, cosine, recall))
    met = met.checkpoint()
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(met, "id", "low")
    component = F.coalesce("component", "id")
    return rows.select("id").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
