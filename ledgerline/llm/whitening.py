"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Vectors are put on a grid of integers first, so equal vectors count once and the sums are exact.  The covariance is
summed up by Spark; its leading eigenvalues are found by slicing its spectrum:

1. The signs of the pivots of an LDL' factorization of ``covariance - shift * I`` tell how many eigenvalues lie above
   the shift.  Halving intervals by these counts isolates each eigenvalue.
2. Rayleigh quotient iteration converges to it within a few steps, each cubing the error.
3. Counts on both sides of the result certify that it is the eigenvalue with that number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import finite_vectors, matrix_of
from ledgerline.session import prepare, run_dir

#: Grid points per unit, and the grid value of 0.
STEPS, ORIGIN = 64, 1_000_000
#: Entries beyond this are moved to it, so that sums of grid values stay exact.
LARGEST = 2.0**30
#: Rows handled at once in a task.
ROWS = 4096
COMPONENTS = 16
SCHEMA = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``: the positive part of the inertia of its LDL' factorization.

    Pivots are single entries or 2 x 2 blocks, whichever is large enough to be safe; a block that is chosen always has
    one eigenvalue of each sign.
    """
    left, found = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        p = int(np.abs(left.diagonal()).argmax())
        column = np.abs(left[p])
        column[p] = 0
        if abs(left[p, p]) >= 0.64 * column.max():
            pivots = [p]
        else:
            apart = np.abs(left)
            np.fill_diagonal(apart, 0)
            pivots = sorted(divmod(int(apart.argmax()), len(left)))
        for place, pivot in zip(range(len(left) - 1, -1, -1), reversed(pivots)):  # to the end, out of the way
            left[[place, pivot]] = left[[pivot, place]]
            left[:, [place, pivot]] = left[:, [pivot, place]]
        rest = len(left) - len(pivots)
        block, cross = left[rest:, rest:], left[:rest, rest:]
        found += int(block[0, 0] > 0) if len(pivots) == 1 else 1
        left = left[:rest, :rest]
        if block.any():  # a pivot of 0 has a column of zeros
            left -= cross / block[0, 0] @ cross.T if len(pivots) == 1 else cross @ np.linalg.solve(block, cross.T)
    return found


def refine(matrix: np.ndarray, value: float, before: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``value`` by Rayleigh quotient iteration, at right angles to the vectors ``before``."""
    scale, identity = np.abs(matrix).sum(1).max(), np.eye(len(matrix))
    vector = np.random.default_rng(len(before)).normal(size=len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * identity, vector)
        vector -= before.T @ (before @ vector)
        vector /= np.linalg.norm(vector)
        vector -= before.T @ (before @ vector)
        vector /= np.linalg.norm(vector)
        if step:  # the first step only turns the vector towards the eigenvalue isolated
            value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * scale * len(matrix) ** 0.5:
            break
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are 0 up to rounding are left out.  Equal ones get vectors at right angles to each other.
    """
    top = float(np.abs(matrix).sum(1).max())
    slack = 4 * np.finfo(float).eps * top * len(matrix)
    counts = {slack: count_above(matrix, slack), top + slack: 0}  # eigenvalues above each shift tried
    values, vectors = [], np.empty((0, len(matrix)))
    for number in range(1, min(most, counts[slack]) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            alone = counts[low] == number and counts[high] == number - 1
            if high - low <= slack or alone and high - low <= 0.3 * (high + low):
                value, vector = refine(matrix, (low + high) / 2, vectors)
                for shift in (value - slack, value + slack):
                    counts.setdefault(shift, count_above(matrix, shift))
                if high - low <= slack or counts[value - slack] >= number > counts[value + slack]:
                    break
            middle = (low + high) / 2
            counts.setdefault(middle, count_above(matrix, middle))
        values.append(value)
        vectors = np.concatenate([vectors, vector[None]])
    return np.array(values), vectors


def total(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of ``terms(part)`` over all rows in parts of bounded size; one array of numbers of one ``kind``.

    Every task adds up its rows.  A few tasks add up these sums before one does, so the driver gets a single array.
    """

    def sums(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in found:
            held = part if held is None else held + part
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.astype(kind).tobytes()], pa.binary())], ["sum"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sums(terms(matrix_of(b.column(0).slice(at, ROWS))) for b in batches for at in range(0, b.num_rows, ROWS))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sums(np.frombuffer(part, kind) for b in batches for part in b.column(0).to_pylist())

    parts = rows.mapInArrow(own, "sum binary").repartition(8).mapInArrow(joined, "sum binary")
    return np.frombuffer(parts.repartition(1).mapInArrow(joined, "sum binary").first()[0], kind)


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to unit variance; a row per component.

    Entries c become ``floor(64 * c) + 1000000``; means and covariances count each distinct grid vector once.
    Columns: the id, ``component`` (from 1, by falling variance), ``n`` distinct vectors, ``deviation`` (the squared
    distance from the mean on the grid times n squared; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (the largest difference between the covariance of the
    whitened values, as measured, and the identity).

    Vectors that are null or empty or hold null or non-finite values are left out, and so are components without
    variance: one distinct vector alone gives no rows.  Vectors of each length are whitened by themselves.  Repeated
    rows are returned as often as they occur.
    """
    spark = prepare(vectors.sparkSession)
    grid = F.transform("vector", lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c)) * STEPS) + ORIGIN)
    rows = finite_vectors(vectors, id_column, vector_column).select("id", grid.alias("x"))
    folder = run_dir(spark, "whitening")
    rows.select("x", F.size("x").alias("length")).distinct().write.partitionBy("length").parquet(f"{folder}/distinct")
    lengths = [r[0] for r in rows.select(F.size("x").alias("length")).distinct().collect()]
    found = [whiten_length(rows.filter(F.size("x") == k), spark.read.parquet(f"{folder}/distinct/length={k}"), components) for k in sorted(lengths)]
    if not found:
        return spark.createDataFrame([], SCHEMA).withColumnRenamed("id", id_column)
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole.withColumnRenamed("id", id_column)


def whiten_length(rows: DataFrame, distinct: DataFrame, components: int) -> DataFrame:
    """:func:`whiten` for grid vectors of one length; ``distinct`` holds each of them once."""
    n, *sums = total(distinct, lambda x: np.concatenate([[len(x)], x.sum(0)]), np.int64).tolist()
    sums, size = np.array(sums), len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # an exact difference of integers, divided once

    covariance = total(distinct, lambda x: (centred(x).T @ centred(x)).ravel()).reshape(size, size) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    count, scaled = len(values), (axes / np.sqrt(values)[:, None]).T

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = total(distinct, moments) / n
    spread = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error = float(np.abs(spread - np.eye(count)).max(initial=0))
    explained = values / covariance.trace()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = matrix_of(part.column("x"))
                apart = n * x - sums
                deviation = pa.array((apart * apart).sum(1), pa.int64(), mask=(apart.astype(float) ** 2).sum(1) >= 2.0**63)
                of_row, of_component = np.divmod(np.arange(len(x) * count), max(count, 1))
                columns = [
                    part.column("id").take(pa.array(of_row)), pa.array(of_component + 1, pa.int32()), pa.array(np.full(len(of_row), n)), deviation.take(pa.array(of_row)),
                    pa.array((apart / n @ scaled).ravel()), pa.array(explained[of_component]), pa.array(np.full(len(of_row), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    return rows.mapInArrow(project, SCHEMA)
