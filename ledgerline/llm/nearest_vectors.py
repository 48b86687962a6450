"""Approximate nearest neighbours by largest inner product, found with cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a Hadamard transform) turns each unit vector, and the signed
axis nearest to it is its hash.  Several axes, each from a rotation of its own, make the cell of a vector in a table.
A query visits the cells of each table whose axes it is nearest to.  How many is measured: enough to meet the true
neighbours of a sample of queries, found by brute force over all vectors, with the target recall.  Every vector met is
ranked by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.vectors import finite_vectors, matrix_of
from ledgerline.session import prepare, run_dir

TABLES = 4
#: Vectors per cell, on average.
CELL_VECTORS = 512
#: Queries whose true neighbours decide how many cells are visited.
SAMPLE = 256
#: Vectors and queries of a cell that are compared together, and rows that make up a task.
BLOCK, TASK_ROWS = 4096, 100_000
#: Queries and vectors handled at once in a task.
QUERIES, ROWS = 64, 4096


def hadamard(points: np.ndarray) -> np.ndarray:
    """The normalized Hadamard transform of each row; rows have a power of two of entries."""
    size, step = points.shape[1], 1
    while step < size:
        halves = points.reshape(len(points), -1, 2, step)
        points = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(points), size)
        step *= 2
    return points / size**0.5


@dataclass
class Hashing:
    """Tables of cross-polytope hashes for ``count`` vectors with norms from ``least`` to ``most``.

    Inner products become cosines: vectors are divided by the largest norm and get one more entry that lifts each to
    length 1, which queries have as 0.  Vectors of equal norms need no such entry.
    """

    count: int
    size: int
    least: float
    most: float

    def __post_init__(self) -> None:
        self.lifted = self.least < 0.999 * self.most
        self.width = 1 << (self.size + self.lifted - 1).bit_length()
        bits, full = max(1, round(log2(max(1, self.count) / CELL_VECTORS))) if self.count > CELL_VECTORS else 1, int(log2(2 * self.width))
        #: Signed axes of each hash of a table; the last uses only some of the axes.
        self.axes = [1 << full] * (bits // full) + [1 << bits % full] * (bits % full > 0)
        self.cells = 1 << bits
        self.signs = np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, len(self.axes), 3, self.width))

    def unit(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        out = np.zeros((len(vectors), self.width))
        norms = np.linalg.norm(vectors, axis=1)
        out[:, : self.size] = vectors / (norms[:, None] if query or not self.lifted else self.most)
        if self.lifted and not query:
            out[:, self.size] = np.sqrt(np.maximum(0, 1 - (norms / self.most) ** 2))
        return out

    def projections(self, units: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash of a table, every vector's component along each signed axis."""
        for signs, count in zip(self.signs[table], self.axes):
            turned = units
            for sign in signs:
                turned = hadamard(turned * sign)
            yield np.concatenate([turned[:, : count // 2], -turned[:, : count // 2]], 1)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        units, found = self.unit(vectors, False), []
        for table in range(TABLES):
            cell = np.full(len(vectors), table)
            for along in self.projections(units, table):
                cell = cell * along.shape[1] + along.argmax(1)
            found.append(cell)
        return np.stack(found, 1)

    def visits(self, queries: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` likeliest cells for each query, likeliest first, in each table.

        A cell is the less likely the farther its axes are behind the nearest ones, by squares.  The cell at places
        (i, j) of two sorted lists comes after all that are before it in both, so only (i + 1) * (j + 1) <= most count.
        """
        units, found = self.unit(queries, True), []
        rows = np.arange(len(queries))[:, None]
        for table in range(TABLES):
            cells, behind = np.full((len(queries), 1), table), np.zeros((len(queries), 1))
            for along in self.projections(units, table):
                gap = (along.max(1)[:, None] - along) ** 2
                axis = gap.argsort(1, kind="stable")[:, :most]
                i, j = np.array([(i, j) for i in range(cells.shape[1]) for j in range(min(axis.shape[1], most // (i + 1)))]).T
                total = behind[:, i] + gap[rows, axis][:, j]
                order = total.argsort(1, kind="stable")[:, :most]
                cells = (cells[:, i] * along.shape[1] + axis[:, j])[rows, order]
                behind = total[rows, order]
            found.append(cells)
        return np.stack(found, 1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` vectors of largest inner product for each query but itself, and others as good as the last of them.

    Scores are summed per pair in one order, so equal vectors score alike wherever they are compared.
    """
    found = []
    for at in range(0, len(query_ids), QUERIES):
        part, own = queries[at : at + QUERIES], query_ids[at : at + QUERIES]
        scores = part @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        last = np.partition(scores, len(ids) - k, 1)[:, len(ids) - k] if len(ids) > k else np.full(len(part), -np.finfo(float).max)
        row, column = np.nonzero(scores >= (last - 1e-9 * np.abs(last))[:, None])
        column, row = column[scores[row, column] > -np.inf], row[scores[row, column] > -np.inf]
        exact = np.concatenate([(part[row[x : x + ROWS]] * vectors[column[x : x + ROWS]]).sum(1) for x in range(0, len(row), ROWS)] or [np.empty(0)])
        found.append(first_of_each(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": exact}), k))
    return pd.concat(found)


def first_of_each(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query, ties to the smaller id, each vector once."""
    found = found.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def true_neighbours(placed: DataFrame, sample: pd.DataFrame, k: int) -> pd.DataFrame:
    """The true neighbours of a few queries among all vectors, with their cells."""
    shared = placed.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), np.stack([np.frombuffer(v) for v in sample["vector"]])))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                near = nearest(*shared.value, part["id"].to_numpy(), np.stack([np.frombuffer(v) for v in part["vector"]]), k)
                held.append(near.merge(part[["id", "homes"]].drop_duplicates("id"), left_on="vec_id", right_on="id").drop(columns="id"))
                held = [first_of_each(pd.concat(held), k)]
        yield from held

    found = placed.mapInPandas(scan, "query_id long, vec_id long, score double, homes array<long>")
    return best(found.dropDuplicates(["query_id", "vec_id"]), k).toPandas()


def best(found: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows per task that met the query, at most
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def visits_for(hashing: Hashing, sample: pd.DataFrame, truth: pd.DataFrame, recall: float) -> int:
    """Cells of each table to visit so that the share ``recall`` of the sample's true neighbours is met."""
    if truth.empty:
        return 1
    queries = np.stack([np.frombuffer(v) for v in sample["vector"]])
    row = pd.Index(sample["id"]).get_indexer(truth["query_id"])
    homes, most = np.stack(truth["homes"].to_numpy()), 32
    while True:
        same = hashing.visits(queries, most)[row] == homes[:, :, None]
        needed = np.where(same.any(2), same.argmax(2) + 1, np.iinfo(np.int64).max).min(1)
        visits = int(np.quantile(needed, recall, method="higher"))
        if visits <= most:
            return visits
        most *= 2


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, as rows (query_id, rank, vec_id, score).

    ``queries`` has the columns of ``vectors``; a vector with the id of the query is not its neighbour.  Ties go to the
    smaller id, and a query with fewer candidates gets all it meets.  Vectors and queries that are null, empty or zero
    or hold null or non-finite values take no part.  Only vectors of one length are compared.  Ids are unique; a whole
    row repeated counts once.

    All vectors are indexed.  A cell with very many vectors or queries is compared in blocks.
    """
    prepare(vectors.sparkSession)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c))
    rows, asked = (finite_vectors(frame, id_column, vector_column).withColumn("norm", norm).filter("norm > 0") for frame in (vectors, queries))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("count"), F.min("norm").alias("least"), F.max("norm").alias("most"))
    whole = None
    for size, *rest in sorted(lengths.collect()):  # one length per model that made the vectors
        found = search_length(*(frame.filter(F.size("vector") == size).select("id", "vector") for frame in (rows, asked)), Hashing(rest[0], size, *rest[1:]), k, recall)
        whole = found if whole is None else whole.unionAll(found)
    if whole is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return whole


def search_length(rows: DataFrame, asked: DataFrame, hashing: Hashing, k: int, recall: float) -> DataFrame:
    """:func:`search` for vectors of one length."""
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "nearest_vectors")

    def place(cells_of, frame: DataFrame, name: str) -> DataFrame:
        """Write vectors as bytes with their cells."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    found = matrix_of(part.column("vector"))
                    cells = cells_of(found).reshape(len(found), -1)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([v.tobytes() for v in found], pa.binary()), lists], ["id", "vector", name])

        frame.mapInArrow(run, f"id long, vector binary, {name} array<long>").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    placed = place(hashing.homes, rows, "homes")
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas().drop_duplicates("id")
    sample["vector"] = [np.array(v, float).tobytes() for v in sample["vector"]]
    visits = visits_for(hashing, sample, true_neighbours(placed, sample, k), recall) if len(sample) else 1
    visiting = place(lambda vectors: np.concatenate([hashing.visits(vectors[x : x + QUERIES], visits) for x in range(0, len(vectors), QUERIES)]), asked, "visits")

    here, there = placed.select("id", "vector", F.explode("homes").alias("cell")), visiting.select("id", "vector", F.explode("visits").alias("cell"))
    blocks = here.groupBy("cell").agg(F.count("*").alias("vectors")).join(there.groupBy("cell").agg(F.count("*").alias("queries")), "cell")
    blocks = blocks.withColumns({"home_blocks": F.ceil(F.col("vectors") / BLOCK), "visit_blocks": F.ceil(F.col("queries") / BLOCK)}).checkpoint()
    total = blocks.agg(F.sum(F.expr("vectors * visit_blocks + queries * home_blocks"))).first()[0] or 0
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = blocks.select("cell", "home_blocks", "visit_blocks")
    met = here.join(sides, "cell").select("id", "vector", "cell", own("home_blocks").alias("i"), every("visit_blocks").alias("j"), F.lit(False).alias("query")).unionAll(
        there.join(sides, "cell").select("id", "vector", "cell", every("home_blocks").alias("i"), own("visit_blocks").alias("j"), F.lit(True))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, size = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})], 0
        for _, block in rows.groupby(["cell", "i", "j"], sort=False):
            ids, points, query = block["id"].to_numpy(), np.frombuffer(b"".join(block["vector"])).reshape(len(block), -1), block["query"].to_numpy()
            if query.any() and not query.all():
                found.append(nearest(ids[query], points[query], ids[~query], points[~query], k))
                size += len(found[-1])
                if size > 10 * TASK_ROWS:
                    found, size = [first_of_each(pd.concat(found), k)], 0
        return first_of_each(pd.concat(found), k)

    tasks = max(1, round(total / TASK_ROWS))
    near = met.groupBy(F.pmod(F.xxhash64("cell", "i", "j"), F.lit(tasks)).alias("task")).applyInPandas(compare, "query_id long, vec_id long, score double")
    return best(near.dropDuplicates(["query_id", "vec_id"]), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
