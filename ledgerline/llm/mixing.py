"""Mixing of sources to target weights, as exact numbers of blocks spread over output shards.

Each source is a stream of its documents in a random order, cut into blocks of about equal length.  A tree over the
output shards splits the blocks: at every node the blocks of its left half are a draw without replacement from all
its blocks (a multivariate hypergeometric draw), so every shard holds a random mix and the totals stay exact.
Every draw is seeded by its place in the tree; any task can find the shard of a block on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import prepare

#: Documents in one stretch of a source's random order, on average.
STRETCH_ROWS = 2000
#: Blocks of a mix at most; the random draws take fewer than 10**9 together.
MOST_BLOCKS = 5 * 10**8


def share_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Divide ``total`` among sources by weight, none above ``most`` times its size.

    What a capped source leaves is shared again by weight among the others.  If all are capped, less than
    ``total`` is given out.
    """
    targets, open_ = {}, {s for s in sizes if sizes[s] and weights[s]}
    while open_:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_)
        capped = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        for s in capped or open_:
            targets[s] = float(most * sizes[s]) if capped else left * weights[s] / weight
        open_ -= capped or set(open_)
    return {s: targets.get(s, 0.0) for s in sizes}


def plan_blocks(targets: list[float], block_size: int, shard_size: int) -> tuple[int, np.ndarray, int]:
    """The size of a block, each source's number of blocks and the number of output shards for a mix.

    Blocks are longer than ``block_size`` where there would be more than ``MOST_BLOCKS``, and shards hold several.
    """
    block_size = max(block_size, ceil(sum(targets) / MOST_BLOCKS))
    return block_size, np.array([ceil(round(t) / block_size) for t in targets] or [0]), max(1, ceil(sum(targets) / max(shard_size, 4 * block_size)))


def split_blocks(source: np.ndarray, block: np.ndarray, quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The output shard of each block, given its source's number and its place among that source's ``quotas``."""
    out = np.zeros(len(source), np.int64)
    nodes = [(0, shards, np.arange(len(source)), block.astype(np.int64), quotas.astype(np.int64))]
    while nodes:
        low, high, rows, rank, held = nodes.pop()
        if high - low == 1 or not len(rows):
            out[rows] = low
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            held, int(held.sum()) * (middle - low) // (high - low), method="marginals"
        )
        left = rank < draw[source[rows]]
        nodes.append((low, middle, rows[left], rank[left], draw))
        nodes.append((middle, high, rows[~left], rank[~left] - draw[source[rows[~left]]], held - draw))
    return out


def mix(
    documents: DataFrame, size: str, weights: tuple[float, ...] = (5, 2, 1), id_column: str = "doc_id",
    source_column: str = "source", share: float = 1.5, most: float = 2.0, block_size: int = 1 << 12,
    shard_size: int = 1 << 20, seed: int = 17,
) -> DataFrame:
    """Decide how often, and for which output shards, the mix takes each document.

    ``size`` names a column with each document's size (null: 0).  Sources in code-point order, null last, get
    ``weights`` in turn and share ``share`` times all sizes; none gets more than ``most`` times its own size.
    A source is taken whole as often as its target allows, then its documents in random order until the target is
    met exactly, so the last one may be taken in part.

    Returns a row per input row: ``row`` (all input columns), ``size``, ``source_size``, ``target``, ``taken`` and
    ``draws``, an array of (copy, words, shard).  Empty documents are never drawn.  Reruns give the same mix.

    The totals of the sources are read to the driver: one row per source, whatever the number of documents.
    """
    spark = prepare(documents.sparkSession)
    rows = documents.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("at"),
    )
    totals = rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    names = sorted((r[0] for r in totals if r[0] is not None)) + [None] * any(r[0] is None for r in totals)
    sizes = {r[0]: r[1] for r in totals}
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), most)
    block_size, quotas, shards = plan_blocks([targets[s] for s in names], block_size, shard_size)
    # As an Arrow table, since a list would be read by Python workers of its own, which stay in memory.
    shares = spark.createDataFrame(pa.table({
        "number": pa.array(range(len(names)), pa.int32()), "name": pa.array(names, pa.string()),
        "source_size": pa.array([sizes[s] for s in names], pa.int64()), "target": pa.array([targets[s] for s in names], pa.float64()),
    }))

    # Where each document begins in its source's random order: sums of whole stretches, then within its own.
    stretches = max(1, sum(r[2] for r in totals) // STRETCH_ROWS)
    rows = rows.withColumn("stretch", F.pmod("at", F.lit(stretches)))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "stretch").agg(F.sum("size").alias("n"))
        .select("source", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        .join(shares, F.col("source").eqNullSafe(F.col("name")))
    )
    within = Window.partitionBy("source", "stretch").orderBy("at", "size", F.xxhash64("row")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.stretch") == F.col("s.stretch"))
    )
    wanted, whole = F.round("target").cast("long"), F.col("source_size")
    start = F.col("start") + F.col("inside")
    copies = F.transform(F.sequence(F.lit(0), F.lit(ceil(most) - 1)), lambda c: F.struct(
        c.alias("copy"),
        F.greatest(F.lit(0), F.least(F.col("size"), wanted - c * whole - start)).alias("words"),
        F.floor((c * whole + start) / block_size).alias("block"),
    ))
    rows = rows.select("row", "size", "source_size", "target", "number", F.filter(copies, lambda x: x["words"] > 0).alias("copies"))

    @F.pandas_udf("array<long>")
    def shard(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for number, blocks in batches:
            counts = blocks.map(len).to_numpy()
            flat = np.concatenate([*blocks, np.empty(0, np.int64)]).astype(np.int64)
            found = split_blocks(np.repeat(number.to_numpy(), counts), flat, quotas, shards, seed)
            yield pd.Series(np.split(found, np.cumsum(counts)[:-1]) if len(counts) else [], index=number.index)

    # Marked as non-deterministic, or a filter on its result would draw a second time, in twice as many Python workers.
    rows = rows.withColumn("shards", shard.asNondeterministic()("number", F.transform("copies", lambda x: x["block"])))
    return rows.select(
        "row", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda n, x: n + x["words"]).alias("taken"),
        F.transform("copies", lambda x, i: F.struct(x["copy"].alias("copy"), x["words"].alias("words"), F.get("shards", i).alias("shard"))).alias("draws"),
    )


def write_order(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The mixture itself: each drawn document's row once per draw, in whole, by shard and shuffled inside it."""
    drawn = mixed.select("row", F.explode("draws").alias("draw"))
    key = F.xxhash64(F.lit(seed + 1), F.col("draw.copy"), F.col("row"))
    return drawn.repartition("draw.shard").sortWithinPartitions("draw.shard", key).select("row.*")
