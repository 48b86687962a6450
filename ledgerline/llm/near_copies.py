"""Near copies of documents: a similarity join on word shingles by grouped prefixes.

Shingles get one order for the whole corpus, rare ones first.  Two documents that are similar enough share a
shingle among the first few of each (their prefixes), so only those are compared across documents:

1. Documents with the same size and prefix form a group.  Pairs of groups that share prefix shingles stay if their sizes
   are close enough and their prefixes have so many shingles in common that the whole sets can be similar.  Shingles
   in the prefixes of very many documents do not pair these up: they link groups in a chain by size, which holds every
   such pair.
2. The groups left are expanded, and their documents are verified on their full sets, in blocks of bounded size.
   Copies with equal sets take part once.

Links are kept as stars around one document each, so a large group of copies costs no more rows than documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm import text
from ledgerline.operators.components import connected_components
from ledgerline.operators.filters import maybe_in
from ledgerline.session import prepare, run_dir

#: Shingles that are counted together in a task.
COUNT_TOGETHER = 1 << 22
#: Frequent shingles that are told apart from rare ones; they are broadcast as 8 bytes each.
FREQUENT = 1 << 20
#: Documents with a shingle in their prefix, up to which their groups are compared pair by pair.
PAIRED = 64
#: Shingles verified together in a task.
BLOCK_SHINGLES = 1 << 20
#: Documents verified together, of one cluster.
BLOCK_DOCUMENTS = 2000


def shingle_sets(column: pa.Array, words: int) -> text.Words:
    """The distinct shingles of each text; a text with fewer words is one shingle, a text without words has none."""
    return text.distinct(text.ngrams(text.hash_words(column), words, short=True))


def frequent_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Up to ``FREQUENT`` shingles that occur in most documents, ascending.

    Shingles are counted in every task over all its documents; those met once there are left out of the sums.  The
    result decides the order of shingles only, never whether documents are similar.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            shingles = np.concatenate([*held, np.empty(0, np.uint64)])
            held.clear()
            shingles.sort()
            again = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
            first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
            return pa.RecordBatch.from_arrays([pa.array(shingles[first].view(np.int64)), pa.array(last - first)], ["shingle", "n"])

        for batch in text.parts(batches, "text"):
            held.append(shingle_sets(batch.column(0), words).hashes)
            size += len(held[-1])
            if size >= COUNT_TOGETHER:
                yield repeated()
                size = 0
        yield repeated()

    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    least, total = 2, 0
    for n, shingles in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if total + shingles > FREQUENT:
            least = n + 1
            break
        total += shingles
    table = counts.filter(F.col("n") >= least).select("shingle").toArrow()
    return np.sort(table.column(0).to_numpy().view(np.uint64))


def prefixes(sets: text.Words, frequent: np.ndarray, near: np.ndarray, percent: int) -> text.Words:
    """The first shingles of each set, rare ones first: one more than may be missing in a similar set."""
    hashes, owners, sizes = sets.hashes, sets.owners, sets.counts
    often = near[hashes >> np.uint64(40)]
    likely = np.flatnonzero(often)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes[likely]), len(frequent) - 1)
        often[likely] = frequent[place] == hashes[likely]
    rare = np.cumsum(~often)
    begins = sets.ends - sizes
    before = np.concatenate([[0], rare])[begins]  # rare shingles of earlier sets
    all_rare = np.concatenate([[0], rare])[sets.ends] - before
    at = np.arange(len(hashes)) - begins[owners]
    rank = np.where(often, all_rare[owners] + at - (rare - before[owners]), rare - before[owners] - 1)
    keep = rank < (sizes - (percent * sizes + 99) // 100 + 1)[owners]
    return text.Words(hashes[keep], np.cumsum(np.bincount(owners[keep], minlength=len(sets.ends))))


def sums(values: np.ndarray, words: text.Words) -> np.ndarray:
    """The sum of each text's values modulo 2**64."""
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        return total[words.ends] - total[words.ends - words.counts]


def describe(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's id, set size ``n``, two hashes of its set, the hash of its group and its prefix."""
    frequent = frequent_shingles(documents, words)
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros(1 << 24, bool)
        near[shared.value >> np.uint64(40)] = True
        for batch in text.parts(batches, "text"):
            sets = shingle_sets(batch.column(1), words)
            first = prefixes(sets, shared.value, near, percent)
            n = sets.counts
            columns = [sums(text.mix(sets.hashes), sets), sums(text.mix(sets.hashes ^ text.BASE), sets), text.mix(sums(text.mix(first.hashes), first) + n.astype(np.uint64))]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], first.ends]), pa.int32()), pa.array(first.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *(pa.array(c.view(np.int64)) for c in columns), lists], ["id", "n", "a", "b", "grp", "prefix"]
            )

    return documents.mapInArrow(run, "id long, n long, a long, b long, grp long, prefix array<long>")


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with directly or through others; itself if alone.

    Every set is compared with those not yet reached, so a large group of copies is done after a few passes.
    """
    sizes = np.array([len(s) for s in sets])
    root = np.full(len(sets), -1)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    shared = np.bincount(codes) > 1
    keep = shared[codes]
    codes, owner = codes[keep], owner[keep]
    marked = np.zeros(len(shared), bool)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            x = queue.pop()
            marked[own[x]] = True
            common = np.bincount(owner[marked[codes]], minlength=len(sets))
            marked[own[x]] = False
            reached = np.flatnonzero((root < 0) & (100 * common >= percent * (sizes + sizes[x] - common)) & (common > 0))
            root[reached] = first
            queue += reached.tolist()
            if len(reached) > 8 or x == first:
                keep = root[owner] < 0
                codes, owner = codes[keep], owner[keep]
            if not len(codes):
                break
    return root


def candidate_links(described: DataFrame, percent: int) -> DataFrame:
    """Links (grp, low) between groups, so that all groups with similar documents are linked, directly or in chains.

    A similar pair shares a shingle of both prefixes.  After the prefix, a set of n shingles has
    ``ceil(percent * n / 100) - 1`` left, so the prefixes must share what these cannot give.
    """
    held = described.filter("n > 0").select(F.explode("prefix").alias("shingle"), "grp", "n")
    met = held.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("documents"))
    met = met.filter("low < high").select("shingle", (F.col("documents") > PAIRED).alias("common")).checkpoint()
    shared = maybe_in(held, F.col("shingle"), met, "shingle").join(met, "shingle").distinct().checkpoint()

    # Shingles of few documents: all pairs of their groups, with the number of shingles they share.
    near = f"""flatten(transform(m, (x, i) -> transform(
        filter(slice(m, i + 2, size(m)), y -> 100 * x.n >= {percent} * y.n), y -> struct(x.grp, x.n, y.grp as low, y.n as larger))))"""
    lists = shared.filter("not common").groupBy("shingle").agg(F.array_sort(F.collect_list(F.struct("n", "grp"))).alias("m"))
    pairs = lists.select(F.inline(F.expr(near))).groupBy("grp", "low", "n", "larger").agg(F.count("*").alias("same"))
    overlap, left = (F.ceil(percent * x / F.lit(y)) for x, y in ((F.col("n") + F.col("larger"), 100 + percent), (F.col("larger"), 100)))
    pairs = pairs.filter(F.col("same") > overlap - left).select("grp", "low")

    # The others: groups of one size are linked with the lowest of them, and these from one size to the next.
    common = shared.filter("common")
    lowest = common.groupBy("shingle", "n").agg(F.min("grp").alias("low"))
    by_size = Window.partitionBy("shingle").orderBy("n")
    steps = lowest.select("low", "n", F.lag("low").over(by_size).alias("smaller"), F.lag("n").over(by_size).alias("m"))
    chains = common.join(lowest, ["shingle", "n"]).select("grp", "low").unionAll(
        steps.filter(100 * F.col("m") >= percent * F.col("n")).select("low", "smaller")
    )
    return pairs.unionAll(chains.filter("grp <> low").distinct())


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in chains.

    Words are runs between white space with A-Z lower-cased.  Returns (id, n_shingles, component_id) for every row:
    the smallest id of its group, its own when alone.  Null, empty and blank texts have no shingles and no group.
    Ids are integers and unique; rows with an equal id and text are returned as often as they occur.
    Shingles are compared by 64-bit hashes.
    """
    spark = prepare(documents.sparkSession)
    folder = run_dir(spark, "near_copies")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    describe(rows, words, percent).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")

    links = candidate_links(described, percent)
    clusters = connected_components(links, "grp", "low").withColumnsRenamed({"node": "grp", "component": "cluster"})

    # One document of each distinct set; only clusters with several sets are verified.
    sets = described.filter("n > 0").groupBy("a", "b", "grp", "n").agg(F.min("id").alias("id")).join(clusters, "grp", "left").select(
        "id", "n", "a", "b", F.coalesce("cluster", "grp").alias("cluster")
    ).checkpoint()
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).filter("sets > 1").select(
        "cluster", F.greatest(F.ceil(F.col("sets") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"), "shingles"
    ).checkpoint()
    total = sizes.agg(F.sum(F.col("shingles") * F.col("blocks"))).first()[0] or 0
    tasks = max(1, int(total) // BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("id"), "blocks")
    with_blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least(block, k).alias("i"), F.greatest(block, k).alias("j")))
    members = sets.join(sizes, "cluster").select("id", "cluster", with_blocks.alias("pairs"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.parts(batches, "text"):
            found = shingle_sets(batch.column("text"), words)
            data, ends = found.hashes.tobytes(), [0, *(8 * found.ends).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("cluster"), batch.column("pairs"), pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["id", "cluster", "pairs", "shingles"],
            )

    chosen = maybe_in(rows, F.col("id"), members, "id").join(members, "id").dropDuplicates(["id"]).select("id", "cluster", "pairs", "text")
    chosen = chosen.mapInArrow(sets_of, "id long, cluster long, pairs array<struct<i:long,j:long>>, shingles binary")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby(["cluster", "i", "j"], sort=False):
            part = part.sort_values("id")
            ids = part["id"].to_numpy()
            root = link_sets([np.frombuffer(s, np.uint64) for s in part["shingles"]], percent)
            linked = root != np.arange(len(root))
            found.append(np.stack([ids[linked], ids[root[linked]]], 1))
        return pd.DataFrame(np.concatenate(found), columns=["id", "first"])

    pairs = chosen.select("id", "cluster", "shingles", F.explode("pairs").alias("pair")).select("id", "cluster", "pair.*", "shingles")
    pairs = pairs.withColumn("task", F.pmod(F.xxhash64("cluster", "i", "j"), F.lit(tasks)))
    found = connected_components(pairs.groupBy("task").applyInPandas(verify, "id long, first long"), "id", "first")
    classes = sets.join(found, sets["id"] == found["node"], "left").select("a", "b", F.coalesce("component", "id").alias("component"))
    return described.select("id", "n", "a", "b").join(classes, ["a", "b"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
