"""Removal of long passages that stand elsewhere too, in the same document or another, to the byte.

A passage is a string of ``LENGTH`` bytes.  Equal passages have the same smallest hash of their short substrings, so
that hash (the anchor) brings them together: neighbouring passages with one anchor form a stretch, and only stretches
whose anchor occurs again can hold a repeat.  Equal stretches are settled by counting.  Where stretches of one anchor
differ, their texts go to a shard, which sorts all suffixes (Larsson-Sadakane refinement), takes the common prefixes
of neighbours (Kasai) and so finds the equal passages.  An anchor with too many stretches for one shard is spread
over several, whose sorted passages are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text
from ledgerline.operators.filters import FREQUENT, maybe_in, spread_join
from ledgerline.session import prepare, run_dir

LENGTH = 400
#: Bytes of the substrings whose smallest hash is the anchor; short ones bring unrelated passages together.
GRAM = 160
#: Stretches in a shard; one has about 600 bytes.
SHARD_STRETCHES = 3000
PIECE = 1 << 21


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one anchor: first and last start, anchor, and whether it may repeat inside.

    ``ends`` has for each byte the end of its text; passages do not reach beyond it.
    """
    count, width = len(data) - LENGTH + 1, LENGTH - GRAM + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, bool))
    up, down = text.powers(len(data) + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
        grams = text.mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    # The smallest of each run of ``width`` hashes, from running minima to both sides of every width-th place.
    blocks = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(after[:count], np.minimum.accumulate(blocks, 1).ravel()[width - 1 : width - 1 + count])
    inside = np.arange(count) + LENGTH <= ends[:count]
    new = inside.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return first, first, np.empty(0, np.uint64), np.empty(0, bool)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    anchors = lowest[first]
    low = np.sort(grams[grams <= anchors.max()])
    return first, last, anchors, np.isin(anchors, low[1:][low[1:] == low[:-1]])


BYTES = text.mix(np.arange(1000, 1256, dtype=np.uint64))


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.parts(batches, "text"):
        data, offsets = text.text_bytes(batch.column("text"))
        ids = batch.column("id").to_numpy()
        for at in range(0, len(data), PIECE):
            piece = data[at : at + PIECE + LENGTH - 1]
            owner = np.searchsorted(offsets, np.arange(at, at + len(piece)), "right") - 1
            first, last, anchors, again = stretches(piece, offsets[owner + 1] - at)
            raw = piece.tobytes()
            hashes = np.array([xxhash.xxh3_64_intdigest(raw[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist(), strict=True)], np.uint64)
            start = first + at - offsets[owner[first]] if len(first) else first
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner[first]], pa.int64()), pa.array(start, pa.int64()), pa.array(start + last - first, pa.int64()), pa.array(anchors.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(again)],
                ["id", "first", "last", "anchor", "hash", "again"],
            )


def words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(data)]
    return key


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the rank of each.

    Starts from the order of 8 bytes.  Each round orders the suffixes that are still equal by the rank of what
    follows the part compared so far, which doubles that part.
    """
    n = len(data)
    key = words(data)
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    same = np.concatenate([[False], key[order][1:] == key[order][:-1]])
    rank[order] = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
    known = 8
    open_ = np.flatnonzero(same | np.append(same[1:], False))
    while len(open_):
        suffixes = order[open_]
        group, following = rank[suffixes], rank[np.minimum(suffixes + known, n)]
        by = np.argsort(group * (n + 1) + following + 1)
        suffixes, group, following = suffixes[by], group[by], following[by]
        order[open_] = suffixes
        same = np.concatenate([[False], (group[1:] == group[:-1]) & (following[1:] == following[:-1])])
        rank[suffixes] = np.maximum.accumulate(np.where(same, 0, open_))
        open_ = open_[same | np.append(same[1:], False)]
        known *= 2
    return order, rank[:n]


#: Two numbers of 8 bytes have as many first bytes in common as there are limits here above their exclusive or.
FIRST_BYTES = np.uint64(1) << np.arange(56, -1, -8, dtype=np.uint64)


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bytes, up to ``LENGTH``, that each passage has in common with the suffix before it in the order.

    From one start to the next this shrinks by one at most, so each text is read once; all texts advance together.
    Eight bytes are compared at a time.  A passage ends before its text does, so no comparison starts after the end.
    """
    key = words(data)
    found = np.zeros(len(data), np.int64)
    length = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero(counts > step)
        at = starts[live] + step
        before = order[np.maximum(rank[at] - 1, 0)]
        have = np.maximum(length[live] - 1, 0)
        have[rank[at] == 0] = 0
        grow = np.flatnonzero(rank[at] > 0)
        while len(grow):
            differ = key[at[grow] + have[grow]] ^ key[before[grow] + have[grow]]
            have[grow] += (differ[:, None] < FIRST_BYTES).sum(1)
            grow = grow[(differ == 0) & (have[grow] < LENGTH)]
        have = np.minimum(have, LENGTH)
        length[live] = have
        found[at] = have
    return found


def repeats(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the passages of several texts: the place in its text, the text's number, and a number for equal ones."""
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)  # UTF-8 has no such byte
    sizes = np.array([len(t) + 1 for t in texts])
    starts, counts = np.cumsum(sizes) - sizes, sizes - LENGTH
    order, rank = suffix_array(data)
    prefix = common_prefixes(data, order, rank, starts, counts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    group = np.cumsum(prefix[order] < LENGTH)
    place = order - starts[owner[order]]
    whole = place < counts[owner[order]]
    return place[whole], owner[order][whole], group[whole]


def ranges(places: np.ndarray) -> list[dict]:
    """Ascending numbers as runs (first, last)."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return [{"a": int(a), "b": int(b)} for a, b in zip(places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)], strict=True)] if len(places) else []


def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated passages of each stretch in a shard; of anchors in several shards also their sorted passages."""
    texts = rows["bytes"].tolist()
    place, owner, group = repeats(texts)
    again = np.bincount(group)[group] > 1
    anchor, hashed, spread = rows["anchor"].to_numpy(), rows["hash"].to_numpy(), rows["shards"].to_numpy() > 1
    by = np.lexsort((place[again], owner[again]))
    owners, places = owner[again][by], place[again][by]
    cuts = np.flatnonzero(np.diff(owners)) + 1
    out = [(anchor[o[0]], hashed[o[0]], ranges(p), None, None, None, 0) for o, p in zip(np.split(owners, cuts), np.split(places, cuts), strict=True) if len(o)]
    for a in np.unique(anchor[spread]):
        mine = np.flatnonzero(anchor[owner] == a)
        prints = np.array([xxhash.xxh3_64_intdigest(texts[o][p : p + LENGTH]) for o, p in zip(owner[mine].tolist(), place[mine].tolist(), strict=True)], np.uint64)
        by = np.argsort(prints)
        prints, mine = prints[by], mine[by]
        parts = int(rows["shards"][anchor == a].iloc[0])
        cuts = np.searchsorted(prints, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        for k, (p, m) in enumerate(zip(np.split(prints, cuts), np.split(mine, cuts), strict=True)):
            out.append((a, None, None, p.tobytes(), hashed[owner[m]].tobytes(), place[m].astype(np.int64).tobytes(), k))
    return pd.DataFrame(out, columns=["anchor", "hash", "found", "prints", "hashes", "places", "part"])


def merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Passages of one anchor that stand in several shards: each sorted list is searched in the merged one."""
    lists = [np.frombuffer(p, np.uint64) for p in rows["prints"]]
    merged = np.sort(np.concatenate(lists))
    out = []
    for prints, hashes, places in zip(lists, rows["hashes"], rows["places"], strict=True):
        again = np.searchsorted(merged, prints, "right") - np.searchsorted(merged, prints, "left") > 1
        found = pd.DataFrame({"hash": np.frombuffer(hashes, np.int64)[again], "place": np.frombuffer(places, np.int64)[again]})
        out += [(rows["anchor"].iloc[0], h, ranges(np.sort(p.to_numpy()))) for h, p in found.groupby("hash")["place"]]
    return pd.DataFrame(out, columns=["anchor", "hash", "found"])


RANGES = "array<struct<a:bigint,b:bigint>>"


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a passage of ``LENGTH`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, a null text as empty; passages do not cross documents, and all are judged on the
    input.  Returns (id, n_bytes, n_removed, n_spans, kept_sha256), with ``keep_text`` also ``kept``, the remaining
    bytes.  Ids are integers and unique.  Stretches are compared by 64-bit hashes of their anchor and their text.
    """
    spark = prepare(documents.sparkSession)
    folder = run_dir(spark, "repeated_passages")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.mapInArrow(find_stretches, "id long, first long, last long, anchor long, hash long, again boolean").write.parquet(f"{folder}/stretches")
    held = spark.read.parquet(f"{folder}/stretches")
    common = held.groupBy("anchor").agg(
        F.count("*").alias("n"), ((F.min("hash") < F.max("hash")) | F.max("again")).alias("mixed")
    ).filter("n > 1 or mixed").checkpoint()
    frequent = F.col("n") >= FREQUENT
    met = spread_join(maybe_in(held, F.col("anchor"), common, "anchor"), common.drop("n"), ["anchor"], common.filter(frequent))

    # Distinct stretches whose anchor has others, with the text of one occurrence of each.
    kinds = met.filter("mixed").groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("at")).checkpoint()
    shards = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.ceil(F.count("*") / SHARD_STRETCHES).alias("shards"))
    total = max(1, (kinds.count() * 2) // SHARD_STRETCHES)
    shard = F.when(F.col("shards") == 1, F.pmod(F.xxhash64("anchor"), F.lit(total))).otherwise(
        F.xxhash64("anchor", F.pmod(F.xxhash64("hash"), "shards"))
    )
    wanted = spread_join(kinds, shards.drop("n"), ["anchor"], shards.filter(frequent)).select(
        F.col("at.id").alias("id"), F.struct("anchor", "hash", "shards", shard.alias("shard"), "at.first", "at.last").alias("kind")
    )
    wanted = wanted.groupBy("id").agg(F.collect_list("kind").alias("kinds"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.parts(batches, "text"):
            out = []
            for body, kinds in zip(batch.column("text").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
                raw = body.encode()
                out += [(k["anchor"], k["hash"], k["shards"], k["shard"], raw[k["first"] : k["last"] + LENGTH]) for k in kinds]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["anchor", "hash", "shards", "shard", "bytes"])

    texts = maybe_in(rows, F.col("id"), wanted, "id").join(wanted, "id").select("text", "kinds").mapInArrow(cut, "anchor long, hash long, shards long, shard long, bytes binary")
    searched = texts.groupBy("shard").applyInPandas(
        search_shard, f"anchor long, hash long, found {RANGES}, prints binary, hashes binary, places binary, part long"
    ).checkpoint()
    merged = searched.filter("prints is not null").groupBy("anchor", "part").applyInPandas(merge_shards, f"anchor long, hash long, found {RANGES}")
    found = searched.filter("found is not null").select("anchor", "hash", "found").unionByName(merged)
    found = found.groupBy("anchor", "hash").agg(F.flatten(F.collect_list("found")).alias("found"))

    # Back to all occurrences: whole stretches that occur twice, and the passages found inside others.
    settled = kinds.join(found, ["anchor", "hash"], "left").select("anchor", "hash", F.when(F.col("n") == 1, F.coalesce("found", F.expr(f"cast(array() as {RANGES})"))).alias("found"))
    whole = F.array(F.struct(F.col("first").alias("a"), F.col("last").alias("b")))
    inside = F.transform("found", lambda r: F.struct((F.col("first") + r["a"]).alias("a"), (F.col("first") + r["b"]).alias("b")))
    spans = met.filter("not mixed").select("id", whole.alias("spans")).unionByName(
        spread_join(met.filter("mixed"), settled, ["anchor", "hash"], kinds.filter(frequent)).select("id", F.coalesce(inside, whole).alias("spans"))
    )
    spans = spans.filter(F.size("spans") > 0).groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.parts(batches, "text"):
            out = []
            for doc, body, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "spans")), strict=True):
                raw = (body or "").encode()
                kept, at, removed, count = [], 0, 0, 0
                for a, b in sorted((s["a"], s["b"] + LENGTH) for s in spans or []):
                    if a > at or not count:
                        kept.append(raw[at:a])
                        count += 1
                        at = a
                    removed += max(0, b - at)
                    at = max(at, b)
                rest = b"".join([*kept, raw[at:]])
                out.append((doc, len(raw), removed, count, hashlib.sha256(rest).hexdigest(), rest if keep_text else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.string(), pa.binary()], strict=True)], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            )

    done = rows.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return done.withColumnRenamed("id", id_column) if keep_text else done.drop("kept").withColumnRenamed("id", id_column)
