"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Both tokenizations of a text spell the same bytes, so each is a list of token ends over them.  Where both have an end,
the text falls into groups.  Most groups hold one token of each side, so the two lists are equal over long stretches
but for a shift of the index.  Those stretches are jumped; only the groups between them are walked token by token.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.packing import STAND_INS
from ledgerline.llm.text import parts
from ledgerline.session import prepare, run_dir

#: How byte-level encodings split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text handled at once in a task.
PART_BYTES = 1 << 20
#: Words whose ids a process remembers.
KNOWN_WORDS = 600_000
#: Pairs of ids that are broadcast with their counts, about 100 MB; more are joined by a shuffle.
BROADCAST_PAIRS = 1 << 22
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


class Tokenizers:
    """A byte-level encoding (A) and a sentencepiece model (B), with the bytes that each of their ids stands for.

    ``byte_level`` is the content of a tokenizer's JSON file whose ids follow the order of its merges; its special
    tokens are plain text.  ``pieces`` is the content of a sentencepiece model file, which adds a space before a text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        vocabulary = definition["model"]["vocab"]
        special = {token["content"] for token in definition.get("added_tokens", [])}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in definition["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer must follow the order of its merges")
        byte_of = {chr(shown): byte for byte, shown in STAND_INS.items()}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.first = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.first_lengths, self.second_lengths = (np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes))
        self.names = np.array([f"{i}{end}" for table, ends in ((self.first_bytes, ",|"), (self.second_bytes, ",;")) for end in ends for i in range(len(table))], object)
        # Neither side joins a character with a space after it, so the tokens of a text are those of its words in turn.
        self.by_word = not any("▁" in self.second.id_to_piece(i).lstrip("▁") for i in range(self.second.get_piece_size()))
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizations of a space and the text; empty where either spells something else."""
        spaced = f" {text}"
        found = self.first.encode_ordinary(spaced), self.second.encode(text)
        same = all(b"".join(map(table.__getitem__, ids)) == spaced.encode() for table, ids in zip((self.first_bytes, self.second_bytes), found))
        return tuple(np.array(ids if same else [], np.int32) for ids in found)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words after a space.  They are encoded as one text, whose tokens end where words end."""
        found = self.ids(" ".join(words))
        if len(found[0]) or len(words) < 2:
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            sides = []
            for ids, lengths in zip(found, (self.first_lengths, self.second_lengths)):
                cuts = [0, *(4 * np.searchsorted(np.cumsum(lengths[ids]), ends, "right")).tolist()]
                data = ids.tobytes()
                sides.append([data[x:y] for x, y in zip(cuts, cuts[1:])])
            self.known.update(zip(words, zip(*sides)))
        else:  # some word is not given back
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both tokenizations of each text as 32-bit integers; none where either does not give the text back."""
        split = [text.split(" ") if text else [] for text in texts]
        plain = [self.by_word and "" not in words for words in split]
        used = set().union(*(words for words, ok in zip(split, plain) if ok))
        if len(self.known) + len(used) > KNOWN_WORDS:
            self.known.clear()
        self.learn([*used.difference(self.known)])
        found = []
        for text, words, ok in zip(texts, split, plain):
            if not ok:
                found.append(tuple(ids.tobytes() for ids in self.ids(text)))
            else:
                first, second = zip(*map(self.known.__getitem__, words)) if words else ((), ())
                found.append((b"".join(first), b"".join(second)) if all(first) else (b"", b""))
        return found


_known: dict[int, Tokenizers] = {}


def tokenizers_for(byte_level: str, pieces: bytes) -> Tokenizers:
    """The tokenizers of this process; later tasks in it use them again."""
    key = zlib.crc32(pieces, zlib.crc32(byte_level.encode()))
    if key not in _known:
        _known.clear()
        _known[key] = Tokenizers(byte_level, pieces)
    return _known[key]


def overlaps(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, from the ascending ends of both sides; the last ends are equal.

    At the current places i and j, ever longer slices of both lists are compared until one differs; the stretch of equal
    ends stops there.  Then the tokens are walked up to the next common end, which sets the new shift j - i.
    """
    stretches, left, right = [], [], []
    i = j = 0
    while True:
        start, step = i, 8
        while (x := a[i : i + step]) == (y := b[j : j + step]) and x:
            i, j, step = i + len(x), j + len(x), 2 * step
        if x:
            same = [*map(eq, x, y)].index(False)
            i, j = i + same, j + same
        if i > start:
            stretches.append((start, j - i, i - start))
        if not x:
            break
        end, other = a[i], b[j]
        while end != other:
            left.append(i)
            right.append(j)
            if end < other:
                i += 1
                end = a[i]
            else:
                j += 1
                other = b[j]
        left.append(i)
        right.append(j)
        i, j = i + 1, j + 1
    begin, shift, length = np.array(stretches, np.int64).reshape(-1, 3).T
    before = np.cumsum(length) - length
    run = np.arange(length.sum()) + np.repeat(begin - before, length)
    return np.concatenate([run, np.array(left, np.int64)]), np.concatenate([run + np.repeat(shift, length), np.array(right, np.int64)])


def describe(encoded: list[tuple[bytes, bytes]], both: Tokenizers) -> tuple:
    """Per text: tokens of A and B, groups, the digest of the groups, and its pairs of ids with their numbers.

    The texts are aligned as one, since both sides end where a text ends.
    """
    n_a, n_b = (np.array([len(pair[side]) // 4 for pair in encoded]) for side in (0, 1))
    a, b = (np.frombuffer(b"".join([pair[side] for pair in encoded]), np.int32).astype(np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(both.first_lengths[a]), np.cumsum(both.second_lengths[b])
    left, right = overlaps(ends_a.tolist(), ends_b.tolist())
    last = ends_a[left] == ends_b[right]
    closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    closes_a[left[last]] = closes_b[right[last]] = 1

    # Written as text, the tokens of A in a group come before those of B, and each is followed by its separator.
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    until_a, until_b = np.flatnonzero(closes_a) + 1, np.concatenate([[0], np.flatnonzero(closes_b) + 1])
    shown = np.empty(len(a) + len(b), np.int64)
    sizes = len(both.first_bytes), len(both.second_bytes)
    shown[np.arange(len(a)) + until_b[group_a]] = a + closes_a * sizes[0]
    shown[np.arange(len(b)) + until_a[group_b]] = 2 * sizes[0] + b + closes_b * sizes[1]
    names, stops = both.names[shown], np.cumsum(n_a + n_b).tolist()
    written = ["".join(names[x:y].tolist())[:-1] for x, y in zip([0, *stops], stops)]
    digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]

    stops_a = np.cumsum(n_a)
    n_groups = np.diff(np.concatenate([[0], np.cumsum(closes_a)])[stops_a], prepend=0)
    owners = np.repeat(np.arange(len(encoded)), n_a)[left]
    ids = sizes[0] * sizes[1]
    found, times = np.unique(owners * ids + a[left] * sizes[1] + b[right], return_counts=True)
    offsets = np.searchsorted(found, np.arange(len(encoded) + 1) * ids)
    return n_a, n_b, n_groups, digests, found % ids, times, offsets


def align(documents: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align both tokenizations of every text and weigh each link by how common it is in the corpus.

    ``byte_level`` and ``pieces`` are the paths of both tokenizers' files (see :class:`Tokenizers`), read on the driver
    and sent along.  A link is a pair of tokens, one of each side, that share bytes; the count of a pair of ids is the
    number of rows that hold it linked.  One row per input row: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their A id), ``count_sum`` (of the counts over all links) and
    ``groups_sha256`` (of the groups as text: ids by commas, A|B, groups by semicolons).

    Texts that are null or empty, or that either tokenizer does not give back byte for byte, have no tokens: their
    numbers are 0 and their digest is empty.  Repeated rows are returned, and counted, as often as they occur.
    """
    spark = prepare(documents.sparkSession)
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        shared = spark.sparkContext.broadcast((file.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers_for(*shared.value)
        for batch in parts(batches, "text", PART_BYTES):
            n_a, n_b, n_groups, digests, pairs, times, offsets = describe(both.encode(batch.column("text").to_pylist()), both)
            offsets = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((pairs, pa.int64()), (times, pa.int32()))]
            columns = [batch.column("id"), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(digests, pa.string()), *lists]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")[1:]])

    folder = run_dir(spark, "token_alignment")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    aligned = rows.mapInArrow(run, ALIGNED.removeprefix("row long, ")).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")

    second = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    of_first = Window.partitionBy(F.floor(F.col("pair") / second))  # at most one row per id of B
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts.withColumn("best", F.col("count") == F.max("count").over(of_first)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    weighed = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return aligned.join(weighed, "row", "left").select(
        F.col("doc_id").alias(id_column), "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def default_files(folder: str | None = None) -> tuple[str, str]:
    """The two tokenizer files compared by default, in ``folder`` or the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
