"""Packing of tokenized documents into training sequences of one length with balanced attention cost.

A sequence of tokens from several documents costs a part that is linear in its length and a part that grows with
the square of each document's share.  Full sequences have equal lengths, so balancing the sum of both spreads
long documents over sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.text import parts

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_tokens bigint"
)
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
#: Tokens held back in a task before their sequences are filled; bounds its memory.
BUFFER_TOKENS = 1 << 21
#: Words whose ids a process remembers, and marks for words met once; a word is remembered when it comes again.
KNOWN_WORDS = 500_000
MARKS = 1 << 22


#: Printable stand-ins of byte-level encodings for the bytes of UTF-8 text: bytes without a visible character of
#: their own get those from code point 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_INS = {b: b if b in VISIBLE else 256 + i - sum(v < b for v in VISIBLE) for i, b in enumerate(range(256))}
#: Ids as little-endian unsigned 32-bit integers.
PACKED = [i.to_bytes(4, "little") for i in range(1 << 16)]


class WordEncoder(dict):
    """Token ids of texts, with the ids of words remembered: a dictionary from lower-cased words to packed ids.

    For tokenizers that lower-case, drop white space and never join tokens across it, which holds for byte-pair
    encodings with word ends: the ids of a text are then those of its words in order.  ``definition`` is the content
    of the tokenizer's JSON file.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.met = bytearray(MARKS)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        probes = ("the", "étaient", "straßenbahn", "zzxqy", "señor")
        self.direct = all(self.letters(w) == self.ids(w) for w in probes)

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of a word of lower-case letters, from the model alone."""
        word = word if word.isascii() else word.encode().decode("latin-1").translate(STAND_INS)
        return b"".join([PACKED[t.id] for t in self.model.tokenize(word)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        end = text[-1] if text[-1] in ",." and len(text) > 1 else ""
        core = text.removesuffix(end)
        if self.direct and core.isalpha() and (core.isascii() or max(core) < "\u0250") and "\u0130" not in core:
            ids = self.letters(core.lower()) + (self[end.encode()] if end else b"")
        else:
            ids = self.ids(text)
        mark = hash(word) % MARKS
        if self.met[mark] and len(self) < KNOWN_WORDS:
            self[word] = ids
        self.met[mark] = 1
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        raw = text.encode().lower()
        # The tokenizer finds its added tokens before it lower-cases, so a text that may hold one is encoded whole.
        if any(t in raw for t in self.added):
            return np.frombuffer(self.ids(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, raw.split())), "<u4")


_encoders: dict[int, WordEncoder] = {}


def encoder_for(definition: str) -> WordEncoder:
    """The encoder of this process for a tokenizer; later tasks in the same process use its words again."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def assign(lengths: np.ndarray, size: int, quadratic: float) -> list[list[tuple[int, int, int]]]:
    """Fill sequences of ``size`` tokens with pieces of documents shorter than that.

    There are as few sequences as the tokens need.  Documents come in descending length; each goes whole to the
    sequence of lowest cost that has room for it.  What fits nowhere whole is cut to fill the remaining gaps.
    Returns for each sequence its pieces (document, first token, tokens).
    """
    count = -(-int(lengths.sum()) // size)
    held: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    room, cost = np.full(count, size), np.zeros(count)
    split = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        s = int(np.where(room >= n, cost, np.inf).argmin())
        if room[s] >= n:
            held[s].append((i, 0, n))
            room[s] -= n
            cost[s] += n + quadratic * n * n
        else:
            split.append((i, n))
    room = room.tolist()
    gaps = iter([s for s in np.argsort(cost, kind="stable").tolist() if room[s]])
    s = next(gaps, None)
    for i, n in split:
        start = 0
        while start < n:
            while not room[s]:
                s = next(gaps)
            take = min(n - start, room[s])
            held[s].append((i, start, take))
            room[s] -= take
            start += take
    return held


def pack(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
    size: int = 2048, end_id: int = 1, quadratic: float = 1 / 2048,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a tokenizer file (see :class:`WordEncoder`), read on the driver and sent along.
    Each document gets ``end_id`` after its tokens; a null or empty text is that token alone.  Full stretches of
    ``size`` tokens become sequences of their own, and the rest of each document is placed by :func:`assign`.

    Each task packs its own documents, so nothing is shuffled and only the last sequence of a task is padded.
    Repeated rows and ids are packed as often as they occur.  ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = encoder_for(vocabulary.value), TaskContext.get().partitionId()
        sequence, rest, waiting = task << 32, [], 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if pieces else [[]] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)

        def flush() -> list[tuple]:
            nonlocal sequence, rest, waiting
            out = []
            for held in assign(np.array([len(ids) for *_, ids in rest], np.int64), size, quadratic) if rest else []:
                offset, total = 0, sum(n for *_, n in held)
                for i, start, n in held:
                    doc, before, tokens, ids = rest[i]
                    out.append((doc, before + start, n, zlib.crc32(ids[start : start + n]), tokens, sequence, offset, total))
                    offset += n
                sequence += 1
            rest, waiting = [], 0
            return out

        for batch in parts(batches, text_column, 1 << 20):
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or ""), np.array(end_id, "<u4"))
                full = len(ids) - len(ids) % size
                for start in range(0, full, size):
                    out.append((doc, start, size, zlib.crc32(ids[start : start + size]), len(ids), sequence, 0, size))
                    sequence += 1
                if full < len(ids):
                    rest.append((doc, full, len(ids), ids[full:].copy()))
                    waiting += len(ids) - full
                    if waiting >= BUFFER_TOKENS:
                        out += flush()
            yield rows(out)
        if rest:
            yield rows(flush())

    return documents.select(id_column, text_column).mapInArrow(run, SCHEMA)
