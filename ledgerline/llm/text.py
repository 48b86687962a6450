"""Words of whole Arrow columns as 64-bit hashes, computed with numpy instead of per word.

A text column of an Arrow batch is one run of bytes.  Every byte gets a random 64-bit value; running sums of
``value * BASE**position`` then give the hash of any piece of text by one subtraction, so a million words cost a
few array passes.  The same words have the same hash in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the memory of the arrays below, whatever the size of a batch or document.
CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\x0b\x0c\r"

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i < n, kept for later calls."""
    size = max(CHUNK_BYTES, 1 << max(0, (n - 1).bit_length()))
    if size not in _powers:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        with np.errstate(over="ignore"):
            up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)]), dtype=np.uint64) for b in (BASE, inverse))
        if size > CHUNK_BYTES:
            return up, down
        _powers[size] = up, down
    return _powers[size]


def byte_values(separators: bytes, lower: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for separators; A-Z count as a-z if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = byte_values(SPACES)
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


#: The shape of a spaced word: which characters are capitals, other letters or digits.
SHAPE = SPACED.copy()
SHAPE[65:91], SHAPE[97:123], SHAPE[128:], SHAPE[48:58] = SPACED[[33]] + np.uint64(2), SPACED[97], SPACED[97], SPACED[48]


@dataclass
class Words:
    """Hashes of the words of several texts, one after the other; text i has ``hashes[ends[i - 1]:ends[i]]``."""

    hashes: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets into them; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``most`` bytes; a longer text comes alone.

    Memory that Arrow keeps for itself after a batch, 100 MB and more, is given back; idle workers would hold it.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        pool.release_unused()
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    pool.release_unused()


def hash_words(column: pa.Array, values: np.ndarray = SPACED) -> Words:
    """The hashed words of each text of a column; bytes whose value is 0 separate words."""
    data, offsets = text_bytes(column)
    found, starts = [], []
    at = 0
    while at < len(data):
        end = min(len(data), at + CHUNK_BYTES)
        if end < len(data):  # end the chunk between two words; a word longer than a chunk makes it longer
            stops = np.flatnonzero(values[data[at:end]] == 0)
            ends = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "right")]
            last = max(at + stops[-1] + 1 if len(stops) else at, ends[-1] if len(ends) else at)
            while last == at:
                more = np.flatnonzero(values[data[end : end + CHUNK_BYTES]] == 0)
                border = offsets[np.searchsorted(offsets, end, "left")]
                if len(more) or border <= end + CHUNK_BYTES:
                    last = min(border, end + more[0] + 1 if len(more) else border)
                end = min(len(data), end + CHUNK_BYTES)
            end = int(last)
        value = values[data[at:end]]
        word = value != 0
        up, down = powers(end - at)
        with np.errstate(over="ignore"):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(value * up[: end - at], dtype=np.uint64)])
        cut = np.zeros(end - at + 1, bool)  # texts follow each other without a separator
        borders = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at
        cut[borders] = True
        padded = np.concatenate([[False], word, [False]])
        first = np.flatnonzero(padded[1:] & (~padded[:-1] | cut)) if len(word) else np.empty(0, np.int64)
        stop = np.flatnonzero(padded[:-1] & (~padded[1:] | cut))
        with np.errstate(over="ignore"):
            found.append(mix((sums[stop] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(hashes, np.searchsorted(starts, offsets[1:], "left"))


def ngrams(words: Words, n: int, short: bool = False) -> Words:
    """Hashes of ``n`` words in a row.  With ``short``, a text of 1 to n - 1 words gives one n-gram: all of it."""
    hashes, counts = words.hashes, words.counts
    total = max(0, len(hashes) - n + 1)
    odd = mix(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(total, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            joined += hashes[k : k + total] * odd[k]
    left = words.ends[words.owners[:total]] - np.arange(total)  # words from here to the end of the text
    out, owners = mix(joined[left >= n]), words.owners[:total][left >= n]
    if short and (few := np.flatnonzero((counts > 0) & (counts < n))).size:
        begin = words.ends[few] - counts[few]
        whole = counts[few].astype(np.uint64)
        with np.errstate(over="ignore"):
            for k in range(n - 1):
                inside = counts[few] > k
                whole[inside] += hashes[begin[inside] + k] * odd[k]
        out, owners = np.concatenate([out, mix(whole + np.uint64(7))]), np.concatenate([owners, few])
        order = np.argsort(owners, kind="stable")
        out, owners = out[order], owners[order]
    return Words(out, np.searchsorted(owners, np.arange(len(words.ends)), "right"))


def distinct(grams: Words) -> Words:
    """The distinct hashes of each text, ascending."""
    hashes, owners = grams.hashes.copy(), grams.owners
    begin = 0
    for end in grams.ends:
        hashes[begin:end].sort()
        begin = end
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return Words(hashes[new], np.searchsorted(owners[new], np.arange(len(grams.ends)), "right"))
