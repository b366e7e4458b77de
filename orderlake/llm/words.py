"""Words of whole texts as 64-bit hashes, computed for a block of documents at a time.

A block is read straight from the Arrow buffers of a text column. No Python
object is made per word, so a pass over a corpus costs a few nanoseconds a byte.
Hashes depend on the characters only and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, cut from the one table that is kept for each base."""
    if len(_POWERS.get(base, ())) < n:
        table = np.full(1 << max(10, int(n - 1).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        _POWERS[base] = np.cumprod(table, dtype=np.uint64)
    return _POWERS[base][:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


#: A random-looking number for each byte, and the same with A-Z as a-z.
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED_CODES = np.concatenate([EXACT_CODES[:65], EXACT_CODES[97:123], EXACT_CODES[91:]])
#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Block:
    """The words of some neighbouring documents."""

    first: int  # index of the first document in its batch
    data: np.ndarray  # the documents' bytes, end to end
    doc_at: np.ndarray  # byte offset of each document, and the end
    hashes: np.ndarray  # of each word
    begins: np.ndarray  # byte offset of each word
    ends: np.ndarray
    word_at: np.ndarray  # index of each document's first word, and the end

    def __len__(self) -> int:
        return len(self.doc_at) - 1


def hash_runs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """A hash of the bytes in each run."""
    if not len(begins):
        return np.empty(0, dtype=np.uint64)
    base = int(_BASE)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(len(data), base), out=total[1:])
    return mix((total[ends] - total[begins]) * powers(len(data), inverse(base))[begins])


def _block(first: int, data: np.ndarray, doc_at: np.ndarray, kind: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # A document's edge ends a word even if letters follow in the next document.
    edges = doc_at[:-1][doc_at[:-1] < len(data)]
    starts[edges] = inside[1:-1][edges]
    edges = doc_at[1:][doc_at[1:] > 0] - 1
    stops[edges] = inside[1:-1][edges]
    begins, ends = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return Block(first, data, doc_at, hash_runs(data, begins, ends), begins, ends, np.searchsorted(begins, doc_at))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), offsets


def parts(at: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """First text and end of neighbouring texts of about ``limit`` bytes; a longer text is a part by itself."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def blocks(column: pa.Array, kind: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's documents in order, some neighbouring ones at a time."""
    if len(column):
        data, at = text_buffer(column)
        for first, last in parts(at, limit):
            yield _block(first, data[at[first] : at[last]], at[first : last + 1] - at[first], kind)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, in place order; runs may cross documents."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each document; a text shorter than a shingle is one shingle."""
    every = windows(block.hashes, size)
    for begin, end in zip(block.word_at[:-1], block.word_at[1:], strict=True):
        if end - begin >= size:
            yield distinct(every[begin : end - size + 1])
        else:
            yield windows(block.hashes[begin:end], int(end - begin)) if end > begin else np.empty(0, np.uint64)
