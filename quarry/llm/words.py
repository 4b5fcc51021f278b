"""Words of Arrow text columns, found and hashed in bulk.

Every operator of this package reads text through these helpers inside Arrow batches. Words are
runs of bytes outside a set of separator bytes; since all separators are ASCII, the rules hold for
UTF-8 text as they stand. A word, and a run of words, is identified by a 64-bit hash: sums of
random byte codes times powers of an odd number, so that the hash of any window costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes outside digits, lower-case letters and non-ASCII characters.
PUNCTUATION = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Text is worked on in runs of whole documents of about this many bytes.
PIECE_BYTES = 1 << 19
#: Tables of powers up to this length are kept; a worker makes longer ones anew, so that idle workers stay small.
KEPT_POWERS = 1 << 17

if TaskContext.get() is not None:
    # Python workers outlive their tasks. This pool gives their memory back at once, the usual one keeps much of it.
    pa.set_memory_pool(pa.system_memory_pool())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` and their inverses, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, KEPT_POWERS)
        up = np.full(size, base, np.uint64)
        down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
        if size == KEPT_POWERS:
            _powers[base] = have
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of bounds."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


class Words:
    """The words of some documents: byte spans in ``data``, hashes, and each document's range.

    ``first`` has one entry more than there are documents: document ``d`` owns the words
    ``first[d]`` up to ``first[d + 1]``. A null text has none.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~separators[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = self.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(inside))]
        begins[cut] = inside[cut]
        ends[cut - 1] = inside[cut - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self.span_hashes(self.start, self.end)
        return self._hashes

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of spans of bytes; those of whole words are ``hashes``."""
        return span_hashes(_CODES[self.data], start, end, 0x9E3779B97F4A7C15)

    @property
    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` consecutive words of one document."""
        return windows(self.hashes, self.first, length)


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(first) - length + 1, 0)
    start = spread(first[:-1], counts)
    return start, span_hashes(hashes, start, start + length, 0xD1342543DE82EF95)


def spread(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start[i] .. start[i] + counts[i] - 1`` one after the other."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - counts), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch | pa.Table, column: str = "text", limit: int = PIECE_BYTES) -> Iterator:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def packed(rows: list[np.ndarray]) -> pa.Array:
    """Arrays as one column of binary values."""
    return pa.array([r.tobytes() for r in rows], pa.binary())
