"""Words of whole Arrow text columns, found and hashed with numpy, many rows at a time.

Texts stay UTF-8 bytes: every character that separates words is ASCII, so a byte table
decides what belongs to a word, and no row is decoded. Rows are taken in slices of bounded
size; a row longer than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
#: Bytes of words separated by white space (space, tab to carriage return).
NOT_SPACE = (_BYTE != 0x20) & ((_BYTE < 0x09) | (_BYTE > 0x0D))
#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE | 0x20 >= 0x61) & (_BYTE | 0x20 <= 0x7A) & (_BYTE >= 0x41)) | (_BYTE >= 0x80)
#: ASCII capitals to small letters, other bytes unchanged.
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts take about ``limit`` bytes or are one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each row starts and ends. Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = word_bytes[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[bounds[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


class WordHasher:
    """64-bit hashes of byte ranges, from running sums, so a range costs the same at any length.

    Equal ranges have equal hashes everywhere; different ones share a hash about once in 2^60 pairs.
    """

    def __init__(self):
        self.power = self.inverse = np.zeros(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.power):
            size = max(len(data) + 1, SLICE_BYTES * 5 // 4)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            self.power = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.inverse = np.cumprod(steps)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * self.power[: len(data)], out=total[1:])
        return total

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = self.sums(data)
        return mix((total[ends] - total[starts]) * self.inverse[starts])


def hash_words(texts: pa.Array, word_bytes: np.ndarray, hasher: WordHasher, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the index of each row's first word."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = find_words(data, bounds, word_bytes)
    return hasher(LOWER[data] if lower else data, starts, ends), firsts


def hash_of(word: str) -> int:
    """The hash that ``hash_words`` gives a single word, as a signed 64-bit number."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(WordHasher()(data, np.array([0]), np.array([len(data)])).view(np.int64)[0])


def list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
