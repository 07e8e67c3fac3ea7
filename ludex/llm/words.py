"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a run of characters other than space and the controls U+0009 to
U+000D, with A to Z lower-cased.  All of these are single bytes in UTF-8, so
words are found on the raw bytes of the column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same word as a Java regular expression, for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes looked at together; bounds the memory of a pass over a long text.
WINDOW_BYTES = 1 << 18
#: Text handled at once where whole texts are needed; a longer text is handled alone.
SLICE_BYTES = 3 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.Generator(np.random.PCG64(20240117))
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)[LOWER] | np.uint64(1)
_BYTE_VALUE[SEPARATOR] = 0
_POWERS = 1 << 12
_POWER = np.cumprod(np.full(_POWERS, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the len + 1 offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the bytes into windows of about ``size`` that split no word."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + size, n)
        if end < n:
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            if row > at:
                end = int(row)
            else:
                gaps = np.flatnonzero(SEPARATOR[data[at:end]])
                while not len(gaps) and end < n:  # one word longer than the window
                    start, end = end, min(end + size, n)
                    gaps = np.flatnonzero(SEPARATOR[data[start:end]]) + (start - at)
                end = at + int(gaps[-1]) + 1 if len(gaps) else n
                row = offsets[np.searchsorted(offsets, at, "right")]
                end = min(end, int(row))
        yield at, end
        at = end


def word_bounds(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``; no word crosses the positions ``cuts``."""
    inside = ~SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(data), dtype=np.int32)
    at[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.int32)
    values = _BYTE_VALUE[data] * _POWER[at & (_POWERS - 1)]
    if (ends - starts).max() > _POWERS:  # stretches of a long word weigh differently
        stretch = np.arange((int(at.max()) >> _POWERS.bit_length() - 1) + 1, dtype=np.uint64)
        weight = np.where(stretch > 0, mix(stretch) | np.uint64(1), np.uint64(1))
        values *= weight[at >> _POWERS.bit_length() - 1]
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the len + 1 positions where each row's words begin."""
    data, offsets = text_bytes(texts)
    hashes, begins = [], []
    for a, b in windows(data, offsets):
        rows = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        starts, ends = word_bounds(data[a:b], rows)
        hashes.append(hash_words(data[a:b], starts, ends))
        begins.append(starts + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets).astype(np.int64)


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``size`` bytes together, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
