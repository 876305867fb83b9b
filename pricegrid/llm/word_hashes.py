"""Words and word shingles of whole Arrow batches as 64-bit hashes, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial over its bytes, read off running sums, so a batch
costs a few array passes whatever its number of words. Two different words or
shingles share a 64-bit hash with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4 << 20  # text whose hashes are in memory at a time, unless one text is longer
SLICE_BYTES = 1 << 17  # text hashed at a time; the arrays of a slice take about 50 bytes a byte and should fit the processor's cache

_BASE = 0x9E3779B97F4A7C15
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the 64-bit finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; nulls are empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that hold about ``size`` bytes of text in ``column``, so that wide batches need no more memory than narrow ones."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(batch)]
        for a, b in pairwise(cuts):
            yield batch.slice(a, b - a)


def _cased_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CASED[data] * up[:-1], out=sums[1:])
    return sums, down


def substring_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each substring ``data[begin:end]``, letter case included."""
    sums, down = _cased_sums(data)
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def fixed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the substring of ``size`` bytes from each place of ``data``."""
    sums, down = _cased_sums(data)
    return mix((sums[size:] - sums[:-size]) * down[:-size])


def _hash_slice(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = (data == 32) | (data - np.uint8(9) < 5)  # as BLANK has it, without a look-up for each byte
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    edge[0] = edge[-1] = True
    begin = np.flatnonzero(~blank & (edge[:-1] | np.concatenate(([True], blank[:-1]))))
    end = np.flatnonzero(~blank & (edge[1:] | np.concatenate((blank[1:], [True])))) + 1
    up, down = power_tables(len(data))
    terms = _BYTE.take(data, mode="clip")
    terms *= up
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)), begin


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where the words of each text begin (one entry more than texts)."""
    hashes, begins, at = [], [], 0
    while at < len(data):
        to = min(at + SLICE_BYTES, len(data))
        while to < len(data):  # a slice ends at white space or at a text's end, never inside a word
            blank = np.flatnonzero(BLANK[data[to : to + 4096]])
            text_end = offsets[np.searchsorted(offsets, to)]
            if len(blank) or text_end <= to + 4096:
                to = min(to + int(blank[0]) if len(blank) else len(data), int(text_end))
                break
            to += 4096
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        h, b = _hash_slice(data[at:to], inside)
        hashes.append(h)
        begins.append(b + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words (of all the words, if they are fewer)."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, ascending; of a text with fewer words the whole as one."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(data, offsets)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(shingle_hashes(words[a:b], size))
