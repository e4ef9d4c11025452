"""Vectorised hashes of words and word shingles over whole Arrow text columns.

The functions work on the raw UTF-8 buffer of a column, in blocks, so memory
stays near a small multiple of one block plus one number per word, however long
a single text is.  Words are maximal runs of bytes other than the space and the
control characters 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # a process keeps 16 bytes for each, and needs some 40 more while it hashes
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
LOWER += 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (nulls as empty texts) and the n + 1 offsets of its texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end (exclusive); no word crosses a text's edge."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    word = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    return np.flatnonzero(word & (~before | edge[:-1])), np.flatnonzero(word & (~after | edge[1:])) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of ordered, disjoint byte spans; `codes` gives each byte's value, never 0."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = ends[j - 1]
        size = BLOCK_BYTES if high - low <= BLOCK_BYTES else 1 << int(high - low).bit_length()
        power, inverse = _powers(size)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the n + 1 word offsets of the texts."""
    data, offsets = text_buffer(texts)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets, "left")


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed shingles of `words` words, sorted, end to end, with n + 1 offsets.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words gives none.
    """
    hashes, offsets = word_hashes(texts)
    n = len(hashes)
    folded = hashes.copy()
    for j in range(1, words):
        folded[: max(n - j, 0)] = mix(folded[: max(n - j, 0)] * np.uint64(3) + hashes[j:])
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(folded[a: b - words + 1]))
        elif b > a:
            whole = hashes[a: a + 1]
            for j in range(a + 1, b):
                whole = mix(whole * np.uint64(3) + hashes[j: j + 1])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    sizes = np.fromiter((len(s) for s in sets), dtype=np.int64, count=len(sets))
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate(([0], np.cumsum(sizes)))
