"""Hashes of words, shingles and byte windows over Arrow text columns, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Texts are hashed together until they have this many bytes, so that the arrays stay in cache.
GROUP_BYTES = 1 << 19
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BASE = U64(0x9E3779B97F4A7C15)
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * BASE)
#: Byte values and base of a second hash, independent of the first.
PROOF_BASE = U64(0xD1342543DE82EF95)
PROOF_VALUES = mix(np.arange(1, 257, dtype=U64) * PROOF_BASE)
#: ASCII capitals count as their small letters.
WORD_VALUES = BYTE_VALUES.copy()
WORD_VALUES[65:91] = BYTE_VALUES[97:123]
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
PLACES = mix(np.arange(1001, 1001 + SHINGLE, dtype=U64)) | U64(1)


@lru_cache(maxsize=4)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _power_table(base, max(12, (n - 1).bit_length()))[:n]


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int, values: np.ndarray = BYTE_VALUES, base: int = int(BASE)) -> np.ndarray:
    """The hash of the ``length`` bytes from each of ``starts``; equal bytes have equal hashes wherever they stand.

    Other byte ``values`` and another odd ``base`` give an independent hash.
    """
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * powers(base, len(data)), out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(data) + 1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of every text in them; NULL has none."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), places.astype(np.int64)


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``size`` bytes; a longer text comes alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of consecutive texts, and where each text's words begin."""
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    letters = data[inside]
    starts = np.flatnonzero(begins[inside])
    bounds = np.searchsorted(np.flatnonzero(begins), offsets)
    if not len(starts):
        return np.zeros(0, U64), bounds
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    values = WORD_VALUES[letters] * powers(int(BASE), int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts) + lengths.astype(U64)), bounds


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A shingle is five consecutive words; a text with fewer words has one, made of all of them,
    and a text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in groups(offsets):
        low = offsets[first]
        words, bounds = word_hashes(data[low : offsets[last]], offsets[first : last + 1] - low)
        n = max(0, len(words) - SHINGLE + 1)
        shingles = np.zeros(n, U64)
        for k in range(SHINGLE):
            shingles += words[k : k + n] * PLACES[k]
        shingles = mix(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                found = np.sort(shingles[a : b - SHINGLE + 1])
                fresh = np.ones(len(found), bool)
                fresh[1:] = found[1:] != found[:-1]
                yield found[fresh]
            elif b > a:
                yield mix((words[a:b] * PLACES[: b - a]).sum(keepdims=True) + U64(b - a))
            else:
                yield np.zeros(0, U64)
