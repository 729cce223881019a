"""Sending large numbers of small integers between tasks as packed arrays.

A row of the exchange holds the entries that one block of input sends to one
part: their keys, sorted, and whatever belongs to them, as binary columns.
This takes a fraction of the space and time of one row per entry, while Spark still does the
shuffle, retries and recovery.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerframe.llm.common import shuffle_partitions

U64 = np.uint64
#: Bits of a hash that are sent besides the part number, which is taken from the top.
KEY_BITS = 40
#: Entries that one part holds at most, on average.
PART_ENTRIES = 2_000_000


def part_count(df: DataFrame, entries: int) -> int:
    """Enough parts that each fits in a task's memory."""
    return max(shuffle_partitions(df.sparkSession), -(-int(entries) // PART_ENTRIES))


def parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash, ascending with the hash."""
    return ((hashes >> U64(32)) * U64(parts)) >> U64(32)


def part_bounds(ordered: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in ascending hashes, and the end."""
    return np.searchsorted(parts_of(ordered, parts), np.arange(parts + 1, dtype=U64))


def pack_keys(values: np.ndarray, width: int = KEY_BITS // 8) -> bytes:
    """The low ``width`` bytes of each value, one byte plane after another, which lets sorted or small values compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return np.ascontiguousarray(planes.T).tobytes()


def unpack_keys(packed: bytes, width: int = KEY_BITS // 8) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def runs(*ordered: np.ndarray) -> np.ndarray:
    """Number of the run of equal values that each entry belongs to, from 0; several arrays count as one key."""
    new = np.zeros(len(ordered[0]), bool)
    for values in ordered:
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the ascending ``keys`` occur more than once."""
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    again[:-1] |= again[1:]
    return again


def joined(chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
    chunks = list(chunks)
    return np.concatenate(chunks) if chunks else np.zeros(0, dtype)


def batches_of(rows: list[tuple], schema: pa.Schema, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` bytes from rows with binary columns."""
    start, held = 0, 0
    for end, row in enumerate(rows, 1):
        held += sum(len(x) for x in row if isinstance(x, bytes))
        if held >= size or end == len(rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows[start:end], strict=True), schema, strict=True)], schema=schema
            )
            start, held = end, 0
