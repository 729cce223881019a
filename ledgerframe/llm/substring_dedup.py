"""Removing passages that occur more than once anywhere in the corpus.

Every position of a text starts a suffix; two suffixes that agree in their
first ``LENGTH`` bytes are a repeated passage. The suffixes are sorted
blockwise: they are dealt into buckets by the key of their first ``LENGTH`` bytes and each task
sorts one bucket at a time, so its memory does not grow with the corpus.

Most suffixes never need sorting. A difference cover is a set of residues such
that for any two positions there is one shift, below the period, that brings both onto the
cover. A repeated passage therefore contains, at the same place in both
copies, a covered position whose next ``NAME`` bytes agree. These samples are
named and compared first, and only suffixes near a sample with a name that
occurs again are sorted.

The keys that are sorted are short, so that little has to travel, and at times
two different passages share one. Suffixes with a shared key are therefore only candidates; they are
compared again by a second, independent hash of 64 bits before anything is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, utf8_bytes, written
from ledgerframe.llm.exchange import KEY_BITS, batches_of, joined, pack_keys, part_bounds, part_count, repeated, runs, unpack_keys
from ledgerframe.llm.hashing import PROOF_BASE, PROOF_VALUES, U64, groups, text_bytes, window_hashes

#: Bytes that have to repeat.
LENGTH = 200
#: A perfect difference set: every residue modulo PERIOD is the difference of two members.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
PERIOD = 133
#: Bytes after a covered position that lie in the passage whatever the shift.
NAME = LENGTH - PERIOD + 1
#: Samples or suffixes handled together by one task.
BLOCK = 1_000_000

SAMPLES = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("names", "owners", "docs", "places")]])
PLACES = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("places", pa.binary())])
BLOCKS = pa.schema([("block", pa.int64()), ("suffixes", pa.int64()), *[(n, pa.binary()) for n in ("docs", "owners", "starts", "sizes", "data")]])
KEYS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("suffix_keys", pa.binary())])
MARKS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("marks", pa.binary())])


def ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def row_key() -> Column:
    """Identifies a row by its id and text; rows that are equal in both share it."""
    return F.xxhash64("doc_id", "text")


def local_places(offsets: np.ndarray) -> np.ndarray:
    """For consecutive texts, each byte's place within its text."""
    return np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))


def _samples(docs: DataFrame, parts: int) -> DataFrame:
    """Names of all covered positions, dealt by name."""
    covered = np.zeros(PERIOD, bool)
    covered[list(COVER)] = True

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def emit() -> Iterator[pa.RecordBatch]:
            names, docs_of, places = (joined((h[k] for h in held), U64) for k in range(3))
            order = np.argsort(names, kind="stable")
            names, docs_of, places = names[order], docs_of[order], places[order]
            bounds = part_bounds(names, parts).tolist()
            rows = []
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b > a:
                    present, owner = np.unique(docs_of[a:b], return_inverse=True)
                    rows.append((part, pack_keys(names[a:b]), pack_keys(owner, 3), present.tobytes(), pack_keys(places[a:b], 4)))
            held.clear()
            yield from batches_of(rows, SAMPLES)

        for batch in batches:
            keys = batch.column("key").to_numpy().view(U64)
            data, offsets = text_bytes(batch.column("text"))
            for first, last in groups(offsets):
                span = offsets[first : last + 1]
                place = local_places(span)
                sizes = np.diff(span)
                picked = np.flatnonzero(covered[place % PERIOD] & (place + NAME <= np.repeat(sizes, sizes)))
                names = window_hashes(data[span[0] : span[-1]], picked, NAME)
                held.append((names, np.repeat(keys[first:last], sizes)[picked], place[picked].astype(U64)))
                if sum(len(h[0]) for h in held) >= BLOCK:
                    yield from emit()
        if held:
            yield from emit()

    return docs.select(row_key().alias("key"), "text").where("text IS NOT NULL").mapInArrow(sample, ddl(SAMPLES))


def _repeated_samples(samples: DataFrame, parts: int) -> DataFrame:
    """The samples whose name occurs again, sent on to their documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, docs, places = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                names.append(unpack_keys(row["names"]))
                docs.append(np.frombuffer(row["docs"], U64)[unpack_keys(row["owners"], 3).astype(np.int64)])
                places.append(unpack_keys(row["places"], 4).astype(np.uint32))
        names = joined(names, U64)
        order = np.argsort(names, kind="stable")
        order = order[repeated(names[order])]
        docs, places = joined(docs, U64)[order], joined(places, np.uint32)[order]
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        bounds = part_bounds(docs, parts).tolist()
        rows = [(p, docs[a:b].tobytes(), places[a:b].tobytes()) for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        yield from batches_of(rows, PLACES)

    return samples.repartitionById(parts, "part").mapInArrow(compare, ddl(PLACES))


def _zones(places: DataFrame, parts: int) -> DataFrame:
    """Per document, the ranges of positions at which a repeated passage may start."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        docs = joined((np.frombuffer(r["docs"], U64) for r in rows), U64)
        at = joined((np.frombuffer(r["places"], np.uint32) for r in rows), np.uint32).astype(np.int64)
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (at[1:] - at[:-1] > PERIOD)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(docs)) - 1 if len(first) else first
        low, high = np.maximum(at[first] - PERIOD + 1, 0).astype(np.int32), (at[last] + 1).astype(np.int32)
        yield from span_rows(docs[first], low, high)

    return places.repartitionById(parts, "part").mapInArrow(merge, "key bigint, lows array<int>, highs array<int>")


def span_rows(docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per document with its spans; ``docs`` has equal values side by side."""
    heads = np.flatnonzero(np.diff(runs(docs), prepend=-1)) if len(docs) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(heads, len(docs)), pa.int32())
    arrays = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (low, high)]
    yield pa.RecordBatch.from_arrays([pa.array(docs[heads].view(np.int64)), *arrays], names=["key", "lows", "highs"])


def _blocks(docs: DataFrame, zones: DataFrame) -> DataFrame:
    """The text of all zones in numbered blocks; a document is never split."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        docs_of, owners, starts, data, suffixes = [], [], [], [], 0

        def row() -> tuple:
            sizes = np.array([len(d) for d in data], np.uint32)
            return (number, suffixes, np.array(docs_of, np.int64).tobytes(), np.array(owners, np.uint32).tobytes(), np.array(starts, np.uint32).tobytes(), sizes.tobytes(), b"".join(data))

        for batch in batches:
            whole, offsets = text_bytes(batch.column("text"))
            for i, (key, lows, highs) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "lows", "highs")), strict=True)):
                text = whole[offsets[i] : offsets[i + 1]]
                docs_of.append(key)
                for low, high in zip(lows, highs, strict=True):
                    high = min(high, len(text) - LENGTH + 1)
                    if high > low:
                        owners.append(len(docs_of) - 1)
                        starts.append(low)
                        data.append(text[low : high + LENGTH - 1].tobytes())
                        suffixes += high - low
                if suffixes >= BLOCK:
                    yield from batches_of([row()], BLOCKS)
                    number += 1
                    docs_of, owners, starts, data, suffixes = [], [], [], [], 0
        if data:
            yield from batches_of([row()], BLOCKS)

    return docs.select(row_key().alias("key"), "text").join(zones, "key").select("key", "text", "lows", "highs").mapInArrow(cut, ddl(BLOCKS))


def suffix_order(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of a block by ascending key: keys, order, and each suffix's zone and place in its text, both unordered."""
    sizes = np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    place = local_places(offsets)
    starts = np.flatnonzero(place + LENGTH <= np.repeat(sizes, sizes))
    keys = window_hashes(np.frombuffer(row["data"], np.uint8), starts, LENGTH)
    zone = np.repeat(np.arange(len(sizes)), sizes)[starts]
    order = np.argsort(keys, kind="stable")
    return keys[order], order, zone, place[starts] + np.frombuffer(row["starts"], np.uint32)[zone]


def marked(keys: np.ndarray, marks: list[dict], parts: int) -> np.ndarray:
    """Which of a block's ascending keys the parts have marked."""
    sizes = np.diff(part_bounds(keys, parts))
    return np.concatenate([np.unpackbits(np.frombuffer(m["marks"], np.uint8), count=sizes[m["part"]]) for m in marks]).astype(bool)


def candidate_order(row: dict, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of a block whose key occurs again, by ascending second hash: the hashes, and each suffix's zone and place in its text."""
    keys, order, zone, place = suffix_order(row)
    found = np.sort(order[marked(keys, row["candidates"], parts)])
    zone, place = zone[found], place[found].astype(np.int64)
    sizes = np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
    starts = (np.cumsum(sizes) - sizes - np.frombuffer(row["starts"], np.uint32))[zone] + place
    proofs = window_hashes(np.frombuffer(row["data"], np.uint8), starts, LENGTH, PROOF_VALUES, int(PROOF_BASE))
    order = np.argsort(proofs, kind="stable")
    return proofs[order], zone[order], place[order]


def _marks(blocks: DataFrame, parts: int, hashes: Callable[[dict], np.ndarray], width: int) -> DataFrame:
    """Sort the suffixes bucket by bucket; tell each block which of its suffixes, in their order, occur again.

    ``hashes`` gives the ascending hashes of a block's suffixes, of which ``width`` bytes are compared.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = hashes(row)
                bounds = part_bounds(keys, parts).tolist()
                yield from batches_of([(p, row["block"], pack_keys(keys[a:b], width)) for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a], KEYS)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, keys = [], []
        for batch in batches:
            for row in batch.to_pylist():
                rows.append((row["part"], row["block"]))
                keys.append(unpack_keys(row["suffix_keys"], width))
        ends = np.cumsum([len(k) for k in keys])[:-1].astype(int)
        keys = joined(keys, U64)
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        again[order] = repeated(keys[order])
        yield from batches_of([(*row, np.packbits(marks).tobytes()) for row, marks in zip(rows, np.split(again, ends), strict=False)], MARKS)

    return blocks.mapInArrow(deal, ddl(KEYS)).repartitionById(parts, "part").mapInArrow(sort, ddl(MARKS))


def with_marks(blocks: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """The blocks that have marks, with these in a new column in the order of the parts."""
    return blocks.join(marks.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "marks"))).alias(name)), "block")


def _spans(candidates: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """Per document, the maximal runs of bytes that repeated passages cover."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                proofs, zone, place = candidate_order(row, parts)
                again = marked(proofs, row["confirmed"], parts)
                if not again.any():
                    continue
                zone, at = zone[again], place[again]
                order = np.lexsort((at, zone))
                doc, at = np.frombuffer(row["owners"], np.uint32)[zone[order]], at[order]
                new = np.ones(len(at), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + LENGTH)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at)) - 1
                yield from span_rows(np.frombuffer(row["docs"], U64)[doc[first]], at[first].astype(np.int32), (at[last] + LENGTH).astype(np.int32))

    found = with_marks(candidates, marks, "confirmed").mapInArrow(cover, "key bigint, lows array<int>, highs array<int>")
    return found.dropDuplicates(["key"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut out every byte that lies in a passage of 200 bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes, a NULL text as none; passages never cross
    documents, may overlap, and are judged on the input. All copies are removed, the first
    included. Equal rows count as separate documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans`` (the
    removed runs as ``(low, high)``, ``high`` not included) and ``kept``, the
    remaining bytes, which need not be valid UTF-8 where a cut splits a character. Other columns are
    ignored; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(utf8_bytes(F.col("text")))).first()[0] or 0
    parts = part_count(docs, size * len(COVER) // PERIOD)
    places = written(_repeated_samples(_samples(docs, parts), parts), "repeated-samples")
    zones = written(_zones(places, parts), "zones")
    blocks = written(_blocks(docs, zones), "suffix-blocks")
    parts = part_count(docs, blocks.agg(F.sum("suffixes")).first()[0] or 0)
    marks = written(_marks(blocks, parts, lambda row: suffix_order(row)[0], KEY_BITS // 8), "suffix-marks")
    candidates = with_marks(blocks, marks, "candidates")
    confirmed = written(_marks(candidates, parts, lambda row: candidate_order(row, parts)[0], 8), "confirmed-marks")
    spans = written(_spans(candidates, confirmed, parts), "repeated-spans")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            kept, cuts = [], []
            for i, (lows, highs) in enumerate(zip(batch.column("lows").to_pylist(), batch.column("highs").to_pylist(), strict=True)):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                spans = list(zip(lows or [], highs or [], strict=True))
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                cuts.append([{"low": a, "high": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(cuts, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    rows = docs.select("doc_id", "text", row_key().alias("key")).join(spans, "key", "left").select("doc_id", "text", "lows", "highs")
    return rows.mapInArrow(remove, f"doc_id {kind}, n_bytes bigint, spans array<struct<low: int, high: int>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and the digest of what stays."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
