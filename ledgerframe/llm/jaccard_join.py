"""Joining documents whose sets of five-word shingles are similar.

An inverted list holds the documents that share a shingle. Two sets can only
reach the required similarity if they occur together in enough lists (a
T-occurrence problem). Following DivideSkip, the lists of a set are ordered by
length; up to one less than the required number of the longest are set aside,
and a candidate must then turn up in at least one of the short ones that remain. These are merged by
a shuffle on the shingle. A candidate's occurrences in the long lists are found by binary
search in its sorted shingles, and pairs that reach the required overlap are kept.

Three observations keep this linear in practice and exact in every case:

* Documents with equal sets are one set.
* Lists of length one cannot contribute. A set with too few longer lists has no partner and leaves early.
* Only components matter. Sets are first linked with the leader of most of their lists, a text that many others resemble;
  after that, only pairs across components are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, written
from ledgerframe.llm.components import components
from ledgerframe.llm.exchange import KEY_BITS, batches_of, joined, pack_keys, part_bounds, part_count, repeated, runs, unpack_keys
from ledgerframe.llm.hashing import U64, mix, shingle_sets

#: Documents are linked from this similarity, in hundredths.
SIMILARITY = 75
#: Shingles indexed together by one task.
BLOCK = 1_500_000

POSTINGS = "part int, keys binary, owners binary, sets binary, sizes binary"
SHARED = "part int, sets binary, sizes binary, keys binary, counts binary"
POSTINGS_ARROW = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("keys", "owners", "sets", "sizes")]])
SHARED_ARROW = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("sets", "sizes", "keys", "counts")]])
LIVE = "set_id bigint, size bigint, found int, weight double, prefix array<bigint>, shingles binary"
#: Bytes of a shingle's part number and key; there may be more than 65,536 parts.
WIDTH = 8


def set_id(shingles: np.ndarray) -> np.uint64:
    """One number for a set of shingles."""
    return mix(shingles.sum(keepdims=True) + U64(len(shingles)))[0]


def required_overlap(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Least overlap of sets with ``a`` and ``b`` members at which ``100 * overlap >= similarity * union``."""
    return -(-similarity * (a + b) // (100 + similarity))


def shingle_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of distinct shingles and the id of their set (NULL for none)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(set_id(s).view(np.int64)) if len(s) else None) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())],
                names=["doc_id", "n_shingles", "set_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_shingles bigint, set_id bigint")


def _index(docs: DataFrame, parts: int) -> DataFrame:
    """The inverted lists in pieces: what each block of documents adds to each part."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        held = 0

        def emit() -> Iterator[pa.RecordBatch]:
            if not block:
                return
            ids = np.array(list(block), U64)
            sizes = np.array([len(s) for s in block.values()], np.uint32)
            hashes = np.concatenate(list(block.values()))
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)[order]
            bounds = part_bounds(hashes, parts).tolist()
            rows = []
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b > a:
                    present, place = np.unique(owners[a:b], return_inverse=True)
                    narrow = np.uint16 if len(present) <= 65536 else np.uint32
                    rows.append((part, pack_keys(hashes[a:b]), place.astype(narrow).tobytes(), ids[present].tobytes(), pack_keys(sizes[present], 4)))
            yield from batches_of(rows, POSTINGS_ARROW)

        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles) and (key := int(set_id(shingles))) not in block:
                    block[key] = shingles
                    held += len(shingles)
                    if held >= BLOCK:
                        yield from emit()
                        block, held = {}, 0
        yield from emit()

    return docs.select("text").mapInArrow(index, POSTINGS)


def _shared_lists(index: DataFrame, parts: int) -> DataFrame:
    """Keep the lists with at least two sets and send their entries on by set."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, sizes = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                found = unpack_keys(row["keys"]) | (U64(row["part"]) << U64(KEY_BITS))
                members = np.frombuffer(row["sets"], U64)
                owners = np.frombuffer(row["owners"], np.uint16 if len(members) <= 65536 else np.uint32)
                keys.append(found)
                sets.append(members[owners])
                sizes.append(unpack_keys(row["sizes"], 4).astype(np.uint32)[owners])
        keys = joined(keys, U64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        again = repeated(keys)
        order, keys = order[again], keys[again]
        sets, sizes = joined(sets, U64)[order], joined(sizes, np.uint32)[order]
        # The same set may come from several blocks.
        order = np.lexsort((sets, keys))
        keys, sets, sizes = keys[order], sets[order], sizes[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets, sizes = keys[fresh], sets[fresh], sizes[fresh]
        of = runs(keys)
        lengths = np.bincount(of)[of] if len(of) else of
        keep = lengths > 1
        order = np.argsort(sets[keep], kind="stable")
        keys, sets, sizes, lengths = (x[keep][order] for x in (keys, sets, sizes, lengths))
        bounds = part_bounds(sets, parts).tolist()
        yield from batches_of(
            [
                (part, sets[a:b].tobytes(), sizes[a:b].tobytes(), keys[a:b].tobytes(), np.minimum(lengths[a:b], 2**32 - 1).astype(np.uint32).tobytes())
                for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a
            ],
            SHARED_ARROW,
        )

    return index.repartitionById(parts, "part").mapInArrow(share, SHARED)


def _live_sets(shared: DataFrame, parts: int, similarity: int) -> DataFrame:
    """Sets that occur in enough shared lists, with the ``found`` shingles of these lists, packed in ascending order.

    ``prefix`` has those that are left to be merged once the longest lists are set aside, from the shortest list on. ``weight`` is the mean
    length of the lists, in logarithms: high for a text that many others derive from.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        sets, keys = (joined((np.frombuffer(r[k], U64) for r in rows), U64) for k in ("sets", "keys"))
        sizes, counts = (joined((np.frombuffer(r[k], np.uint32) for r in rows), np.uint32) for k in ("sizes", "counts"))
        order = np.lexsort((keys, counts, sets))
        sets, keys, sizes = sets[order], keys[order], sizes[order].astype(np.int64)
        if not len(sets):
            return
        starts = np.flatnonzero(np.diff(runs(sets), prepend=-1))
        found = np.diff(starts, append=len(sets))
        size = sizes[starts]
        least = -(-similarity * size // 100)
        live = found >= least
        weight = np.add.reduceat(np.log(counts[order]), starts) / size
        prefix = (found - least + 1)[live]
        first, found = starts[live], found[live]
        for at in range(0, len(first), 1000):
            some = slice(at, at + 1000)
            packed = [pack_keys(np.sort(keys[a : a + n]), WIDTH) for a, n in zip(first[some], found[some], strict=True)]
            heads = [keys[a : a + n].view(np.int64) for a, n in zip(first[some], prefix[some], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(sets[first[some]].view(np.int64)), pa.array(size[live][some]), pa.array(found[some], pa.int32()),
                    pa.array(weight[live][some]), pa.array(heads, pa.list_(pa.int64())), pa.array(packed, pa.binary()),
                ],
                names=["set_id", "size", "found", "weight", "prefix", "shingles"],
            )

    return shared.repartitionById(parts, "part").mapInArrow(gather, LIVE)


def _verified(pairs: DataFrame, live: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` that reach the required overlap, found by binary search of one set in the other."""
    left = live.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("of_a"))
    right = live.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("of_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = required_overlap(*(batch.column(k).to_numpy() for k in ("size_a", "size_b")), similarity)
            good = np.zeros(batch.num_rows, bool)
            last, probe = None, None
            for i, (a, of_a, of_b) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("a", "of_a", "of_b")), strict=True)):
                if a != last:
                    last, probe = a, unpack_keys(of_a, WIDTH)
                sought = unpack_keys(of_b, WIDTH)
                at = np.minimum(np.searchsorted(probe, sought), len(probe) - 1)
                good[i] = np.count_nonzero(probe[at] == sought) >= needed[i]
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(good)), batch.column("b").filter(pa.array(good))], names=["a", "b"])

    return pairs.join(right, "b").join(left, "a").select("a", "b", "size_a", "size_b", "of_a", "of_b").mapInArrow(verify, "a bigint, b bigint")


def similar_sets(docs: DataFrame, entries: int, similarity: int = SIMILARITY) -> DataFrame:
    """Components of similar shingle sets, as ``(node, component)``; sets without a partner are left out."""
    parts = part_count(docs, entries)
    shared = written(_shared_lists(_index(docs, parts), parts), "shared-lists")
    live = written(_live_sets(shared, parts, similarity), "live-sets")
    short = written(
        live.select("set_id", "size", "weight", "found", F.posexplode("prefix").alias("at", "shingle")),
        "short-lists",
    )
    leaders = short.groupBy("shingle").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("leader"))
    votes = (
        short.join(leaders, "shingle").where("leader <> set_id").groupBy("set_id", "leader").count()
        .groupBy("set_id").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    )
    links = written(_verified(votes.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), live, similarity), "leader-links")
    known = written(components(links), "leader-components")

    labelled = written(
        short.join(known, short["set_id"] == known["node"], "left")
        .select("shingle", "set_id", "size", "found", "at", F.coalesce("component", "set_id").alias("component")),
        "labelled-lists",
    )
    # Within a list, members of its main component need no pairs among themselves.
    mixed = (
        labelled.groupBy("shingle", "component").count()
        .groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
    )
    lists = written(labelled.join(mixed.select("shingle", "main"), "shingle"), "mixed-lists")
    one = lists.where("component <> main").select("shingle", *[F.col(c).alias(f"{c}_1") for c in ("set_id", "size", "found", "at", "component")])
    two = lists.select("shingle", "main", *[F.col(c).alias(f"{c}_2") for c in ("set_id", "size", "found", "at", "component")])
    needed = F.ceil(F.lit(similarity) * (F.col("size_1") + F.col("size_2")) / (100 + similarity))
    reachable = F.least(F.col("found_1") - F.col("at_1"), F.col("found_2") - F.col("at_2"))
    pairs = (
        one.join(two, "shingle")
        .where((F.col("component_1") != F.col("component_2")) & ((F.col("component_2") == F.col("main")) | (F.col("set_id_1") < F.col("set_id_2"))))
        .where(reachable >= needed)
        .select(F.least("set_id_1", "set_id_2").alias("a"), F.greatest("set_id_1", "set_id_2").alias("b")).distinct()
    )
    more = written(_verified(pairs, live, similarity), "cross-links")
    return components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents that are linked by similar texts.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; a document's set holds its distinct runs of five words, or all its words if there are
    fewer. Two documents are linked if their sets' Jaccard similarity is at
    least ``similarity`` hundredths. NULL texts and texts without words have an empty set and no links.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that can be reached over links.
    Repeated rows are linked like any equal texts. Other columns are ignored, and an empty table gives an
    empty result.
    """
    sets = written(shingle_counts(docs), "shingle-counts")
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    found = written(similar_sets(docs, entries, similarity), "set-components")
    distinct = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    labelled = written(
        distinct.join(found, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")),
        "set-labels",
    )
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = written(labelled.join(least, "component").select("set_id", "component_id"), "component-ids")
    return sets.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").cast("bigint").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents, at a similarity of 0.75."""
    return near_duplicates(documents(spark, folder))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all columns of ``docs``.

    Rows with a NULL id stay. Rows that share an id stay or go together. The join is with the ids that go: these are few, so Spark
    need not shuffle the texts unless there are too many of them to broadcast.
    """
    gone = near_duplicates(docs, similarity).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("NOT stays")
    gone = written(gone.select("doc_id"), "near-copies")
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
