"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and split into halves, each with a codebook of its own.
The pairs of codewords form a grid of cells, much finer than either codebook, and
every vector is filed in the cell of its two nearest codewords. A search visits
the cells around a vector in the order of their distance (the multi-sequence
algorithm) and stops after as many as reach the target recall. Every candidate
is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import written
from ledgerframe.llm.components import components

SIMILARITY = 0.95
#: Vectors that the codebooks are fitted on, at most about.
SAMPLE = 20_000
#: Vectors per cell that the size of the codebooks aims at.
CELL = 500
#: Vectors on either side of one comparison, on average.
SIDE = 4_000


def nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every codeword."""
    return (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1)


def codebook(rows: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``size`` codewords by k-means; a word that loses all its rows stays where it was."""
    words = rows[np.random.default_rng(seed).choice(len(rows), size, replace=False)].copy()
    for _ in range(rounds):
        of = nearest(rows, words).argmin(1)
        counts = np.bincount(of, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, of, rows)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def multi_sequence(left: np.ndarray, right: np.ndarray, visits: int) -> list[int]:
    """The ``visits`` nearest cells by the sum of two distances, nearest first.

    ``left`` and ``right`` hold a vector's distances to the codewords of either
    half. Cell ``(i, j)`` has the number ``i * len(right) + j``.
    """
    by_left, by_right = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, seen, out = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, []
    while heap and len(out) < visits:
        _, i, j = heappop(heap)
        out.append(int(by_left[i]) * len(right) + int(by_right[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heappush(heap, (left[by_left[a]] + right[by_right[b]], a, b))
    return out


@dataclass
class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return nearest(rows[:, :half], self.left), nearest(rows[:, half:], self.right)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.distances(rows)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, similarity: float, recall: float, seed: int = 5) -> MultiIndex:
        """Fit the codebooks and find how many cells to visit.

        For vectors of the sample, partners are made at exactly the similarity
        that counts, the hardest ones to find; the search visits as many cells as find the
        share ``recall`` of them.
        """
        size = int(np.clip(np.sqrt(rows / CELL), 1, min(1024, len(sample))))
        half = max(1, sample.shape[1] // 2)
        index = cls(codebook(sample[:, :half], size), codebook(sample[:, half:], size), size * size)
        chosen = sample[:1000]
        noise = np.random.default_rng(seed).normal(size=chosen.shape)
        noise -= (noise * chosen).sum(1, keepdims=True) * chosen
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        homes = index.cells(similarity * chosen + np.sqrt(1 - similarity**2) * noise)
        ranks = [multi_sequence(a, b, size * size).index(home) + 1 for a, b, home in zip(*index.distances(chosen), homes, strict=True)]
        index.visits = int(np.quantile(ranks, recall, method="higher"))
        return index


def usable(embedding: str = "embedding") -> F.Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not all zero."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(embedding, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_pairs(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = 0.98) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct usable vectors ``(node, embedding)`` of one dimension with at least this cosine."""
    spark = vectors.sparkSession
    rows = vectors.count()
    if rows < 2:
        return spark.createDataFrame([], "a bigint, b bigint")
    drawn = F.xxhash64("node", F.lit("codebook")).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    sample = vectors.where(drawn <= SAMPLE / rows).orderBy("node").limit(2 * SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = vectors.limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    index = MultiIndex.fit(unit_rows(sample), rows, similarity, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(batch.column("embedding"))
            visits = [multi_sequence(a, b, index.visits) for a, b in zip(*index.distances(unit), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(index.cells(unit), pa.int64()), pa.array(visits, pa.list_(pa.int64()))],
                names=["node", "embedding", "home", "visits"],
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    filed = written(vectors.select("node", "embedding").mapInArrow(file, f"node bigint, embedding {kind}, home bigint, visits array<bigint>"), "filed-vectors")
    searches = filed.select("node", "embedding", F.explode("visits").alias("cell"))
    members = filed.select("node", "embedding", F.col("home").alias("cell"))
    # A full cell is split on both sides, and every slice of searches meets every slice of members.
    sizes = written(
        filed.select(F.explode("visits").alias("cell"), "home").groupBy("cell").agg(
            F.ceil(F.count(F.lit(1)) / SIDE).alias("search_slices"), F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / SIDE).alias("member_slices")
        ).where("member_slices > 0"),
        "cell-sizes",
    )

    def slices(side: DataFrame, own: str, other: str, role: int) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64("node"), F.col(own)), F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(other)))
        cut = side.join(sizes, "cell").select("cell", mine.alias("mine"), theirs.alias("theirs"), "node", "embedding")
        names = ("mine", "theirs") if role == 0 else ("theirs", "mine")
        shift = [F.col(n) if n == "mine" else F.col(n) - 1 for n in names]
        return cut.select("cell", shift[0].alias("search"), shift[1].alias("member"), F.lit(role).alias("role"), "node", "embedding")

    def compare(group: pa.Table) -> pa.Table:
        role = group["role"].to_numpy()
        nodes, unit = group["node"].to_numpy(), unit_rows(group["embedding"].combine_chunks())
        asking, filed_here = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
        found = []
        for at in range(0, len(asking), 1000):
            some = asking[at : at + 1000]
            i, j = np.nonzero(unit[some] @ unit[filed_here].T >= similarity)
            found.append(np.stack([nodes[some[i]], nodes[filed_here[j]]]))
        a, b = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1)
        pairs = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()
        return pa.Table.from_pandas(pairs, pa.schema([("a", pa.int64()), ("b", pa.int64())]), preserve_index=False)

    met = slices(searches, "search_slices", "member_slices", 0).union(slices(members, "member_slices", "search_slices", 1))
    return met.groupBy("cell", "search", "member").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and group them.

    ``vectors`` has ``vec_id`` and ``embedding``. No pair below the similarity is ever linked; of
    those above it, about the share ``recall`` or more is found, all equal vectors included. Vectors
    that are NULL, empty or zero, or hold NULL or non-finite components, have no
    links, and vectors of different dimensions are never linked. Repeated rows count as equal vectors. Equal vectors are searched once and counted as
    often as they occur.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links``,
    ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept``
    (whether that is the vector itself).
    """
    rows = vectors.select("vec_id", F.when(usable(), F.col("embedding")).alias("embedding"))
    distinct = written(
        rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    pairs = None
    for (size,) in distinct.select(F.size("embedding")).distinct().collect():
        found = written(similar_pairs(distinct.where(F.size("embedding") == size), similarity, recall), "vector-pairs")
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"), F.lit(True).alias("kept"))
    ends = pairs.union(pairs.select("b", "a")).toDF("node", "other")
    counts = ends.join(distinct.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("others"))
    labels = written(
        distinct.join(counts, "node", "left").join(components(pairs), "node", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-labels",
    )
    return rows.join(labels, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings, at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
