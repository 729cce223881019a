"""Grouping words that are spelled alike: each word with the common word that is one letter away.

Words are compared by a bit-sliced index. For every position and letter it has
a bitset of the words with that letter there. The letters of a query are read one
after another, and a few bitwise operations move on all words at once: those that
have agreed so far, and those with one letter replaced, missing or added, which
read the bitsets of the same, the previous or the next position.

One changed letter leaves the first or the second half of a word as it is. Words
are therefore indexed in cells of equal length and equal first half, and again
by the second half. A query visits the cells of its own halves, so the work
grows with the vocabulary and not with its square. A cell with very many words is
cut into slices of bounded size, and every pair of slices is one cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import shuffle_partitions, written

U64 = np.uint64
#: Maximal runs of these are words.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes the counts on.
HELD = 400_000
#: Words that one cell holds at most, on average.
CELL = 2048
#: Words and letters that are indexed together.
BLOCK_WORDS, BLOCK_LETTERS = 2048, 1 << 17

NEAR = "word string, n_near bigint, form_n bigint, form string"
NEAR_ARROW = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def count_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` letters occurs in the texts, with A to Z in lower case."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(word.findall(text.as_buffer().to_pybytes().lower().decode()))
                    if len(counts) >= HELD:
                        yield emit()
                        counts.clear()
        yield emit()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _cells(words: DataFrame) -> DataFrame:
    """Every word in the cells where it is indexed (``held``), and in those where it looks for near words (``asks``).

    These are the cells of its own length and of words one letter shorter or longer.
    """
    key = ["length", "tail", "cell"]
    half = F.expr("length div 2").cast("int")
    rest = F.col("length") - half
    rows = (
        words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(-1), F.lit(1))).alias("change"))
        .select("word", "n", (F.length("word") + F.col("change")).alias("length"), (F.col("change") == 0).alias("held"), F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
        .withColumn("cell", F.when(F.col("tail"), F.substring(F.col("word"), F.length("word") - rest + 1, rest)).otherwise(F.substring(F.col("word"), F.lit(1), half)))
    )
    large = rows.where("held").groupBy(*key).count().where(F.col("count") > CELL).select(*key, F.ceil(F.col("count") / CELL).alias("slices"))
    rows = rows.join(large, key, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")))
    # In a sliced cell, queries of slice j meet indexed words of slice i in place i * slices + j.
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
    asks = rows.select("*", every.alias("i")).select(
        "word", "n", *key, (F.col("i") * F.col("slices") + F.col("own")).alias("slice"), F.lit(True).alias("asks"), (F.col("held") & (F.col("slices") == 1)).alias("held")
    )
    held = rows.where("held AND slices > 1").select("*", every.alias("j")).select(
        "word", "n", *key, (F.col("own") * F.col("slices") + F.col("j")).alias("slice"), F.lit(False).alias("asks"), "held"
    )
    return asks.unionByName(held)


class BitIndex:
    """Bitsets of some words by position and letter. A set of words is a row of 64-bit numbers with a bit for each word."""

    def __init__(self, words: list[bytes]):
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner = np.repeat(np.arange(len(words)), sizes)
        self.width = -(-len(words) // 64)
        self.keys, row = np.unique(place * 256 + letters, return_inverse=True)
        self.rows = self.bitsets(row, owner, len(self.keys) + 1)
        of_length, row = np.unique(sizes, return_inverse=True)
        self.lengths = dict(zip(of_length.tolist(), self.bitsets(row, np.arange(len(words)), len(of_length)), strict=True))
        self.nothing = np.zeros(self.width, U64)

    def bitsets(self, row: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """``n`` sets, where set ``row[i]`` has ``word[i]``."""
        out = np.zeros((n, self.width), U64)
        np.bitwise_or.at(out, (row, word >> 6), U64(1) << (word & 63).astype(U64))
        return out

    def at(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at ``place``."""
        key = place * 256 + letters.astype(np.int64)
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.rows[np.where(self.keys[found] == key, found, len(self.keys))]

    def one_off(self, queries: np.ndarray, among: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """For each query, a row of letters, the words ``among`` its set that differ by one letter.

        Words that agree with the first ``halves`` letters of the query are left out; -1 leaves out none.
        """
        same, known = among, np.zeros_like(among)
        replaced, missing, added = known.copy(), known.copy(), known.copy()
        length = queries.shape[1]
        for i in range(length + 1):
            reached = halves == i
            known[reached] = same[reached]
            if i == length:
                break
            letters = queries[:, i]
            here = self.at(i, letters)
            replaced = (replaced & here) | (same & ~here)
            missing = (missing & self.at(i - 1, letters)) | same
            added = (added | same) & self.at(i + 1, letters)
            same = same & here
        of = lambda n: self.lengths.get(n, self.nothing)
        return ((replaced & of(length)) | (missing & of(length - 1)) | ((added | same) & of(length + 1))) & ~known


def near_words(indexed: list[tuple], queries: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """Queries with near words among the ``indexed`` ones of their cell: how many there are, and the most frequent one.

    ``indexed`` has ``(cell, word, n)`` and ``queries`` ``(cell, word, half)``, where ``half`` is the number of first letters that a near word may not share, or -1.
    """
    # In order of frequency, so that the lowest bit of a set is its most frequent word.
    indexed = sorted(indexed, key=lambda w: (-w[2], w[1]))
    index = BitIndex([w[1].encode("latin-1") for w in indexed])
    numbers = {cell: i for i, cell in enumerate(dict.fromkeys(w[0] for w in indexed))}
    members = index.bitsets(np.array([numbers[w[0]] for w in indexed]), np.arange(len(indexed)), len(numbers))
    by_length: dict[int, list[tuple]] = {}
    for query in queries:
        if query[0] in numbers:
            by_length.setdefault(len(query[1]), []).append(query)
    for length, rows in by_length.items():
        for at in range(0, len(rows), 1024):
            some = rows[at : at + 1024]
            letters = np.frombuffer("".join(q[1] for q in some).encode("latin-1"), np.uint8).reshape(-1, length)
            found = index.one_off(letters, members[[numbers[q[0]] for q in some]], np.array([q[2] for q in some]))
            counts = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            for i in np.flatnonzero(counts).tolist():
                part = int(np.argmax(found[i] != 0))
                lowest = int(found[i, part])
                best = indexed[part * 64 + (lowest & -lowest).bit_length() - 1]
                yield some[i][1], int(counts[i]), best[2], best[1]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index whole cells together, a bounded number of words at a time; the cells' rows arrive one cell after another."""
    indexed, queries, letters, last = [], [], 0, None

    def found() -> Iterator[pa.RecordBatch]:
        if indexed:
            rows = list(near_words(indexed, queries))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), NEAR_ARROW, strict=True)], schema=NEAR_ARROW)

    for batch in batches:
        for word, n, length, tail, cell, part, asks, held in zip(*(batch.column(i).to_pylist() for i in range(8)), strict=True):
            key = (length, tail, cell, part)
            if key != last:
                if len(indexed) >= BLOCK_WORDS or len(queries) >= 8 * BLOCK_WORDS or letters >= BLOCK_LETTERS:
                    yield from found()
                    indexed, queries, letters = [], [], 0
                last = key
            if held:
                indexed.append((key, word, n))
                letters += len(word)
            if asks:
                queries.append((key, word, length // 2 if tail else -1))
    yield from found()


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the far more frequent word that it may be a variant of.

    Words are maximal runs of Latin letters (``A-Z``, ``a-z`` and U+00C0 to
    U+00FF), with A to Z in lower case, of at least ``min_letters`` letters and
    ``min_count`` occurrences. Two words are near if one letter inserted, deleted or
    replaced turns one into the other. A word's ``form`` is its most frequent near word, of equally
    frequent ones the first in the order of code points, if that occurs at least ``ratio`` times as often; else NULL.

    Returns ``word, form, root, n, n_near, form_n``; ``root`` is the end of the
    chain of forms, the word itself if it has none. Only ``text`` is read. NULL texts have no
    words, repeated rows count each, and an empty table gives an empty result.
    """
    words = written(count_words(docs, min_letters).where(F.col("n") >= min_count), "vocabulary")
    cells = written(_cells(words), "spelling-cells")
    key = ["length", "tail", "cell", "slice"]
    near = (
        cells.repartition(shuffle_partitions(docs.sparkSession), *key).sortWithinPartitions(*key)
        .select("word", "n", *key, "asks", "held").mapInArrow(_search, NEAR)
        .groupBy("word").agg(
            F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form").alias("form"))).alias("best")
        )
    )
    often = -F.col("best.order") >= ratio * F.col("n")
    forms = written(
        words.join(near, "word", "left").select(
            "word", F.when(often, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(often, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
