"""Scoring texts by masked pseudo-likelihood.

A small network sees the two words on either side of a gap and predicts the
word in it. A text's score is the sum of the log-probabilities of all its words,
each predicted with the word itself hidden. Fluent text scores higher than
noise, which makes the score a filter for quality.

Words are hashed into 64 x 64 classes. The network predicts first the row of
this grid and then, given the row, the column, so probabilities are exact without a
sum over the whole vocabulary. It starts from the word frequencies of the whole
corpus and is trained in parallel: in every round each task takes the current
weights through all its documents, and the results are averaged by the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents
from ledgerframe.llm.hashing import groups, text_bytes, word_hashes

GRID = 64
CLASSES = GRID * GRID
WIDTH = 32
WINDOW = 2
#: Stands before, between and after texts, so that no window crosses into another text.
GAP = CLASSES
BATCH = 2048

SHAPES = {
    "words": (CLASSES + 1, WIDTH), "places": (2 * WINDOW, WIDTH), "hidden": (1, WIDTH),
    "row": (WIDTH, GRID), "row_bias": (1, GRID), "row_in": (GRID, WIDTH), "column": (WIDTH, GRID), "column_bias": (GRID, GRID),
}
OFFSETS = [k for k in range(-WINDOW, WINDOW + 1) if k]


def softmax_log(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


class Network:
    """The bidirectional window network; ``weights`` maps the names of ``SHAPES`` to arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 3) -> Network:
        """A network that predicts every class by its frequency, whatever stands around."""
        rng = np.random.default_rng(seed)
        weights = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in SHAPES.items()}
        weights["words"][GAP] = 0
        weights["places"] += 1
        grid = counts.reshape(GRID, GRID) + 0.5
        weights["row"][:] = weights["column"][:] = 0
        weights["row_bias"][0] = np.log(grid.sum(1) / grid.sum())
        weights["column_bias"][:] = np.log(grid / grid.sum(1, keepdims=True))
        return cls(weights)

    @classmethod
    def unpack(cls, flat: np.ndarray) -> Network:
        sizes = np.cumsum([np.prod(s) for s in SHAPES.values()])
        return cls({k: part.reshape(s).copy() for (k, s), part in zip(SHAPES.items(), np.split(flat[: sizes[-1]], sizes[:-1]), strict=True)})

    def pack(self) -> np.ndarray:
        return np.concatenate([self.weights[k].ravel() for k in SHAPES])

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """The log-probability of every entry of ``classes`` given its neighbours. ``GAP`` entries get 0."""
        w = self.weights
        vectors = w["words"][np.pad(classes, WINDOW, constant_values=GAP)]
        n = len(classes)
        summed = w["hidden"] + sum(vectors[WINDOW + k : WINDOW + k + n] * w["places"][i] for i, k in enumerate(OFFSETS))
        real = np.flatnonzero(classes != GAP)
        hidden = np.tanh(summed[real])
        row, column = np.divmod(classes[real], GRID)
        rows = softmax_log(hidden @ w["row"] + w["row_bias"])
        columns = softmax_log((hidden + w["row_in"][row]) @ w["column"] + w["column_bias"][row])
        out = np.zeros(n)
        at = np.arange(len(real))
        out[real] = rows[at, row] + columns[at, column]
        return out

    def train(self, classes: np.ndarray, masked: np.ndarray, sums: dict[str, np.ndarray], rate: float = 0.05) -> None:
        """One AdaGrad step on the ``masked`` positions of ``classes``, which has ``WINDOW`` gaps at both ends."""
        w = self.weights
        row, column = np.divmod(classes[masked], GRID)
        around = [classes[masked + k] for k in OFFSETS]
        vectors = [w["words"][c] for c in around]
        hidden = np.tanh(w["hidden"] + sum(v * w["places"][i] for i, v in enumerate(vectors)))
        inner = hidden + w["row_in"][row]
        at = np.arange(len(masked))
        rows = np.exp(softmax_log(hidden @ w["row"] + w["row_bias"]))
        columns = np.exp(softmax_log(inner @ w["column"] + w["column_bias"][row]))
        rows[at, row] -= 1
        columns[at, column] -= 1
        rows /= len(masked)
        columns /= len(masked)
        to_inner = columns @ w["column"].T
        to_sum = (rows @ w["row"].T + to_inner) * (1 - hidden**2)
        by_row = np.eye(GRID, dtype=np.float32)[row].T
        steps = {
            "row": hidden.T @ rows, "row_bias": rows.sum(0, keepdims=True), "column": inner.T @ columns,
            "column_bias": by_row @ columns, "row_in": by_row @ to_inner, "hidden": to_sum.sum(0, keepdims=True),
            "places": np.stack([(v * to_sum).sum(0) for v in vectors]),
        }
        for name, step in steps.items():
            sums[name] += step**2
            w[name] -= rate * step / np.sqrt(sums[name] + 1e-8)
        touched = np.concatenate(around)
        order = np.argsort(touched, kind="stable")
        starts = np.flatnonzero(np.diff(touched[order], prepend=-1))
        ids = touched[order][starts]
        step = np.add.reduceat(np.concatenate([to_sum * p for p in w["places"]])[order], starts)
        sums["words"][ids] += step**2
        w["words"][ids] -= rate * step / np.sqrt(sums["words"][ids] + 1e-8)
        w["words"][GAP] = 0


def class_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The word classes of consecutive texts with gaps in between, the bounds of each text in them, and the first text's number."""
    data, offsets = text_bytes(column)
    for first, last in groups(offsets):
        low = offsets[first]
        words, bounds = word_hashes(data[low : offsets[last]], offsets[first : last + 1] - low)
        of = np.repeat(np.arange(last - first), np.diff(bounds))
        classes = np.full(len(words) + WINDOW * (last - first + 1), GAP, np.int64)
        classes[np.arange(len(words)) + WINDOW * (of + 1)] = words >> np.uint64(52)
        starts = bounds[:-1] + WINDOW * np.arange(1, last - first + 1)
        yield classes, np.stack([starts, starts + np.diff(bounds)]), first


def masked_words(bounds: np.ndarray, number: int, rounds: int) -> np.ndarray:
    """Positions of the words that round ``number`` predicts: one in ``rounds`` of every text, so that all rounds together predict each word once."""
    starts, ends = bounds
    sizes = ends - starts
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return (np.repeat(starts, sizes) + place)[place % rounds == number]


def class_counts(docs: DataFrame) -> np.ndarray:
    """How often each word class occurs in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for classes, _, _ in class_runs(batch.column("text")):
                total += np.bincount(classes, minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total[:CLASSES])], names=["class", "n"])

    out = np.zeros(CLASSES)
    for row in docs.select("text").mapInArrow(count, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).collect():
        out[row["class"]] = row["n"]
    return out


def train(docs: DataFrame, rounds: int = 2) -> Network:
    """Train on every word of every document of ``docs``, each in one of the rounds.

    What each task has learned travels as rows of 64 weights, which Spark
    averages; the driver only ever holds one set of weights, whose size is fixed.
    """
    network = Network.start(class_counts(docs))
    for number in range(rounds):
        start = network.pack()

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, number: int = number) -> Iterator[pa.RecordBatch]:
            own, seen = Network.unpack(start), 0
            sums = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
            for batch in batches:
                for classes, bounds, _ in class_runs(batch.column("text")):
                    masked = masked_words(bounds, number, rounds)
                    for at in range(0, len(masked), BATCH):
                        own.train(classes, masked[at : at + BATCH], sums)
                    seen += len(masked)
            flat = own.pack()
            rows = np.pad(flat, (0, -len(flat) % GRID)).reshape(-1, GRID)
            if seen:
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), GRID).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), seen)), values], names=["place", "seen", "weights"])

        learned = docs.select("text").mapInArrow(learn, "place bigint, seen bigint, weights array<float>")
        means = [(F.sum(F.col("weights")[i] * F.col("seen")) / F.sum("seen")).alias(f"w{i}") for i in range(GRID)]
        rows = learned.groupBy("place").agg(*means).orderBy("place").toPandas()
        if len(rows):
            network = Network.unpack(rows.drop(columns="place").to_numpy(np.float32).ravel())
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """The pseudo-log-likelihood of every text.

    Words are runs of characters other than ASCII white space, with A to Z in lower
    case. Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all
    words) and ``per_word`` (their mean). A text that is NULL or has no words has
    the sum 0 and no mean. Whole texts are scored, of any length; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    flat = network.pack()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network.unpack(flat)
        for batch in batches:
            words, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for classes, (starts, ends), first in class_runs(batch.column("text")):
                chunks = [own.log_probabilities(classes[max(0, a - WINDOW) : a + BATCH + WINDOW])[min(a, WINDOW) :][:BATCH] for a in range(0, len(classes), BATCH)]
                total = np.concatenate([[0.0], np.cumsum(np.concatenate(chunks))])
                rows = slice(first, first + len(starts))
                words[rows], sums[rows] = ends - starts, total[ends] - total[starts]
            mean = pa.array(sums / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(sums), mean], names=["doc_id", "n_words", "log_likelihood", "per_word"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, n_words bigint, log_likelihood double, per_word double")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a network trained on all of them."""
    docs = documents(spark, folder)
    return score(docs, train(docs))
