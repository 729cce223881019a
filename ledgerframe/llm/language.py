"""Language identification by cross-parsing.

For every language a suffix automaton of sample text is built. A text is
parsed against each automaton into the longest phrases that occur in the
sample, one after another. The better a sample matches the text's language,
the fewer phrases are needed, and ``phrases * log(sample length) / text
length`` estimates the cross entropy between the two. The lowest estimate wins.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.common import documents, free_name

UNDETERMINED = "und"
#: Codes: 0 is any run of non-letters, 1 to 62 are letters, 63 fills up the last piece of a text.
CODES, PAD = 64, 63
#: Texts are parsed in pieces of this many codes side by side; a phrase ends with its piece.
PIECE = 256
#: Codes parsed together in one task.
BLOCK = 1_000_000
RESTART = np.int32(-(2**31))


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every code point: small letters are dealt over 1 to 62 in their order, so those of Latin-1 all differ."""
    table = np.zeros(0x110000, np.uint8)
    small = [c for c in range(0x110000) if chr(c).isalpha() and chr(c).lower() == chr(c)]
    table[small] = 1 + np.arange(len(small)) % 62
    return table


def encode(text: str) -> np.ndarray:
    """The text's codes, lower-cased, with every run of non-letters as one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = letter_codes()[points]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def automaton(codes: np.ndarray) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``, as one row of ``CODES`` states per state.

    Where a state has no transition, the entry is the state that the next phrase
    is in after its first code, with the sign bit set.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes.tolist():
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and code not in follow[p]:
            follow[p][code] = state
            p = link[p]
        if p >= 0:
            q = follow[p][code]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                twin = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(code) == q:
                    follow[p][code] = twin
                    p = link[p]
                link[q] = link[state] = twin
        last = state
    first = np.zeros(CODES, np.int32)
    first[list(follow[0])] = list(follow[0].values())
    table = np.tile(first | RESTART, (len(follow), 1))
    for state, targets in enumerate(follow):
        table[state, list(targets)] = list(targets.values())
    table[:, PAD] = np.arange(len(follow))
    return table.ravel()


@lru_cache(maxsize=2)
def automata(samples: tuple[bytes, ...]) -> list[np.ndarray]:
    """The automata of all samples; kept, so a Python worker builds them once."""
    return [automaton(np.frombuffer(s, np.uint8)) for s in samples]


def count_phrases(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each column of ``pieces`` is parsed into, all columns side by side."""
    state = np.zeros(pieces.shape[1], np.int32)
    phrases = np.ones(pieces.shape[1], np.int32)
    for codes in pieces:
        found = table.take((state << 6) + codes)
        phrases -= found >> 31
        state = found & np.int32(0x7FFFFFFF)
    return phrases


def entropies(texts: list[np.ndarray], samples: tuple[bytes, ...]) -> np.ndarray:
    """Estimated cross entropy of each text (rows) with each sample (columns)."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // PIECE)
    pieces = np.full((int(counts.sum()), PIECE), PAD, np.uint8)
    flat, at = pieces.ravel(), 0
    for text, n in zip(texts, counts, strict=True):
        flat[at : at + len(text)] = text
        at += n * PIECE
    columns = np.ascontiguousarray(pieces.T)
    of = np.repeat(np.arange(len(texts)), counts)
    out = np.empty((len(texts), len(samples)))
    for k, table in enumerate(automata(samples)):
        phrases = np.bincount(of, count_phrases(columns, table), len(texts))
        out[:, k] = phrases * np.log(len(samples[k]) + 2) / np.maximum(sizes, 1)
    return out


def sample_texts(labelled: DataFrame, snippets: int = 160, length: int = 200) -> dict[str, bytes]:
    """Encoded sample text per language: about ``snippets`` pieces of ``length`` characters from as many documents.

    Documents are picked by hash over the whole table, so the sample's size is
    bounded by these parameters and the number of languages. The most frequent language comes first.
    """
    usable = labelled.where((F.col("lang") != UNDETERMINED) & (F.length(F.trim("text")) > 0))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, snippets / n))])[F.col("lang")]
    drawn = (F.xxhash64("doc_id", F.lit("sample")).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)).alias("drawn")
    # From the middle of a text: its head and foot are more often in another language.
    middle = F.substring("text", (F.length("text") / 2).cast("int") - length // 2, F.lit(length))
    rows = usable.select("lang", "doc_id", drawn, F.when(F.length("text") > length, middle).otherwise(F.col("text")).alias("piece"), share.alias("share"))
    out: dict[str, list[np.ndarray]] = {}
    for r in sorted(rows.where("drawn < share").collect(), key=lambda r: (r["lang"], r["drawn"], r["piece"])):
        if len(out.setdefault(r["lang"], [])) < 2 * snippets:
            out[r["lang"]].append(np.append(encode(r["piece"]), np.uint8(0)))
    # Samples may differ in size: the entropy estimate allows for the length of each.
    return {k: np.concatenate(out[k]).tobytes() for k in sorted(out, key=lambda k: (-sizes[k], k))}


def identify(docs: DataFrame, samples: dict[str, bytes], prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its score to every row of ``docs``.

    Whole texts are parsed, of any length. The score is the share by which the
    best language's entropy lies below that of the second best (1 if there is
    only one language); of equal entropies the first sample's language wins. A
    text that is NULL or has no letters gets ``und`` and 0, and so does every text if
    there are no samples. Input columns that have the names of the two new ones are replaced.
    """
    names, data = list(samples), tuple(samples.values())
    kept = docs.drop(prediction, score)
    schema = T.StructType([*kept.schema.fields, T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())])
    place = kept.columns.index("text")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            waiting: list[tuple[int, np.ndarray]] = []
            room = BLOCK

            def settle() -> None:
                if waiting and names:
                    rates = entropies([codes for _, codes in waiting], data)
                    order = np.argsort(rates, axis=1, kind="stable")
                    for (row, _), by, rate in zip(waiting, order, rates, strict=True):
                        found[row] = names[by[0]]
                        scores[row] = 1.0 if len(by) == 1 else 1.0 - rate[by[0]] / rate[by[1]]
                waiting.clear()

            for row, text in enumerate(batch.column(place)):
                codes = encode(text.as_py() or "")
                if codes.any():
                    waiting.append((row, codes))
                    room -= len(codes)
                    if room < 0:
                        settle()
                        room = BLOCK
            settle()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores)],
                names=[*batch.schema.names, prediction, score],
            )

    return kept.mapInArrow(parse, schema)


def fold(doc_id: Column) -> Column:
    """Number from 0 to 4 that splits documents for learning and testing; 0 is held out."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 5


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = documents(spark, folder)
    samples = sample_texts(docs.where(fold(F.col("doc_id")) != 0))
    return identify(docs.select("doc_id", "text"), samples).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score"
    )


def keep_languages(docs: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the ``wanted`` languages, or by default in any.

    Texts that are NULL or have no letters are in none. A NULL ``lang`` is filled with the language found; all else stays as
    it is. Repeated rows are judged alike, and an empty table stays empty. Without labelled texts to learn from, languages
    cannot be told apart: texts with letters stay, nothing is filled in, and asking for ``wanted`` ones raises ValueError.
    """
    samples = sample_texts(docs)
    if wanted is not None and (unknown := set(wanted) - set(samples)):
        raise ValueError(f"no labelled texts in {sorted(unknown)}")
    found, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    judged = identify(docs, samples or {"any": b"\0"}, found, score)
    kept = judged.where(F.col(found) != UNDETERMINED if wanted is None else F.col(found).isin(*wanted))
    if samples:
        kept = kept.withColumn("lang", F.coalesce("lang", found))
    return kept.drop(found, score)
