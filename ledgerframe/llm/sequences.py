"""Packing tokenized documents into training sequences of equal capacity with hardly any space left over.

Texts are tokenized and only those longer than a sequence are cut. The pieces
are dealt at random into parts of bounded size, and each part is packed by one
task: best fit, the longest piece first, and then a local search. The search
takes the emptiest sequence and moves its pieces into others, or exchanges one for
one or two for one, whenever that raises the sum of squared fills, until the
sequence is empty. Sequences that a part leaves open are packed again together with those of other parts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerframe.llm.common import documents, written
from ledgerframe.llm.hashing import groups, text_bytes

CAPACITY = 4096
#: This id ends every document.
END = 1
#: Pieces that one task packs, on average.
PART = 16_384
#: Bytes of text that are tokenized together.
TEXT_BYTES = 8 << 20
#: Different words whose ids are kept at hand.
WORDS_HELD = 500_000
#: Pieces of a sequence that the search looks at, and emptiest sequences that it fails to empty before it ends.
LOOKED_AT, PATIENCE = 8, 16

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of whole texts from those of their words.

    For a tokenizer whose tokens never cross white space. Each distinct word is encoded once. Words of
    plain letters, digits and signs go straight to the tokenizer's model, others through all of its steps.
    """

    PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]*")
    PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.words: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encoded(self, word: str) -> bytes:
        """The ids of a plain word, put together from those of its parts."""
        out = []
        for part in self.PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(part.translate(self.spelling))]).tobytes()
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def _learn(self, words: list[str]) -> None:
        """Have the ids of all ``words`` at hand; words that have not been used for long are forgotten."""
        if len(self.words) > WORDS_HELD:
            self.words, self.before = {}, self.words
        if len(self.parts) > WORDS_HELD:
            self.parts = {}
        known, before, other = self.words, self.before, []
        for word in words:
            if word not in known:
                if word in before:
                    known[word] = before[word]
                elif self.PLAIN.fullmatch(word):
                    known[word] = self._encoded(word)
                else:
                    other.append(word)
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[word] = array("I", encoded.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each text ended by ``END``, and where each text begins; NULL is an empty text."""
        split = pc.split_pattern(pc.ascii_lower(pc.fill_null(texts, "")), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn(words)
        ids = [self.words[w] for w in words]
        pool = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        code = coded.indices.to_numpy()
        sizes = lengths[code]
        ends = np.cumsum(sizes)
        places = np.repeat((np.cumsum(lengths) - lengths)[code] - (ends - sizes), sizes)
        places += np.arange(len(places))
        offsets = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(pool[places], offsets[1:], END), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, as sent along with the job or else under its own path."""
    sent = SparkFiles.get(os.path.basename(path))
    return WordTokenizer(sent if os.path.exists(sent) else path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids in pieces of ``capacity``, the last one shorter: ``doc_id, piece, start, length, ids_crc32``."""
    docs.sparkSession.sparkContext.addFile(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for first, last in groups(text_bytes(texts)[1], TEXT_BYTES):
                ids, offsets = encoder.encode(texts.slice(first, last - first))
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                begin = offsets[:-1][owner] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner + first)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences of pieces: each piece, the longest first, goes where it leaves the least space."""
    sequences: list[list[int]] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if a sequence has a space of s
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            at, space = len(sequences), capacity
            sequences.append([])
        sequences[at].append(i)
        left = space - length
        if left:
            with_space[left].append(at)
            spaces |= 1 << left
    return sequences


def _choices(sequence: list[int], lengths: np.ndarray) -> list[tuple[int, ...]]:
    """Nothing, one or two pieces of a sequence; of a long one, pieces of evenly spread lengths."""
    some = sorted(sequence, key=lambda i: lengths[i])
    if len(some) > LOOKED_AT:
        some = [some[k * (len(some) - 1) // (LOOKED_AT - 1)] for k in range(LOOKED_AT)]
    return [(), *((a,) for a in some), *((a, b) for k, a in enumerate(some) for b in some[k + 1 :])]


def empty_sequences(sequences: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer sequences for the same pieces where exchanges between those with space can empty some.

    Every exchange moves length from the emptiest sequence to a fuller one and so
    raises the sum of squared fills. The search ends when no number of sequences could be
    saved, or when several in a row could not be emptied.
    """
    fills = np.array([lengths[s].sum() for s in sequences], np.int64)
    fewest = -(-int(fills.sum()) // capacity)
    full = [s for s, fill in zip(sequences, fills, strict=True) if fill == capacity]
    open_ = [list(s) for s, fill in zip(sequences, fills, strict=True) if fill < capacity]
    fills = fills[fills < capacity]
    if len(sequences) <= fewest or len(open_) < 2:
        return sequences
    width = 1 + LOOKED_AT + LOOKED_AT * (LOOKED_AT - 1) // 2
    taken = np.full((len(open_), width), -capacity * 4, np.int64)  # length of each choice; places without one fit nowhere
    choices: list[list[tuple[int, ...]]] = [[]] * len(open_)

    def look(k: int) -> None:
        choices[k] = _choices(open_[k], lengths)
        taken[k] = -capacity * 4
        taken[k, : len(choices[k])] = [sum(int(lengths[i]) for i in c) for c in choices[k]]

    for k in range(len(open_)):
        look(k)
    tried = np.zeros(len(open_), bool)
    emptied, failed = 0, 0
    while failed < PATIENCE and len(sequences) - emptied > fewest and not tried.all():
        donor = int(np.argmin(np.where(tried, capacity + 1, fills)))
        tried[donor] = True
        while open_[donor]:
            best, move = 0, None
            for given in choices[donor][1:]:
                # Two pieces are given for one only.
                against = taken if len(given) == 1 else taken[:, 1 : 1 + LOOKED_AT]
                gained = int(lengths[list(given)].sum()) - against
                gain = np.where((gained > 0) & (gained <= (capacity - fills)[:, None]), gained * (fills[:, None] - fills[donor] + gained), 0)
                gain[donor] = 0
                at = int(np.argmax(gain))
                if gain.flat[at] > best:
                    k, c = divmod(at, gain.shape[1])
                    best, move = int(gain.flat[at]), (given, k, c + (len(given) == 2), int(gained.flat[at]))
            if move is None:
                break
            given, k, c, gained = move
            back = choices[k][c]
            open_[donor] = [i for i in open_[donor] if i not in given] + list(back)
            open_[k] = [i for i in open_[k] if i not in back] + list(given)
            fills[donor] -= gained
            fills[k] += gained
            look(donor)
            look(k)
        if open_[donor]:
            failed += 1
        else:
            fills[donor] = capacity  # takes no more part
            taken[donor] = -capacity * 4
            emptied, failed = emptied + 1, 0
    return full + [s for s in open_ if s]


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its place there and how full that sequence is."""
    sequence, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for k, pieces in enumerate(empty_sequences(best_fit(lengths, capacity), lengths, capacity)):
        sizes = lengths[pieces]
        sequence[pieces], offset[pieces], fill[pieces] = k, np.cumsum(sizes) - sizes, sizes.sum()
    return sequence, offset, fill


def _packer(turn: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs the pieces of one part; sequence ids name the turn and the part."""

    def packed(table: pa.Table) -> pa.Table:
        sequence, offset, fill = pack(table["length"].to_numpy(), capacity)
        sequence += (turn << 56) + (table["part"][0].as_py() << 24)
        table = table.drop_columns(["part"])
        for name, values in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
            table = table.append_column(name, pa.array(values))
        return table

    return packed


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    ``tokenizer`` is the path of a tokenizer file whose tokens never cross white space; Spark sends it to the executors.
    Names of special tokens in a text are ordinary text. Every document ends with the id 1, so NULL and
    empty texts have one token. Only documents longer than ``capacity`` are cut, into pieces of that
    length and a last one that may be shorter. Repeated rows are packed each on its own, other columns are ignored, and an empty
    table gives an empty result.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``: ``piece`` counts from 0, ``start`` is its place in the document and
    ``offset`` that in the sequence, without gaps.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    done = [pieces.where(F.col("length") == capacity).select(*names, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))]
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint, fill bigint"
    rest, turn = pieces.where(F.col("length") < capacity), 0
    count = rest.count()
    while count:
        parts = -(-count // PART)

        dealt = rest.select(*pieces.columns, F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)).alias("part"))
        placed = written(dealt.groupBy("part").applyInArrow(_packer(turn, capacity), schema), "packed-pieces")
        # A sequence with a sixteenth of its space left is packed again, as long as these are few.
        left = placed.where(F.col("fill") < capacity - capacity // 16)
        again = left.count()
        last = parts == 1 or again > count // 2
        done.append((placed if last else placed.where(F.col("fill") >= capacity - capacity // 16)).select(*names, "sequence_id", "offset"))
        rest, turn, count = left, turn + 1, 0 if last else again
    return reduce(DataFrame.unionByName, done)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens; by default with ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return pack_sequences(documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
