"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where the tokenizer's split pattern always
starts a new pre-token. Tokens never cross such a cut, so the counts of
the leaves add up to that of the text. A segment tree over the leaves holds
characters and tokens of every subtree. An edit finds its leaves by descending the tree,
encodes only these, widened while the edit has made a cut next to them unsafe, and updates the sums
on the path to the root.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

#: Split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Leaves have about this many characters.
LEAF = 512


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_cut(text: str, at: int) -> bool:
    """Whether a pre-token starts at ``at`` whatever stands elsewhere: a lone space between two other characters."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def split_leaves(text: str) -> list[str]:
    """Cut ``text`` at the first safe place after every ``LEAF`` characters."""
    leaves, start = [], 0
    while True:
        at = text.find(" ", start + LEAF)
        while at >= 0 and not is_cut(text, at):
            at = text.find(" ", at + 1)
        if at < 0:
            return [*leaves, text[start:]]
        leaves.append(text[start:at])
        start = at


def sum_tree(leaves: list[int]) -> list[int]:
    """Subtree sums with the root at 1, the children of ``i`` at ``2i`` and ``2i + 1`` and the leaves last; their number is a power of two."""
    size = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def put(tree: list[int], leaf: int, value: int) -> None:
    """Set a leaf and the sums above it."""
    i = len(tree) // 2 + leaf
    change = value - tree[i]
    while i:
        tree[i] += change
        i //= 2


def leaf_at(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and where that leaf starts; the last non-empty one for the text's end."""
    at = min(at, chars[1] - 1)
    i, start = 1, 0
    while i < len(chars) // 2:
        i *= 2
        if at - start >= chars[i]:
            start += chars[i]
            i += 1
    return i - len(chars) // 2, start


class CountedText:
    """A text with the segment trees of its characters and tokens."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], tokenizer: tiktoken.Encoding):
        self.text, self.chars, self.tokens, self.tokenizer = text, chars, tokens, tokenizer
        self.encoded = 0

    @classmethod
    def count(cls, text: str, tokenizer: tiktoken.Encoding) -> CountedText:
        leaves = split_leaves(text)
        counts = [len(tokenizer.encode_ordinary(leaf)) for leaf in leaves]
        return cls(text, sum_tree([len(leaf) for leaf in leaves]), sum_tree(counts), tokenizer)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; both are held within the text."""
        start = min(max(start, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - start)
        grown = len(inserted) - removed
        first, low = leaf_at(self.chars, start) if self.text else (0, 0)
        last, last_start = leaf_at(self.chars, start + max(removed - 1, 0)) if self.text else (0, 0)
        half = len(self.chars) // 2
        high = last_start + self.chars[half + last] + grown
        self.text = self.text[:start] + inserted + self.text[start + removed :]
        while low > 0 and not is_cut(self.text, low):
            first, low = leaf_at(self.chars, low - 1)
        while high < len(self.text) and not is_cut(self.text, high):
            last += 1
            high += self.chars[half + last]
        touched = self.text[low:high]
        self.encoded += len(touched)
        for leaf in range(first, last + 1):
            put(self.chars, leaf, len(touched) if leaf == first else 0)
            put(self.tokens, leaf, len(self.tokenizer.encode_ordinary(touched)) if leaf == first else 0)


TREE = "struct<chars: array<int>, tokens: array<int>>"


def _local_file(path: str) -> str:
    """The rank file on this machine: as sent along with the job, or else under its own path."""
    sent = SparkFiles.get(path.rsplit("/", 1)[-1])
    return sent if os.path.exists(sent) else path


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Count the tokens of every text and keep the segment trees.

    ``docs`` has ``doc_id``, ``text`` and, if edits follow, ``edits``; other
    columns are dropped. ``ranks`` is the path of a tokenizer's rank file, sent to the executors by
    Spark. A NULL text counts as empty and has 0 tokens. Repeated rows are
    counted each on its own. Returns these columns with ``n_tokens`` and ``tree``.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    kept = docs.select(*[c for c in ("doc_id", "text", "edits") if c in docs.columns])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(_local_file(ranks))
        for batch in batches:
            counted = [CountedText.count(t.as_py() or "", tokenizer) for t in batch.column("text")]
            trees = pa.array([{"chars": c.chars, "tokens": c.tokens} for c in counted], pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tokens[1] for c in counted], pa.int64()), trees],
                names=[*batch.schema.names, "n_tokens", "tree"],
            )

    return kept.mapInArrow(count, f"{fields}, n_tokens bigint, tree {TREE}")


def apply_edits(counted: DataFrame, ranks: str) -> DataFrame:
    """Apply each row's edits in order and update its counts.

    ``counted`` comes from :func:`count_tokens`; ``edits`` is an array of
    ``(start, removed, inserted)``, with positions in characters of the text as the
    edits before have left it. Positions outside the text are moved to its ends, NULL edits and NULL fields do nothing. Returns
    ``doc_id, text, n_tokens, tree`` after the edits, ``tokens_before`` and
    ``encoded_chars``, the number of characters that were encoded again.
    """
    counted.sparkSession.sparkContext.addFile(ranks)
    kind = counted.schema["doc_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(_local_file(ranks))
        for batch in batches:
            texts, before, trees, encoded = [], [], [], []
            for text, edits, tree in zip(batch.column("text"), batch.column("edits"), batch.column("tree"), strict=True):
                tree = tree.as_py()
                state = CountedText(text.as_py() or "", tree["chars"], tree["tokens"], tokenizer)
                before.append(state.tokens[1])
                for change in edits.as_py() or []:
                    if change:
                        state.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
                texts.append(state.text)
                trees.append({"chars": state.chars, "tokens": state.tokens})
                encoded.append(state.encoded)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(texts, pa.string()), pa.array([t["tokens"][1] for t in trees], pa.int64()),
                    pa.array(trees, pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])),
                    pa.array(before, pa.int64()), pa.array(encoded, pa.int64()),
                ],
                names=["doc_id", "text", "n_tokens", "tree", "tokens_before", "encoded_chars"],
            )

    return counted.select("doc_id", "text", "edits", "tree").mapInArrow(
        edit, f"doc_id {kind}, text string, n_tokens bigint, tree {TREE}, tokens_before bigint, encoded_chars bigint"
    )
