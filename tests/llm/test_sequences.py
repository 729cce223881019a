"""Sequences against the tokenizer's own ids, on texts made up for these tests, and the search on given lengths."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerframe.llm import sequences


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_hold_all_ids_and_fit(spark, tokenizer):
    rng = random.Random(2)
    bits = ["Word", "don't", "It'S", "42", "a1b2", "ÀÉ", "é", "ΣΑΣ", "ŒUVRE", "日本語", "x²", "<|endoftext|>", "!?…", "İ", "\t", "\n\n", " ", " ", "-", "µm"]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "a " * 4095, "a " * 4096, "b" * 30_000, "lorem ipsum " * 9000, *["same text"] * 40]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    own = Tokenizer.from_file(tokenizer)
    own.encode_special_tokens = True
    want = {}
    for i, text, _ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update({(i, k): (k * 4096, len(part), zlib.crc32(part.tobytes())) for k, part in enumerate(np.split(ids, range(4096, len(ids), 4096)))})
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    got = sequences.pack_sequences(docs, tokenizer).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(places) <= -(-sum(r.length for r in got) // 4096) + 1
    assert sequences.pack_sequences(docs.where("false"), tokenizer).isEmpty()


@pytest.mark.parametrize("low,high", [(1024, 2049), (800, 2500), (1, 4096), (2049, 4096), (1300, 1301)])
def test_search_never_needs_more_sequences(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 1500)
    start = sequences.best_fit(lengths, 4096)
    end = sequences.empty_sequences(start, lengths, 4096)
    assert sorted(i for s in end for i in s) == list(range(len(lengths)))
    assert max(lengths[s].sum() for s in end) <= 4096
    assert -(-lengths.sum() // 4096) <= len(end) <= len(start)
    if low in (800, 1024):
        assert len(end) < len(start)
