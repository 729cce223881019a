"""Token counts after edits against encoding the whole edited text."""

from __future__ import annotations

import os
import random

import pytest

from ledgerframe.llm import token_counts


@pytest.fixture(scope="module")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_edits_keep_counts_exact(ranks):
    rng = random.Random(5)
    tokenizer = token_counts.encoding(ranks)
    pieces = ["word", " ", "  ", "\n", "\t", "don't", "42", "!?", " é", "ß ", "日本", " the", " ", "'s"]
    for size in (0, 1, 30, 3000):
        state = token_counts.CountedText.count("".join(rng.choices(pieces, k=size)), tokenizer)
        for _ in range(60):
            start = rng.randint(0, len(state.text) + 3)
            state.edit(start, rng.choice([0, 1, 5, 900]), "".join(rng.choices(pieces, k=rng.choice([0, 1, 4, 300]))))
            assert state.tokens[1] == len(tokenizer.encode_ordinary(state.text))
            assert state.chars[1] == len(state.text)


def test_counts_and_edits_of_a_table(spark, ranks):
    edits = "array<struct<start: int, removed: int, inserted: string>>"
    rows = spark.createDataFrame(
        [(1, "one two three " * 200, [(4, 3, "2"), None, (None, None, None)]), (2, None, [(9, 9, "new text")]), (3, "as it was", None), (3, "", []), (None, "x", [(0, 1, "")])],
        f"doc_id bigint, text string, edits {edits}",
    )
    tokenizer = token_counts.encoding(ranks)
    got = token_counts.apply_edits(token_counts.count_tokens(rows, ranks), ranks).collect()
    assert all(r.n_tokens == len(tokenizer.encode_ordinary(r.text)) for r in got)
    assert sorted(r.text[:8] for r in got) == sorted(["one 2 th", "new text", "as it wa", "", ""])
    long = next(r for r in got if r.doc_id == 1)
    assert 0 < long.encoded_chars < 1200
