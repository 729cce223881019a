"""Near words against a comparison of all pairs, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerframe.llm import spelling


def one_off(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_off(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("cell", [spelling.CELL, 4])
def test_forms_match_all_pairs(spark, monkeypatch, cell):
    """With cells of four words, most of them are cut into slices."""
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(cell)
    words = ["abcdef", "ABCDEFG", "ÀÈÌÒÙÿ", "àèìòùÿ", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 2999 + "y", "short"]
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        words += [word, word[:3] + rng.choice("abc") + word[3:], word[:-1], "b" + word[1:]]
    texts = [" ".join([w] * 5 ** rng.randint(1, 4)) if len(w) < 100 else " ".join([w] * 6) for w in words] + [None, "", "…", "ab1cdefgh"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == expected(texts)
    assert any(form and root != form for form, root, *_ in got.values())


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.spelling_variants(docs).isEmpty() and spelling.spelling_variants(docs.where("false")).isEmpty()
