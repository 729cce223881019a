"""Proofs against a hash tree built level by level in plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerframe.llm.manifest import FANOUT, prove

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, found string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and for every node its siblings before and after it, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + FANOUT, len(nodes))) for i in range(0, len(nodes), FANOUT)]
        for run in runs:
            for i in run:
                for k in below[i]:
                    paths[k].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [[k for i in run for k in below[i]] for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf(row, row[5])
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in path + top))
            out.append((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_proofs_match_a_plain_hash_tree(spark):
    row = lambda i, source, text, found=None: (i, source, None if i and i % 7 == 0 else "kk", i, text, text if found is None else found, "clash")
    large = [row(i, "größe" if i % 3 else "b", f"Text {i}" * (i % 5), "changed" if i % 11 == 0 else None) for i in range(700)]
    odd = [row(None, None, None), row(None, None, "x"), row(3, None, ""), row(3, None, ""), row(9, "alone", "ä" * 50_000), row(10, "", "A", "a")]
    many = [row(i, f"s{i % 300}", "t") for i in range(310)]
    for rows in (large + odd, many, large[:17], odd[:1], odd[4:]):
        got = prove(spark.createDataFrame(rows, SCHEMA), F.col("found"))
        assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_untouched_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, "s", "kk", 1, "t", "", "") for i in range(40)], SCHEMA)
    assert prove(rows).where("verified").count() == 40
    assert prove(rows.where("false")).isEmpty()
