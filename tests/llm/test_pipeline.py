"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_earlier_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.written(stage(spark, docs, sf0001), "stage-test")
        assert kept.columns == docs.columns and kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
        sizes.append(kept.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.join(docs, "doc_id", "left_anti").isEmpty()


def test_pipeline_with_missing_repeated_and_no_rows(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made up for the test: rows with NULLs, without letters, and the same text five times.
    text = "'one two three four five six seven'"
    rows = [(1, "NULL"), (2, "''"), (3, "'12 %%'"), *[(4, text)] * 2, *[(i, text) for i in (5, 6, 7)], (8, "repeat('a long line of words ', 20000)")]
    made = " UNION ALL ".join(f"SELECT {i} AS doc_id, {value} AS text" for i, value in rows)
    odd = docs.limit(0).unionByName(spark.sql(made).selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text"), allowMissingColumns=True)
    odd.write.parquet(str(tmp_path / "odd/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty/documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "odd"))
    assert {r.doc_id for r in packed.select("doc_id").collect()} <= {4, 8}
    empty = corpus_pipeline.run(spark, str(tmp_path / "empty"))
    assert empty.columns == packed.columns and empty.isEmpty()
