"""From raw documents to batches for training a language model.

Each stage works on what the one before has kept. Its result is stored as
Parquet in the shared folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm import exact_dedup, jaccard_join, language, mixing, packing
from ledgerframe.llm.common import documents, new_path, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language, and label those that have no label yet."""
    return language.keep_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of several equal texts."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, new_path(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, and shuffle."""
    return mixing.mix_sources(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to batches of similar length."""
    return packing.pack_batches(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the rows of the last stage.

    Texts that are NULL, empty or without letters go in the first stage. Of repeated rows one stays, and the source mix may
    repeat it again. Texts of any length are used whole. An empty table gives an empty result with the same columns.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
