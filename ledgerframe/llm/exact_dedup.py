"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of
documents is reduced to one digest per distinct text, sort-merge anti-joined
with the index, and what remains is appended. The index side of that join is
read in its stored order, so its cost does not include a shuffle of earlier
batches. A batch counts once it is finished: if a run fails before its surviving documents
are stored, its digests are ignored and the batch can be repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import documents, new_path, shuffle_partitions, shuffles_released, written
from ledgerframe.session import run_stamp


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(F.encode(normalised_text(text), "UTF-8"), 256)


class DigestIndex:
    """Digests of all texts seen so far, with the id of the document that stands for each.

    ``path`` is a folder in shared storage; opening the same path again, also
    from a later session, continues the same index. ``buckets`` is fixed when
    the index is first created and kept in the folder ``<path>-buckets``; the names of finished batches are in ``<path>-finished``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.finished = f"{path}-finished"
        self.open: list[str] = []
        self.buckets = self._fixed_buckets(f"{path}-buckets", buckets or shuffle_partitions(spark))
        self.table = "digests_" + "".join(c if c.isalnum() else "_" for c in path.rsplit("/", 1)[-1]).lower()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.table}` (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def _stored(self, schema: str, path: str) -> list[Row]:
        """The few rows of a small table beside the index; none if it does not exist yet."""
        try:
            return self.spark.read.schema(schema).parquet(path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _fixed_buckets(self, path: str, wanted: int) -> int:
        """The number of buckets stored at ``path``; ``wanted``, which is then stored, for a new index."""
        for row in self._stored("buckets int", path):
            return row.buckets
        self.spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("append").parquet(path)
        return wanted

    def read(self) -> DataFrame:
        """``(digest, keep_id)`` of all finished batches."""
        batches = [row.batch for row in self._stored("batch string", self.finished)]
        return self.spark.table(self.table).where(F.col("batch").isin(batches)).drop("batch")

    def finish(self) -> None:
        """Let the batches count that were added through this object; to be called when their surviving documents are stored."""
        if self.open:
            self.spark.createDataFrame([(b,) for b in self.open], "batch string").coalesce(1).write.mode("append").parquet(self.finished)
            self.open = []

    def unseen(self, groups: DataFrame) -> DataFrame:
        """The rows of ``groups`` (one per ``digest``) whose digest is not in the index."""
        return groups.join(self.read().select("digest").hint("merge"), "digest", "left_anti")

    def append(self, groups: DataFrame) -> None:
        """Add ``(digest, keep_id)`` rows as a batch that does not count yet; every bucket is written by one task."""
        batch = run_stamp()
        rows = groups.select("digest", F.col("keep_id").cast("bigint").alias("keep_id"), F.lit(batch).alias("batch"))
        with shuffles_released(self.spark):
            rows.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        self.open.append(batch)


def _register(docs: DataFrame, index: DigestIndex) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Digest every row of ``docs`` and add the new texts to the index.

    Returns the digested rows, one row per distinct text, and of these the
    ones that were new.
    """
    rows = written(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = written(
        rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    fresh = written(index.unseen(groups).select(
        "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")
    ), "new-digests")
    index.append(fresh)
    return rows, groups, fresh


def mark_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """For every row of ``docs`` the document that stands for its text.

    Texts are equal when their normalised forms are. Among equal texts of one
    batch the smallest ``doc_id`` stays (NULL ids last; of rows that share the
    id, one stays); a text of a finished batch is dropped altogether
    and ``keep_id`` names the earlier document. Call ``index.finish()`` once the result is stored. NULL texts are empty texts. An
    empty table gives an empty result. Other columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, where
    ``group_size`` counts the rows of this batch with that text.
    """
    rows, groups, fresh = _register(docs, index)
    verdicts = written(
        groups.select("digest", "group_size").join(fresh.unionByName(index.read(), allowMissingColumns=True), "digest"),
        "digest-verdicts",
    )
    return rows.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns. Call ``index.finish()`` once they are stored.

    Full rows are shuffled once. Each task first drops the copies that it holds
    itself, so even a text that makes up most of the table sends one row per task.
    """
    _, _, fresh = _register(docs, index)
    by_text = Window.partitionBy("digest").orderBy(F.col("row.doc_id").asc_nulls_last())
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_digest(F.col("text")).alias("digest"))
        .withColumn("place", F.row_number().over(by_text))
        .where("place = 1")
        .join(fresh.select("digest"), "digest", "left_semi")
        .select("row.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Marks the exact copies among all documents, starting from an empty index."""
    return mark_copies(documents(spark, folder), DigestIndex(spark, new_path(spark, "digest-index")))
