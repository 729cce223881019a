"""Session helpers: the shared working folder and checkpointing.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
library reads it from the session. Only a local session may leave it out; the
warehouse folder then takes its place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local[") and master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerframe"
    root = root.rstrip("/")
    _ensure_checkpoint_dir(spark, root)
    return root


def _ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect has no SparkContext; checkpoints use the conf.
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd-checkpoints")


def run_stamp() -> str:
    """A new, sortable, unique name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used inside iterative jobs (closures, pointer jumping) so that each round
    starts from stored data instead of an ever-growing plan, and so that a lost
    executor does not force recomputation from the first round.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
