"""The tables that jobs publish, and the state from which later jobs go on.

Every run writes its rows with Spark's Parquet writer into a partition ``run_id``
of the table's own. When all its tables are written, the run adds one row for each of them
to ``finished_runs``, a Parquet table too, in a single file. Readers
take only runs listed there, so all tables of a run appear together and an
unfinished run is never seen. A run adds rows to a table, replaces
it, or replaces some of its partitions; nothing is overwritten or deleted.

A store that is opened on a folder of source tables starts with these. Jobs take such a store in place
of the folder: they then read what earlier jobs have published and publish there themselves.
Jobs that change the same table are to run one after another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerframe.session import run_stamp, work_root
from ledgerframe.sources.tables import SCHEMAS, load

FINISHED = "number bigint, run_id string, table_name string, columns string, kind string, part string, batch string"


class TableStore:
    """Published tables under ``root``, on top of the source tables in the folder ``base``.

    Opening the same ``root`` again, also from another session, continues the same tables; by default a new store is made in the shared folder.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, root: str | None = None):
        self.spark = spark
        self.base = base
        self.root = (root or f"{work_root(spark)}/tables/{run_stamp()}").rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, data: str | TableStore) -> TableStore:
        """``data`` itself if it is a store, else a new store on that folder."""
        return data if isinstance(data, TableStore) else cls(spark, data)

    # ------------------------------------------------------------ finished runs

    def _finished(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(FINISHED).parquet(f"{self.root}/finished_runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _runs(self, table: str) -> list[Row]:
        """The runs that make up ``table``, in order: the last one that replaced it and what came later."""
        finished = self._finished()
        if finished is None:
            return []
        runs = finished.where(F.col("table_name") == table).orderBy("number", "run_id").collect()
        whole = [i for i, run in enumerate(runs) if run.kind == "replace"]
        return runs[whole[-1] :] if whole else runs

    def published(self, table: str) -> bool:
        """Whether a finished run has written ``table``."""
        return bool(self._runs(table))

    def has_batch(self, table: str, batch: str) -> bool:
        """Whether ``table`` already has the rows that a run added under this name."""
        return any(run.batch == batch for run in self._runs(table))

    # ------------------------------------------------------------ writing

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> dict[str, Any]:
        """Write ``df`` as a run of ``table``, to be seen once :meth:`commit` gets the returned entry.

        A partitioned table with ``sort_by`` is first range-partitioned on its
        partition columns plus ``sort_by``: each task then writes a few partition values
        instead of every task writing a small file for every value, and a hot
        value is still split across tasks by the secondary keys. Source tables keep the order of their columns.
        """
        if table in SCHEMAS:
            declared = [c for c in DataType.fromDDL(SCHEMAS[table]).names if c in df.columns]
            df = df.select(*declared, *[c for c in df.columns if c not in declared])
        run = run_stamp()
        path = f"{self.root}/{table}/run_id={run}"
        if partition_by and sort_by:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, *partition_by, *sort_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return {"run_id": run, "table_name": table, "columns": columns, "kind": "replace", "parts": [None], "path": path}

    def stage_parts(self, table: str, df: DataFrame, by: str, values: Sequence, sort_by: Sequence[str] = ()) -> dict[str, Any]:
        """Write ``df`` as the new contents of those partitions of ``table`` where column ``by`` has one of ``values``.

        ``df`` holds no other value; a value without rows becomes empty.
        """
        return {**self.stage(table, df, [by], sort_by), "kind": "part", "parts": [f"{by}={value}" for value in values]}

    def commit(self, tables: Mapping[str, dict[str, Any]], appends: Mapping[str, DataFrame] | None = None, batch: str | None = None) -> None:
        """Publish staged ``tables`` and add the rows of ``appends`` to theirs, all together or not at all.

        Rows that a table already has from the same ``batch`` are not added again.
        """
        entries = list(tables.values())
        for table, df in (appends or {}).items():
            if batch is None or not self.has_batch(table, batch):
                entries.append({**self.stage(table, df), "kind": "append", "batch": batch})
        if not entries:
            return
        finished = self._finished()
        number = 1 + (finished.agg(F.max("number")).first()[0] or 0) if finished is not None else 1
        rows = [(number, e["run_id"], e["table_name"], e["columns"], e["kind"], part, e.get("batch")) for e in entries for part in e["parts"]]
        self.spark.createDataFrame(rows, FINISHED).coalesce(1).write.mode("append").parquet(f"{self.root}/finished_runs")

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
        """Write and publish one table; return it as read back from storage."""
        self.commit({table: self.stage(table, df, partition_by, sort_by)})
        return self.read(table)

    def write_all(self, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> dict[str, DataFrame]:
        """Write several tables and publish them together."""
        self.commit({name: self.stage(name, df, parts) for name, (df, parts) in tables.items()})
        return {name: self.read(name) for name in tables}

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> None:
        """Add the rows of ``df`` to ``table``, one without partitions of its own; nothing else is written."""
        self.commit({}, {table: df}, batch)

    # ------------------------------------------------------------ reading

    def read(self, table: str) -> DataFrame:
        """``table`` as it stands: its source rows, if no run has replaced them, and those of its finished runs."""
        runs = self._runs(table)
        if not runs:
            if self.base is None:
                raise LookupError(f"no finished run has written {table}")
            return load(self.spark, self.base, table)
        # Runs have added to a source table; other tables have no rows but those of runs.
        source = load(self.spark, self.base, table) if self.base and table in SCHEMAS and runs[0].kind != "replace" else None
        order = lambda run: (run.number, run.run_id)
        last = {run.part: order(run) for run in runs if run.part is not None}
        hidden = {run.run_id: [part for part, at in last.items() if at > order(run)] for run in runs}
        wanted = list(dict.fromkeys(run.run_id for run in runs if run.part not in hidden[run.run_id]))
        rows = (
            self.spark.read.schema(f"{runs[-1].columns}, run_id string").option("basePath", f"{self.root}/{table}")
            .parquet(*[f"{self.root}/{table}/run_id={run_id}" for run_id in wanted])
        )
        for run_id in wanted:
            if hidden[run_id]:
                # Only partition columns, so Spark skips the files.
                by = hidden[run_id][0].split("=", 1)[0]
                values = [part.split("=", 1)[1] for part in hidden[run_id]]
                rows = rows.where(~F.coalesce((F.col("run_id") == run_id) & F.col(by).cast("string").isin(values), F.lit(False)))
        rows = rows.drop("run_id")
        return rows if source is None else source.unionByName(rows)
