"""Tables written by streaming jobs, one folder per micro-batch.

Each micro-batch writes its rows of a table to ``<root>/<table>/batch_id=<n>``
with mode ``overwrite``. A batch that is run again after a failure (Spark
replays it with the same id and the same input) replaces its own output
instead of adding to it, so every table is exactly-once even though
``foreachBatch`` is at-least-once. Readers see a table as the union of its
batch folders; state tables are read back from the previous batch's folder.

Work folders live under the session's ``spark.checkpoint.dir``, which on a
cluster names shared, durable storage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs in one process may leave it unset and gets a temporary
    folder; on a cluster that is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/logscope/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])


class BatchTables:
    """Tables under one folder, written per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, batch_id: int,
              partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch_id={int(batch_id)}")

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All batches of a table (only those before batch ``before`` if given)."""
        if not path_exists(self.spark, self.path(table)):
            return self._empty(schema)
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        df = self.spark.read.schema(with_batch).parquet(self.path(table))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.select(*schema.fieldNames())

    def read_with_batch(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All batches of a table with their ``batch_id`` column."""
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.path(table)):
            return self._empty(with_batch)
        df = self.spark.read.schema(with_batch).parquet(self.path(table))
        return df if before is None else df.where(F.col("batch_id") < before)

    def read_batch(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        folder = f"{self.path(table)}/batch_id={int(batch_id)}"
        if batch_id < 0 or not path_exists(self.spark, folder):
            return self._empty(schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(folder)


    # -- tables written by batch runs: a run counts once it has recorded itself

    def next_run(self) -> int:
        """The id after that of the last finished run; a run that broke off is replaced."""
        last = self.read("runs", RUNS_SCHEMA).agg(F.max("run_id")).first()[0]
        return 0 if last is None else last + 1

    def finish_run(self, run_id: int) -> None:
        self.write("runs", self.spark.createDataFrame([(run_id,)], RUNS_SCHEMA).coalesce(1), run_id)


PROGRESS_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])


def read_progress(tables: BatchTables, batch_id: int) -> int | None:
    """Latest event time carried from the previous batch (a single value)."""
    row = tables.read_batch("progress", PROGRESS_SCHEMA, batch_id - 1).first()
    return None if row is None else row[0]


def write_progress(tables: BatchTables, batch_id: int, max_ms: int | None) -> None:
    df = tables.spark.createDataFrame([(max_ms,)], PROGRESS_SCHEMA)
    tables.write("progress", df.coalesce(1), batch_id)


#: Folders that a table keyed by windows is spread over by day. The number is fixed, as
#: window bounds read from a topic may hold any number.
DAY_SLOTS = 366


def day_slot(windowstart: Column) -> Column:
    """The folder number of a window's day: windows of one day share it, and so do a few far-off days."""
    return F.pmod(F.floor(windowstart / 86400), F.lit(DAY_SLOTS)).cast("int")


def in_slots_of(history: DataFrame, windows: DataFrame) -> DataFrame:
    """The rows of ``history`` (partitioned by ``slot``) in the folders that ``windows`` fall in."""
    slots = [row[0] for row in windows.select(day_slot(F.col("windowstart"))).distinct().collect()]
    return history.where(F.col("slot").isin(slots))


def latest_per_key(history: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch (a partial ``max_by``)."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return history.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
