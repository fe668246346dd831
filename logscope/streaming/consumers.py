"""Independent consumers of the file topic.

Each consumer is a streaming query of its own, with its own checkpoint, over the topic
table of file records. It can stop, fail or start later without holding up the others,
and goes on where it stopped.

- ``printer`` writes each file's content after a fixed prefix to text files;
- ``audit`` writes an audit entry for each file record;
- ``statistics`` counts the lines of each file into windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import FILE_AUDIT, PRINT_PREFIX, STANDARD, StatsSettings
from logscope.operators import records
from logscope.streaming.log_stream import FILES_SCHEMA, WindowAccumulator, per_arrival_counts
from logscope.streaming.storage import BatchTables, path_exists

#: Ends a printed record. Content has several lines, so a line feed alone can't.
RECORD_END = "\x1e\n"

DELIVERY_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("text", T.StringType()),
])


def write_text(rows: DataFrame, path: str) -> None:
    """Write the column ``text`` to text files that keep values of several lines whole."""
    rows.select("text").write.mode("overwrite").option("lineSep", RECORD_END).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """The values written by ``write_text``, unchanged, as ``text``."""
    return spark.read.option("lineSep", RECORD_END).option("recursiveFileLookup", "true").text(path).toDF("text")


class FileConsumer:
    """One consumer of the topic table in ``topic_dir``; its output and checkpoint lie in ``work_dir``."""

    def __init__(self, spark: SparkSession, topic_dir: str, work_dir: str, name: str, settings: StatsSettings = STANDARD):
        handlers: dict[str, Callable[[DataFrame, int], None]] = {
            "printer": self._print, "audit": self._audit, "statistics": self._count}
        self.spark = spark
        self.topic_dir = topic_dir
        self.work_dir = f"{work_dir.rstrip('/')}/{name}"
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.settings = settings
        self.handle = handlers[name]

    def _print(self, files: DataFrame, batch_id: int) -> None:
        write_text(files.select(F.concat(F.lit(PRINT_PREFIX), "content").alias("text")),
                   f"{self.work_dir}/text/batch_id={batch_id}")

    def _audit(self, files: DataFrame, batch_id: int) -> None:
        stage, level, prefix = FILE_AUDIT
        self.tables.write("audit", files.select(
            "object_key", F.lit(stage).alias("stage"), F.lit(level).alias("level"),
            F.concat(F.lit(prefix), records.file_json(F.col("app"), F.col("content"))).alias("text")), batch_id)

    def _count(self, files: DataFrame, batch_id: int) -> None:
        versions = files.select("object_key", "landed_at", F.lit(1).alias("copies"))
        WindowAccumulator(self.tables, self.settings).apply(per_arrival_counts(files, versions, self.settings), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.handle(batch, batch_id)
        # Written last: a listed file has reached the consumer's own output.
        self.tables.write("received", batch.select(*DELIVERY_SCHEMA.fieldNames()), batch_id)

    def run(self) -> None:
        """Consume every file record published so far that this consumer has not had, then stop."""
        if not path_exists(self.spark, self.topic_dir):
            return
        schema = T.StructType([*FILES_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        query = (self.spark.readStream.schema(schema).parquet(self.topic_dir).drop("batch_id")
                 .writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def received(self) -> DataFrame:
        """The file records that this consumer has handled."""
        return self.tables.read("received", DELIVERY_SCHEMA)

    def printed(self) -> DataFrame:
        return read_text(self.spark, f"{self.work_dir}/text")

    def audit(self) -> DataFrame:
        return self.tables.read("audit", AUDIT_SCHEMA)
