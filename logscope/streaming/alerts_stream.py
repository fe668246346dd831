"""Alert stage: closed statistics windows become outbox rows exactly once.

``AlertStage`` reads a statistics table written per batch by another stream
(``LogObjectStream`` or ``NoticePipeline``) as a file stream. Each new
flagged window becomes one outbox row; a window already in the outbox (for
example because the upstream stage replayed a batch) is skipped by
``alert_id``. New rows are handed to an optional delivery transport, a
function run on each partition of rows, so delivery stays on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_ALERTS, AlertSettings
from logscope.functions.alerts import OUTBOX_COLUMNS, outbox_rows
from logscope.streaming.storage import BatchTables, day_slot, in_slots_of, path_exists

Transport = Callable[[Iterator[Row]], None]

OUTBOX_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("windowend", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("charset", T.StringType()),
    T.StructField("body", T.StringType()),
])

OUTBOX_BY_DAY = T.StructType([*OUTBOX_SCHEMA.fields, T.StructField("slot", T.IntegerType())])

STATS_WITH_BATCH = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("windowend", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("flagErrors", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def deliver(rows: DataFrame, transport: Transport | None) -> None:
    """Hand rows to a transport, partition by partition, on the executors."""
    if transport is not None:
        rows.foreachPartition(transport)


class AlertStage:
    """Outbox of the flagged windows of a statistics table."""

    def __init__(self, spark: SparkSession, work_dir: str, alerts: AlertSettings = DEFAULT_ALERTS,
                 transport: Transport | None = None, dedupe_on: tuple[str, ...] = ("alert_id",)):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.alerts = alerts
        self.transport = transport
        self.dedupe_on = list(dedupe_on)

    def append(self, flagged_stats: DataFrame, batch_id: int) -> None:
        """Write outbox rows for statistics rows not yet alerted."""
        rows = outbox_rows(flagged_stats, self.alerts).select(*OUTBOX_COLUMNS)
        rows = rows.dropDuplicates(self.dedupe_on)
        # An earlier alert of the same window lies in the folder of the same day.
        earlier = in_slots_of(self.tables.read("outbox", OUTBOX_BY_DAY, before=batch_id), flagged_stats)
        new_rows = rows.join(earlier.select(*self.dedupe_on), self.dedupe_on, "left_anti")
        self.tables.write("outbox", new_rows.withColumn("slot", day_slot(F.col("windowstart"))), batch_id, partition_by=("slot",))
        deliver(self.tables.read_batch("outbox", OUTBOX_SCHEMA, batch_id), self.transport)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(batch_df.where(F.col("flagErrors") == 1), batch_id)

    def run(self, stats_dir: str) -> None:
        """Alert every flagged window written so far to ``stats_dir``, then stop."""
        if not path_exists(self.spark, stats_dir):
            return
        source = self.spark.readStream.schema(STATS_WITH_BATCH).parquet(stats_dir)
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def outbox(self) -> DataFrame:
        return self.tables.read("outbox", OUTBOX_SCHEMA)
