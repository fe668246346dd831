"""The statistics topic as a stream: alerts, audit trail and compaction.

``StatRecordStream`` reads ``stat_records`` as a file stream and, for each
micro-batch, decodes the records (faulty ones are skipped) and then:

- appends an audit entry per decoded record (``audit``);
- appends one outbox row per distinct flagged record not alerted before
  (``AlertStage`` keyed by the record's values, so a redelivery adds
  nothing);
- upserts the compacted table: per application and window the record with
  the latest ``published_at`` (ties by partition, then offset) and the
  number of deliveries. Each batch writes new versions of the windows it
  touches only, partitioned by day; the table is the latest version per
  window. A replayed batch replaces its own versions, so deliveries are
  not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_ALERTS, AlertSettings
from logscope.operators import records
from logscope.sources.stat_topic import STAT_FIELDS, decoded_stats
from logscope.sources.tables import STAT_RECORDS, stream_table
from logscope.streaming.alerts_stream import AlertStage, Transport
from logscope.streaming.storage import BatchTables, day_slot, in_slots_of, latest_per_key

COMPACT_SCHEMA = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("windowend", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("flagErrors", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("deliveries", T.LongType()),
])
COMPACT_BY_DAY = T.StructType(list(COMPACT_SCHEMA.fields) + [T.StructField("slot", T.IntegerType())])
AUDIT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("text", T.StringType()),
])
WINDOW_KEY = ["app", "windowstart", "windowend"]


def compact(decoded: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Latest record and delivery count per application and window.

    ``previous`` holds the compacted rows of the windows already seen (with
    their delivery counts so far); batch records count one delivery each.
    """
    batch = decoded.select(*STAT_FIELDS, "published_at", "topic_partition", "topic_offset",
                           F.lit(1).cast("long").alias("deliveries"))
    rows = batch if previous is None else previous.select(*COMPACT_SCHEMA.fieldNames()).unionByName(batch)
    order = F.struct("published_at", "topic_partition", "topic_offset")
    latest = F.max_by(F.struct(*[c for c in COMPACT_SCHEMA.fieldNames()
                                 if c not in WINDOW_KEY and c != "deliveries"]), order)
    return (rows.groupBy(*WINDOW_KEY)
            .agg(latest.alias("_r"), F.sum("deliveries").cast("long").alias("deliveries"))
            .select(*WINDOW_KEY, "_r.*", "deliveries"))


class StatRecordStream:
    """The statistics topic as a stream feeding audit, alerts and compaction."""

    OUTPUTS = ("audit", "alerts", "compact")

    def __init__(self, spark: SparkSession, work_dir: str, alerts: AlertSettings = DEFAULT_ALERTS,
                 transport: Transport | None = None, outputs: tuple[str, ...] = OUTPUTS):
        """``outputs`` picks the consumers of the topic: the audit trail, the
        alert outbox and the compacted table."""
        self.outputs = outputs
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.alert_stage = AlertStage(spark, f"{self.work_dir}/alerts", alerts, transport,
                                      dedupe_on=("app", "windowstart", "windowend",
                                                 "numLogs", "numErrors"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Records are decoded once per batch for all consumers.
        decoded = decoded_stats(batch_df, keep=("published_at",)).persist()
        try:
            if "audit" in self.outputs:
                self.tables.write("audit", records.audit_stats(decoded), batch_id)
            if "alerts" in self.outputs:
                self.alert_stage.append(decoded.where(F.col("flagErrors") == 1), batch_id)
            if "compact" in self.outputs:
                self._upsert_compacted(decoded, batch_id)
        finally:
            decoded.unpersist()

    def _upsert_compacted(self, decoded: DataFrame, batch_id: int) -> None:
        """Write the new version of each window the batch touches.

        Earlier versions are read back only for the touched windows, from the
        day partitions they fall in, so a batch costs what it touches, not
        the size of the whole table.
        """
        touched = decoded.select(*WINDOW_KEY).distinct()
        history = in_slots_of(self.tables.read_with_batch("compacted", COMPACT_BY_DAY, before=batch_id), touched)
        history = history.join(touched, WINDOW_KEY, "left_semi")
        values = [c for c in COMPACT_SCHEMA.fieldNames() if c not in WINDOW_KEY]
        previous = latest_per_key(history, WINDOW_KEY, values)
        merged = compact(decoded, previous).withColumn("slot", day_slot(F.col("windowstart")))
        self.tables.write("compacted", merged, batch_id, partition_by=("slot",))

    def run(self, tables_dir: str, max_files_per_trigger: int | None = None) -> None:
        source = stream_table(self.spark, tables_dir, STAT_RECORDS, max_files_per_trigger)
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def outbox(self) -> DataFrame:
        return self.alert_stage.outbox()

    def audit(self) -> DataFrame:
        return self.tables.read("audit", AUDIT_SCHEMA)

    def compacted(self) -> DataFrame:
        """The compacted table: per window, the version written last."""
        values = [c for c in COMPACT_SCHEMA.fieldNames() if c not in WINDOW_KEY]
        return latest_per_key(self.tables.read_with_batch("compacted", COMPACT_BY_DAY),
                              WINDOW_KEY, values).select(*COMPACT_SCHEMA.fieldNames())
