"""The whole service as one stream: notices to alerts.

``NoticePipeline`` reads ``arrival_notices`` as a file stream. For each
micro-batch it runs the stages in order, each writing its table under the
batch id (see ``storage``), so a restarted or replayed batch repeats nothing:

1. ingress: validate notices; accepted keys go to ``keys``, rejected notices
   with their reason to ``rejected``;
2. fetch: each accepted notice reads the version of its key the store held
   at ``received_at`` (an as-of lookup against the stored objects) into the
   file topic table ``fetched`` (file records are its rows with status
   ``ok``); notices naming nothing or a bad key also go to ``missing``;
   audit (with the other stages): each accepted key, fetched file and closed
   window is audited (``audit_keys``, ``audit_files``, ``audit_stats``) and
   each fetched file printed (``printed``);
3. statistics: every successful fetch is an arrival at ``received_at`` (a
   key announced twice counts twice); lines are counted into windows with
   the per-arrival watermark and five-minute delay, and closed windows are
   appended to ``stats``;
4. alerts: each closed window over the threshold becomes one outbox row,
   skipped if that window was alerted before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_ALERTS, STANDARD, STAT_AUDIT, AlertSettings, StatsSettings
from logscope.operators import records
from logscope.operators.fetch import fetch_announced
from logscope.operators.stats import version_window_counts
from logscope.sources.notices import ingest_notices
from logscope.sources.tables import ARRIVAL_NOTICES, LOG_OBJECTS, read_table, stream_table
from logscope.streaming.alerts_stream import AlertStage, Transport
from logscope.streaming.append_once import LogStoreByDay
from logscope.streaming.log_stream import STATS_SCHEMA, WindowAccumulator
from logscope.streaming.storage import BatchTables

FETCHED_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


KEY_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("key", T.StringType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def arrivals_of_fetches(fetched_ok: DataFrame, settings: StatsSettings) -> DataFrame:
    """Per fetch time, application and window: counts of the fetched lines."""
    as_objects = fetched_ok.select(F.col("key").alias("object_key"),
                                   F.col("received_at").alias("landed_at"), "content")
    counts = version_window_counts(as_objects, settings)
    return counts.select(F.col("landed_at").alias("arrival_time"), "app", "windowstart",
                         "numLogs", "numErrors", F.col("numLogs").alias("lines"),
                         F.unix_millis("min_event_time").alias("min_ms"),
                         F.unix_millis("max_event_time").alias("max_ms"))


class NoticePipeline:
    """Notices as a stream through ingress, fetch, audit, statistics and alerts."""

    STAGES = ("ingress", "fetch", "audit", "stats")

    def __init__(self, spark: SparkSession, work_dir: str, tables_dir: str,
                 settings: StatsSettings = STANDARD, alerts: AlertSettings = DEFAULT_ALERTS,
                 transport: Transport | None = None, bucket_seconds: int = 60,
                 stages: tuple[str, ...] = STAGES, store_day_column: str | None = None,
                 store: LogStoreByDay | None = None):
        """``stages`` runs part of the service: ``("ingress",)`` only validates
        notices, ``("ingress", "fetch")`` also fetches files; ``"audit"`` adds
        the audit trail and printout and ``"stats"`` the statistics and alerts.
        ``store_day_column`` names the partition column of a store laid out by
        the day its keys name, so each fetch reads only the announced days.
        ``store`` is a copy laid out like that; each run first adds the new
        landings to it, and then fetches from it."""
        self.store = store
        self.stages = stages
        self.store_day_column = LogStoreByDay.DAY if store else store_day_column
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.tables_dir = tables_dir
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.settings = settings
        self.accumulator = WindowAccumulator(self.tables, settings, bucket_seconds)
        self.alerts = AlertStage(spark, f"{self.work_dir}/alerts", alerts, transport)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        validated = ingest_notices(batch)
        t.write("rejected", validated.where(F.col("error").isNotNull())
                .select("notice_id", "received_at", F.col("error").alias("reason")), batch_id)
        t.write("keys", validated.where(F.col("error").isNull()).drop("error"), batch_id)
        accepted = t.read_batch("keys", KEY_SCHEMA, batch_id)
        if "audit" in self.stages:
            t.write("audit_keys", records.audit_keys(accepted), batch_id)
        if "fetch" not in self.stages:
            return

        objects = self.store.read() if self.store else read_table(self.spark, self.tables_dir, LOG_OBJECTS)
        t.write("fetched", fetch_announced(accepted, objects,
                                           store_day_column=self.store_day_column), batch_id)
        fetched = t.read_batch("fetched", FETCHED_SCHEMA, batch_id)
        # ``fetched`` is the file topic table: its rows with status ok are the
        # file records, so content is written once.
        ok = fetched.where(F.col("status") == "ok")
        t.write("missing", fetched.where(F.col("status") != "ok")
                .select("notice_id", "key", "received_at", "status"), batch_id)
        if "audit" in self.stages:
            t.write("audit_files", records.audit_files(ok), batch_id)
            t.write("printed", records.printed_content(ok), batch_id)
        if "stats" not in self.stages:
            return

        self.accumulator.apply(arrivals_of_fetches(ok, self.settings), batch_id)
        closed = t.read_batch("stats", STATS_SCHEMA, batch_id)
        if "audit" in self.stages:
            stage, level, prefix = STAT_AUDIT
            t.write("audit_stats", closed.select(
                F.lit(stage).alias("stage"), F.lit(level).alias("level"),
                F.concat(F.lit(prefix), F.to_json(F.struct(*closed.columns))).alias("text")), batch_id)
        self.alerts.append(closed.where(F.col("flagErrors") == 1), batch_id)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        if self.store:
            self.store.add(read_table(self.spark, self.tables_dir, LOG_OBJECTS))
        source = stream_table(self.spark, self.tables_dir, ARRIVAL_NOTICES, max_files_per_trigger)
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def outbox(self) -> DataFrame:
        return self.alerts.outbox()

    def stats(self) -> DataFrame:
        return self.tables.read("stats", STATS_SCHEMA)

    def fetched(self) -> DataFrame:
        return self.tables.read("fetched", FETCHED_SCHEMA)

    def files(self) -> DataFrame:
        """File records published on the file topic."""
        return self.fetched().where(F.col("status") == "ok").select(
            "notice_id", "key", "app", "landed_at", "content")

    def validated(self) -> DataFrame:
        """Every notice with its outcome: accepted keys and rejected notices."""
        keys = self.tables.read("keys", KEY_SCHEMA).withColumn("error", F.lit(None).cast("string"))
        rejected = self.tables.read("rejected", REJECTED_SCHEMA).select(
            "notice_id", "received_at", F.lit(None).cast("string").alias("app_id"),
            F.lit(None).cast("string").alias("key"), F.col("reason").alias("error"))
        return keys.unionByName(rejected)
