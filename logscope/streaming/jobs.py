"""Streaming jobs over a folder of stored tables.

Each job starts its streams with ``availableNow`` triggers, so it processes
everything that has landed and stops; run again on the same work folder it
resumes from its checkpoints and adds only what landed since. The functions
taking ``(spark, tables_dir)`` run in a fresh folder under the session's
checkpoint folder and return the job's result table as read back from
storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import COMPAT, DEFAULT_ALERTS, STANDARD, AlertSettings
from logscope.operators.lateness import late_arrivals, late_line_report
from logscope.sources.tables import LOG_OBJECTS, read_table, table_path
from logscope.streaming.alerts_stream import AlertStage, Transport
from logscope.streaming.append_once import LogStoreByDay
from logscope.streaming.consumers import FileConsumer
from logscope.streaming.inventory import BucketInventory
from logscope.streaming.log_stream import LogObjectStream, Outputs
from logscope.streaming.message_table import MessageTable
from logscope.streaming.native import NativeWindowStream
from logscope.streaming.notice_pipeline import NoticePipeline
from logscope.streaming.stat_stream import StatRecordStream
from logscope.streaming.storage import new_work_dir


def run_log_stream(spark: SparkSession, tables_dir: str, work_dir: str, outputs: Outputs,
                   max_files_per_trigger: int | None = None) -> LogObjectStream:
    stream = LogObjectStream(spark, work_dir, outputs)
    stream.run(tables_dir, max_files_per_trigger)
    return stream


def stream_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File records of each key's first landing, published as files land."""
    work = new_work_dir(spark, "stream_log_files")
    return run_log_stream(spark, tables_dir, work, Outputs(files=True)).files()


def stream_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records of first landings, rejected lines quarantined."""
    work = new_work_dir(spark, "stream_log_messages")
    return run_log_stream(spark, tables_dir, work, Outputs(messages=True)).messages()


def merge_message_batches(spark: SparkSession, tables_dir: str, deliveries: int = 4) -> DataFrame:
    """The message table, merged by day while its stream goes on.

    Log files are delivered in several parts, in the order they landed. The stream runs after each
    delivery, and every second time its finished batches are merged.
    """
    work = new_work_dir(spark, "merge_message_batches")
    objects = read_table(spark, tables_dir, LOG_OBJECTS)
    first, last = objects.agg(F.min("landed_at"), F.max("landed_at")).first()
    part = F.lit(0)
    if first != last:
        share = (F.unix_micros("landed_at") - F.unix_micros(F.lit(first))) / ((last - first).total_seconds() * 1e6)
        part = F.least(F.floor(share * deliveries), F.lit(deliveries - 1))
    for number in range(deliveries):
        objects.where(part == number).write.mode("append").parquet(table_path(f"{work}/landed", LOG_OBJECTS))
        messages = MessageTable(run_log_stream(spark, f"{work}/landed", f"{work}/stream", Outputs(messages=True)))
        if number % 2:
            messages.merge()
    return messages.read()


def stream_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 30-second windows, with a five-minute lateness delay."""
    work = new_work_dir(spark, "stream_log_stats")
    return run_log_stream(spark, tables_dir, work, Outputs(stats=STANDARD)).stats()


def stream_log_stats_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original streaming job: time of day only, no delay, one watermark."""
    work = new_work_dir(spark, "stream_log_stats_compat")
    return run_log_stream(spark, tables_dir, work, Outputs(stats=COMPAT)).stats()


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, the event lines the statistics stream drops as late."""
    work = new_work_dir(spark, "late_lines")
    stream = run_log_stream(spark, tables_dir, work, Outputs(stats=STANDARD))
    return late_line_report(stream.late())


def stream_late_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per first landing, how far its newest event line was behind the watermark."""
    work = work_dir or new_work_dir(spark, "stream_late_arrivals")
    return late_arrivals(run_log_stream(spark, tables_dir, work, Outputs(stats=STANDARD)).marked())


def late_lines_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, lines the original job loses as late, and lines it keeps."""
    work = new_work_dir(spark, "late_lines_compat")
    stream = run_log_stream(spark, tables_dir, work, Outputs(stats=COMPAT))
    late = (stream.late().groupBy("app")
            .agg(F.sum("lines").cast("long").alias("late_lines"),
                 F.sum("numErrors").cast("long").alias("late_errors")))
    kept = stream.kept().groupBy("app").agg(F.sum("lines").cast("long").alias("kept_lines"))
    return (late.where(F.col("late_lines") > 0).join(kept, "app", "left")
            .select("app", "late_lines", "late_errors",
                    F.coalesce("kept_lines", F.lit(0)).cast("long").alias("kept_lines")))


def run_stream_alerts(spark: SparkSession, tables_dir: str, work_dir: str,
                      alerts: AlertSettings = DEFAULT_ALERTS,
                      transport: Transport | None = None) -> DataFrame:
    """Statistics stream, then the alert stream reading its closed windows."""
    stats_stream = run_log_stream(spark, tables_dir, f"{work_dir}/stats", Outputs(stats=STANDARD))
    stage = AlertStage(spark, f"{work_dir}/alerts", alerts, transport)
    stage.run(stats_stream.tables.path("stats"))
    return stage.outbox()


def stream_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row per flagged window closed by the statistics stream."""
    return run_stream_alerts(spark, tables_dir, new_work_dir(spark, "stream_alert_outbox"))


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows from the statistics topic, once per distinct flagged record."""
    stream = StatRecordStream(spark, new_work_dir(spark, "alert_outbox"), outputs=("alerts",))
    stream.run(tables_dir)
    return stream.outbox()


def stat_records_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest statistics record per application and window, with deliveries."""
    stream = StatRecordStream(spark, new_work_dir(spark, "stat_records_compacted"),
                              outputs=("compact",))
    stream.run(tables_dir)
    return stream.compacted().select("app", "windowstart", "windowend", "numLogs", "numErrors",
                                     "flagErrors", "published_at", "deliveries")


def log_file_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File records published once and consumed by the printer, the audit log and the statistics.

    Returns one row per consumer and file record that it has handled.
    """
    work = new_work_dir(spark, "log_file_fanout")
    topic = run_log_stream(spark, tables_dir, work, Outputs(files=True)).tables.path("files")
    received = []
    for name in ("printer", "audit", "statistics"):
        consumer = FileConsumer(spark, topic, f"{work}/consumers", name)
        consumer.run()
        received.append(consumer.received().select(F.lit(name).alias("consumer"), "*"))
    return reduce(DataFrame.unionByName, received)


def log_store_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored copy of the log store, partitioned by the day each key names."""
    store = LogStoreByDay(spark, new_work_dir(spark, "log_store_by_day"))
    store.add(read_table(spark, tables_dir, LOG_OBJECTS))
    return store.read()


def bucket_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key that storage notifications name, with its last change."""
    inventory = BucketInventory(spark, new_work_dir(spark, "bucket_inventory"))
    inventory.run(tables_dir)
    return inventory.read()


def notices_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service: notices, fetches, statistics, audit trail and alerts."""
    work = new_work_dir(spark, "notices_to_alerts")
    pipeline = NoticePipeline(spark, work, tables_dir, store=LogStoreByDay(spark, f"{work}/store"))
    pipeline.run()
    return pipeline.outbox()


def ingest_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices read as a stream: accepted keys to the key table, the rest
    quarantined with their reason; returns every notice with its outcome."""
    pipeline = NoticePipeline(spark, new_work_dir(spark, "ingest_notices"), tables_dir,
                              stages=("ingress",))
    pipeline.run()
    return pipeline.validated()


def fetch_announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key stream consumed as it arrives: each accepted notice fetches its
    file as stored at receipt, missing objects are reported."""
    pipeline = NoticePipeline(spark, new_work_dir(spark, "fetch_announced_files"), tables_dir,
                              stages=("ingress", "fetch"))
    pipeline.run()
    return pipeline.fetched().select("notice_id", "key", "app", "landed_at", "content", "status")


def stream_log_stats_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics with Spark's own watermark, window and append output."""
    stream = NativeWindowStream(spark, new_work_dir(spark, "stream_log_stats_native"))
    stream.run(tables_dir)
    return stream.stats()
