"""The stored-objects stream: each key taken once, at its first landing.

``LogObjectStream`` reads ``log_objects`` as a file stream and handles every
micro-batch with ``foreachBatch``:

1. Per key, the earliest landing in the batch is found and keys taken by
   earlier batches are removed (table ``taken``).
2. Depending on the outputs asked for, the first-landing versions are
   published as file records (``files``; bad keys to ``bad_keys``), parsed
   into message records (``messages``) with rejected lines in
   ``quarantine``, and counted into window statistics.
3. Statistics follow ``logscope.operators.lateness``: the batch is reduced to
   per-version, per-window counts, late lines are dropped against the
   per-arrival watermark, and windows whose end the watermark has passed are
   appended once to ``stats``. Open windows (``open``) and the latest event
   time (``progress``) are carried to the next batch; the per-version counts
   with their watermark and late flag are kept in ``marked``.

All tables are written per batch id (see ``storage``), so a replayed batch
replaces its own output, and the Spark checkpoint makes a restarted job
continue where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import COMPAT, STANDARD, StatsSettings
from logscope.operators import lateness, records
from logscope.operators.parse import parse_lines
from logscope.operators.stats import (compat_version_window_counts, finish, keep_versions,
                                      version_window_counts)
from logscope.functions.keys import log_date_from_key
from logscope.sources import objects as O
from logscope.sources.tables import LOG_OBJECTS, stream_table
from logscope.streaming.storage import PROGRESS_SCHEMA, BatchTables, read_progress, write_progress

TAKEN_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("copies", T.LongType()),
])
TAKEN_BY_DAY_SCHEMA = T.StructType(list(TAKEN_SCHEMA.fields) + [T.StructField("log_day", T.DateType())])
FILES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])
BAD_KEY_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
MESSAGE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("logType", T.StringType()),
    T.StructField("message", T.StringType()),
])
INVALID_SCHEMA = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("error", T.StringType()),
])
STATS_SCHEMA = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("windowend", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("flagErrors", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("min_ms", T.LongType()),
    T.StructField("max_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])
LANDINGS_SCHEMA = T.StructType([T.StructField("latest_us", T.LongType())])
MARKED_SCHEMA = T.StructType(list(LATE_SCHEMA.fields) + [T.StructField("late", T.BooleanType())])


#: Bytes of stored files that a batch takes in, so that a long backlog is worked off in parts.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class Outputs:
    """Which tables a run of the stream writes."""

    files: bool = False
    messages: bool = False
    stats: StatsSettings | None = None


def per_arrival_counts(batch: DataFrame, versions: DataFrame, settings: StatsSettings) -> DataFrame:
    """Per-version, per-window counts of the chosen versions, as arrivals."""
    if settings.name == COMPAT.name:
        per_version = (compat_version_window_counts(batch, settings)
                       .withColumn("min_ms", F.col("min_second") * 1000)
                       .withColumn("max_ms", F.col("max_second") * 1000))
    else:
        per_version = (version_window_counts(batch, settings)
                       .withColumn("lines", F.col("numLogs"))
                       .withColumn("min_ms", F.unix_millis(F.col("min_event_time")))
                       .withColumn("max_ms", F.unix_millis(F.col("max_event_time"))))
    kept = keep_versions(per_version, versions, ("numLogs", "numErrors", "lines"))
    return kept.select("object_key", F.col("landed_at").alias("arrival_time"), "app", "windowstart",
                       "numLogs", "numErrors", "lines", "min_ms", "max_ms")


def once_per_copy(lines: DataFrame) -> DataFrame:
    """Lines of versions stored as several identical copies, counted once.

    Only lines of copied versions (rare) are shuffled to drop the repeats.
    """
    single = lines.where(F.col("copies") == 1)
    copied = lines.where(F.col("copies") > 1).dropDuplicates(["object_key", "landed_at", "line_no"])
    return single.unionByName(copied)


class WindowAccumulator:
    """Carries open windows and the watermark of a statistics stream across batches."""

    def __init__(self, tables: BatchTables, settings: StatsSettings, bucket_seconds: int = 60):
        self.tables = tables
        self.settings = settings
        self.bucket_seconds = bucket_seconds

    def apply(self, per_arrival: DataFrame, batch_id: int) -> None:
        tables, s = self.tables, self.settings
        # The batch's small per-version counts are cached, so the parse runs
        # once for both uses; the written ``marked`` table then cuts the lineage.
        per_arrival = per_arrival.persist()
        try:
            prior_max = read_progress(tables, batch_id)
            max_ms = lateness.latest_event_ms(per_arrival, prior_max)
            marked = lateness.mark_arrivals(per_arrival, prior_max, s.delay_seconds * 1000,
                                            s.window_seconds, self.bucket_seconds)
            tables.write("marked", marked, batch_id)
        finally:
            per_arrival.unpersist()
        marked = tables.read_batch("marked", MARKED_SCHEMA, batch_id)
        open_windows = tables.read_batch("open", lateness.OPEN_WINDOW_SCHEMA, batch_id - 1)
        closing = lateness.close_windows(marked, open_windows, max_ms, s.window_seconds,
                                         s.delay_seconds * 1000)
        tables.write("stats", finish(closing.emitted, s), batch_id)
        tables.write("open", closing.still_open, batch_id)
        write_progress(tables, batch_id, max_ms)


class LogObjectStream:
    """Stored objects as a stream, each key taken once at its first landing.

    Batches must follow each other in the order of landing; one may reach back
    behind earlier ones by ``max_disorder`` at most.
    """

    def __init__(self, spark: SparkSession, work_dir: str, outputs: Outputs,
                 bucket_seconds: int = 60, max_disorder: timedelta = timedelta(hours=1)):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.outputs = outputs
        self.max_disorder = max_disorder
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.accumulator = (WindowAccumulator(self.tables, outputs.stats, bucket_seconds)
                            if outputs.stats else None)

    # -- per micro-batch

    def _take_first_landings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keys landing for the first time, with the version taken and its copies.

        The table of taken keys is partitioned by the day the key names, and
        all versions of a key share that day, so a batch reads back only the
        days it touches (a handful) plus the keys that name no day, not every
        key ever taken.
        """
        firsts = O.first_versions(batch).withColumn("log_day", log_date_from_key(F.col("object_key")))
        days = [r[0] for r in firsts.select("log_day").where(F.col("log_day").isNotNull())
                .distinct().collect()]
        taken_before = self.tables.read("taken", TAKEN_BY_DAY_SCHEMA, before=batch_id)
        taken_before = taken_before.where(F.col("log_day").isNull() | F.col("log_day").isin(days))
        seen = taken_before.join(firsts.select("object_key"), "object_key", "left_semi")
        self.tables.write("taken", firsts.join(seen, "object_key", "left_anti"), batch_id,
                          partition_by=("log_day",))
        return self.tables.read_batch("taken", TAKEN_BY_DAY_SCHEMA, batch_id).drop("log_day")

    def _check_order(self, batch: DataFrame, batch_id: int) -> None:
        """Refuse a batch that landed long before rows of earlier batches.

        What counts as a first landing or as late would then depend on how a
        backlog was cut into batches.
        """
        prior = self.tables.read_batch("landings", LANDINGS_SCHEMA, batch_id - 1).first()
        landed = F.unix_micros("landed_at")
        first, last = batch.agg(F.min(landed), F.max(landed)).first()
        latest = prior.latest_us if prior else None
        if first is not None and latest is not None:
            back = timedelta(microseconds=latest - first)
            if back > self.max_disorder:
                raise ValueError(f"batch {batch_id} reaches back {back} behind rows that are already processed: "
                                 "store the backlog in the order of landing, or take it in as one batch")
        latest = max((us for us in (latest, last) if us is not None), default=None)
        self.tables.write("landings", self.spark.createDataFrame([(latest,)], LANDINGS_SCHEMA).coalesce(1), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch's rows of every table.

        No content or line is cached. Each table reads the columns it needs from
        the batch's files again, so a batch may be larger than the cluster's memory.
        """
        self._check_order(batch, batch_id)
        taken = self._take_first_landings(batch, batch_id)
        if self.outputs.files:
            arrived = O.distinct_versions(
                batch.join(taken.select("object_key", "landed_at"),
                           ["object_key", "landed_at"], "left_semi"))
            self.tables.write("files", O.log_files(arrived), batch_id)
            self.tables.write("bad_keys", O.bad_key_files(arrived), batch_id)
        settings = self.outputs.stats
        if self.outputs.messages or (settings and settings.name == STANDARD.name):
            # Lines of versions that are not first landings are dropped by a join
            # with the small table of taken keys, so file content is never shuffled.
            lines = once_per_copy(parse_lines(batch.select("object_key", "landed_at", "content"))
                                  .join(taken, ["object_key", "landed_at"]))
            self.tables.write("quarantine", records.invalid_lines(lines), batch_id)
            if self.outputs.messages:
                self.tables.write("messages", records.log_messages(lines), batch_id)
        if self.accumulator is not None:
            self.accumulator.apply(per_arrival_counts(batch, taken, settings), batch_id)
        if self.outputs.messages:
            self.tables.finish_run(batch_id)

    # -- running

    def run(self, tables_dir: str, max_files_per_trigger: int | None = None,
            max_bytes_per_trigger: int = BATCH_BYTES) -> None:
        """Process every file that has landed, then stop (``availableNow``)."""
        self.run_source(stream_table(self.spark, tables_dir, LOG_OBJECTS, max_files_per_trigger, max_bytes_per_trigger))

    def run_source(self, source: DataFrame) -> None:
        """Process a stream of object rows (``object_key, landed_at, content`` and
        optionally ``size_bytes, meta_app``), for example raw files as they land
        (``logscope.sources.raw_files.stream_new_files``)."""
        query = (source.writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # -- results

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        return self.tables.read(name, schema)

    def files(self) -> DataFrame:
        return self.table("files", FILES_SCHEMA)

    def bad_keys(self) -> DataFrame:
        return self.table("bad_keys", BAD_KEY_SCHEMA)

    def messages(self) -> DataFrame:
        return self.table("messages", MESSAGE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.table("quarantine", INVALID_SCHEMA)

    def stats(self) -> DataFrame:
        return self.table("stats", STATS_SCHEMA)

    def watermark_ms(self) -> int | None:
        """The watermark after the last arrival; null before the first event line."""
        latest = self.table("progress", PROGRESS_SCHEMA).agg(F.max("max_ms")).first()[0]
        return None if latest is None else latest - self.outputs.stats.delay_seconds * 1000

    def marked(self) -> DataFrame:
        """Per-arrival counts with their watermark and late flag."""
        return self.table("marked", MARKED_SCHEMA)

    def late(self) -> DataFrame:
        return self.marked().where(F.col("late")).drop("late")

    def kept(self) -> DataFrame:
        return self.marked().where(~F.col("late")).drop("late")
