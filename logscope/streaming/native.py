"""Window statistics with Spark's own event-time watermark.

``NativeWindowStream`` is the straight Structured Streaming form of the
statistics job: stored objects as a file stream, split into lines, a
``withWatermark`` on the event time, a tumbling ``window`` aggregate kept in
Spark's state store, and ``append`` output, so each window is written once
when the watermark passes its end. Every landing is counted once (there is no
first-landing rule). A landing that is stored twice is dropped the second time by
a query in front, as Spark allows one watermark for each of the two tasks. That
query forgets landings an hour older than the newest one, so its state stays small.

Spark advances the watermark once per micro-batch, from the previous
batch's maximum event time, so which lines count as late depends on how
arrivals fall into batches. ``LogObjectStream`` gives the per-arrival answer
instead. This form keeps the lowest latency and all of its state in Spark's
state store. A listener sums the lines dropped as late over all progress updates.
"""

from __future__ import annotations

from collections import Counter
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from logscope.config import COMPAT, STANDARD, StatsSettings
from logscope.operators.parse import compat_lines, parse_lines
from logscope.operators.stats import flag
from logscope.sources.tables import LOG_OBJECTS, stream_table

STATS_SCHEMA = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("windowend", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("flagErrors", T.LongType()),
])


def timed_lines(objects: DataFrame, settings: StatsSettings) -> DataFrame:
    """``app, ts, counts_as_log, is_problem`` for every line with an event time."""
    if settings.name == COMPAT.name:
        lines = compat_lines(objects).where(F.col("app").isNotNull() & F.col("second").isNotNull())
        return lines.select("app", F.timestamp_seconds("second").alias("ts"),
                            F.col("message").isNotNull().alias("counts_as_log"),
                            F.col("level").isin(*settings.problem_levels).alias("is_problem"))
    events = parse_lines(objects).where(F.col("kind") == "event")
    return events.select("app", F.col("event_time").alias("ts"), F.lit(True).alias("counts_as_log"),
                         F.col("level").isin(*settings.problem_levels).alias("is_problem"))


def native_window_stats(objects: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """Streaming (or batch) window statistics with Spark's watermark and window."""
    lines = timed_lines(objects, settings)
    counts = (lines.withWatermark("ts", f"{settings.delay_seconds} seconds")
              .groupBy("app", F.window("ts", f"{settings.window_seconds} seconds"))
              .agg(F.count_if("counts_as_log").alias("numLogs"),
                   F.count_if("is_problem").alias("numErrors")))
    return counts.select(
        "app",
        F.unix_seconds(F.col("window.start")).alias("windowstart"),
        F.unix_seconds(F.col("window.end")).alias("windowend"),
        F.col("numLogs").cast("long").alias("numLogs"),
        F.col("numErrors").cast("long").alias("numErrors"),
        flag(F.col("numErrors"), settings.threshold).alias("flagErrors"),
    )


class LateDrops(StreamingQueryListener):
    """Sums the rows that each query drops as late, over every update of its progress."""

    def __init__(self):
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._changed = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._changed:
            self._dropped[str(event.progress.id)] += sum(
                operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.id))
            self._changed.notify_all()

    def total(self, query_id: str, timeout: float = 60) -> int:
        """The drops of a query that has ended; updates arrive in order and end with its termination."""
        with self._changed:
            if not self._changed.wait_for(lambda: query_id in self._ended, timeout):
                raise TimeoutError(f"no end of query {query_id} was reported")
            return self._dropped[query_id]


class NativeWindowStream:
    """Stored objects as a stream counted with Spark's watermark and window."""

    def __init__(self, spark: SparkSession, work_dir: str, settings: StatsSettings = STANDARD,
                 repeats_within: str = "1 hour"):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.settings = settings
        self.repeats_within = repeats_within
        self.dropped_late = 0

    def _append(self, rows: DataFrame, name: str) -> str:
        """Append a stream's rows to the table ``name`` until the input is used up."""
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{self.work_dir}/{name}")
                 .option("checkpointLocation", f"{self.work_dir}/checkpoint-{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query.id

    def run(self, tables_dir: str, max_files_per_trigger: int | None = None) -> None:
        source = stream_table(self.spark, tables_dir, LOG_OBJECTS, max_files_per_trigger)
        landings = (source.select("object_key", "landed_at", "content").withWatermark("landed_at", self.repeats_within)
                    .dropDuplicatesWithinWatermark(["object_key", "landed_at"]))
        self._append(landings, "landings")
        reader = self.spark.readStream.schema(landings.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        drops = LateDrops()
        self.spark.streams.addListener(drops)
        try:
            counted = self._append(native_window_stats(reader.parquet(f"{self.work_dir}/landings"), self.settings), "stats")
            self.dropped_late += drops.total(counted)
        finally:
            self.spark.streams.removeListener(drops)

    def stats(self) -> DataFrame:
        return self.spark.read.schema(STATS_SCHEMA).parquet(f"{self.work_dir}/stats")
