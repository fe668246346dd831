"""Event-time watermarks per arrival, late drops and window closing.

A stream of arrivals (files landing, or fetches of announced files) carries
event lines. The watermark at an arrival is the latest event time among all
earlier arrivals, minus the allowed delay; a line whose window ends at or
before that watermark is dropped as late, and a window is closed (emitted
once) when its end is at or before the watermark after the last arrival seen.

Spark's built-in watermark advances once per micro-batch, so its late drops
would depend on how arrivals are grouped into batches. These functions give
the per-arrival answer for any batching: inside a batch, arrivals are
ordered by arrival time and a running maximum of event times is taken in
two levels (see ``arrival_watermarks``), starting from the maximum carried
over from earlier batches.

Inputs are per-arrival pre-aggregates with the columns:

    arrival_time, app, windowstart, numLogs, numErrors, lines, min_ms, max_ms

where ``lines`` counts the lines that feed the watermark and ``min_ms`` and
``max_ms`` are their earliest and latest event times in epoch milliseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_WINDOW_SCHEMA = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
])


def arrival_watermarks(per_arrival: DataFrame, prior_max_ms: int | None, delay_ms: int,
                       bucket_seconds: int = 60) -> DataFrame:
    """``arrival_time, watermark_ms`` for every arrival time in ``per_arrival``.

    Level 1 takes the maximum per time bucket and carries the maximum of all
    earlier buckets forward with a window over the bucket table, whose size
    is bounded by the time span of the batch, not by its rows. Level 2 takes
    the running maximum of strictly earlier arrivals inside each bucket.
    Arrivals with equal times share one watermark.
    """
    micros = F.unix_micros(F.col("arrival_time"))
    arrivals = (per_arrival.groupBy("arrival_time").agg(F.max("max_ms").alias("_gmax"))
                .withColumn("_b", F.floor(micros / (bucket_seconds * 1_000_000)).cast("long")))
    per_bucket = arrivals.groupBy("_b").agg(F.max("_gmax").alias("_bmax"))
    carry = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    earlier = Window.partitionBy("_b").orderBy("arrival_time").rowsBetween(Window.unboundedPreceding, -1)
    within = arrivals.withColumn("_within", F.max("_gmax").over(earlier))
    prior = F.lit(prior_max_ms).cast("long")
    latest = F.greatest(F.col("_within"), F.col("_carry"), prior)
    return (within.join(carry, "_b", "left")
            .select("arrival_time", (latest - F.lit(delay_ms)).alias("watermark_ms")))


def mark_arrivals(per_arrival: DataFrame, prior_max_ms: int | None, delay_ms: int,
                  window_seconds: int, bucket_seconds: int = 60) -> DataFrame:
    """Per-arrival rows with ``watermark_ms`` and ``late`` (window end at or
    before the watermark at arrival)."""
    marks = arrival_watermarks(per_arrival, prior_max_ms, delay_ms, bucket_seconds)
    window_end_ms = (F.col("windowstart") + window_seconds) * 1000
    return (per_arrival.join(marks, "arrival_time", "left")
            .withColumn("late", F.coalesce(window_end_ms <= F.col("watermark_ms"), F.lit(False))))


@dataclass
class Closing:
    """Windows after a batch: the ones closed now and the ones still open."""

    emitted: DataFrame  # app, windowstart, numLogs, numErrors
    still_open: DataFrame


def close_windows(marked: DataFrame, open_windows: DataFrame, max_ms: int | None,
                  window_seconds: int, delay_ms: int) -> Closing:
    """Add the kept lines to the open windows and close those the watermark passed."""
    deltas = marked.where(~F.col("late")).select("app", "windowstart", "numLogs", "numErrors")
    merged = (open_windows.select("app", "windowstart", "numLogs", "numErrors").unionByName(deltas)
              .groupBy("app", "windowstart")
              .agg(F.sum("numLogs").cast("long").alias("numLogs"),
                   F.sum("numErrors").cast("long").alias("numErrors")))
    if max_ms is None:
        closes = F.lit(False)
    else:
        closes = (F.col("windowstart") + window_seconds) * 1000 <= F.lit(max_ms - delay_ms)
    return Closing(emitted=merged.where(closes), still_open=merged.where(~closes))


def latest_event_ms(per_arrival: DataFrame, prior_max_ms: int | None) -> int | None:
    """Latest event time so far: one scalar aggregate, fetched to decide closing."""
    batch_max = per_arrival.agg(F.max("max_ms")).first()[0]
    maxima = [m for m in (prior_max_ms, batch_max) if m is not None]
    return max(maxima) if maxima else None


def late_arrivals(marked: DataFrame) -> DataFrame:
    """Per file, how far its newest event line was behind the watermark when the file arrived.

    ``behind_ms`` is positive for a newest line older than the watermark, and null where no
    event line had arrived before.
    """
    return (marked.groupBy("object_key", "app", F.col("arrival_time").alias("landed_at"), "watermark_ms")
            .agg(F.max("max_ms").alias("newest_ms"))
            .select("object_key", "app", "landed_at", F.timestamp_millis("newest_ms").alias("newest_event"),
                    F.timestamp_millis("watermark_ms").alias("watermark"),
                    (F.col("watermark_ms") - F.col("newest_ms")).alias("behind_ms")))


def late_line_report(dropped: DataFrame) -> DataFrame:
    """Per application: dropped lines, dropped problem lines, latest arrival
    holding them and how far behind the watermark the oldest one was."""
    behind = F.floor((F.col("watermark_ms") - F.col("min_ms")) / 1000).cast("long")
    return (dropped.groupBy("app")
            .agg(F.sum("numLogs").cast("long").alias("late_lines"),
                 F.sum("numErrors").cast("long").alias("late_errors"),
                 F.max("arrival_time").alias("latest_arrival"),
                 F.max(behind).alias("max_behind_s")))
