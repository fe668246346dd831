"""Stack traces: neighbouring lines of a file joined into one record.

The line rules reject a stack trace line by line. Here a head line and the frames
directly below it are one trace, with the time of the last event line before it. Only
files that hold a frame are looked at, and the order of lines matters only within a
file, so no file is compared with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.parse import parse_lines
from logscope.sources.objects import current_objects

FRAME = r"(?s)^[ \t]+at ."


def stack_traces(objects: DataFrame) -> DataFrame:
    """``object_key, line_no, app, exception, thrown_at, seen_at`` of every trace.

    ``line_no`` is the first frame's. A trace needs a head: frames at the start of a
    file, or below a line of another kind, are ignored. ``exception`` is the head up to
    its first colon, without a leading ``Caused by: ``. ``thrown_at`` is the first frame's
    method. ``seen_at`` is null in front of a file's first event line.
    """
    with_frames = objects.where(F.col("content").rlike(r"\n[ \t]+at "))
    # Event lines are needed for their time only.
    lines = parse_lines(with_frames).select(
        "object_key", "line_no", "app", "event_time", F.when(F.col("kind") == "bad_timestamp", F.col("line")).alias("text"))
    in_order = Window.partitionBy("object_key").orderBy("line_no")
    placed = lines.withColumns({
        "head": F.lag("text").over(in_order),
        "seen_at": F.last("event_time", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    first_frames = placed.where(F.col("text").rlike(FRAME) & ~F.col("head").rlike(FRAME))
    return first_frames.select(
        "object_key", "line_no", "app",
        F.substring_index(F.regexp_replace("head", "^Caused by: ", ""), ":", 1).alias("exception"),
        F.substring_index(F.regexp_replace("text", r"^[ \t]+at ", ""), "(", 1).alias("thrown_at"), "seen_at")


def exception_groups(log_objects: DataFrame) -> DataFrame:
    """Traces of current objects per application, exception and throwing method."""
    objects = current_objects(log_objects.select("object_key", "landed_at", "content"))
    return (stack_traces(objects).groupBy("app", "exception", "thrown_at")
            .agg(F.count(F.lit(1)).alias("traces"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")))
