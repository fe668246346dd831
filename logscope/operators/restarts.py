"""Process starts, and an application's warnings and errors on both sides of each.

Lines aren't paired with starts. Each start asks for the number of event lines before
three instants: a span earlier, the start, and a span later. Those numbers are running
totals, taken over whole minutes first and within the minute after that, so no task sorts
more than a minute of one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.config import STANDARD, StatsSettings
from logscope.functions import lines as L
from logscope.operators.parse import parse_lines
from logscope.sources.objects import current_objects

MINUTE_MS = 60_000


def process_starts(objects: DataFrame) -> DataFrame:
    """``object_key, line_no, app, started_ms`` of each header line that holds a valid time."""
    headers = parse_lines(objects.where(F.col("content").contains(L.HEADER_MARKER))).where("kind = 'header'")
    tokens = F.split("line", " ", -1)
    time = F.get(tokens, 0)
    day_ms = F.unix_date("log_date").cast("long") * 86_400_000
    started = F.when(L.is_valid_time(time) & (F.get(tokens, 1) == L.HEADER_MARKER), day_ms + L.millis_of_day(time))
    return headers.select("object_key", "line_no", "app", started.alias("started_ms")).where("started_ms is not null")


def restart_impact(log_objects: DataFrame, span_seconds: int = 3600, settings: StatsSettings = STANDARD) -> DataFrame:
    """Per process start, the application's event and problem lines in the span before and after it.

    A line at the very instant of the start counts as after it.
    """
    objects = current_objects(log_objects.select("object_key", "landed_at", "content"))
    counted = (parse_lines(objects).where("kind = 'event'")
               .groupBy("app", F.unix_millis("event_time").alias("at"))
               .agg(F.count(F.lit(1)).alias("logs"), F.count_if(F.col("level").isin(*settings.problem_levels)).alias("errors")))
    span = span_seconds * 1000
    edges = F.array(*[F.struct(F.lit(side).alias("side"), (F.col("started_ms") + side * span).alias("at")) for side in (-1, 0, 1)])
    asked = process_starts(objects).select("object_key", "line_no", "app", F.inline(edges))

    rows = (counted.unionByName(asked, allowMissingColumns=True)
            .withColumn("minute", F.floor(F.col("at") / MINUTE_MS)))
    earlier_minutes = Window.partitionBy("app").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("app", "minute").agg(F.sum("logs").alias("logs"), F.sum("errors").alias("errors"))
               .select("app", "minute", F.sum("logs").over(earlier_minutes).alias("minutes_logs"),
                       F.sum("errors").over(earlier_minutes).alias("minutes_errors")))
    earlier = Window.partitionBy("app", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    answers = (rows.withColumns({"logs": F.sum("logs").over(earlier), "errors": F.sum("errors").over(earlier)})
               .where("side is not null").join(minutes, ["app", "minute"]))

    def total(name: str, side: int):
        until = F.coalesce(name, F.lit(0)) + F.coalesce(f"minutes_{name}", F.lit(0))
        return F.sum(F.when(F.col("side") == side, until))
    return (answers.groupBy("object_key", "line_no", "app")
            .agg(F.timestamp_millis(F.max(F.when(F.col("side") == 0, F.col("at")))).alias("started_at"),
                 (total("logs", 0) - total("logs", -1)).alias("logs_before"),
                 (total("errors", 0) - total("errors", -1)).alias("errors_before"),
                 (total("logs", 1) - total("logs", 0)).alias("logs_after"),
                 (total("errors", 1) - total("errors", 0)).alias("errors_after")))
