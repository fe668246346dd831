"""Window statistics: lines and problem lines per application and window.

The result has the columns of a statistics record::

    app STRING, windowstart BIGINT, windowend BIGINT,
    numLogs BIGINT, numErrors BIGINT, flagErrors BIGINT

Windows are epoch-aligned and half-open; bounds are epoch seconds. A window
is flagged when its problem lines exceed the threshold.

Batch statistics over stored objects are computed without shuffling file
content: every stored version is parsed where it was read and reduced to
per-version, per-window counts (a partial aggregate before the exchange),
then only the current version's counts are kept, divided by its number of
identical copies, and summed per application and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.config import COMPAT, STANDARD, StatsSettings
from logscope.functions.lines import window_start_seconds
from logscope.operators.parse import compat_lines, parse_lines
from logscope.sources.objects import current_versions

STATS_COLUMNS = ("app", "windowstart", "windowend", "numLogs", "numErrors", "flagErrors")
VERSION_KEYS = ("object_key", "landed_at")


def flag(num_errors, threshold: int):
    return (num_errors > F.lit(threshold)).cast("long")


def finish(counts: DataFrame, settings: StatsSettings) -> DataFrame:
    """Add window end and flag to ``app, windowstart, numLogs, numErrors``."""
    return counts.select(
        "app",
        F.col("windowstart").cast("long").alias("windowstart"),
        (F.col("windowstart") + settings.window_seconds).cast("long").alias("windowend"),
        F.col("numLogs").cast("long").alias("numLogs"),
        F.col("numErrors").cast("long").alias("numErrors"),
        flag(F.col("numErrors"), settings.threshold).alias("flagErrors"),
    )


def event_window(lines: DataFrame, settings: StatsSettings) -> DataFrame:
    """Event lines with their ``windowstart`` and a problem indicator."""
    return lines.where(F.col("kind") == "event").withColumns({
        "windowstart": window_start_seconds(F.unix_millis(F.col("event_time")),
                                            settings.window_seconds),
        "is_problem": F.col("level").isin(*settings.problem_levels),
    })


def version_window_counts(objects: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """Per stored version, application and window: event and problem lines.

    Also carries the earliest and latest event time of the group, which
    lateness accounting needs.
    """
    events = event_window(parse_lines(objects.select("object_key", "landed_at", "content")),
                          settings)
    return (events.groupBy(*VERSION_KEYS, "app", "windowstart")
            .agg(F.count(F.lit(1)).alias("numLogs"),
                 F.count_if(F.col("is_problem")).alias("numErrors"),
                 F.min("event_time").alias("min_event_time"),
                 F.max("event_time").alias("max_event_time")))


def compat_version_window_counts(objects: DataFrame, settings: StatsSettings = COMPAT) -> DataFrame:
    """Per stored version, application and window of the day: compat counts."""
    lines = compat_lines(objects.select("object_key", "landed_at", "content"))
    kept = lines.where(F.col("app").isNotNull() & F.col("second").isNotNull())
    width = settings.window_seconds
    return (kept.withColumn("windowstart", F.floor(F.col("second") / width).cast("long") * width)
            .groupBy(*VERSION_KEYS, "app", "windowstart")
            .agg(F.count("message").alias("numLogs"),
                 F.count_if(F.col("level").isin(*settings.problem_levels)).alias("numErrors"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("second").alias("min_second"),
                 F.max("second").alias("max_second")))


def keep_versions(per_version: DataFrame, versions: DataFrame, count_columns) -> DataFrame:
    """Keep the pre-aggregates of the chosen versions, each counted once.

    ``versions`` has ``object_key, landed_at, copies``; counts of a version
    stored as ``copies`` identical rows are divided back to one copy.
    """
    joined = per_version.join(versions, list(VERSION_KEYS), "inner")
    return joined.withColumns(
        {c: F.expr(f"`{c}` div copies") for c in count_columns}
    ).drop("copies")


def sum_windows(per_version: DataFrame, settings: StatsSettings) -> DataFrame:
    counts = (per_version.groupBy("app", "windowstart")
              .agg(F.sum("numLogs").alias("numLogs"), F.sum("numErrors").alias("numErrors")))
    return finish(counts, settings)


def log_stats(log_objects: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """Window statistics over each key's current version (standard rules)."""
    per_version = version_window_counts(log_objects, settings)
    current = keep_versions(per_version, current_versions(log_objects), ("numLogs", "numErrors"))
    return sum_windows(current, settings)


def log_stats_compat(log_objects: DataFrame, settings: StatsSettings = COMPAT) -> DataFrame:
    """Window statistics with the counting rules of the original job."""
    per_version = compat_version_window_counts(log_objects, settings)
    current = keep_versions(per_version, current_versions(log_objects), ("numLogs", "numErrors"))
    return sum_windows(current, settings)


def stats_of_lines(lines: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """Window statistics of already chosen, parsed lines (any kinds)."""
    events = event_window(lines, settings)
    counts = (events.groupBy("app", "windowstart")
              .agg(F.count(F.lit(1)).alias("numLogs"),
                   F.count_if(F.col("is_problem")).alias("numErrors")))
    return finish(counts, settings)
