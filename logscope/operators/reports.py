"""Reports built on parsed lines and window statistics.

Reports over lines of current objects use the same pre-aggregation as the
statistics: each stored version is reduced in place to small per-version
groups, and only the current version's groups are kept (see
``logscope.operators.stats``). Reports over statistics work on the
statistics table, which has one row per application and window; per-app
windows are bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.config import STANDARD, StatsSettings
from logscope.functions.keys import app_from_key, log_date_from_key
from logscope.functions.lines import KINDS
from logscope.functions.times import seconds_between, truncate_to_hour, utc_date_of_seconds
from logscope.operators.parse import parse_lines
from logscope.operators.stats import VERSION_KEYS, event_window, keep_versions, log_stats
from logscope.sources.objects import current_versions


def _all_versions(log_objects: DataFrame) -> DataFrame:
    return parse_lines(log_objects.select("object_key", "landed_at", "content"))


# ---------------------------------------------------------------- statistics


def daily_app_summary(stats: DataFrame) -> DataFrame:
    """Per application and UTC day: windows, lines, problems, flagged and worst window."""
    return (stats.groupBy("app", utc_date_of_seconds(F.col("windowstart")).alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("numLogs").cast("long").alias("logs"),
                 F.sum("numErrors").cast("long").alias("errors"),
                 F.count_if(F.col("flagErrors") == 1).alias("flagged_windows"),
                 F.max("numErrors").cast("long").alias("max_window_errors")))


def alert_episodes(stats: DataFrame) -> DataFrame:
    """Merge back-to-back flagged windows of an application into episodes."""
    flagged = stats.where(F.col("flagErrors") == 1)
    by_time = Window.partitionBy("app").orderBy("windowstart")
    starts = flagged.withColumn(
        "_new", F.coalesce(F.lag("windowend").over(by_time) != F.col("windowstart"), F.lit(True))
        .cast("int"))
    numbered = starts.withColumn(
        "_episode", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("app", "_episode")
            .agg(F.min("windowstart").alias("episode_start"),
                 F.max("windowend").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"),
                 F.sum("numErrors").cast("long").alias("errors"),
                 F.sum("numLogs").cast("long").alias("logs"))
            .drop("_episode"))


def unusual_error_rates(stats: DataFrame, baseline_hours: int = 24, factor: int = 3, threshold: int = 10) -> DataFrame:
    """Per application and UTC hour, whether problem lines are far above the application's usual share.

    The usual share is that of the ``baseline_hours`` before. An hour is ``unusual`` with
    more than ``threshold`` problem lines and more than ``factor`` times the expected ones.
    """
    hours = (stats.groupBy("app", F.floor(F.col("windowstart") / 3600).alias("hour"))
             .agg(F.sum("numLogs").cast("long").alias("logs"), F.sum("numErrors").cast("long").alias("errors")))
    before = Window.partitionBy("app").orderBy("hour").rangeBetween(-baseline_hours, -1)
    rated = hours.withColumns({f"base_{name}": F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("logs", "errors")})
    # Compared as products of whole numbers, so that rounding can't decide.
    exact = {name: F.col(name).cast("decimal(15,0)") for name in ("logs", "errors", "base_logs", "base_errors")}
    above = exact["errors"] * exact["base_logs"] > exact["logs"] * exact["base_errors"] * F.lit(factor)
    expected = F.col("logs").cast("double") * F.col("base_errors") / F.nullif("base_logs", F.lit(0))
    return rated.select(
        "app", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "logs", "errors", "base_logs", "base_errors",
        expected.alias("expected"), ((F.col("base_logs") > 0) & (F.col("errors") > threshold) & above).alias("unusual"))


def _per_app_totals(stats: DataFrame, prefix: str) -> DataFrame:
    return stats.groupBy("app").agg(
        F.count(F.lit(1)).alias(f"{prefix}_windows"),
        F.sum("numLogs").cast("long").alias(f"{prefix}_logs"),
        F.sum("numErrors").cast("long").alias(f"{prefix}_errors"),
        F.count_if(F.col("flagErrors") == 1).alias(f"{prefix}_flagged"),
    )


def preset_comparison(standard_stats: DataFrame, compat_stats: DataFrame) -> DataFrame:
    """Per application, totals and alerts under the two counting rules."""
    joined = _per_app_totals(standard_stats, "std").join(
        _per_app_totals(compat_stats, "compat"), "app", "full_outer")
    metrics = [f"{p}_{m}" for p in ("std", "compat") for m in ("windows", "logs", "errors", "flagged")]
    return joined.select("app", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m)
                                  for m in metrics])


# ---------------------------------------------------------------- lines


def level_counts_hourly(log_objects: DataFrame) -> DataFrame:
    """Event lines per application, UTC hour and level (as written)."""
    events = _all_versions(log_objects).where(F.col("kind") == "event")
    per_version = (events.groupBy(*VERSION_KEYS, "app", truncate_to_hour(F.col("event_time"))
                                  .alias("hour_start"), "level")
                   .agg(F.count(F.lit(1)).alias("lines")))
    current = keep_versions(per_version, current_versions(log_objects), ("lines",))
    return (current.groupBy("app", "hour_start", "level")
            .agg(F.sum("lines").cast("long").alias("lines")))


def top_error_messages(log_objects: DataFrame, top: int = 10,
                       levels: tuple[str, ...] = ("WARN", "ERROR")) -> DataFrame:
    """Each application's most frequent warning and error messages.

    Ranked by line count, more first, ties by message in code-point order
    (Spark compares strings as UTF-8 bytes, which orders code points).
    """
    problems = _all_versions(log_objects).where(
        (F.col("kind") == "event") & F.col("level").isin(*levels))
    per_version = (problems.groupBy(*VERSION_KEYS, "app", "message")
                   .agg(F.count(F.lit(1)).alias("lines")))
    current = keep_versions(per_version, current_versions(log_objects), ("lines",))
    counts = current.groupBy("app", "message").agg(F.sum("lines").cast("long").alias("lines"))
    rank = Window.partitionBy("app").orderBy(F.col("lines").desc(), F.col("message").asc())
    return (counts.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= top)
            .select("app", F.col("rank").cast("int").alias("rank"), "message", "lines"))


def error_patterns(log_objects: DataFrame, levels: tuple[str, ...] = ("WARN", "ERROR")) -> DataFrame:
    """Warning and error messages grouped by what stays when numbers and identifiers change.

    In a pattern every run of ASCII letters and digits that holds a digit is one ``#``.
    """
    problems = _all_versions(log_objects).where(
        (F.col("kind") == "event") & F.col("level").isin(*levels))
    span = (F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    per_version = (problems.groupBy(*VERSION_KEYS, "app", "level", "message")
                   .agg(F.count(F.lit(1)).alias("lines"), F.min("event_time").alias("first_seen"),
                        F.max("event_time").alias("last_seen")))
    current = keep_versions(per_version, current_versions(log_objects), ("lines",))
    messages = current.groupBy("app", "level", "message").agg(F.sum("lines").alias("lines"), *span)
    pattern = F.regexp_replace("message", r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    return (messages.groupBy("app", "level", pattern.alias("pattern"))
            .agg(F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("messages"), *span))


def alert_evidence(log_objects: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """The warning and error lines behind each flagged window, one row per line.

    Lines meet the few flagged windows first and the chosen versions after that, so file
    content is never moved, and lines of quiet windows aren't either while the list of
    flagged ones is small.
    """
    problems = event_window(_all_versions(log_objects), settings).where("is_problem")
    flagged = log_stats(log_objects, settings).where("flagErrors = 1").select("app", "windowstart")
    evidence = problems.join(flagged, ["app", "windowstart"]).join(current_versions(log_objects), list(VERSION_KEYS))
    once = evidence.where("copies = 1").unionByName(
        evidence.where("copies > 1").dropDuplicates(["object_key", "line_no"]))
    return once.select("app", "windowstart", "object_key", "line_no", "event_time", "thread", "level", "logger", "message")


def upload_gaps(log_objects: DataFrame, max_gap_seconds: int = 240) -> DataFrame:
    """Stretches of more than ``max_gap_seconds`` in which an application landed no file.

    An application silent until the table's latest landing has an ``ongoing`` gap.
    Landings are compared within each hour, and only each hour's first and last
    ones across hours, so that a busy application isn't sorted in one task.
    """
    landings = (log_objects.select(app_from_key(F.col("object_key")).alias("app"), "landed_at")
                .where("app is not null").distinct()
                .withColumn("hour", truncate_to_hour(F.col("landed_at"))))
    within = landings.select(
        "app", F.col("landed_at").alias("silent_from"),
        F.lead("landed_at").over(Window.partitionBy("app", "hour").orderBy("landed_at")).alias("silent_until"),
        F.lit(False).alias("ongoing")).where("silent_until is not null")
    following = F.lead("first").over(Window.partitionBy("app").orderBy("hour"))
    latest = log_objects.agg(F.max("landed_at")).scalar()
    between = (landings.groupBy("app", "hour")
               .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("silent_from"))
               .withColumn("next", following)
               .select("app", "silent_from", F.coalesce("next", latest).alias("silent_until"),
                       F.col("next").isNull().alias("ongoing")))
    gap = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return within.unionByName(between).where(gap > max_gap_seconds * 1_000_000)


def file_line_census(log_objects: DataFrame, settings: StatsSettings = STANDARD) -> DataFrame:
    """Per current object: lines of each kind, problem lines and event span."""
    lines = _all_versions(log_objects)
    kind_counts = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    per_version = (lines.groupBy(*VERSION_KEYS)
                   .agg(F.count(F.lit(1)).alias("lines"), *kind_counts,
                        F.count_if((F.col("kind") == "event")
                                   & F.col("level").isin(*settings.problem_levels)).alias("errors"),
                        F.min("event_time").alias("first_event"),
                        F.max("event_time").alias("last_event")))
    counted = ("lines", *KINDS, "errors")
    versions = current_versions(log_objects)
    joined = versions.join(per_version, list(VERSION_KEYS), "left")
    return joined.select(
        "object_key",
        app_from_key(F.col("object_key")).alias("app"),
        log_date_from_key(F.col("object_key")).alias("log_date"),
        "landed_at",
        *[F.coalesce(F.expr(f"`{c}` div copies"), F.lit(0)).cast("long").alias(c) for c in
          ("lines", "blank", "header", "event", "bad_timestamp", "bad_layout", "bad_key", "errors")],
        "first_event", "last_event",
    )


def landing_lag_quantiles(log_objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per application: seconds from a file's last event line to its landing.

    ``p50_lag_s`` and ``p95_lag_s`` come from ``percentile_approx``, a
    mergeable sketch, so a hot application is summarised by partial
    aggregates rather than sorted in one task; with ``accuracy`` 10000 the
    rank error is at most 0.01% of the application's objects.
    """
    events = _all_versions(log_objects).where(F.col("kind") == "event")
    per_version = (events.groupBy(*VERSION_KEYS, "app")
                   .agg(F.max("event_time").alias("last_event")))
    current = keep_versions(per_version, current_versions(log_objects), ())
    lags = current.select("app", seconds_between(F.col("landed_at"), F.col("last_event"))
                          .alias("lag"))
    return (lags.groupBy("app")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("_q"),
                 F.max("lag").alias("max_lag_s"))
            .select("app", "objects",
                    F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"),
                    "max_lag_s"))
