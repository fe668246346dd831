"""Notice-driven fetch: each accepted notice reads the announced file.

A notice fetches the version of its key that the store held when the notice
was received: the latest landing at or before ``received_at``. A key
announced n times is fetched n times. Status is ``ok``, ``missing`` (nothing
had landed under that exact key) or ``bad_key`` (the key names no
application; content is still given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.keys import app_from_key, log_date_from_key
from logscope.operators.asof import latest_at_or_before
from logscope.sources.objects import distinct_versions, object_versions

FETCH_COLUMNS = ("notice_id", "key", "app", "landed_at", "content", "status")


def prune_to_announced_days(accepted: DataFrame, log_objects: DataFrame, day_column: str) -> DataFrame:
    """Keep the store partitions of the days the accepted keys name.

    For a store partitioned by the day its keys name (``day_column``, null
    for keys that name none), this turns into partition pruning: a batch of
    notices reads only the days it announces. The list of days is small,
    one value per distinct day.
    """
    day = log_date_from_key(F.col("key"))
    days = [r[0] for r in accepted.select(day.alias("d")).where(F.col("d").isNotNull())
            .distinct().collect()]
    return log_objects.where(F.col(day_column).isNull() | F.col(day_column).isin(days))


def fetch_announced(accepted: DataFrame, log_objects: DataFrame, bucket_seconds: int = 3600,
                    store_day_column: str | None = None) -> DataFrame:
    """``notice_id, key, app, landed_at, content, status`` (+ ``received_at``).

    ``store_day_column`` names the partition column of a store laid out by
    the day its keys name; the fetch then reads only the announced days.
    """
    if store_day_column:
        log_objects = prune_to_announced_days(accepted, log_objects, store_day_column)
    # Versions of the announced keys only: the store's key column is
    # semi-joined with the notices' keys before the versions are aggregated.
    announced = accepted.select(F.col("key").alias("object_key")).distinct()
    versions = (object_versions(log_objects.join(announced, "object_key", "left_semi"))
                .select(F.col("object_key").alias("key"), F.col("landed_at")))
    resolved = latest_at_or_before(
        accepted.select("notice_id", "received_at", "key"), versions,
        key="key", probe_time="received_at", version_time="landed_at", out="landed_at",
        bucket_seconds=bucket_seconds,
    )
    # Only the versions some notice resolved to are read, and copies of a
    # version are reduced to one row before the join.
    wanted = resolved.select(F.col("key").alias("object_key"), "landed_at").where(
        F.col("landed_at").isNotNull()).distinct()
    stored = distinct_versions(
        log_objects.select("object_key", "landed_at", "size_bytes", "content")
        .join(wanted, ["object_key", "landed_at"], "left_semi"))
    stored = stored.select(F.col("object_key").alias("key"), "landed_at", "content")
    fetched = resolved.join(stored, ["key", "landed_at"], "left")
    app = app_from_key(F.col("key"))
    status = (F.when(F.col("landed_at").isNull(), F.lit("missing"))
              .when(app.isNull(), F.lit("bad_key"))
              .otherwise(F.lit("ok")))
    return fetched.select("notice_id", "key", app.alias("app"), "landed_at", "content",
                          status.alias("status"), "received_at")
