"""Stored log objects: versions, current objects and first landings.

``log_objects`` holds one row per landing of a file. A key may land more
than once (a cut-off upload, then the complete one), and a row may be
stored twice as an exact copy. Jobs pick one version per key:

- the current version: the latest ``landed_at`` (batch statistics);
- the first landing: the earliest ``landed_at`` (streams take a key once).

Two strategies keep the file content off the shuffle where possible:

- ``current_versions`` and ``first_versions`` read only ``object_key`` and
  ``landed_at`` (column pruning keeps ``content`` unread) and count the
  copies of the chosen version. Aggregating jobs parse every stored version
  in place, pre-aggregate per version, and then keep the chosen version's
  pre-aggregates divided by its copy count, so only small aggregates are
  shuffled.
- ``current_objects`` and ``first_objects`` return whole rows for jobs that
  emit lines or content. The keys stored more than once are listed from
  ``object_key`` and ``landed_at`` alone. Rows of all other keys pass an
  anti-join with that short list; Spark broadcasts it while it is small, and
  their content then stays where it was read. Only the chosen version's
  copies are ranked. Where the list outgrows a broadcast, store the table
  bucketed by ``object_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.keys import app_from_key, log_date_from_key


def object_versions(log_objects: DataFrame) -> DataFrame:
    """One row per stored version: ``object_key, landed_at, copies``."""
    return (log_objects.select("object_key", "landed_at")
            .groupBy("object_key", "landed_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def _chosen_versions(log_objects: DataFrame, latest: bool) -> DataFrame:
    pick = F.max if latest else F.min
    return (object_versions(log_objects)
            .groupBy("object_key")
            .agg(pick(F.struct("landed_at", "copies")).alias("v"))
            .select("object_key", "v.landed_at", "v.copies"))


def current_versions(log_objects: DataFrame) -> DataFrame:
    """Per key, the latest ``landed_at`` and how many copies of it are stored."""
    return _chosen_versions(log_objects, latest=True)


def first_versions(log_objects: DataFrame) -> DataFrame:
    """Per key, the earliest ``landed_at`` and how many copies of it are stored."""
    return _chosen_versions(log_objects, latest=False)


def repeated_keys(log_objects: DataFrame, latest: bool = True) -> DataFrame:
    """``object_key, landed_at`` of the chosen version of each key that is stored more than once."""
    pick = F.max if latest else F.min
    return (object_versions(log_objects).groupBy("object_key")
            .agg(pick("landed_at").alias("landed_at"), F.sum("copies").alias("rows"))
            .where("rows > 1").select("object_key", "landed_at"))


def _one_row_per_key(log_objects: DataFrame, latest: bool, repeated: DataFrame | None = None) -> DataFrame:
    if repeated is None:
        repeated = repeated_keys(log_objects, latest)
    once = log_objects.join(repeated.select("object_key"), "object_key", "left_anti")
    w = Window.partitionBy("object_key").orderBy("landed_at")
    chosen = (log_objects.join(repeated, ["object_key", "landed_at"], "left_semi")
              .withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))
    return once.unionByName(chosen)


def current_objects(log_objects: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Whole rows of each key's latest version, copies counted once.

    ``repeated`` may give the stored ``repeated_keys``. Spark then knows that they are few
    before it starts, and moves no content of a large store.
    """
    return _one_row_per_key(log_objects, True, repeated)


def first_objects(log_objects: DataFrame) -> DataFrame:
    """Whole rows of each key's first landing, copies counted once."""
    return _one_row_per_key(log_objects, latest=False)


def distinct_versions(log_objects: DataFrame) -> DataFrame:
    """Whole rows, one per ``(object_key, landed_at)``."""
    w = Window.partitionBy("object_key", "landed_at").orderBy(F.col("size_bytes"))
    return (log_objects.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def every_version(log_objects: DataFrame) -> DataFrame:
    """Whole rows, one per ``(object_key, landed_at)``; only rows stored more than once are moved."""
    repeated = object_versions(log_objects).where("copies > 1").select("object_key", "landed_at")
    once = log_objects.join(repeated, ["object_key", "landed_at"], "left_anti")
    return once.unionByName(distinct_versions(log_objects.join(repeated, ["object_key", "landed_at"], "left_semi")))


def with_key_fields(objects: DataFrame) -> DataFrame:
    """Add ``app`` and ``log_date`` derived from the object key."""
    return objects.withColumns({
        "app": app_from_key(F.col("object_key")),
        "log_date": log_date_from_key(F.col("object_key")),
    })


def log_files(current: DataFrame) -> DataFrame:
    """File records: current objects whose key names an application."""
    return (current.select("object_key", app_from_key(F.col("object_key")).alias("app"),
                           "landed_at", "content")
            .where(F.col("app").isNotNull()))


def bad_key_files(current: DataFrame) -> DataFrame:
    """Objects whose key names no application, with reason ``bad_key``."""
    return (current.where(app_from_key(F.col("object_key")).isNull())
            .select("object_key", "landed_at", F.lit("bad_key").alias("reason")))
