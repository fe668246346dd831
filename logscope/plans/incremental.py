"""A stored statistics table kept current by merging newly landed files.

Each run takes the objects that landed after the previous run's cutoff and
up to its own, and updates the stored table keyed by ``(app, windowstart)``:

- every new version is parsed and reduced to per-key, per-window counts (its
  contribution, written to ``contributions`` under the run's id);
- a key that lands again retracts the contribution of its earlier version,
  read back from the contribution history of that key only;
- the signed deltas are summed per window and added to the window's last
  stored counts, read back only for the windows changed, from their day
  partitions; the new counts of those windows alone are written (``stats``
  under the run's id, by day), so a run costs what it touches. The table is
  the latest counts per window; windows at zero are left out and flags are
  recomputed on read;
- the cutoff of every run is recorded in ``runs``.

A run with no new rows records its cutoff and changes nothing. Every run
writes only folders named by its own run id, so a failed run can be
repeated. However the rows are divided among runs, the final table equals
the batch statistics over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import STANDARD, StatsSettings
from logscope.functions.keys import log_date_from_key
from logscope.operators.stats import finish, keep_versions, version_window_counts
from logscope.sources.objects import current_versions
from logscope.sources.tables import LOG_OBJECTS, read_table
from logscope.streaming.storage import BatchTables, latest_per_key, new_work_dir

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("cutoff", T.TimestampType()),
])
CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
])
CONTRIBUTIONS_BY_DAY = T.StructType(list(CONTRIBUTION_SCHEMA.fields)
                                    + [T.StructField("key_day", T.DateType())])
VERSIONS_BY_DAY = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("key_day", T.DateType()),
])
STATS_BY_DAY = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
    T.StructField("day", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("windowstart", T.LongType()),
    T.StructField("numLogs", T.LongType()),
    T.StructField("numErrors", T.LongType()),
])


def _day(windowstart):
    return F.floor(windowstart / 86400).cast("long")


class IncrementalStats:
    """A statistics table in ``store_dir`` kept current by runs over new landings."""

    def __init__(self, spark: SparkSession, store_dir: str, settings: StatsSettings = STANDARD):
        self.spark = spark
        self.tables = BatchTables(spark, store_dir)
        self.settings = settings

    def _last_run(self):
        return self.tables.read("runs", RUNS_SCHEMA).orderBy(F.desc("run_id")).first()

    def run(self, log_objects: DataFrame, cutoff: dt.datetime) -> int:
        """Merge the objects landed after the last cutoff and up to ``cutoff``."""
        last = self._last_run()
        run_id = last.run_id + 1 if last else 0
        previous_cutoff = last.cutoff if last else None

        window = F.col("landed_at") <= F.lit(cutoff)
        if previous_cutoff is not None:
            window = window & (F.col("landed_at") > F.lit(previous_cutoff))
        new = log_objects.where(window)
        if new.select("landed_at").limit(1).count() > 0:
            self._merge(new, run_id)
        record = self.spark.createDataFrame([(run_id, cutoff)], RUNS_SCHEMA)
        self.tables.write("runs", record.coalesce(1), run_id)
        return run_id

    def _merge(self, new: DataFrame, run_id: int) -> None:
        versions = current_versions(new)
        added = keep_versions(version_window_counts(new, self.settings), versions,
                              ("numLogs", "numErrors"))
        key_day = log_date_from_key(F.col("object_key"))
        self.tables.write("contributions", added.select(*CONTRIBUTION_SCHEMA.fieldNames())
                          .withColumn("key_day", key_day), run_id, partition_by=("key_day",))

        # A version without event lines contributes nothing but still replaces the
        # one before it, so every version taken is recorded.
        self.tables.write("versions", versions.select("object_key", "landed_at").withColumn("key_day", key_day),
                          run_id, partition_by=("key_day",))

        # Earlier contributions of the rewritten keys, read from the day
        # partitions those keys name (all versions of a key share its day).
        touched = versions.select("object_key")
        key_days = [r[0] for r in touched.select(key_day).where(key_day.isNotNull()).distinct().collect()]

        def earlier(table: str, schema: T.StructType) -> DataFrame:
            rows = self.tables.read(table, schema, before=run_id)
            days = F.col("key_day").isNull() | F.col("key_day").isin(key_days)
            return rows.where(days).join(touched, "object_key", "left_semi").drop("key_day")
        old = earlier("contributions", CONTRIBUTIONS_BY_DAY)
        latest = earlier("versions", VERSIONS_BY_DAY).groupBy("object_key").agg(F.max("landed_at").alias("landed_at"))
        retracted = old.join(latest, ["object_key", "landed_at"], "left_semi")

        added_back = self.tables.read_batch("contributions", CONTRIBUTIONS_BY_DAY, run_id)
        deltas = added_back.select("app", "windowstart", "numLogs", "numErrors").unionByName(
            retracted.select("app", "windowstart", (-F.col("numLogs")).alias("numLogs"),
                             (-F.col("numErrors")).alias("numErrors")))
        changes = (deltas.groupBy("app", "windowstart")
                   .agg(F.sum("numLogs").alias("dLogs"), F.sum("numErrors").alias("dErrors")))
        days = [r[0] for r in changes.select(_day(F.col("windowstart"))).distinct().collect()]
        history = (self.tables.read_with_batch("stats", STATS_BY_DAY, before=run_id)
                   .where(F.col("day").isin(days))
                   .join(changes.select("app", "windowstart"), ["app", "windowstart"], "left_semi"))
        previous = latest_per_key(history, ["app", "windowstart"], ["numLogs", "numErrors"])
        updated = (changes.join(previous, ["app", "windowstart"], "left")
                   .select("app", "windowstart",
                           (F.coalesce("numLogs", F.lit(0)) + F.col("dLogs")).cast("long").alias("numLogs"),
                           (F.coalesce("numErrors", F.lit(0)) + F.col("dErrors")).cast("long").alias("numErrors"),
                           _day(F.col("windowstart")).alias("day")))
        # Only the windows this run changed are written; a window whose count
        # drops to zero is written with zero and left out of the table.
        self.tables.write("stats", updated, run_id, partition_by=("day",))

    def stats(self) -> DataFrame:
        """The stored statistics table: per window, the counts written last."""
        latest = latest_per_key(self.tables.read_with_batch("stats", STATS_BY_DAY),
                                ["app", "windowstart"], ["numLogs", "numErrors"])
        return finish(latest.where(F.col("numLogs") > 0), self.settings)

    def cutoffs(self) -> DataFrame:
        return self.tables.read("runs", RUNS_SCHEMA)


def incremental_log_stats(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Keep a statistics table current over ``runs`` runs spanning all landings,
    then a run with nothing new; return the stored table."""
    objects = read_table(spark, tables_dir, LOG_OBJECTS)
    bounds = objects.agg(F.min("landed_at"), F.max("landed_at")).first()
    store = IncrementalStats(spark, new_work_dir(spark, "incremental_log_stats"))
    if bounds[0] is not None:
        first, last = bounds
        for i in range(1, runs + 1):
            store.run(objects, first + (last - first) * i / runs)
        store.run(objects, last)
    return store.stats()
