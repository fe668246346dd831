"""Corrections of the window statistics that the stream published.

The stream drops late lines and reads a rewritten file only once. The batch statistics
count both, so wherever the two differ, the batch numbers are published as a correction,
and a window that turns out to be over the threshold raises its alert after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import DEFAULT_ALERTS, STANDARD, AlertSettings
from logscope.operators.stats import log_stats
from logscope.sources.tables import LOG_OBJECTS, read_table
from logscope.streaming.alerts_stream import AlertStage, Transport
from logscope.streaming.log_stream import STATS_SCHEMA, LogObjectStream, Outputs
from logscope.streaming.storage import BatchTables, latest_per_key, new_work_dir

WINDOW = ["app", "windowstart", "windowend"]
VALUES = ["numLogs", "numErrors", "flagErrors"]


def corrections(published: DataFrame, final: DataFrame) -> DataFrame:
    """Windows whose counts differ, with the final and the published (``old_``) values.

    A window that one side lacks has zeros there. ``new_alert`` marks windows that are
    flagged now and weren't before.
    """
    old = published.select(*WINDOW, F.col("numLogs").alias("old_logs"), F.col("numErrors").alias("old_errors"),
                           F.col("flagErrors").alias("old_flag"))
    counts = [*VALUES, "old_logs", "old_errors", "old_flag"]
    return (final.join(old, WINDOW, "full_outer")
            .select("app", "windowstart", "windowend", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .where("numLogs != old_logs or numErrors != old_errors")
            .withColumn("new_alert", F.expr("flagErrors = 1 and old_flag = 0")))


class CorrectionTopic:
    """Corrections published so far, in the form of statistics records, and their alerts."""

    def __init__(self, spark: SparkSession, folder: str, alerts: AlertSettings = DEFAULT_ALERTS,
                 transport: Transport | None = None):
        self.tables = BatchTables(spark, f"{folder}/topic")
        self.alerts = AlertStage(spark, f"{folder}/alerts", alerts, transport)

    def publish(self, streamed: DataFrame, final: DataFrame) -> bool:
        """Publish what differs from the last published values; tells whether anything did.

        A run that breaks off is replaced by the next one, its alerts included.
        """
        run_id = self.tables.next_run()
        history = self.tables.read_with_batch("stats", STATS_SCHEMA, before=run_id)
        known = latest_per_key(history.unionByName(streamed.withColumn("batch_id", F.lit(-1).cast("long"))), WINDOW, VALUES)
        self.tables.write("changes", corrections(known, final), run_id)
        changes = self.tables.read_batch("changes", corrections(known, final).schema, run_id)
        if changes.isEmpty():
            return False
        self.tables.write("stats", changes.select(*STATS_SCHEMA.fieldNames()), run_id)
        self.alerts.append(changes.where("new_alert"), run_id)
        self.tables.finish_run(run_id)
        return True

    def read(self) -> DataFrame:
        return self.tables.read("stats", STATS_SCHEMA, before=self.tables.next_run())


def stat_corrections(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the statistics stream, then correct the windows it has closed."""
    work = work_dir or new_work_dir(spark, "stat_corrections")
    stream = LogObjectStream(spark, f"{work}/stream", Outputs(stats=STANDARD))
    stream.run(tables_dir)
    watermark = stream.watermark_ms()
    closed = F.lit(False) if watermark is None else F.col("windowend") * 1000 <= watermark
    # Stored once, as it is compared twice.
    release = BatchTables(spark, f"{work}/final")
    release.write("stats", log_stats(read_table(spark, tables_dir, LOG_OBJECTS)).where(closed), 0)
    final = release.read_batch("stats", STATS_SCHEMA, 0)
    CorrectionTopic(spark, work).publish(stream.stats(), final)
    return corrections(stream.stats(), final)
