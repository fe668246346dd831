"""Alerts joined with the mail transport's reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_KEYS = ("app", "windowstart", "windowend")


def delivery_attempts(reports: DataFrame) -> DataFrame:
    """One row per alerted window and message: when it was first reported, and its last outcome.

    Reports may come repeatedly and late, so the last outcome is the one that occurred
    last, of equally late ones that with the largest ``report_id``. Reports without the
    tags of a window are left out. Attempts of a window are numbered from 1.
    """
    last = F.max(F.struct("occurred_at", "report_id", "outcome", "detail"))
    attempts = (reports.dropna(subset=[*WINDOW_KEYS, "message_id"]).groupBy(*WINDOW_KEYS, "message_id")
                .agg(F.min("occurred_at").alias("first_at"), last.alias("last")))
    window = Window.partitionBy(*WINDOW_KEYS)
    return attempts.select(
        *WINDOW_KEYS, "message_id",
        F.row_number().over(window.orderBy("first_at", "message_id")).cast("long").alias("attempt_no"), "first_at",
        F.col("last.outcome").alias("outcome"), F.col("last.occurred_at").alias("outcome_at"), F.col("last.detail").alias("detail"),
        F.max(F.col("last.outcome") == "delivered").over(window).alias("delivered"))


def delivery_log(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Every outbox row with each attempt to deliver it, or with nulls if there was none.

    ``delivered`` tells whether any attempt reached the recipient.
    """
    joined = alerts.join(delivery_attempts(reports), list(WINDOW_KEYS), "left")
    return joined.select("alert_id", *WINDOW_KEYS, "numLogs", "numErrors", "message_id", "attempt_no", "first_at",
                         "outcome", "outcome_at", "detail", F.coalesce("delivered", F.lit(False)).alias("delivered"))
