"""Alert e-mail rows built from window statistics.

An alert row carries the statistics, the sender and recipient, subject,
charset and an HTML body. ``alert_id`` is a digest of an injective JSON
encoding of ``(app, windowstart, windowend)``, so it is equal for two rows
exactly when they describe the same window. A transport can use it to ignore
replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.config import DEFAULT_ALERTS, AlertSettings

OUTBOX_COLUMNS = (
    "alert_id", "app", "windowstart", "windowend", "numLogs", "numErrors",
    "sender", "recipient", "subject", "charset", "body",
)


def html_escape(text: Column) -> Column:
    """Replace ``&``, ``<`` and ``>`` by their HTML entities."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.replace(text, F.lit("<"), F.lit("&lt;"))
    return F.replace(text, F.lit(">"), F.lit("&gt;"))


def alert_id(app: Column, windowstart: Column, windowend: Column) -> Column:
    encoded = F.to_json(F.struct(app.alias("app"), windowstart.cast("long").alias("start"),
                                 windowend.cast("long").alias("end")))
    return F.sha2(encoded, 256)


def alert_body(stats: DataFrame, settings: AlertSettings = DEFAULT_ALERTS) -> Column:
    return F.format_string(
        settings.body_template,
        F.col("numErrors"), F.col("numLogs"), html_escape(F.col("app")),
        F.col("windowstart"), F.col("windowend"),
    )


def outbox_rows(stats: DataFrame, settings: AlertSettings = DEFAULT_ALERTS) -> DataFrame:
    """Alert rows for every statistics row given, flagged or not.

    Callers choose which rows alert (usually ``flagErrors == 1``).
    """
    return stats.select(
        alert_id(F.col("app"), F.col("windowstart"), F.col("windowend")).alias("alert_id"),
        F.col("app"),
        F.col("windowstart").cast("long").alias("windowstart"),
        F.col("windowend").cast("long").alias("windowend"),
        F.col("numLogs").cast("long").alias("numLogs"),
        F.col("numErrors").cast("long").alias("numErrors"),
        F.lit(settings.address).alias("sender"),
        F.lit(settings.address).alias("recipient"),
        F.lit(settings.subject).alias("subject"),
        F.lit(settings.charset).alias("charset"),
        alert_body(stats, settings).alias("body"),
    )
