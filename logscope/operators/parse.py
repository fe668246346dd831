"""Split log content into classified lines.

``parse_lines`` applies the standard rules (see ``logscope.functions.lines``)
to any DataFrame of objects with ``object_key``, ``landed_at`` and
``content``; choosing which versions to parse is the caller's business.
Splitting is a ``posexplode`` of an array built from ``content``, so it runs
in the task that read the object, with no shuffle.

``compat_lines`` applies the rules of the original job: every LF-separated
piece, CR and empty pieces included; pieces equal to the header marker
dropped; fields by position after a split on single spaces; the time of day
on 1970-01-01, truncated to the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions import lines as L
from logscope.functions.keys import app_from_key, log_date_from_key

PARSED_COLUMNS = (
    "object_key", "line_no", "app", "log_date", "kind", "line", "event_time",
    "thread", "level", "logger", "message",
)


def parse_lines(objects: DataFrame) -> DataFrame:
    """One row per line: the columns of ``PARSED_COLUMNS`` plus ``landed_at``."""
    # Key fields are computed once per object, before the lines are exploded.
    keyed = objects.select(
        "object_key", "landed_at", "content",
        app_from_key(F.col("object_key")).alias("app"),
        log_date_from_key(F.col("object_key")).alias("log_date"),
    )
    exploded = keyed.select(
        "object_key", "landed_at", "app", "log_date",
        F.posexplode(L.content_lines(F.col("content"))).alias("pos", "raw"),
    )
    line = L.strip_one_cr(F.col("raw"))
    kind = F.when(F.col("app").isNull() | F.col("log_date").isNull(), F.lit("bad_key")).otherwise(L.line_kind(F.col("line")))
    classified = (exploded
                  .select("object_key", "landed_at", "app", "log_date",
                          (F.col("pos") + 1).cast("long").alias("line_no"), line.alias("line"))
                  .withColumn("kind", kind))
    is_event = F.col("kind") == "event"
    return classified.select(
        "object_key", "landed_at", "line_no", "app", "log_date", "kind", "line",
        F.when(is_event, L.event_time(F.col("line"), F.col("log_date"))).alias("event_time"),
        *[F.when(is_event, L.layout_group(F.col("line"), g)).alias(name)
          for g, name in ((2, "thread"), (3, "level"), (4, "logger"), (5, "message"))],
    )


def compat_lines(objects: DataFrame) -> DataFrame:
    """Lines under the original job's rules.

    Columns: ``object_key, landed_at, app, second, level, message`` where
    ``second`` is the second of the day (null when token 0 is not a valid
    time), ``level`` is token 2 and ``message`` token 5 (null when absent).
    Pieces equal to the header marker are already removed.
    """
    keyed = objects.select(
        "object_key", "landed_at", "content", app_from_key(F.col("object_key")).alias("app"))
    pieces = keyed.select(
        "object_key", "landed_at", "app",
        F.explode(L.raw_pieces(F.col("content"))).alias("piece"),
    ).where(F.col("piece") != L.HEADER_MARKER)
    tokens = F.split(F.col("piece"), " ", -1)
    token0 = F.get(tokens, 0)
    second = F.when(L.is_valid_time(token0), F.floor(L.millis_of_day(token0) / 1000).cast("long"))
    return pieces.select(
        "object_key", "landed_at", "app",
        second.alias("second"),
        F.get(tokens, 2).alias("level"),
        F.get(tokens, 5).alias("message"),
    )
