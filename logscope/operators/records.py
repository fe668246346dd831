"""Typed records and their JSON wire forms, audit entries and printouts.

- File records ``(app, content)`` travel on the file topic as JSON objects.
- Message records ``(timestamp, logType, message)`` are parsed event lines,
  ``timestamp`` in epoch milliseconds.
- Invalid records ``(message, error)`` are rejected lines with the reason.
- Audit entries ``(stage, level, text)`` log each received record through a
  fixed prefix followed by the record as JSON.

Spark's JSON writer escapes quotes, backslashes and control characters and
keeps other text as is, so every encoding here decodes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.config import FILE_AUDIT, KEY_AUDIT, PRINT_PREFIX, STAT_AUDIT
from logscope.functions.json_codec import decode_records
from logscope.functions.lines import REJECTED_KINDS
from logscope.sources.stat_topic import STAT_FIELDS


def file_json(app: Column, content: Column) -> Column:
    """A file record as a JSON object of ``app`` and ``content``."""
    return F.to_json(F.struct(app.alias("app"), content.alias("content")))


def file_records_json(files: DataFrame) -> DataFrame:
    """``object_key, json`` for file records."""
    return files.select("object_key", file_json(F.col("app"), F.col("content")).alias("json"))


def decode_files(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep, app, content, error`` of file records given as JSON text in ``value``."""
    return decode_records(topic, ("app", "content"), keep=keep)


def decode_messages(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep, timestamp, logType, message, error`` of message records given as JSON text in ``value``."""
    return decode_records(topic, ("logType", "message"), ("timestamp",), keep).select(
        *keep, "timestamp", "logType", "message", "error")


def log_messages(lines: DataFrame) -> DataFrame:
    """Message records of event lines: ``timestamp, logType, message``."""
    return (lines.where(F.col("kind") == "event")
            .select(F.unix_millis(F.col("event_time")).alias("timestamp"),
                    F.col("level").alias("logType"), F.col("message")))


def message_records_json(lines: DataFrame) -> DataFrame:
    """``object_key, line_no, json`` for each event line."""
    record = F.struct(F.unix_millis(F.col("event_time")).alias("timestamp"),
                      F.col("level").alias("logType"), F.col("message"))
    return (lines.where(F.col("kind") == "event")
            .select("object_key", "line_no", F.to_json(record).alias("json")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Quarantine records of rejected lines: ``message, error``."""
    return (lines.where(F.col("kind").isin(*REJECTED_KINDS))
            .select(F.col("line").alias("message"), F.col("kind").alias("error")))


def _audit(df: DataFrame, ids, spec: tuple[str, str, str], record: Column) -> DataFrame:
    stage, level, prefix = spec
    return df.select(*ids, F.lit(stage).alias("stage"), F.lit(level).alias("level"),
                     F.concat(F.lit(prefix), record).alias("text"))


def audit_keys(accepted: DataFrame) -> DataFrame:
    """Audit entries of accepted key records."""
    record = F.to_json(F.struct(F.col("app_id").alias("appId"), F.col("key")))
    return _audit(accepted, ["notice_id"], KEY_AUDIT, record)


def audit_files(fetched_ok: DataFrame) -> DataFrame:
    """Audit entries of fetched file records."""
    return _audit(fetched_ok, ["notice_id"], FILE_AUDIT, file_json(F.col("app"), F.col("content")))


def audit_stats(decoded: DataFrame) -> DataFrame:
    """Audit entries of decoded statistics records."""
    record = F.to_json(F.struct(*[F.col(f) for f in STAT_FIELDS]))
    return _audit(decoded, ["topic_partition", "topic_offset"], STAT_AUDIT, record)


def printed_content(fetched_ok: DataFrame) -> DataFrame:
    """Each fetched file's content after the printer's prefix."""
    return fetched_ok.select("notice_id",
                             F.concat(F.lit(PRINT_PREFIX), F.col("content")).alias("text"))
