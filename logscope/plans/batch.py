"""Batch jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
datasets and returns a lazy DataFrame; nothing is collected or written.
``logscope.plans.published`` holds the jobs that keep their results as stored
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import COMPAT, DEFAULT_ALERTS, STANDARD, AlertSettings
from logscope.functions.alerts import OUTBOX_COLUMNS, outbox_rows
from logscope.operators import catalog, day_logs, deliveries, records, reports, restarts, stats, traces
from logscope.operators.fetch import FETCH_COLUMNS, fetch_announced
from logscope.operators.parse import PARSED_COLUMNS, parse_lines
from logscope.sources import objects as O
from logscope.sources.bucket import notification_keys as _notification_keys
from logscope.sources.notices import accepted_keys, ingest_notices as _ingest, key_records_json, notice_body
from logscope.sources.stat_topic import decode_stat_records, decoded_stats
from logscope.sources.tables import (ARRIVAL_NOTICES, BUCKET_EVENTS, DELIVERY_REPORTS, LOG_OBJECTS,
                                     STAT_RECORDS, read_table)

# Application id given to keys built from storage notifications.
DEFAULT_NOTIFIER_APP_ID = "00000000-0000-4000-8000-000000000000"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_OBJECTS)


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARRIVAL_NOTICES)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_keys(_notices(spark, tables_dir))


def _stat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAT_RECORDS)


# ---------------------------------------------------------------- files and lines


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current log files paired with their application."""
    return O.log_files(O.current_objects(_objects(spark, tables_dir)))


def bad_key_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects set aside because their key names no application."""
    return O.bad_key_files(O.current_objects(_objects(spark, tables_dir)))


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of current objects, classified (with ``landed_at``)."""
    return parse_lines(O.current_objects(
        _objects(spark, tables_dir).select("object_key", "landed_at", "content")))


def parse_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every current object, classified and parsed."""
    return current_lines(spark, tables_dir).select(*PARSED_COLUMNS)


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records (time in epoch ms, level, message) of every event line."""
    return records.log_messages(current_lines(spark, tables_dir))


def invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with their kind as the reason (the quarantine)."""
    return records.invalid_lines(current_lines(spark, tables_dir))


def json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines encoded as JSON message records."""
    return records.message_records_json(current_lines(spark, tables_dir))


def json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current file records encoded as JSON, as they travel on the file topic."""
    return records.file_records_json(log_files(spark, tables_dir))


def file_line_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current object: lines of each kind, problem lines and event span."""
    return reports.file_line_census(_objects(spark, tables_dir))


def level_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines per application, UTC hour and level."""
    return reports.level_counts_hourly(_objects(spark, tables_dir))


def top_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application's ten most frequent warning and error messages."""
    return reports.top_error_messages(_objects(spark, tables_dir))


def error_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning and error messages that differ only in numbers and identifiers, grouped."""
    return reports.error_patterns(_objects(spark, tables_dir))


def upload_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over four minutes in which an application landed no file."""
    return reports.upload_gaps(_objects(spark, tables_dir))


def exception_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack traces grouped by application, exception and throwing method."""
    return traces.exception_groups(_objects(spark, tables_dir))


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warning and error lines behind every alert."""
    return reports.alert_evidence(_objects(spark, tables_dir))


def app_day_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all files of an application and day, in the order of time."""
    return day_logs.app_day_logs(_objects(spark, tables_dir))


def restart_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per process start, the application's lines and problems in the hour before and after."""
    return restarts.restart_impact(_objects(spark, tables_dir))


def landing_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, seconds from a file's last event line to its landing."""
    return reports.landing_lag_quantiles(_objects(spark, tables_dir))


# ---------------------------------------------------------------- statistics


def log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second window statistics of current objects (standard rules)."""
    return stats.log_stats(_objects(spark, tables_dir), STANDARD)


def log_stats_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics with the original job's counting rules."""
    return stats.log_stats_compat(_objects(spark, tables_dir), COMPAT)


def log_stats_windowed(spark: SparkSession, tables_dir: str, window_seconds: int = 300,
                       threshold: int = 50) -> DataFrame:
    """Window statistics with a chosen window length and threshold."""
    return stats.log_stats(_objects(spark, tables_dir), STANDARD.with_window(window_seconds, threshold))


def daily_app_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and UTC day: windows, lines, problems and the worst window."""
    return reports.daily_app_summary(log_stats(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back flagged windows of an application merged into episodes."""
    return reports.alert_episodes(log_stats(spark, tables_dir))


def unusual_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an application logs far more problems than in the day before."""
    return reports.unusual_error_rates(log_stats(spark, tables_dir))


def preset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, totals and alerts under the standard and compat rules."""
    return reports.preset_comparison(log_stats(spark, tables_dir), log_stats_compat(spark, tables_dir))


def log_alerts(spark: SparkSession, tables_dir: str,
               alerts: AlertSettings = DEFAULT_ALERTS) -> DataFrame:
    """Alert rows for every flagged window of the batch statistics."""
    flagged = log_stats(spark, tables_dir).where(F.col("flagErrors") == 1)
    return outbox_rows(flagged, alerts).select(*OUTBOX_COLUMNS)


# ---------------------------------------------------------------- keys and notices


def object_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored key with application, day, versions and naming status."""
    return catalog.object_key_catalog(_objects(spark, tables_dir))


def rewritten_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once, and whether each rewrite only extended the file."""
    return catalog.rewritten_objects(_objects(spark, tables_dir))


def key_app_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects whose key names another application than their metadata."""
    return catalog.key_app_mismatches(_objects(spark, tables_dir))


def ingest_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice validated into a key, or set aside with its reason."""
    return _ingest(_notices(spark, tables_dir))


def json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted key records encoded as JSON for the key topic."""
    return key_records_json(_accepted(spark, tables_dir))


def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit entry for every accepted notice."""
    return records.audit_keys(_accepted(spark, tables_dir))


def notice_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices per UTC day and outcome."""
    return catalog.notice_reject_summary(_ingest(_notices(spark, tables_dir)))


def notifier_app_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notifier id, the applications its notices name."""
    return catalog.notifier_app_map(_accepted(spark, tables_dir))


def unannounced_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that no accepted notice names."""
    return catalog.unannounced_objects(_objects(spark, tables_dir), _accepted(spark, tables_dir))


def missed_file_notices(spark: SparkSession, tables_dir: str, app_id: str = DEFAULT_NOTIFIER_APP_ID) -> DataFrame:
    """A new notice, sent as ``app_id``, for every file whose latest version no notice has fetched."""
    missed = catalog.missed_files(_objects(spark, tables_dir), _accepted(spark, tables_dir))
    return missed.withColumn("body", notice_body(F.lit(app_id), F.col("object_key")))


def missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced keys the store never received."""
    return catalog.missing_objects(_accepted(spark, tables_dir), _objects(spark, tables_dir))


def repeated_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys named by two or more accepted notices, with their landings."""
    return catalog.repeated_notices(_accepted(spark, tables_dir), _objects(spark, tables_dir))


def notice_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, seconds from a file's landing to its first notice."""
    return catalog.notice_latency(_objects(spark, tables_dir), _accepted(spark, tables_dir))


def fetch_announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted notice fetches its key's version as stored at receipt."""
    fetched = fetch_announced(_accepted(spark, tables_dir), _objects(spark, tables_dir))
    return fetched.select(*FETCH_COLUMNS)


def _fetched_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_announced_files(spark, tables_dir).where(F.col("status") == "ok")


def audit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit entry for every fetched file."""
    return records.audit_files(_fetched_ok(spark, tables_dir))


def export_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content of every fetched file after the printer's prefix."""
    return records.printed_content(_fetched_ok(spark, tables_dir))


def notification_keys(spark: SparkSession, tables_dir: str,
                      app_id: str = DEFAULT_NOTIFIER_APP_ID) -> DataFrame:
    """Created-object records of storage notifications as keys with an application id."""
    return _notification_keys(read_table(spark, tables_dir, BUCKET_EVENTS), app_id)


# ---------------------------------------------------------------- statistics topic


def json_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics records decoded from JSON, with the fault of each failing one."""
    return decode_stat_records(_stat_records(spark, tables_dir))


def audit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit entry for every decoded statistics record."""
    return records.audit_stats(decoded_stats(_stat_records(spark, tables_dir)))


def stat_flag_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct decoded records whose flag disagrees with their counts."""
    decoded = decoded_stats(_stat_records(spark, tables_dir))
    fields = ["app", "windowstart", "windowend", "numLogs", "numErrors", "flagErrors"]
    expected = stats.flag(F.col("numErrors"), STANDARD.threshold)
    return (decoded.groupBy(*fields).agg(F.count(F.lit(1)).alias("deliveries"))
            .withColumn("expected_flag", expected)
            .where(F.col("flagErrors") != F.col("expected_flag"))
            .select(*fields, "expected_flag", "deliveries"))


def alert_outbox_rows(spark: SparkSession, tables_dir: str,
                      alerts: AlertSettings = DEFAULT_ALERTS) -> DataFrame:
    """Outbox rows of flagged statistics records, one per distinct record."""
    decoded = decoded_stats(_stat_records(spark, tables_dir))
    fields = ["app", "windowstart", "windowend", "numLogs", "numErrors", "flagErrors"]
    flagged = decoded.where(F.col("flagErrors") == 1).select(*fields).distinct()
    return outbox_rows(flagged, alerts).select(*OUTBOX_COLUMNS)


def alert_outbox_delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with the mail transport's attempts to deliver it and their outcomes."""
    return deliveries.delivery_log(alert_outbox_rows(spark, tables_dir), read_table(spark, tables_dir, DELIVERY_REPORTS))
