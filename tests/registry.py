"""Library jobs by name, for tests that compare them with expected-result SQL."""

from logscope.plans import batch, corrections, identifier_index, incremental
from logscope.streaming import jobs as streams

JOBS = {
    "parse_lines": batch.parse_lines_job,
    "file_line_census": batch.file_line_census,
    "level_counts_hourly": batch.level_counts_hourly,
    "exception_groups": batch.exception_groups,
    "alert_evidence": batch.alert_evidence,
    "alert_outbox_delivery_log": batch.alert_outbox_delivery_log,
    "log_store_by_day": streams.log_store_by_day,
    "log_stats_compat": batch.log_stats_compat,
    "log_stats_windowed": batch.log_stats_windowed,
    "daily_app_summary": batch.daily_app_summary,
    "object_key_catalog": batch.object_key_catalog,
    "rewritten_objects": batch.rewritten_objects,
    "key_app_mismatches": batch.key_app_mismatches,
    "ingest_notices": streams.ingest_notices,
    "notice_reject_summary": batch.notice_reject_summary,
    "notifier_app_map": batch.notifier_app_map,
    "unannounced_objects": batch.unannounced_objects,
    "missing_objects": batch.missing_objects,
    "repeated_notices": batch.repeated_notices,
    "notification_keys": batch.notification_keys,
    "json_stats": batch.json_stats,
    "stat_flag_mismatches": batch.stat_flag_mismatches,
    "alert_outbox": streams.alert_outbox,
    "stat_records_compacted": streams.stat_records_compacted,
    "stream_log_files": streams.stream_log_files,
    "stream_log_messages": streams.stream_log_messages,
    "stream_log_stats": streams.stream_log_stats,
    "stream_log_stats_compat": streams.stream_log_stats_compat,
    "late_lines": streams.late_lines,
    "late_lines_compat": streams.late_lines_compat,
    "stream_alert_outbox": streams.stream_alert_outbox,
    "notices_to_alerts": streams.notices_to_alerts,
    "incremental_log_stats": incremental.incremental_log_stats,
    "fetch_announced_files": streams.fetch_announced_files,
    "json_keys": batch.json_keys,
    "json_files": batch.json_files,
    "json_messages": batch.json_messages,
    "top_error_messages": batch.top_error_messages,
    "alert_episodes": batch.alert_episodes,
    "preset_comparison": batch.preset_comparison,
    "unusual_error_rates": batch.unusual_error_rates,
    "restart_impact": batch.restart_impact,
    "stat_corrections": corrections.stat_corrections,
    "identifier_index": identifier_index.identifier_index,
    "merge_message_batches": streams.merge_message_batches,
    "stream_late_arrivals": streams.stream_late_arrivals,
    "bucket_inventory": streams.bucket_inventory,
}
