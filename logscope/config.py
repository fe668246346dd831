"""Settings shared by the jobs.

Two presets describe how window statistics are counted:

- ``STANDARD``: the documented intent. Lines follow the layout
  ``HH:mm:ss.SSS [thread] LEVEL logger - message``, the date comes from the
  object key, ``WARN`` and ``ERROR`` both count as problems, malformed lines
  are quarantined with a reason, and a stream waits five minutes for late
  lines.
- ``COMPAT``: the counting rules of the original streaming job, kept so that
  its numbers can be reproduced and compared: times of day only (all days
  fold onto 1970-01-01), fields taken by space-separated position, only
  ``WARN`` counted, and no lateness delay.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StatsSettings:
    """How lines become window statistics."""

    name: str
    window_seconds: int = 30
    threshold: int = 10
    problem_levels: tuple[str, ...] = ("WARN", "ERROR")
    delay_seconds: int = 300

    def with_window(self, window_seconds: int, threshold: int) -> "StatsSettings":
        if window_seconds <= 0 or 86400 % window_seconds:
            raise ValueError("window_seconds must be a positive divisor of 86400")
        return replace(self, window_seconds=int(window_seconds), threshold=int(threshold))


STANDARD = StatsSettings(name="standard")
COMPAT = StatsSettings(name="compat", problem_levels=("WARN",), delay_seconds=0)


# The alert e-mail body, whose wording is fixed. Slots, in order: errors, logs,
# application, window start, window end.
ALERT_BODY_TEMPLATE = (
    "<h3>For your notice!</h3>\n"
    "<p>There are %d errors from %d log messages in your application - %s; between %d and %d</p>\n"
    "\n"
    "<p>This is an automated email. Please do not reply.</p>"
)


@dataclass(frozen=True)
class AlertSettings:
    """Where alert e-mails come from and go to."""

    address: str = "log-alerts@example.com"
    subject: str = "Warnings and errors above the threshold"
    charset: str = "UTF-8"
    body_template: str = ALERT_BODY_TEMPLATE


DEFAULT_ALERTS = AlertSettings()

# Audit trail texts: one prefix per stage that logs records it receives.
KEY_AUDIT = ("key-logger", "WARN", "S3 Key is ")
FILE_AUDIT = ("message-logger", "WARN", "Message received: ")
STAT_AUDIT = ("stat-logger", "WARN", "Stat received: ")
# Prefix the content printer puts before each file's content.
PRINT_PREFIX = "Message is: "
