"""Line rules for log content.

A file holds lines in the layout ``HH:mm:ss.SSS [thread] LEVEL logger -
message``. The standard rules classify each line as one of:

- ``bad_key``: the file's key names no application or no valid day;
- ``blank``: empty or only spaces and tabs;
- ``header``: contains the process header marker;
- ``bad_timestamp``: the text before the first space is not a valid time;
- ``bad_layout``: the line does not follow the layout;
- ``event``: a parsed line with thread, level, logger and message.

The compat rules reproduce the original job: fields by position after a
split on single spaces, the time of day on 1970-01-01 and no validation.

All patterns are Java regular expressions evaluated by Spark. ``\\z`` anchors
the true end of the line (``$`` would also match before a trailing CR) and
``(?s)`` lets the message group take any character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of the header a process writes when it starts.
HEADER_MARKER = "[run-main-0]"

# A valid time: HH:mm:ss.SSS with hour 00-23, minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"

# Time, thread, level, logger, message.
LAYOUT_PATTERN = r"(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)\z"

BLANK_PATTERN = r"^[ \t]*\z"

KINDS = ("bad_key", "blank", "header", "bad_timestamp", "bad_layout", "event")
REJECTED_KINDS = ("bad_key", "bad_timestamp", "bad_layout")


def content_lines(content: Column | str) -> Column:
    """Array of the LF-separated pieces of ``content``.

    The empty piece after a final LF is not a line, so an empty file has no
    lines and ``"a\\n"`` has one.
    """
    content = F.col(content) if isinstance(content, str) else content
    pieces = F.split(content, "\n", -1)
    n = F.size(pieces)
    return F.when(F.get(pieces, n - 1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)


def raw_pieces(content: Column | str) -> Column:
    """Every LF-separated piece, the empty one after a final LF included."""
    content = F.col(content) if isinstance(content, str) else content
    return F.split(content, "\n", -1)


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing CR, keeping anything before it unchanged."""
    return F.when(
        line.endswith("\r"), F.substring(line, F.lit(1), F.char_length(line) - 1)
    ).otherwise(line)


def first_token(line: Column) -> Column:
    """Text before the first space (the whole line when it has none)."""
    return F.substring_index(line, " ", 1)


def is_valid_time(token: Column) -> Column:
    return token.rlike(TIME_PATTERN)


def millis_of_day(token: Column) -> Column:
    """Milliseconds since midnight of a token that passed ``is_valid_time``."""
    h = F.substring(token, 1, 2).cast("int")
    m = F.substring(token, 4, 2).cast("int")
    s = F.substring(token, 7, 2).cast("int")
    ms = F.substring(token, 10, 3).cast("int")
    return ((h * 3600 + m * 60 + s) * 1000 + ms).cast("long")


def line_kind(line: Column) -> Column:
    """The kind of a line in a file whose key is valid."""
    return (F.when(line.rlike(BLANK_PATTERN), F.lit("blank"))
            .when(line.contains(HEADER_MARKER), F.lit("header"))
            .when(~is_valid_time(first_token(line)), F.lit("bad_timestamp"))
            .when(~line.rlike(LAYOUT_PATTERN), F.lit("bad_layout"))
            .otherwise(F.lit("event")))


def event_time(line: Column, log_date: Column) -> Column:
    """The time of an event line in a file of the given day."""
    return F.timestamp_millis(F.unix_date(log_date).cast("long") * 86_400_000 + millis_of_day(first_token(line)))


def layout_group(line: Column, group: int) -> Column:
    return F.regexp_extract(line, LAYOUT_PATTERN, group)


def window_start_seconds(epoch_millis: Column, window_seconds: int) -> Column:
    """Start, in epoch seconds, of the epoch-aligned window holding a time."""
    width = window_seconds * 1000
    return ((epoch_millis - F.pmod(epoch_millis, F.lit(width))) / 1000).cast("long")
