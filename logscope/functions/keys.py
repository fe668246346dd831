"""Object keys: application name and day.

Keys normally look like ``logs/<app>.<yyyy-MM-dd>.<HHmm>.<node>.log``. The
application is the key's second ``/``-separated segment up to its first
``.``; the day is the text of that segment between its first and second
``.``. Both rules are plain string functions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _segment(key: Column) -> Column:
    # limit -1 keeps empty pieces, so "/logs/a.log" has segments "", "logs", "a.log".
    return F.get(F.split(key, "/", -1), 1)


def app_from_key(key: Column | str) -> Column:
    """Application named by an object key; null when empty or absent."""
    key = F.col(key) if isinstance(key, str) else key
    app = F.substring_index(_segment(key), ".", 1)
    return F.nullif(app, F.lit(""))


def log_date_text(key: Column | str) -> Column:
    """Text between the first and second ``.`` of the key's second segment."""
    key = F.col(key) if isinstance(key, str) else key
    parts = F.split(_segment(key), r"\.", -1)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def log_date_from_key(key: Column | str) -> Column:
    """Day named by an object key as a DATE; null if missing or not a valid date."""
    text = log_date_text(key)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"),
    )


def url_decoded_key(key: Column | str) -> Column:
    """Object key as sent in storage notifications, decoded.

    ``+`` becomes a space and ``%XX`` sequences are UTF-8 bytes. A key with a
    broken escape is kept as sent rather than dropped.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.try_url_decode(key), key)
