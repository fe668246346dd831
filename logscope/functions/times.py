"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_date_of_seconds(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def truncate_to_hour(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0
