"""Records of the statistics topic, decoded from their JSON wire form.

A record decodes when its value is a JSON object holding ``app`` (a JSON
string) and ``windowstart``, ``windowend``, ``numLogs``, ``numErrors`` and
``flagErrors`` (JSON integers within BIGINT); extra fields are ignored.
Otherwise the fields are null and ``error`` names the first fault:
``tombstone`` (null value), ``bad_json``, ``missing_field`` or ``bad_type``
(numeric strings and fractions included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.json_codec import decode_records

STAT_FIELDS = ("app", "windowstart", "windowend", "numLogs", "numErrors", "flagErrors")
COUNT_FIELDS = STAT_FIELDS[1:]


def decode_stat_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``topic_partition, topic_offset, <six fields>, error`` per record."""
    decoded = decode_records(records, ("app",), COUNT_FIELDS,
                             keep=("topic_partition", "topic_offset", *keep, "value"))
    error = F.when(F.col("value").isNull(), F.lit("tombstone")).otherwise(F.col("error"))
    return decoded.withColumn("error", error).drop("value")


def decoded_stats(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the records that decode, without the ``error`` column."""
    return decode_stat_records(records, keep).where(F.col("error").isNull()).drop("error")


def stats_json(stats: DataFrame) -> "F.Column":
    """JSON object of the six statistics fields."""
    return F.to_json(F.struct(*[F.col(f) for f in STAT_FIELDS]))
