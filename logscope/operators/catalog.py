"""Catalogues of stored keys and notices, and the gaps between them.

Keys are compared exactly (case, spaces and Unicode), with no decoding.
All of these read only keys and times, never file content, except
``rewritten_objects``, which reads the content of keys stored more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.keys import app_from_key, log_date_from_key
from logscope.functions.times import utc_date
from logscope.operators.asof import latest_at_or_before
from logscope.sources.objects import current_objects, distinct_versions, object_versions


def _key_versions(log_objects: DataFrame) -> DataFrame:
    return (object_versions(log_objects).groupBy("object_key")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed")))


def object_key_catalog(log_objects: DataFrame) -> DataFrame:
    """Every stored key with application, day, versions and naming status."""
    app = app_from_key(F.col("object_key"))
    day = log_date_from_key(F.col("object_key"))
    return _key_versions(log_objects).select(
        "object_key", app.alias("app"), day.alias("log_date"), "versions",
        "first_landed", "last_landed",
        F.when(app.isNotNull() & day.isNotNull(), F.lit("ok")).otherwise(F.lit("bad_key"))
        .alias("status"),
    )


def rewritten_objects(log_objects: DataFrame) -> DataFrame:
    """Keys stored more than once, and whether each rewrite only extended the file.

    Each version is paired with the one before it by an as-of lookup on the
    small version table (strictly earlier ``landed_at``), then both contents
    are joined by ``(object_key, landed_at)``. Pairs are spread by version, so
    a key with very many versions is not checked in a single task, and the
    per-key verdict is a partial ``bool_and``.
    """
    multi = _key_versions(log_objects).where(F.col("versions") >= 2).select("object_key")
    versions = (object_versions(log_objects).join(multi, "object_key", "left_semi")
                .select("object_key", "landed_at"))
    probes = versions.withColumn("_before", F.col("landed_at") - F.expr("INTERVAL 1 MICROSECOND"))
    paired = latest_at_or_before(probes, versions, key="object_key", probe_time="_before",
                                 version_time="landed_at", out="previous")
    stored = distinct_versions(
        log_objects.select("object_key", "landed_at", "size_bytes", "content")
        .join(versions, ["object_key", "landed_at"], "left_semi"))
    current = stored.select("object_key", "landed_at", "size_bytes", "content")
    earlier = stored.select("object_key", F.col("landed_at").alias("previous"),
                            F.col("content").alias("previous_content"))
    checked = (paired.select("object_key", "landed_at", "previous")
               .join(current, ["object_key", "landed_at"])
               .join(earlier, ["object_key", "previous"], "left")
               .select("object_key", "landed_at", "size_bytes",
                       F.coalesce(F.col("content").startswith(F.col("previous_content")), F.lit(True))
                       .alias("extends")))
    return (checked.groupBy("object_key")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"),
                 F.min_by("size_bytes", "landed_at").alias("first_bytes"),
                 F.max_by("size_bytes", "landed_at").alias("last_bytes"),
                 F.bool_and("extends").alias("grows")))


def key_app_mismatches(log_objects: DataFrame) -> DataFrame:
    """Current objects whose key names another application than their metadata."""
    current = current_objects(log_objects.select("object_key", "landed_at", "meta_app"))
    key_app = app_from_key(F.col("object_key"))
    return (current.where(F.col("meta_app").isNotNull() & ~F.col("meta_app").eqNullSafe(key_app))
            .select("object_key", key_app.alias("key_app"), "meta_app"))


def unannounced_objects(log_objects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored keys that no accepted notice names."""
    announced = accepted.select(F.col("key").alias("object_key"))
    return _key_versions(log_objects).join(announced, "object_key", "left_anti")


def missed_files(log_objects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Files whose latest version no notice has fetched: ``object_key, landed_at, reason``.

    They were never announced (``unannounced``), or only before that version landed
    (``too_early``). Files whose key names no application are left out.
    """
    latest = (log_objects.where(app_from_key(F.col("object_key")).isNotNull())
              .groupBy("object_key").agg(F.max("landed_at").alias("landed_at")))
    announced = accepted.groupBy(F.col("key").alias("object_key")).agg(F.max("received_at").alias("announced"))
    return (latest.join(announced, "object_key", "left").where("announced is null or announced < landed_at")
            .select("object_key", "landed_at",
                    F.when(F.col("announced").isNull(), "unannounced").otherwise("too_early").alias("reason")))


def _per_key_notices(accepted: DataFrame) -> DataFrame:
    return (accepted.groupBy("key")
            .agg(F.count(F.lit(1)).alias("notices"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def missing_objects(accepted: DataFrame, log_objects: DataFrame) -> DataFrame:
    """Keys announced by accepted notices that were never stored."""
    stored = log_objects.select(F.col("object_key").alias("key"))
    return _per_key_notices(accepted).join(stored, "key", "left_anti")


def repeated_notices(accepted: DataFrame, log_objects: DataFrame) -> DataFrame:
    """Keys named by two or more accepted notices, with their stored landings."""
    repeated = _per_key_notices(accepted).where(F.col("notices") >= 2)
    landings = (object_versions(log_objects).groupBy(F.col("object_key").alias("key"))
                .agg(F.count(F.lit(1)).alias("landings")))
    return (repeated.join(landings, "key", "left")
            .select("key", "notices", F.coalesce("landings", F.lit(0)).cast("long").alias("landings"),
                    "first_received", "last_received"))


def notifier_app_map(accepted: DataFrame) -> DataFrame:
    """Per notifier id and the application its keys name: notices and time span."""
    return (accepted.groupBy("app_id", app_from_key(F.col("key")).alias("app"))
            .agg(F.count(F.lit(1)).alias("notices"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def notice_reject_summary(validated: DataFrame) -> DataFrame:
    """Notices per UTC day and outcome (``accepted`` or the reject reason)."""
    return (validated.groupBy(utc_date(F.col("received_at")).alias("day"),
                              F.coalesce(F.col("error"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("notices")))


# Mirror of a timestamp around a far date, so "earliest at or after" becomes
# "latest at or before" for the as-of lookup.
_MIRROR_MICROS = 4_102_444_800_000_000  # 2100-01-01 UTC


def _mirrored(ts):
    return F.timestamp_micros(F.lit(_MIRROR_MICROS) - F.unix_micros(ts))


def notice_latency(log_objects: DataFrame, accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per application: how long landed files wait for their first notice.

    Each stored version is matched with the earliest accepted notice naming
    its exact key at or after its landing (the as-of lookup in mirrored
    time). Columns: ``app, landings, announced, unannounced,
    p50_latency_s, p95_latency_s, max_latency_s``; quantiles come from
    ``percentile_approx``.
    """
    versions = object_versions(log_objects).select(
        "object_key", "landed_at", _mirrored(F.col("landed_at")).alias("_probe"))
    notices = accepted.select(F.col("key").alias("object_key"),
                              _mirrored(F.col("received_at")).alias("_notice"))
    matched = latest_at_or_before(versions, notices, key="object_key", probe_time="_probe",
                                  version_time="_notice", out="_first")
    latency = (F.unix_micros(_mirrored(F.col("_first"))) - F.unix_micros("landed_at")) / 1_000_000.0
    per_version = matched.select(app_from_key(F.col("object_key")).alias("app"),
                                 F.when(F.col("_first").isNotNull(), latency).alias("latency"))
    return (per_version.groupBy("app")
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.count("latency").alias("announced"),
                 F.count_if(F.col("latency").isNull()).alias("unannounced"),
                 F.percentile_approx("latency", [0.5, 0.95], accuracy).alias("_q"),
                 F.max("latency").alias("max_latency_s"))
            .select("app", "landings", "announced", "unannounced",
                    F.col("_q")[0].alias("p50_latency_s"), F.col("_q")[1].alias("p95_latency_s"),
                    "max_latency_s"))
