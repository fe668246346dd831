"""Arrival notices: HTTP bodies announcing that a log file has landed.

A body is accepted when it is a JSON object whose ``appId`` is a string in
the 8-4-4-4-12 hexadecimal UUID form (any case) and whose ``key`` is a
string; other fields are ignored. A rejected notice gets the first reason
that applies: ``bad_json`` (unparsable, empty or not an object),
``missing_field`` (``appId`` or ``key`` absent or null), ``Not UUID`` or
``bad_type`` (``key`` is not a string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions import json_codec as J

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
NOT_UUID = "Not UUID"


def ingest_notices(notices: DataFrame) -> DataFrame:
    """Validate notices into ``notice_id, received_at, app_id, key, error``."""
    body = F.col("body")
    v = F.col("_v")
    app_id = J.string_value(v, "appId")
    error = (
        F.when(v.isNull(), F.lit("bad_json"))
        .when(J.is_absent_or_null(v, "appId") | J.is_absent_or_null(v, "key"), F.lit("missing_field"))
        .when(~J.is_string(v, "appId") | ~F.coalesce(app_id.rlike(UUID_PATTERN), F.lit(False)),
              F.lit(NOT_UUID))
        .when(~J.is_string(v, "key"), F.lit("bad_type"))
    )
    checked = (notices.select("notice_id", "received_at", "body")
               .withColumn("_v", J.parse(body, "appId", "key"))
               .withColumn("error", error))
    ok = F.col("error").isNull()
    return checked.select(
        "notice_id", "received_at",
        F.when(ok, F.lower(app_id)).alias("app_id"),
        F.when(ok, J.string_value(v, "key")).alias("key"),
        "error",
    )


def accepted_keys(notices: DataFrame) -> DataFrame:
    """Accepted notices only: ``notice_id, received_at, app_id, key``."""
    return ingest_notices(notices).where(F.col("error").isNull()).drop("error")


def notice_body(app_id: Column, key: Column) -> Column:
    return F.to_json(F.struct(app_id.alias("appId"), key.alias("key")))


def key_records_json(accepted: DataFrame) -> DataFrame:
    """Key records as JSON objects of ``appId`` and ``key``."""
    return accepted.select(
        "notice_id",
        notice_body(F.col("app_id"), F.col("key")).alias("json"),
    )
