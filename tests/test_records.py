"""Keys, notices, notifications and statistics records on hand-made rows.

Bodies, keys and identifiers here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from logscope.functions.keys import app_from_key, log_date_from_key
from logscope.operators.records import file_records_json
from logscope.sources.notices import ingest_notices, key_records_json
from logscope.sources.stat_topic import decode_stat_records, stats_json

UUID = "123e4567-e89b-12d3-a456-426614174000"
AT = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)


def test_app_and_day_from_key(spark):
    keys = {
        "logs/parcels.log": ("parcels", None),
        "logs/app0.2024-01-01.log": ("app0", dt.date(2024, 1, 1)),
        "logs/a/b.log": ("a", None),
        "/logs/a.log": ("logs", None),
        "logs/plain": ("plain", None),
        "logs/.hidden": (None, None),
        "logs/": (None, None),
        "top.log": (None, None),
        "logs/café-menu.2026-05-04.0000.w1.log": ("café-menu", dt.date(2026, 5, 4)),
        "logs/Billing Sync.2026-02-30.x.log": ("Billing Sync", None),
        "logs/x.2026-5-04.y.log": ("x", None),
    }
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: (r.app, r.day) for r in df.select(
        "k", app_from_key(F.col("k")).alias("app"), log_date_from_key(F.col("k")).alias("day")).collect()}
    assert got == keys


def test_notice_validation_reasons(spark):
    bodies = [
        (1, json.dumps({"appId": UUID, "key": "logs/a.log"}), None),
        (2, json.dumps({"key": "logs/a.log", "appId": UUID.upper(), "extra": 1}, indent=2), None),
        (3, json.dumps({"appId": "abc", "key": "logs/a.log"}), "Not UUID"),
        (4, json.dumps({"appId": 5, "key": "logs/a.log"}), "Not UUID"),
        (5, json.dumps({"appId": "1-1-1-1-1", "key": "logs/a.log"}), "Not UUID"),
        (6, json.dumps({"appId": UUID}), "missing_field"),
        (7, json.dumps({"appId": UUID, "key": None}), "missing_field"),
        (8, json.dumps({"appId": UUID, "key": 7}), "bad_type"),
        (9, "{bad", "bad_json"),
        (10, "", "bad_json"),
        (11, json.dumps([{"appId": UUID, "key": "k"}]), "bad_json"),
        (12, json.dumps({"appId": UUID, "key": "logs/café \"q\"\\.log"}), None),
        (13, json.dumps({"appId": UUID, "key": "logs/café.log"}, ensure_ascii=False), None),
    ]
    df = spark.createDataFrame([(i, AT, b) for i, b, _ in bodies],
                               "notice_id long, received_at timestamp, body string")
    got = {r.notice_id: r for r in ingest_notices(df).collect()}
    for i, body, reason in bodies:
        assert got[i].error == reason, (i, body)
        if reason is None:
            parsed = json.loads(body)
            assert got[i].app_id == parsed["appId"].lower()
            assert got[i].key == parsed["key"]
        else:
            assert got[i].app_id is None and got[i].key is None


def test_key_json_feeds_back_through_validation(spark):
    body = json.dumps({"appId": UUID.upper(), "key": "logs/ä \"b\" \\ c.log"})
    df = spark.createDataFrame([(1, AT, body)], "notice_id long, received_at timestamp, body string")
    accepted = ingest_notices(df).where("error IS NULL")
    again = key_records_json(accepted).select(
        "notice_id", F.lit(AT).alias("received_at"), F.col("json").alias("body"))
    assert ingest_notices(again).drop("received_at").collect() == \
        accepted.drop("received_at").collect()


def test_file_json_round_trip(spark):
    content = "a\r\nb\t\"q\" \\ é 注文 \x01\n"
    df = spark.createDataFrame([("logs/x.log", "x", content)], "object_key string, app string, content string")
    text = file_records_json(df).first().json
    assert all(ord(c) >= 0x20 for c in text)
    assert json.loads(text) == {"app": "x", "content": content}


def test_stat_record_faults(spark):
    good = {"app": "a", "windowstart": 30, "windowend": 60, "numLogs": 5, "numErrors": 11, "flagErrors": 1}
    cases = [
        (json.dumps(good), None),
        (json.dumps({**good, "extra": [1]}), None),
        (None, "tombstone"),
        ('{"app": "a", "windowstart": 3', "bad_json"),
        ("[1, 2]", "bad_json"),
        (json.dumps({k: v for k, v in good.items() if k != "windowend"}), "missing_field"),
        (json.dumps({**good, "app": None}), "missing_field"),
        (json.dumps({**good, "numErrors": "11"}), "bad_type"),
        (json.dumps({**good, "numLogs": 5.0}), "bad_type"),
        (json.dumps({**good, "numLogs": 1e3}), "bad_type"),
        (json.dumps({**good, "windowstart": 2 ** 63}), "bad_type"),
        (json.dumps({**good, "flagErrors": True}), "bad_type"),
        (json.dumps({**good, "app": 7}), "bad_type"),
    ]
    df = spark.createDataFrame([(0, i, AT, v) for i, (v, _) in enumerate(cases)],
                               "topic_partition int, topic_offset long, published_at timestamp, value string")
    got = {r.topic_offset: r for r in decode_stat_records(df).collect()}
    for i, (value, reason) in enumerate(cases):
        assert got[i].error == reason, value
    decoded = decode_stat_records(df).where("error IS NULL")
    again = decoded.select(F.lit(0).alias("topic_partition"), "topic_offset",
                           F.lit(AT).alias("published_at"), stats_json(decoded).alias("value"))
    assert decode_stat_records(again).collect() == decoded.collect()
