"""Reports and decoders on small tables, with the expected rows written out.

All log files and records here are made up for the tests.
"""

import datetime as dt

from logscope.operators import catalog, records, reports
from logscope.sources.notices import ingest_notices
from logscope.sources.objects import current_objects, first_objects

DAY = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SCHEMA = "object_key string, landed_at timestamp, size_bytes long, meta_app string, content string"


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def stored(spark, *landings):
    rows = [(key, at(minutes), len(content), None, content) for key, minutes, content in landings]
    return spark.createDataFrame(rows, SCHEMA)


def rows(table, *columns):
    return sorted((tuple(row) for row in table.select(*columns).collect()), key=str)


def test_one_version_of_each_key_is_chosen(spark):
    table = stored(spark, ("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 1, "b"), ("c", 3, "c"), ("c", 3, "c"))
    assert rows(current_objects(table), "object_key", "content") == [("a", "new"), ("b", "b"), ("c", "c")]
    assert rows(first_objects(table), "object_key", "content") == [("a", "old"), ("b", "b"), ("c", "c")]


def test_rewrites_that_extend_or_replace_a_file(spark):
    table = stored(spark, ("grown", 1, "x"), ("grown", 2, "xy"), ("grown", 3, "xyz"), ("grown", 3, "xyz"),
                   ("replaced", 1, "xy"), ("replaced", 2, "z"), ("once", 1, "x"))
    assert rows(catalog.rewritten_objects(table), "object_key", "versions", "first_bytes", "last_bytes", "grows") == [
        ("grown", 3, 1, 3, True), ("replaced", 2, 2, 1, False)]


def test_error_patterns_ignore_numbers_and_identifiers(spark):
    def line(second, level, message):
        return f"10:00:0{second}.000 [main] {level} app.Job - {message}\n"
    content = (line(1, "WARN", "payload <0a3f> took 1250 ms (95%)") + line(2, "WARN", "payload <77> took 3 ms (1%)")
               + line(3, "WARN", "payload <77> took 3 ms (1%)") + line(4, "ERROR", "no digits") + line(5, "INFO", "n 1"))
    found = reports.error_patterns(stored(spark, ("logs/shop.2026-05-04.1000.n1.log", 601, content)))
    assert rows(found, "app", "level", "pattern", "lines", "messages") == [
        ("shop", "ERROR", "no digits", 1, 1), ("shop", "WARN", "payload <#> took # ms (#%)", 3, 2)]


def test_upload_gaps_within_and_across_hours(spark):
    shop, mail = "logs/shop.2026-05-04.1.log", "logs/mail.2026-05-04.1.log"
    table = stored(spark, (shop, 0, ""), (shop, 4, ""), (shop, 10, ""), (shop, 190, ""), (mail, 188, ""), ("bad", 200, ""))
    found = reports.upload_gaps(table).selectExpr(
        "app", *[f"(unix_seconds({c}) - {int(DAY.timestamp())}) div 60 AS {c}" for c in ("silent_from", "silent_until")], "ongoing")
    assert rows(found, "*") == [("mail", 188, 200, True), ("shop", 10, 190, False), ("shop", 190, 200, True),
                                ("shop", 4, 10, False)]


def test_records_decode_or_name_their_fault(spark):
    values = ['{"app": "a", "content": "x\\r\\n\\t\\"é"}', '{"n": 1, "n": 2, "app": "a", "content": ""}', "", "plain",
              '{"app": "a", "content": "b"} more', '{"app": null, "content": "b"}', '{"app": "a", "content": 5}']
    topic = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    assert rows(records.decode_files(topic, keep=("id",)), "*") == [
        (0, "a", 'x\r\n\t"é', None), (1, "a", "", None), (2, None, None, "bad_json"), (3, None, None, "bad_json"),
        (4, None, None, "bad_json"), (5, None, None, "missing_field"), (6, None, None, "bad_type")]
    messages = ['{"timestamp": 5, "logType": "WARN", "message": " m "}', '{"timestamp": "5", "logType": "WARN", "message": "m"}',
                '{"timestamp": 5.0, "logType": "WARN", "message": "m"}']
    topic = spark.createDataFrame([(i, v) for i, v in enumerate(messages)], "id int, value string")
    assert rows(records.decode_messages(topic, keep=("id",)), "*") == [
        (0, 5, "WARN", " m ", None), (1, None, None, None, "bad_type"), (2, None, None, None, "bad_type")]


def test_repeated_unrelated_fields_of_a_notice_are_ignored(spark):
    body = '{"x": 1, "x": 2, "appId": "00000000-0000-0000-0000-00000000000A", "key": "logs/a.log"}'
    notices = spark.createDataFrame([(1, DAY, body)], "notice_id long, received_at timestamp, body string")
    assert rows(ingest_notices(notices), "app_id", "key", "error") == [
        ("00000000-0000-0000-0000-00000000000a", "logs/a.log", None)]
