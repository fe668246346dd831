"""Line rules on hand-made files, edge cases included.

All log lines and keys here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from logscope.operators.parse import compat_lines, parse_lines

LANDED = dt.datetime(2026, 5, 4, 12, 5, tzinfo=dt.timezone.utc)
KEY = "logs/shop.2026-05-04.1200.w0.log"


def objects(spark, rows):
    return spark.createDataFrame(
        [(k, LANDED, c) for k, c in rows], "object_key string, landed_at timestamp, content string")


def kinds(spark, content, key=KEY):
    df = parse_lines(objects(spark, [(key, content)])).orderBy("line_no")
    return [(r.kind, r.line, r.level, r.message) for r in df.collect()]


def test_standard_kinds_in_order(spark):
    content = "\n".join([
        "12:00:01.999 [t] WARN a.B - disk low",
        "12:00:02.000 [t] WARN  a.B - disk low",
        "12:00:04.000 [t] WARN",
        "12:00:05.000 [t] warn a.B - quiet",
        "12:00:06.000 [pool 1] WARN a.B - slow",
        "12:00:07.000 [run-main-0] INFO a.B - up",
        "[run-main-0]",
        "25:00:00.000 [t] WARN a.B - x",
        "12:00:08 [t] WARN a.B - x",
        "java.lang.RuntimeException: boom",
        " \t ",
        "",
        "12:00:09.000 [t] ERROR a.B -no space",
        "12:00:10.000 [t] INFO a.B - trailing  ",
    ]) + "\n"
    got = kinds(spark, content)
    assert [k for k, *_ in got] == [
        "event", "event", "bad_layout", "bad_layout", "event", "header", "header",
        "bad_timestamp", "bad_timestamp", "bad_timestamp", "blank", "blank", "event", "event"]
    assert got[0][2:] == ("WARN", "disk low")
    assert got[1][2:] == ("WARN", "disk low")
    assert got[4][2:] == ("WARN", "slow")
    assert got[12][2:] == ("ERROR", "no space")
    assert got[13][3] == "trailing  "


def test_one_trailing_cr_removed_and_final_lf_is_no_line(spark):
    got = kinds(spark, "12:00:01.000 [t] INFO a.B - x\r\r\n \r\n")
    assert [g[1] for g in got] == ["12:00:01.000 [t] INFO a.B - x\r", " "]
    assert got[0][0] == "event" and got[0][3] == "x\r"
    assert got[1][0] == "blank"


def test_empty_file_has_no_lines_and_no_final_lf_keeps_last_line(spark):
    assert kinds(spark, "") == []
    assert [g[1] for g in kinds(spark, "a\nb")] == ["a", "b"]


def test_bad_keys_take_every_line(spark):
    for key in ("top.log", "logs/.x.log", "logs/", "logs/a.log", "logs/a.2026-13-01.x.log"):
        got = kinds(spark, "12:00:01.000 [t] INFO a.B - x\n\n", key=key)
        assert [g[0] for g in got] == ["bad_key", "bad_key"], key


def test_event_time_joins_key_date_and_time(spark):
    df = parse_lines(objects(spark, [(KEY, "23:59:59.999 [t] INFO a.B - x\n")]))
    row = df.select(F.unix_millis("event_time").alias("ms"), "log_date").first()
    assert row.log_date == dt.date(2026, 5, 4)
    assert row.ms == int(dt.datetime(2026, 5, 4, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
                         .timestamp() * 1000)


def test_unicode_and_tabs_are_kept(spark):
    line = "08:00:00.000 [worker-1] INFO svc.Handler - 注文 ✅\tBestellung storniert"
    got = kinds(spark, line + "\n")
    assert got == [("event", line, "INFO", "注文 ✅\tBestellung storniert")]


def test_compat_fields_by_position(spark):
    content = "\n".join([
        "12:00:01.999 [t] WARN a.B - disk low",
        "12:00:02.000 [t] WARN  a.B - disk low",
        "12:00:03.000 [t] ERROR a.B - disk full",
        "12:00:04.000 [t] WARN",
        "[run-main-0]",
        "25:00:00.000 [t] WARN a.B - x",
    ]) + "\n"
    rows = compat_lines(objects(spark, [(KEY, content)])).collect()
    got = [(r.second, r.level, r.message) for r in rows]
    assert got == [(43201, "WARN", "disk"), (43202, "WARN", "-"), (43203, "ERROR", "disk"),
                   (43204, "WARN", None), (None, "WARN", "x"), (None, None, None)]


def test_a_version_stored_many_times_counts_once(spark):
    from logscope.operators.stats import log_stats
    from logscope.sources.objects import current_objects

    later = LANDED + dt.timedelta(minutes=5)
    old = "12:00:01.000 [t] WARN a.B - old\n"
    new = "12:00:01.000 [t] WARN a.B - new\n12:00:02.000 [t] ERROR a.B - new\n"
    rows = [(KEY, LANDED, old)] * 3 + [(KEY, later, new)] * 50
    objects = spark.createDataFrame(rows, "object_key string, landed_at timestamp, content string")
    stats = log_stats(objects.repartition(8)).collect()
    assert [(r.numLogs, r.numErrors) for r in stats] == [(2, 2)]
    lines = parse_lines(current_objects(objects.repartition(8))).collect()
    assert sorted(r.message for r in lines) == ["new", "new"]
