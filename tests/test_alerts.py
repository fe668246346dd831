"""Alerts and window boundaries on hand-made rows.

Applications, times and records here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from logscope.config import COMPAT, STANDARD, AlertSettings
from logscope.functions.alerts import outbox_rows
from logscope.operators.stats import log_stats, log_stats_compat
from logscope.sources.stat_topic import decoded_stats

AT = dt.datetime(2026, 5, 4, 12, 5, tzinfo=dt.timezone.utc)
KEY = "logs/shop.2026-05-04.1200.w0.log"


def test_one_flagged_record_gives_one_alert_with_the_flag_trusted(spark):
    record = {"app": "parcel desk", "windowstart": 600, "windowend": 630,
              "numLogs": 7, "numErrors": 12, "flagErrors": 1}
    df = spark.createDataFrame([(0, 0, AT, json.dumps(record))],
                               "topic_partition int, topic_offset long, published_at timestamp, value string")
    flagged = decoded_stats(df).where("flagErrors = 1")
    rows = outbox_rows(flagged, AlertSettings(body_template="%d of %d in %s from %d to %d")).collect()
    assert len(rows) == 1
    assert rows[0].body == "12 of 7 in parcel desk from 600 to 630"
    assert rows[0].sender == rows[0].recipient and rows[0].charset == "UTF-8"


def test_body_escapes_html_and_alert_id_names_the_window(spark):
    stats = spark.createDataFrame(
        [("a<b>&c", 30, 60, 20, 12, 1), ("a<b>&c", 30, 60, 21, 13, 1), ("a<b>&c", 60, 90, 20, 12, 1)],
        "app string, windowstart long, windowend long, numLogs long, numErrors long, flagErrors long")
    rows = outbox_rows(stats).collect()
    assert "application - a&lt;b&gt;&amp;c; between 30 and 60" in rows[0].body
    assert rows[0].body.startswith("<h3>For your notice!</h3>\n<p>There are 12 errors from 20 log messages")
    assert rows[0].alert_id == rows[1].alert_id != rows[2].alert_id


def objects(spark, lines):
    return spark.createDataFrame([(KEY, AT, "\n".join(lines) + "\n")],
                                 "object_key string, landed_at timestamp, content string")


def counts(df):
    return sorted((r.windowstart % 86400, r.numErrors, r.flagErrors) for r in df.collect())


def test_threshold_and_window_boundaries_under_both_rules(spark):
    warn = [f"12:00:{i:02d}.000 [t] WARN a.B - w{i}" for i in range(11)]
    error = [f"12:00:{i:02d}.000 [t] ERROR a.B - e{i}" for i in range(11)]
    mixed = warn[:6] + error[:5]
    split = ["12:00:29.999 [t] WARN a.B - x"] * 6 + ["12:00:30.000 [t] WARN a.B - y"] * 6
    cases = [
        (warn[:10], [(43200, 10, 0)], [(43200, 10, 0)]),
        (warn, [(43200, 11, 1)], [(43200, 11, 1)]),
        (error, [(43200, 11, 1)], [(43200, 0, 0)]),
        (mixed, [(43200, 11, 1)], [(43200, 6, 0)]),
        (split, [(43200, 6, 0), (43230, 6, 0)], [(43200, 6, 0), (43230, 6, 0)]),
    ]
    for lines, standard, compat in cases:
        df = objects(spark, lines)
        assert counts(log_stats(df, STANDARD)) == standard
        assert counts(log_stats_compat(df, COMPAT)) == compat


def test_compat_counts_logs_by_token_five_and_folds_days(spark):
    lines = ["12:00:04.000 [t] WARN", "12:00:05.000 [t] WARN a.B - x"]
    df = objects(spark, lines)
    row = log_stats_compat(df, COMPAT).first()
    assert (row.windowstart, row.numLogs, row.numErrors) == (43200, 1, 2)
    assert row.windowend < 86430
    assert log_stats(df, STANDARD).select(F.sum("numLogs")).first()[0] == 1
