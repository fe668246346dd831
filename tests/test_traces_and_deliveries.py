"""Stack traces, alert evidence, deliveries and the store by day, on small tables with known results.

All log files, reports and alerts here are made up for the tests.
"""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from logscope.operators import deliveries, reports, stats, traces
from logscope.operators.fetch import fetch_announced
from logscope.sources.notices import accepted_keys
from logscope.streaming.append_once import LogStoreByDay
from oracle import multiset
from test_plans import exchange_inputs
from test_reports_by_hand import at, rows, stored

NOON = dt.datetime(2026, 5, 4, 12)


def trace_rows(spark, *contents):
    table = stored(spark, *[(f"logs/app.2026-05-04.{i}.log", i, content) for i, content in enumerate(contents)])
    return rows(traces.exception_groups(table), "exception", "thrown_at", "traces", "first_seen", "last_seen")


def test_traces_take_the_time_of_the_last_event_before_them(spark):
    early = "boom: 1\n\tat a.B(C.java:1)\n"
    file = ("12:00:00.000 [t] INFO a.B - x\njava.E: bad\n\tat a.B(C.java:1)\n\tat a.D(C.java:2)\n"
            "Caused by: java.F: worse: still\r\n  at a.G\r\n12:00:05.000 [t] INFO a.B - y\njava.E\n\tat a.B(D.java:9)\n")
    assert trace_rows(spark, early, file) == [
        ("boom", "a.B", 1, None, None),
        ("java.E", "a.B", 2, NOON, NOON + dt.timedelta(seconds=5)),
        ("java.F", "a.G", 1, NOON, NOON)]


@pytest.mark.parametrize("content", [
    "\tat a.B(C.java:1)\n\tat a.B(C.java:2)\n",  # no head
    "12:00:00.000 [t] INFO a.B - x\n\tat a.B(C.java:1)\n",  # an event line is no head
    "\n\tat a.B\n", "[run-main-0]\n\tat a.B\n",  # neither are blank and header lines
    "java.E: x\nat a.B(C.java:1)\n", "java.E: x\n\tat \n", "java.E: x\n\n\tat a.B\n", ""])
def test_frames_without_a_head_are_no_trace(spark, content):
    assert trace_rows(spark, content) == []


def test_every_alert_has_its_lines(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/log_objects.parquet")
    evidence = reports.alert_evidence(objects)
    alerts = stats.log_stats(objects).where("flagErrors = 1").select("app", "windowstart", "numErrors")
    assert alerts.count() > 0
    assert multiset(evidence.groupBy("app", "windowstart").count().collect()) == multiset(alerts.collect())
    assert all("content" not in columns for columns in exchange_inputs(evidence))


def test_deliveries_with_ties_nulls_and_repeats(spark):
    alerts = spark.createDataFrame([("x", "a", 0, 30, 20, 11), ("y", "a", 0, 30, 21, 12), ("z", "b", 0, 30, 20, 11)],
                                   "alert_id string, app string, windowstart long, windowend long, numLogs long, numErrors long")
    reports_of = spark.createDataFrame([
        (1, "m2", "a", 0, 30, at(1), "sent", None), (2, "m1", "a", 0, 30, at(1), "sent", None),
        (3, "m1", "a", 0, 30, at(2), "deferred", "busy"), (4, "m1", "a", 0, 30, at(2), "bounced", "full"),
        (5, "m2", "a", 0, 30, at(4), "delivered", "ok"), (6, "m2", "a", 0, 30, at(4), "delivered", "ok"),
        (7, "m2", "a", 0, 30, at(3), "deferred", None), (8, "m3", None, None, None, at(9), "delivered", "ok"),
        (9, "m4", "b", 0, 60, at(9), "delivered", "ok"), (10, None, "b", 0, 30, at(9), "delivered", "ok"),
    ], "report_id long, message_id string, app string, windowstart long, windowend long, occurred_at timestamp, outcome string, detail string")
    log = deliveries.delivery_log(alerts, reports_of)
    assert rows(log, "alert_id", "message_id", "attempt_no", "outcome", "detail", "delivered") == [
        ("x", "m1", 1, "bounced", "full", True), ("x", "m2", 2, "delivered", "ok", True),
        ("y", "m1", 1, "bounced", "full", True), ("y", "m2", 2, "delivered", "ok", True),
        ("z", None, None, None, None, False)]


def test_store_by_day_grows_by_new_landings_alone(spark, sf0001, scratch):
    objects = spark.read.parquet(f"{sf0001}/log_objects.parquet")
    half = objects.selectExpr("timestamp_seconds(percentile_approx(unix_seconds(landed_at), 0.5))").first()[0]
    store = LogStoreByDay(spark, scratch)
    assert store.add(objects.where(F.col("landed_at") <= half)) and store.add(objects) and not store.add(objects)
    copy = store.read()
    assert multiset(copy.drop("log_day").collect()) == multiset(objects.distinct().collect())

    accepted = accepted_keys(spark.read.parquet(f"{sf0001}/arrival_notices.parquet"))
    one_day = accepted.where("key like '%.2026-05-06.%'")
    pruned = fetch_announced(one_day, copy, store_day_column="log_day")
    assert multiset(pruned.collect()) == multiset(fetch_announced(one_day, objects).collect())
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        pruned.explain("formatted")
    scans = re.findall(r"Location: .*/rows\b.*\n(?:PartitionFilters: (.*)\n)?", text.getvalue())
    assert scans and all("log_day" in filters for filters in scans), scans
