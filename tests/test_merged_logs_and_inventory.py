"""Merged messages and day logs, the bucket inventory, process starts and unusual hours."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from logscope.operators.lateness import late_arrivals
from logscope.operators.reports import unusual_error_rates
from logscope.operators.restarts import restart_impact
from logscope.config import STANDARD
from logscope.sources.tables import LOG_OBJECTS, read_table
from logscope.streaming.log_stream import LogObjectStream, Outputs
from logscope.streaming.message_table import MessageTable
from oracle import multiset


def files(spark, *rows):
    return spark.createDataFrame(rows, "object_key string, content string").selectExpr(
        "object_key", "timestamp'2026-05-05 00:00:00' as landed_at", "length(content) as size_bytes",
        "cast(null as string) as meta_app", "content")


def test_merging_keeps_every_message_readable_once(spark, scratch):
    stream = LogObjectStream(spark, scratch, Outputs(messages=True))
    table = MessageTable(stream)

    def deliver(batch_id, day):
        # Made up for the test: two equal lines.
        stream.process(files(spark, (f"logs/a.2026-05-0{day}.{batch_id}.log", "10:00:00.000 [t] WARN a.B - same\n" * 2)), batch_id)

    def days():
        return sorted(r.day.day for r in table.read().collect())
    assert not table.merge() and days() == []
    deliver(0, 4)
    deliver(1, 5)
    assert days() == [4, 4, 5, 5]
    assert table.merge() and not table.merge()
    deliver(2, 4)
    assert days() == [4, 4, 4, 4, 5, 5]
    # A merge that breaks off after writing its rows changes nothing.
    table.merged.write("messages", table.read(), table.merged.next_run(), partition_by=("day",))
    assert days() == [4, 4, 4, 4, 5, 5]
    assert table.merge() and days() == [4, 4, 4, 4, 5, 5]
    deliver(2, 4)  # Spark repeats a batch that it had not yet recorded
    assert days() == [4, 4, 4, 4, 5, 5]
    assert len(list(Path(scratch, "tables/merged/messages/batch_id=0").glob("day=*/*.parquet"))) == 2


def record(name, key, sequencer, size=None):
    return {"eventName": name, "eventTime": "2026-05-04T10:00:00.000Z", "s3": {"object": {"key": key, "sequencer": sequencer, "size": size}}}


def test_restarts_count_lines_on_both_sides(spark):
    # Made up for the test: starts at 10:00:00 and 10:00:30, and lines at the edges of their spans.
    starts = "10:00:00.000 [run-main-0] INFO a.B - up\n[run-main-0]\n10:00:30.000 [run-main-0] x\n25:00:00.000 [run-main-0] x\n"
    lines = "".join(f"{time} [t] {level} a.B - x\n" for time, level in [
        ("08:59:59.999", "WARN"), ("09:00:00.000", "ERROR"), ("09:59:59.999", "INFO"), ("10:00:00.000", "WARN"),
        ("10:59:59.999", "INFO"), ("11:00:00.000", "ERROR"), ("11:00:30.000", "ERROR")])
    found = restart_impact(files(spark, ("logs/a.2026-05-04.1.log", starts), ("logs/a.2026-05-04.2.log", lines),
                                 ("logs/b.2026-05-04.2.log", lines), ("logs/c.2026-05-04.1.log", "00:00:00.000 [run-main-0]\n")))
    assert {(r.app, r.line_no): tuple(r)[4:] for r in found.collect()} == {
        ("a", 1): (2, 1, 2, 1), ("a", 3): (2, 1, 2, 1), ("c", 1): (0, 0, 0, 0)}


def test_an_hour_is_unusual_only_above_both_limits(spark):
    hour = 3600
    rows = [("a", 0, 300, 10), ("a", 1, 330, 33), ("a", 2, 100, 21), ("b", 0, 99, 50), ("b", 24, 99, 50), ("b", 49, 99, 99)]
    stats = spark.createDataFrame([(app, h * hour + 30, logs, errors) for app, h, logs, errors in rows],
                                  "app string, windowstart long, numLogs long, numErrors long")
    found = {(r.app, r.hour_start.hour + 24 * r.hour_start.day - 24): (r.base_logs, r.expected, r.unusual)
             for r in unusual_error_rates(stats).collect()}
    # 33 of 330 lines are exactly three times the expected 11.
    assert found[("a", 1)] == (300, 11.0, False)
    assert found[("a", 2)][0::2] == (630, True)
    assert found[("b", 0)] == (0, None, False) and found[("b", 24)][0] == 99 and found[("b", 49)] == (0, None, False)


def test_late_arrivals_do_not_depend_on_batches(spark, odd_dir, scratch):
    objects = read_table(spark, odd_dir, LOG_OBJECTS)
    found = []
    for name, ends in (("whole", ["2027-01-01"]), ("parts", ["2026-05-05", "2026-05-07", "2027-01-01"])):
        stream = LogObjectStream(spark, os.path.join(scratch, name), Outputs(stats=STANDARD))
        for number, (start, end) in enumerate(zip(["2000-01-01", *ends], ends)):
            stream.process(objects.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)), number)
        found.append(multiset(late_arrivals(stream.marked()).collect()))
    assert found[0] == found[1] and len(found[0]) > 10
