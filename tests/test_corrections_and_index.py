"""Stored results that later runs extend: corrections, the identifier index and new notices."""

import os

from pyspark.sql import functions as F
from logscope.plans.corrections import CorrectionTopic, corrections, stat_corrections
from logscope.plans.identifier_index import IdentifierIndex, mentions
from logscope.operators.catalog import missed_files
from logscope.sources.tables import SCHEMAS, LOG_OBJECTS, read_table
from logscope.streaming.log_stream import STATS_SCHEMA
from oracle import multiset


def stats(spark, *rows):
    return spark.createDataFrame([(app, start, start + 30, logs, errors, int(errors > 10)) for app, start, logs, errors in rows],
                                 STATS_SCHEMA)


def test_corrections_have_zeros_where_a_side_lacks_the_window(spark):
    published_rows = stats(spark, ("a", 0, 5, 1), ("a", 30, 20, 11), ("b", 0, 3, 0))
    final = stats(spark, ("a", 0, 5, 1), ("a", 30, 21, 12), ("c", 0, 40, 11))
    found = {(r.app, r.windowstart): tuple(r)[3:] for r in corrections(published_rows, final).collect()}
    assert found == {("a", 30): (21, 12, 1, 20, 11, 1, False), ("b", 0): (0, 0, 0, 3, 0, 0, False),
                     ("c", 0): (40, 11, 1, 0, 0, 0, True)}


def test_corrections_are_published_once_and_again_when_they_change(spark, scratch):
    sent = os.path.join(scratch, "sent")
    os.mkdir(sent)

    def transport(rows):
        for row in rows:
            with open(os.path.join(sent, row.alert_id), "a") as mail:
                mail.write(row.app)
    streamed = stats(spark, ("a", 0, 20, 9), ("b", 0, 3, 0))
    topic = CorrectionTopic(spark, scratch, transport=transport)
    late = stats(spark, ("a", 0, 23, 12), ("b", 0, 3, 0))
    assert topic.publish(streamed, late)
    assert not topic.publish(streamed, late)
    # The file is rewritten without the late lines, so the first numbers hold again.
    assert topic.publish(streamed, streamed)
    assert not topic.publish(streamed, streamed)
    assert sorted((r.app, r.numLogs) for r in topic.read().collect()) == [("a", 20), ("a", 23)]
    assert [open(os.path.join(sent, name)).read() for name in os.listdir(sent)] == ["a"]


def test_a_second_run_of_the_correction_job_publishes_nothing(spark, odd_dir, scratch):
    first = multiset(stat_corrections(spark, odd_dir, scratch).collect())
    topic = CorrectionTopic(spark, scratch)
    runs = topic.tables.next_run()
    assert multiset(stat_corrections(spark, odd_dir, scratch).collect()) == first
    assert topic.tables.next_run() == runs == 1
    assert topic.read().count() == sum(first.values()) > 0


def landing(key, at, *messages):
    # Made up for the test: one INFO line for each message.
    content = "".join(f"10:00:0{i}.000 [t] INFO a.B - {message}\n" for i, message in enumerate(messages))
    return key, at, len(content), None, content


def landings(spark, *rows):
    text = spark.createDataFrame(rows, "object_key string, landed_at string, size_bytes long, meta_app string, content string")
    return text.withColumn("landed_at", F.to_timestamp("landed_at")).select(*SCHEMAS[LOG_OBJECTS].fieldNames())


def test_identifiers_are_whole_runs_with_a_digit(spark, scratch):
    index = IdentifierIndex(spark, scratch)
    index.add(landings(spark, landing("logs/a.2026-05-04.1.log", "2026-05-04 10:01:00",
                                      "payload <0a3f> took 1250 ms", "again 0a3f, 0a3f and 0A3F", "é7ü x_9 plain", "")))
    assert {r.identifier: r.lines for r in index.read().collect()} == {"0a3f": 2, "1250": 1, "0A3F": 1, "7": 1, "9": 1}


def test_mentions_are_counted_where_their_file_is_read(spark):
    # Made up for the test: lines out of order, a repeated identifier, a line that is no event, and no final line feed.
    content = ("10:00:07.000 [t] INFO a.B - order 17 and 17\r\n10:00:02.500 [t] WARN a.B - order 17 by u4\n"
               "order 17\n10:00:05.000 [t] INFO a.B - order 17")
    found = mentions(landings(spark, ("logs/a.2026-05-04.1.log", "2026-05-04 10:01:00", len(content), None, content),
                              ("logs/a.log", "2026-05-04 10:01:00", len(content), None, content),
                              landing("logs/b.2026-05-04.1.log", "2026-05-04 10:01:00", "plain")))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.app, r.identifier, r.lines, f"{r.first_seen:%S.%f}", f"{r.last_seen:%S.%f}") for r in found.collect()) == [
        ("a", "17", 3, "02.500000", "07.000000"), ("a", "u4", 1, "02.500000", "02.500000")]


def test_index_follows_rewritten_files_in_any_order(spark, scratch):
    key, other = "logs/a.2026-05-04.1.log", "logs/b.2026-05-04.1.log"
    old, new = landing(key, "2026-05-04 10:01:00", "order 17", "order 18"), landing(key, "2026-05-04 10:09:00", "order 17")
    extra = landing(other, "2026-05-04 10:05:00", "order 18")
    for number, runs in enumerate([[[old], [extra, new, new]], [[new], [old, extra]]]):
        index = IdentifierIndex(spark, os.path.join(scratch, str(number)))
        for rows in runs:
            assert index.add(landings(spark, *rows))
        assert sorted((r.identifier, r.object_key, r.lines) for r in index.read().collect()) == [("17", key, 1), ("18", other, 1)]
    assert not index.add(landings(spark, old, new, extra))
    assert [r.object_key for r in index.search("18").collect()] == [other]
    plan = index.search("18")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "slot" in plan.split("PartitionFilters")[1].split("\n")[0] and "EqualTo(identifier,18)" in plan
