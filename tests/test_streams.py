"""Streams: results do not depend on batching, restarts and replays add nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logscope.config import COMPAT, STANDARD
from logscope.streaming.log_stream import LogObjectStream, Outputs
from logscope.streaming.stat_stream import StatRecordStream
from oracle import multiset


def split_table(source_dir, target_dir, name, order_column, parts, write=None):
    """Write a table as ``parts`` files in ``order_column`` order, with rising
    modification times, so a file stream reads them in that order. Rows with
    equal ``order_column`` stay in one file. ``write`` picks which parts to
    write now (all by default)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    table = table.sort_by(order_column)
    values = table.column(order_column)
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    cuts = [0]
    for i in range(1, parts):
        cut = i * n // parts
        while 0 < cut < n and values[cut].as_py() == values[cut - 1].as_py():
            cut += 1
        cuts.append(max(cut, cuts[-1]))
    cuts.append(n)
    paths = []
    for i in (range(parts) if write is None else write):
        chunk = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def run(spark, tables_dir, work_dir, outputs, max_files=None):
    stream = LogObjectStream(spark, work_dir, outputs)
    stream.run(tables_dir, max_files)
    return stream


def rows(df):
    return multiset(tuple(r) for r in df.collect())


@pytest.mark.parametrize("settings", [STANDARD, COMPAT], ids=["standard", "compat"])
def test_statistics_do_not_depend_on_batching(spark, sf0001, scratch, settings):
    split_table(sf0001, os.path.join(scratch, "tables"), "log_objects", "landed_at", 5)
    outputs = Outputs(files=True, messages=True, stats=settings)
    one = run(spark, sf0001, os.path.join(scratch, "one"), outputs)
    many = run(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "many"), outputs, 1)
    assert spark.read.parquet(many.tables.path("taken")).select("batch_id").distinct().count() == 5
    for table in ("stats", "late", "files", "messages", "quarantine"):
        assert rows(getattr(one, table)()) == rows(getattr(many, table)()), table


def test_a_backlog_is_taken_in_by_bytes(spark, sf0001, scratch):
    parts = split_table(sf0001, os.path.join(scratch, "tables"), "log_objects", "landed_at", 6)
    outputs = Outputs(files=True, messages=True, stats=STANDARD)
    one = run(spark, sf0001, os.path.join(scratch, "one"), outputs)
    bounded = LogObjectStream(spark, os.path.join(scratch, "bounded"), outputs)
    bounded.run(os.path.join(scratch, "tables"), max_bytes_per_trigger=int(2.5 * max(map(os.path.getsize, parts))))
    batches = spark.read.parquet(bounded.tables.path("landings")).select("batch_id").distinct().count()
    assert 1 < batches < 6
    for table in ("stats", "late", "files", "messages", "quarantine"):
        assert rows(getattr(one, table)()) == rows(getattr(bounded, table)()), table


def test_a_backlog_out_of_order_is_refused(spark, sf0001, scratch):
    parts = split_table(sf0001, os.path.join(scratch, "tables"), "log_objects", "landed_at", 2)
    os.utime(parts[0], (1_800_000_000, 1_800_000_000))
    with pytest.raises(StreamingQueryException, match="order of landing"):
        run(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "parts"), Outputs(files=True), 1)
    whole = run(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "whole"), Outputs(files=True))
    assert whole.files().count() > 0


def test_restart_resumes_without_repeats(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    split_table(sf0001, tables, "log_objects", "landed_at", 4, write=[0, 1])
    work = os.path.join(scratch, "work")
    outputs = Outputs(files=True, stats=STANDARD)
    first = run(spark, tables, work, outputs, 1)
    partial = first.stats().count()
    split_table(sf0001, tables, "log_objects", "landed_at", 4, write=[2, 3])
    resumed = run(spark, tables, work, outputs, 1)
    whole = run(spark, sf0001, os.path.join(scratch, "whole"), outputs)
    assert partial <= resumed.stats().count()
    assert rows(resumed.stats()) == rows(whole.stats())
    assert rows(resumed.files()) == rows(whole.files())
    again = run(spark, tables, work, outputs, 1)
    assert rows(again.stats()) == rows(whole.stats())


def test_replayed_batch_replaces_its_output(spark, sf0001, scratch):
    objects = spark.read.parquet(os.path.join(sf0001, "log_objects.parquet"))
    stream = LogObjectStream(spark, os.path.join(scratch, "work"), Outputs(files=True, stats=STANDARD))
    stream.process(objects, 0)
    before = (rows(stream.stats()), rows(stream.files()))
    stream.process(objects, 0)
    assert (rows(stream.stats()), rows(stream.files())) == before


def test_each_key_is_taken_once_at_its_first_landing(spark, odd_dir, scratch):
    stream = run(spark, odd_dir, os.path.join(scratch, "work"), Outputs(files=True))
    files = stream.files()
    assert files.count() == files.select("object_key").distinct().count()
    objects = spark.read.parquet(os.path.join(odd_dir, "log_objects.parquet"))
    first = objects.groupBy("object_key").agg(F.min("landed_at").alias("landed_at"))
    assert files.join(first, ["object_key", "landed_at"], "left_anti").count() == 0


def test_statistics_topic_compaction_and_outbox_do_not_depend_on_batching(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    split_table(sf001, tables, "stat_records", "published_at", 3)
    one = StatRecordStream(spark, os.path.join(scratch, "one"))
    one.run(sf001)
    many = StatRecordStream(spark, os.path.join(scratch, "many"))
    many.run(tables, 1)
    assert rows(one.compacted()) == rows(many.compacted())
    assert rows(one.outbox()) == rows(many.outbox())
    assert one.outbox().count() == one.outbox().select("app", "windowstart", "windowend",
                                                        "numLogs", "numErrors").distinct().count()


def test_notice_pipeline_alerts_each_window_once_across_restarts(spark, sf001, scratch):
    from logscope.streaming.notice_pipeline import NoticePipeline

    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    os.symlink(os.path.join(sf001, "log_objects.parquet"), os.path.join(tables, "log_objects.parquet"))
    split_table(sf001, tables, "arrival_notices", "received_at", 3, write=[0])
    work = os.path.join(scratch, "work")
    NoticePipeline(spark, work, tables).run(1)
    split_table(sf001, tables, "arrival_notices", "received_at", 3, write=[1, 2])
    resumed = NoticePipeline(spark, work, tables)
    resumed.run(1)
    whole = NoticePipeline(spark, os.path.join(scratch, "whole"), sf001)
    whole.run()
    assert rows(resumed.outbox()) == rows(whole.outbox())
    assert rows(resumed.stats()) == rows(whole.stats())
    outbox = resumed.outbox()
    assert outbox.count() == outbox.select("alert_id").distinct().count()


def test_statistics_topic_resumes_without_double_counting(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    split_table(sf001, tables, "stat_records", "published_at", 2, write=[0])
    work = os.path.join(scratch, "work")
    StatRecordStream(spark, work).run(tables)
    split_table(sf001, tables, "stat_records", "published_at", 2, write=[1])
    resumed = StatRecordStream(spark, work)
    resumed.run(tables)
    resumed.run(tables)
    whole = StatRecordStream(spark, os.path.join(scratch, "whole"))
    whole.run(sf001)
    assert rows(resumed.compacted()) == rows(whole.compacted())
    assert rows(resumed.outbox()) == rows(whole.outbox())
    assert resumed.audit().count() == whole.audit().count()


def test_fetch_from_a_day_partitioned_store_reads_only_announced_days(spark, sf001, scratch):
    from logscope.functions.keys import log_date_from_key
    from logscope.operators.fetch import fetch_announced
    from logscope.sources.notices import accepted_keys
    from logscope.streaming.notice_pipeline import NoticePipeline

    tables = os.path.join(scratch, "tables")
    objects = spark.read.parquet(os.path.join(sf001, "log_objects.parquet"))
    (objects.withColumn("log_day", log_date_from_key(F.col("object_key")))
     .write.partitionBy("log_day").parquet(os.path.join(tables, "log_objects.parquet")))
    os.symlink(os.path.join(sf001, "arrival_notices.parquet"), os.path.join(tables, "arrival_notices.parquet"))

    by_day = NoticePipeline(spark, os.path.join(scratch, "by_day"), tables,
                            stages=("ingress", "fetch"), store_day_column="log_day")
    by_day.run()
    flat = NoticePipeline(spark, os.path.join(scratch, "flat"), sf001, stages=("ingress", "fetch"))
    flat.run()
    assert rows(by_day.fetched()) == rows(flat.fetched())

    notices = spark.read.parquet(os.path.join(sf001, "arrival_notices.parquet"))
    one_day = accepted_keys(notices).where(F.col("key").contains(".2026-05-04."))
    stored = spark.read.parquet(os.path.join(tables, "log_objects.parquet"))
    import contextlib
    import io
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        fetch_announced(one_day, stored, store_day_column="log_day").explain("formatted")
    assert "PartitionFilters: [(isnull(log_day" in text.getvalue()


def test_transport_receives_each_new_alert_once(spark, sf001, scratch):
    import uuid

    delivered_dir = os.path.join(scratch, "delivered")
    os.makedirs(delivered_dir)

    def transport(rows):
        # Records the ids it was handed, one file per partition call.
        ids = [r.alert_id + "|" + str(r.numLogs) + "|" + str(r.numErrors) for r in rows]
        with open(os.path.join(delivered_dir, uuid.uuid4().hex), "w") as fh:
            fh.write("\n".join(ids))

    def delivered():
        out = []
        for name in os.listdir(delivered_dir):
            with open(os.path.join(delivered_dir, name)) as fh:
                out += [line for line in fh.read().split("\n") if line]
        return out

    work = os.path.join(scratch, "work")
    stream = StatRecordStream(spark, work, transport=transport, outputs=("alerts",))
    stream.run(sf001)
    first = delivered()
    assert len(first) == stream.outbox().count() > 0
    assert len(first) == len(set(first))
    StatRecordStream(spark, work, transport=transport, outputs=("alerts",)).run(sf001)
    assert sorted(delivered()) == sorted(first)  # a rerun with nothing new delivers nothing
