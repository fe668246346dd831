"""Spark's own watermark: with all files in one batch nothing is late, and
every window whose end the final watermark passed is written once."""

import os

import pytest

from pyspark.sql import functions as F

from logscope.config import STANDARD
from logscope.operators.stats import stats_of_lines
from logscope.operators.parse import parse_lines
from logscope.streaming.native import NativeWindowStream
from oracle import multiset


def test_one_batch_equals_every_landing_counted_once(spark, sf0001, scratch):
    stream = NativeWindowStream(spark, os.path.join(scratch, "native"), STANDARD)
    stream.run(sf0001)
    objects = spark.read.parquet(os.path.join(sf0001, "log_objects.parquet"))
    lines = parse_lines(objects.dropDuplicates(["object_key", "landed_at"]))
    expected = stats_of_lines(lines, STANDARD)
    final_mark = lines.where("kind = 'event'").agg(F.max(F.unix_seconds("event_time"))).first()[0] - 300
    expected = expected.where(F.col("windowend") <= final_mark)
    assert stream.dropped_late == 0
    assert multiset(stream.stats().collect()) == multiset(expected.collect())


@pytest.fixture()
def few_updates_kept(spark):
    name = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(name, 3)
    yield
    spark.conf.unset(name)


def test_late_lines_of_more_updates_than_spark_keeps(spark, scratch, few_updates_kept):
    # Made up for the test: after two lines at noon, ten files hold one line of the morning each.
    folder = os.path.join(scratch, "log_objects.parquet")
    for i in range(12):
        time = "12:00:00.000" if i < 2 else "08:00:00.000"
        rows = [(f"logs/app.2026-05-04.{i}.log", f"{time} [t] INFO a.B - {i}\n")]
        (spark.createDataFrame(rows, "object_key string, content string")
         .selectExpr("object_key", f"timestamp'2026-05-04 13:00:00' + interval {i} seconds as landed_at",
                     "1L as size_bytes", "'' as meta_app", "content").coalesce(1).write.mode("append").parquet(folder))
    stream = NativeWindowStream(spark, os.path.join(scratch, "native"), STANDARD)
    stream.run(scratch, max_files_per_trigger=1)
    assert stream.dropped_late == 10
