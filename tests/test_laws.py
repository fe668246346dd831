"""Laws the jobs must keep, checked on the stored tables."""

import json
import math
import os

from pyspark.sql import functions as F

from logscope.plans import batch
from logscope.streaming import jobs as streams


def test_problem_lines_never_exceed_lines(spark, sf001):
    stats = batch.log_stats(spark, sf001)
    assert stats.where("numErrors > numLogs").count() == 0
    assert stats.where("windowend - windowstart <> 30 OR windowstart % 30 <> 0").count() == 0


def test_long_windows_sum_the_short_ones_inside(spark, sf001):
    short = batch.log_stats(spark, sf001)
    long = batch.log_stats_windowed(spark, sf001, window_seconds=300, threshold=50)
    rolled = (short.groupBy("app", (F.col("windowstart") - F.col("windowstart") % 300).alias("windowstart"))
              .agg(F.sum("numLogs").alias("numLogs"), F.sum("numErrors").alias("numErrors")))
    a = {tuple(r) for r in rolled.collect()}
    b = {tuple(r) for r in long.select("app", "windowstart", "numLogs", "numErrors").collect()}
    assert a == b
    same = batch.log_stats_windowed(spark, sf001, window_seconds=30, threshold=10)
    assert sorted(same.collect()) == sorted(short.collect())


def test_hourly_levels_add_up_to_window_lines(spark, sf001):
    hourly = (batch.level_counts_hourly(spark, sf001)
              .groupBy("app", F.unix_seconds("hour_start").alias("hour")).agg(F.sum("lines").alias("n")))
    windows = (batch.log_stats(spark, sf001)
               .groupBy("app", (F.col("windowstart") - F.col("windowstart") % 3600).alias("hour"))
               .agg(F.sum("numLogs").alias("n")))
    assert {tuple(r) for r in hourly.collect()} == {tuple(r) for r in windows.collect()}


def test_census_kinds_add_up(spark, odd_dir):
    census = batch.file_line_census(spark, odd_dir)
    kinds = F.col("blank") + F.col("header") + F.col("event") + F.col("bad_timestamp") \
        + F.col("bad_layout") + F.col("bad_key")
    assert census.where(F.col("lines") != kinds).count() == 0
    assert census.count() == census.select("object_key").distinct().count()


def test_lines_are_accounted_once(spark, odd_dir):
    lines = batch.parse_lines_job(spark, odd_dir)
    n = lines.count()
    kept = batch.log_messages(spark, odd_dir).count()
    rejected = batch.invalid_lines(spark, odd_dir).count()
    dropped = lines.where(F.col("kind").isin("blank", "header")).count()
    assert kept + rejected + dropped == n


def test_json_files_decode_back(spark, odd_dir):
    files = {r.object_key: (r.app, r.content) for r in batch.log_files(spark, odd_dir).collect()}
    for r in batch.json_files(spark, odd_dir).collect():
        decoded = json.loads(r.json)
        assert set(decoded) == {"app", "content"}
        assert (decoded["app"], decoded["content"]) == files[r.object_key]
        assert all(ord(c) >= 0x20 for c in r.json)


def test_audit_texts_decode_back(spark, sf001):
    accepted = {r.notice_id: (r.app_id, r.key) for r in
                batch.ingest_notices(spark, sf001).where("error IS NULL").collect()}
    for r in batch.audit_keys(spark, sf001).collect():
        assert r.text.startswith("S3 Key is ")
        record = json.loads(r.text[len("S3 Key is "):])
        assert (record["appId"], record["key"]) == accepted[r.notice_id]
    fetched = {r.notice_id: (r.app, r.content) for r in
               batch.fetch_announced_files(spark, sf001).where("status = 'ok'").collect()}
    for r in batch.audit_files(spark, sf001).collect():
        record = json.loads(r.text[len("Message received: "):])
        assert (record["app"], record["content"]) == fetched[r.notice_id]


def test_landing_lag_quantiles_are_within_rank_tolerance(spark, sf001):
    lines = batch.parse_lines_job(spark, sf001).where("kind = 'event'")
    files = batch.log_files(spark, sf001).select("object_key", "landed_at")
    lags = (lines.groupBy("object_key", "app").agg(F.max("event_time").alias("last"))
            .join(files, "object_key")
            .select("app", ((F.unix_micros("landed_at") - F.unix_micros("last")) / 1e6).alias("lag")))
    by_app = {}
    for r in lags.collect():
        by_app.setdefault(r.app, []).append(r.lag)
    got = {r.app: r for r in batch.landing_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_app)
    for app, values in by_app.items():
        values.sort()
        n = len(values)
        row = got[app]
        assert row.objects == n and math.isclose(row.max_lag_s, values[-1], abs_tol=1e-6)
        for q, value in ((0.5, row.p50_lag_s), (0.95, row.p95_lag_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-6)]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks), (app, q)


def test_fanout_delivers_each_file_to_every_consumer(spark, sf0001):
    deliveries = streams.log_file_fanout(spark, sf0001)
    files = streams.stream_log_files(spark, sf0001)
    per_consumer = {r.consumer: r["count"] for r in deliveries.groupBy("consumer").count().collect()}
    assert per_consumer == {c: files.count() for c in ("printer", "audit", "statistics")}


def test_key_json_is_accepted_again_with_the_same_values(spark, sf001):
    from logscope.sources.notices import ingest_notices

    accepted = batch.ingest_notices(spark, sf001).where("error IS NULL")
    again = batch.json_keys(spark, sf001).join(accepted.select("notice_id", "received_at"), "notice_id")
    revalidated = ingest_notices(again.select("notice_id", "received_at", F.col("json").alias("body")))
    assert revalidated.where("error IS NOT NULL").count() == 0
    assert sorted(revalidated.drop("error").collect()) == sorted(accepted.drop("error").collect())



def test_notice_latency_matches_a_brute_force_search(spark, sf001):
    import duckdb

    objects = os.path.join(sf001, "log_objects.parquet")
    versions = duckdb.sql(f"SELECT DISTINCT object_key, epoch_us(landed_at) FROM '{objects}'").fetchall()
    accepted = [(r.key, r.received_at) for r in batch.ingest_notices(spark, sf001)
                .where("error IS NULL").select("key", F.unix_micros("received_at").alias("received_at"))
                .collect()]
    by_key = {}
    for key, t in accepted:
        by_key.setdefault(key, []).append(t)
    from logscope.functions.keys import app_from_key
    apps = {r.k: r.app for r in spark.createDataFrame([(k,) for k, _ in versions], "k string")
            .select("k", app_from_key(F.col("k")).alias("app")).collect()}
    expected = {}
    for key, landed in versions:
        later = [t for t in by_key.get(key, []) if t >= landed]
        latency = (min(later) - landed) / 1e6 if later else None
        expected.setdefault(apps[key], []).append(latency)
    got = {r.app: r for r in batch.notice_latency(spark, sf001).collect()}
    assert set(got) == set(expected)
    for app, values in expected.items():
        row = got[app]
        found = sorted(v for v in values if v is not None)
        assert (row.landings, row.announced, row.unannounced) == (len(values), len(found), len(values) - len(found))
        if found:
            assert math.isclose(row.max_latency_s, found[-1], abs_tol=1e-6)
            assert any(math.isclose(row.p50_latency_s, v, abs_tol=1e-6) for v in found)
