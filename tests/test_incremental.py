"""The incremental statistics store equals the batch statistics however the
landings are divided among runs, and a run with nothing new changes nothing."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from logscope.operators.stats import log_stats
from logscope.plans.incremental import IncrementalStats
from logscope.sources.tables import LOG_OBJECTS, SCHEMAS
from oracle import multiset


def test_any_division_into_runs_gives_the_batch_statistics(spark, odd_dir, scratch):
    objects = spark.read.parquet(os.path.join(odd_dir, "log_objects.parquet"))
    # Cut points at landings, so that keys landing twice are split across runs.
    times = [r[0] for r in objects.select("landed_at").distinct().orderBy("landed_at").collect()]
    expected = multiset(log_stats(objects).collect())

    one = IncrementalStats(spark, os.path.join(scratch, "one"))
    one.run(objects, times[-1])
    assert multiset(one.stats().collect()) == expected

    many = IncrementalStats(spark, os.path.join(scratch, "many"))
    for cut in (times[len(times) // 5], times[len(times) // 2], times[-2], times[-1]):
        many.run(objects, cut)
    assert multiset(many.stats().collect()) == expected

    before = multiset(many.stats().collect())
    many.run(objects, times[-1])
    assert multiset(many.stats().collect()) == before
    cutoffs = many.cutoffs().orderBy("run_id").select(F.col("run_id")).collect()
    assert [r.run_id for r in cutoffs] == [0, 1, 2, 3, 4]


def test_a_version_without_event_lines_replaces_the_one_before_it(spark, scratch):
    rng = random.Random(5)
    # Made up for the test: each key lands three to five times, some versions empty.
    start = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
    rows = []
    for key in range(8):
        for at in sorted(rng.sample(range(60), rng.randint(3, 5))):
            lines = "".join(f"12:00:{s:02d}.000 [main] WARN a.B - m\n" for s in range(rng.choice([0, 0, 1, 2, 40])))
            rows.append((f"logs/app{key % 3}.2026-05-04.1200.n{key}.log", start + dt.timedelta(minutes=at), len(lines), None, lines))
    objects = spark.createDataFrame(rows, SCHEMAS[LOG_OBJECTS])
    store = IncrementalStats(spark, os.path.join(scratch, "versions"))
    for minute in (9, 21, 33, 45, 60):
        store.run(objects, start + dt.timedelta(minutes=minute))
        landed = objects.where(F.col("landed_at") <= F.lit(start + dt.timedelta(minutes=minute)))
        assert multiset(store.stats().collect()) == multiset(log_stats(landed).collect())
