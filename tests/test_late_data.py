"""Late data: four files arriving in order, 30-second windows, no delay.

The files hold lines at these seconds of the day: [1, 35], [5, 65],
[10, 70], [90]. Each arrival is processed before the next one lands, on one
checkpoint. The window at 90 stays open; the lines at 5 and 10 are late.
Lines and keys are made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from logscope.config import StatsSettings
from logscope.streaming.log_stream import LogObjectStream, Outputs
from logscope.streaming.native import NativeWindowStream

DAY = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
ARRIVALS = [[1, 35], [5, 65], [10, 70], [90]]
NO_DELAY = StatsSettings(name="standard", delay_seconds=0)


def land(folder, i, seconds):
    content = "".join(f"00:{s // 60:02d}:{s % 60:02d}.000 [t] WARN a.B - s{s}\n" for s in seconds)
    table = pa.table({
        "object_key": [f"logs/shop.2026-05-04.0000.w{i}.log"],
        "landed_at": pa.array([DAY + dt.timedelta(minutes=10 + i)], pa.timestamp("us", tz="UTC")),
        "size_bytes": [len(content)],
        "meta_app": ["shop"],
        "content": [content],
    })
    path = os.path.join(folder, "log_objects.parquet", f"part-{i:03d}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def windows(df):
    return sorted((r.windowstart % 86400, r.numLogs) for r in df.collect())


def test_each_arrival_closes_its_windows_before_the_next(spark, scratch):
    tables = os.path.join(scratch, "tables")
    work = os.path.join(scratch, "work")
    native = NativeWindowStream(spark, os.path.join(scratch, "native"), NO_DELAY)
    dropped_native = 0
    for i, seconds in enumerate(ARRIVALS):
        land(tables, i, seconds)
        LogObjectStream(spark, work, Outputs(stats=NO_DELAY)).run(tables)
        native.run(tables)
        dropped_native += native.dropped_late
        native.dropped_late = 0
    exact = LogObjectStream(spark, work, Outputs(stats=NO_DELAY))
    assert windows(exact.stats()) == [(0, 1), (30, 1), (60, 2)]
    late = sorted(r.min_ms // 1000 % 86400 for r in exact.late().collect())
    assert late == [5, 10]
    assert windows(native.stats()) == [(0, 1), (30, 1), (60, 2)]
    assert dropped_native == 2


def test_one_batch_of_all_arrivals_gives_the_same_answer(spark, scratch):
    tables = os.path.join(scratch, "tables")
    for i, seconds in enumerate(ARRIVALS):
        land(tables, i, seconds)
    exact = LogObjectStream(spark, os.path.join(scratch, "work"), Outputs(stats=NO_DELAY))
    exact.run(tables)
    assert windows(exact.stats()) == [(0, 1), (30, 1), (60, 2)]
    assert sorted(r.min_ms // 1000 % 86400 for r in exact.late().collect()) == [5, 10]
    # Spark's own watermark only moves between micro-batches: nothing is late here.
    native = NativeWindowStream(spark, os.path.join(scratch, "native"), NO_DELAY)
    native.run(tables)
    assert native.dropped_late == 0
    assert windows(native.stats()) == [(0, 3), (30, 1), (60, 2)]
