"""The as-of lookup equals a brute-force search, hot keys included."""

import datetime as dt
import random

from logscope.operators.asof import latest_at_or_before

BASE = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def as_utc(value):
    """Spark returns naive datetimes in the session time zone, UTC here."""
    return value if value is None or value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def test_latest_at_or_before_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 60 + [f"k{i}" for i in range(30)]
    versions = [(rng.choice(keys), BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400)))
                for _ in range(400)]
    probes = [(i, rng.choice(keys + ["never"]), BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400)))
              for i in range(600)]
    # Probes exactly at a version time must see that version.
    probes += [(1000 + i, k, t) for i, (k, t) in enumerate(versions[:20])]
    vdf = spark.createDataFrame(versions, "key string, landed_at timestamp")
    pdf = spark.createDataFrame(probes, "id long, key string, received_at timestamp")
    got = {r.id: as_utc(r.found) for r in latest_at_or_before(
        pdf, vdf, key="key", probe_time="received_at", version_time="landed_at", out="found",
        bucket_seconds=3600).collect()}
    for i, k, t in probes:
        earlier = [v for kk, v in versions if kk == k and v <= t]
        expected = max(earlier) if earlier else None
        assert got[i] == expected, (i, k, t)
