"""As-of lookup: for each probe, the latest version at or before its time.

Spark has no as-of join, and an equi-join on the key followed by a filter
would pair every probe with every version of its key, which explodes on a
hot key. Instead probes and versions are put in one stream and scanned in
time order, in two levels so that no single key becomes one task:

1. Time is cut into buckets. Per key and bucket the latest version time is
   aggregated (map-side combined), and a window over the key's buckets, in
   bucket order, carries the latest version of all earlier buckets into each
   bucket. A key has at most one row per bucket, so this window is bounded
   by the time span, not by the number of rows.
2. Within a key and bucket, probes and versions are ordered by time
   (versions first on ties) and a running maximum gives the latest version
   at or before each probe.

The answer is the later of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts, bucket_seconds: int):
    return F.floor(F.unix_seconds(ts) / bucket_seconds).cast("long")


def latest_at_or_before(probes: DataFrame, versions: DataFrame, key: str, probe_time: str,
                        version_time: str, out: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add column ``out`` to ``probes``: the latest ``version_time`` of the same
    ``key`` at or before ``probe_time``, or null.

    ``versions`` has columns ``key`` and ``version_time``; duplicates are
    harmless.
    """
    probe_cols = probes.columns
    p = probes.withColumn("_b", _bucket(F.col(probe_time), bucket_seconds))
    v = (versions.select(F.col(key).alias(key), F.col(version_time).alias("_vt"))
         .withColumn("_b", _bucket(F.col("_vt"), bucket_seconds)))

    # Level 1: latest version in buckets strictly before each probe bucket.
    per_bucket = (v.groupBy(key, "_b").agg(F.max("_vt").alias("_bt"))
                  .withColumn("_side", F.lit(1)))
    probe_buckets = (p.select(key, "_b").distinct()
                     .withColumn("_bt", F.lit(None).cast("timestamp"))
                     .withColumn("_side", F.lit(0)))
    earlier = (Window.partitionBy(key).orderBy("_b", "_side")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (per_bucket.unionByName(probe_buckets)
             .withColumn("_carry", F.max("_bt").over(earlier))
             .where(F.col("_side") == 0)
             .select(key, "_b", "_carry"))

    # Level 2: running latest version within the key and bucket.
    probe_rows = (p.withColumn("_t", F.col(probe_time)).withColumn("_side", F.lit(1))
                  .withColumn("_vt", F.lit(None).cast("timestamp")))
    version_rows = (v.withColumn("_t", F.col("_vt")).withColumn("_side", F.lit(0)))
    upto = (Window.partitionBy(key, "_b").orderBy("_t", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (probe_rows.unionByName(version_rows, allowMissingColumns=True)
              .withColumn("_within", F.max("_vt").over(upto))
              .where(F.col("_side") == 1))

    return (within.join(carry, [key, "_b"], "left")
            .withColumn(out, F.greatest(F.col("_within"), F.col("_carry")))
            .select(*probe_cols, out))
