"""Extendible hashing: shards that fit a byte limit, with few of them split.

A directory maps the leading bits of a row's hash to a shard. It starts as one
shard, and only shards over the limit are split, each on one more bit. Adding
data later splits the shards that outgrow the limit and leaves the others as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text

HASH_BITS = 64
#: Bits added in each pass over the rows of shards that are still too large.
BITS_PER_PASS = 12


def _prefix(code: Column, depth: Column) -> Column:
    """The leading ``depth`` bits of a hash, with zeros after them."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        code.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), (HASH_BITS - depth).cast("int"))))


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``(depth, prefix, shard_bytes)`` of each shard for rows ``(code, n_bytes)``.

    Every hash has exactly one shard whose prefix it starts with. A shard at the
    full 64 bits may exceed the limit: its rows share one hash.
    """
    found = None
    cells = stored(rows.groupBy("code").agg(F.sum("n_bytes").alias("n_bytes")))
    depth = 0
    while depth < HASH_BITS:
        deepest = min(depth + BITS_PER_PASS, HASH_BITS)
        # Sum at the deepest level first; shallower levels add up few prefixes.
        fine = cells.groupBy(_prefix(F.col("code"), F.lit(deepest)).alias("code")).agg(F.sum("n_bytes").alias("n_bytes"))
        levels = (fine.select("code", "n_bytes", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
                  .groupBy("depth", _prefix(F.col("code"), F.col("depth")).alias("prefix"))
                  .agg(F.sum("n_bytes").alias("shard_bytes")))
        levels = stored(levels)
        fits = F.col("shard_bytes") <= max_bytes
        if deepest == HASH_BITS:
            fits |= F.col("depth") == HASH_BITS
        small = levels.where(fits)
        # A shard is a fitting prefix whose parent doesn't fit.
        parents = levels.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("_parent"))
        split = small.where(F.col("depth") > depth).join(
            parents, (small["depth"] == parents["depth"])
            & (_prefix(small["prefix"], small["depth"] - 1) == parents["_parent"]), "left_semi")
        shards = small.where(F.col("depth") == depth).union(split)
        found = shards if found is None else found.union(shards)
        large = stored(levels.where(~fits & (F.col("depth") == deepest)).select(F.col("prefix").alias("_large")))
        if large.isEmpty():
            break
        cells = stored(cells.join(large, _prefix(F.col("code"), F.lit(deepest)) == F.col("_large"), "left_semi"))
        depth = deepest
    return stored(found)


def _parts(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Number the rows of each shard ``(depth, prefix)`` and deal them to parts within the limit.

    Rows are numbered by the task that wrote them and then within it, so no task
    gathers a shard. A part takes as many rows as fit if all are as large as the largest.
    """
    shard = ["depth", "prefix"]
    numbered = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    # The high bits of the number are the writing task's.
    numbered = numbered.withColumn("_task", F.shiftright("_row", 33))
    tasks = numbered.groupBy(*shard, "_task").agg(F.count("*").alias("_n"), F.max("n_bytes").alias("_size"))
    whole = Window.partitionBy(*shard)
    before = tasks.select(*shard, "_task", F.max("_size").over(whole).alias("_largest"), (
        F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*shard, "_task").orderBy("_row")) - 1
    together = F.greatest(F.floor(F.lit(max_bytes) / F.col("_largest")), F.lit(1))
    return (numbered.withColumn("_own", own).join(before, [*shard, "_task"])
            .withColumn("part", F.floor((F.col("_before") + F.col("_own")) / together))
            .select(*rows.columns, "part"))


def assign_shards(docs: DataFrame, max_bytes: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``shard``, ``depth``, ``n_bytes`` and ``shard_bytes`` of each document, one row per input row.

    Documents are placed by the hash of id and text, so no source or other
    attribute can make a shard hot, and a document stays in its shard or in a
    split of it as the corpus grows. ``shard`` is the binary prefix of the
    shard's hashes (empty for the only shard). ``n_bytes`` is the text in
    UTF-8, 0 if it is null. A shard exceeds ``max_bytes`` only if one document
    does or equal rows do; equal rows are numbered and spread over as many
    parts as they need (``part``, 0 elsewhere), each within the limit unless it
    is a single row. Other columns are ignored.
    """
    code = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", *keep, code.alias("code"), F.octet_length(whole_text()).cast("long").alias("n_bytes"))
    shards = directory(rows, max_bytes)
    # Each depth in use is one equality; there are at most 65.
    depths = sorted(row[0] for row in shards.select("depth").distinct().collect())
    tried = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("code"), F.lit(d)).alias("prefix"))
                      for d in depths]) if depths else F.array().cast("array<struct<depth:int,prefix:bigint>>")
    placed = rows.select("*", F.inline(tried)).join(shards, ["depth", "prefix"])
    bits = F.lpad(F.conv(F.hex("prefix"), 16, 2), HASH_BITS, "0")
    over = (F.col("depth") == HASH_BITS) & (F.col("shard_bytes") > max_bytes)
    if shards.where(over).isEmpty():
        dealt = placed.withColumn("part", F.lit(0).cast("long"))
    else:
        dealt = placed.where(~over).withColumn("part", F.lit(0).cast("long")).unionByName(_parts(placed.where(over), max_bytes))
    return dealt.select("doc_id", *keep, F.substring(bits, F.lit(1), F.col("depth")).alias("shard"), "depth",
                        "part", "n_bytes", "shard_bytes")
