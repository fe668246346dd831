"""SimHash near-duplicate detection with deletion-variant signatures.

Fingerprints that differ in few bits are found by equality joins. A 64-bit
fingerprint is cut into so few segments that one of them differs by at most
one bit. Each segment is indexed whole and once for every bit left out; a pair
that differs in just that bit meets there, and the pair's full distance is then
checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text
from logscope.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words."""
    tokens = text.encode().lower().split()  # both steps treat ASCII only
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(shingle_words))) if len(tokens) >= shingle_words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a signed long with the same bits."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                     dtype=np.uint64).view(np.int64))
    return compute(text)


def _segment_masks(max_distance: int) -> list[int]:
    """Masks of the segments: with d differing bits, d // 2 + 1 segments leave one with at most one."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def similar_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in 1 to ``max_distance`` bits.

    ``nodes`` has one row ``(node, fp)`` for each distinct fingerprint.
    """
    variants = []
    for segment, mask in enumerate(_segment_masks(max_distance)):
        whole = F.lit(_signed(mask))
        variants.append(F.struct(F.lit(segment * (BITS + 1)).alias("variant"),
                                 F.col("fp").bitwiseAND(whole).alias("value")))
        variants += [
            F.struct(F.lit(segment * (BITS + 1) + 1 + bit).alias("variant"),
                     F.col("fp").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("value"))
            for bit in range(BITS) if mask >> bit & 1]
    # Spark takes the index for as small as its nodes, and would send it whole to every executor.
    index = nodes.select("node", "fp", F.inline(F.array(*variants)))
    left, right = index.alias("l"), index.hint("merge").alias("r")
    # A pair meets whole segments once, and a left-out bit only where it differs there.
    bit = F.col("l.variant") % (BITS + 1) - 1
    differs = F.call_function("shiftright", F.col("l.fp").bitwiseXOR(F.col("r.fp")),
                              F.greatest(bit, F.lit(0))).bitwiseAND(F.lit(1)) == 1
    return (left.join(right, (F.col("l.variant") == F.col("r.variant"))
                      & (F.col("l.value") == F.col("r.value")) & (F.col("l.fp") < F.col("r.fp"))
                      & ((bit < 0) | differs)
                      & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_distance))
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every document, one row per input row.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Copies share one fingerprint and are indexed once, so a
    large group of copies costs one row. A row with a null ``doc_id`` takes its
    group's component, which is null if no document of the group has an id.
    Other columns are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprints(whole_text(), shingle_words).alias("fp")))
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")))
    # A repeated doc_id can be the smallest of two fingerprints; both are then one node.
    links = similar_fingerprints(nodes.where("node is not null"), max_distance)
    labels = stored(connected_components(links))
    # Both tables grow with the corpus: merged, they never pass through the driver.
    groups = nodes.join(labels.hint("merge"), "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows keep all their columns. Of repeated rows with one id, one row stays.
    Documents without an id can't be told apart by it: they stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_distance)
    dropped = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    repeated = stored(docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 and _id is not null").select("_id"))
    kept = docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    once = kept.join(repeated, kept["doc_id"] == repeated["_id"], "left_anti")
    again = kept.join(repeated, kept["doc_id"] == repeated["_id"], "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again)
