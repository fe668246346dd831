"""Pack documents into training sequences of one length with little padding.

Documents become token ids, and those longer than a sequence are cut. The
histogram of piece lengths is solved as a cutting-stock problem, and the
pieces, ranked within their length class, fill the places of its patterns.
Only the histogram, of at most one row per length class, reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text
from logscope.llm.cutting_stock import cut
from logscope.llm.tokenizing import encoder

#: Pieces of one length class that are ranked together in a task, on average.
RANKED_TOGETHER = 20_000
#: Characters of text whose pieces a task hands over at a time.
HANDED_OVER = 2_000_000


def _pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """The pieces of each text: place in the document, length, checksum and, if asked for, ids."""
    end = end_id.to_bytes(4, "little")

    def cut_ids(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [ids + end for ids in encoder(definition, drops_spaces=True).encode(rows.column("text").to_pylist())]
        totals = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
        count = -(-totals // capacity)
        row = np.repeat(np.arange(len(found)), count)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
        length = np.minimum(totals[row] - start, capacity)
        sums = [zlib.crc32(found[i][4 * s:4 * (s + n)]) for i, s, n in zip(row, start, length)]
        columns = {"doc_id": rows.column("doc_id").take(pa.array(row)), "start": start, "length": length,
                   "ids_crc32": np.array(sums, dtype=np.int64), "doc_tokens": totals[row]}
        if with_ids:
            # Pieces follow each other without gaps, so the ids of all texts are those of all pieces.
            columns["ids"] = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(length)), pa.int32()), np.frombuffer(b"".join(found), dtype="<i4"))
        return pa.RecordBatch.from_pydict(columns)

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = pc.cumulative_sum(pc.cast(pc.utf8_length(batch.column("text")), pa.int64())).to_numpy()
            bounds = np.flatnonzero(np.diff(chars // HANDED_OVER)) + 1
            for first, last in zip([0, *bounds], [*bounds, batch.num_rows]):
                if last > first:
                    yield cut_ids(batch.slice(first, last - first))
    fields = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}",
              "start long, length long, ids_crc32 long, doc_tokens long", *["ids array<int>"] * with_ids]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(cut_all, ", ".join(fields))


def _step(mean_length: float) -> int:
    """The unit of lengths, 1 to 16 tokens: rounding up to it adds less than two per cent on average."""
    return 1 << min(max(int(mean_length // 32), 1).bit_length() - 1, 4)


def _size_class(length: Column, step: int, capacity: int) -> Column:
    """The length in steps, rounded up, long pieces by up to a 64th; a full sequence at most."""
    coarse = F.greatest(F.lit(step), F.pow(2, F.length(F.bin(length)) - 7).cast("int"))
    return F.least(F.ceil(length / coarse) * coarse / step, F.lit(capacity // step)).cast("int")


def _place(size_class: Column, rank: Column, plan: list, lengths: np.ndarray) -> Column:
    """The sequence of the piece with a given rank in its length class.

    The plan has at most a few patterns for each length class, so it is
    shipped with the function.
    """
    begins: dict[int, list[tuple[int, int, int]]] = {int(length): [] for length in lengths}
    filled = {int(length): 0 for length in lengths}
    first = 0
    for pattern, times in plan:
        for kind in np.nonzero(pattern)[0]:
            length, count = int(lengths[kind]), int(pattern[kind])
            begins[length].append((filled[length], first, count))
            filled[length] += count * times
        first += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in begins.items()}

    @F.pandas_udf("long")
    def find(classes: pd.Series, ranks: pd.Series) -> pd.Series:
        found = np.empty(len(ranks), dtype=np.int64)
        kinds, wanted = classes.to_numpy(), ranks.to_numpy()
        for kind in np.unique(kinds):
            rows = kinds == kind
            starts, sequences, counts = tables[int(kind)]
            at = np.searchsorted(starts, wanted[rows], side="right") - 1
            found[rows] = sequences[at] + (wanted[rows] - starts[at]) // counts[at]
        return pd.Series(found)
    return find(size_class, rank)


def pack(docs: DataFrame, definition: str, end_id: int = 2, capacity: int = 4096,
         with_ids: bool = False) -> DataFrame:
    """One row per piece, with its place in a sequence of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    ``end_id`` ends every document, so a null or empty text is one piece of one
    token. A piece is ``length`` ids from ``start`` of its document and lies at
    ``offset`` of ``sequence_id``; sequences have no gaps. Each row is packed
    once, also if rows or ids repeat or ids are null. An empty table gives no
    pieces. Other columns are ignored.
    """
    pieces = stored(_pieces(docs, definition, end_id, capacity, with_ids).withColumn("_piece", F.monotonically_increasing_id()))
    places = pieces.drop("ids")
    step = _step(places.agg(F.avg("length")).first()[0] or 1)
    places = places.withColumn("_class", _size_class(F.col("length"), step, capacity))
    histogram = places.groupBy("_class").count().orderBy("_class").collect()
    lengths = np.array([row["_class"] for row in histogram], dtype=np.int64)
    demand = np.array([row["count"] for row in histogram], dtype=np.int64)
    plan = cut(lengths, demand, capacity // step) if len(lengths) else []

    # Rank within a class: the pieces of lower shares, then the place in the own share.
    shares = int(demand.max(initial=0)) // RANKED_TOGETHER + 1
    dealt = places.withColumn("_share", F.pmod(F.xxhash64("_piece"), F.lit(shares)))
    sizes = dealt.groupBy("_class", "_share").count()
    before = sizes.select("_class", "_share", (F.sum("count").over(
        Window.partitionBy("_class").orderBy("_share")) - F.col("count")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_class", "_share").orderBy("_piece")) - 1
    ranked = dealt.withColumn("_own", own).join(before, ["_class", "_share"])
    placed = ranked.withColumn("sequence_id", _place(
        F.col("_class"), F.col("_before") + F.col("_own"), plan, lengths))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_piece")
    offset = F.sum("length").over(within) - F.col("length")
    placed = placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"), "_piece")
    if with_ids:  # the ids are moved once, after everything else is decided
        placed = placed.join(pieces.select("_piece", "ids"), "_piece")
    return placed.drop("_piece")
