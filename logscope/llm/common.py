"""Column helpers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.streaming.storage import checkpoint_root

#: ASCII white space, as a Java character class body: space and TAB to CR.
SPACES = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda's argument is evaluated before the lambda runs, so an expensive
    value that ``body`` reads for every element is not computed again.
    """
    return F.get(F.transform(F.array(value), body), 0)


def walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk an array in order with a state, and collect the values of type ``kind`` that are not null.

    ``step(state, item)`` gives the next state and a value. Each value is appended to a
    short block, so the work grows with the array and not with its square.
    """
    empty, none = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")

    def struct(state: Column, block: Column, blocks: Column) -> Column:
        return F.struct(state.alias("state"), block.alias("block"), blocks.alias("blocks"))

    def move(seen: Column, item: Column) -> Column:
        state, value = step(seen.state, item)
        new = F.filter(F.array(value), lambda v: v.isNotNull())
        return F.when(F.size(seen.block) < 200, struct(state, F.concat(seen.block, new), seen.blocks)).otherwise(
            struct(state, new, F.concat(seen.blocks, F.array(seen.block))))
    return F.aggregate(items, struct(start, empty, none), move,
                       lambda seen: F.flatten(F.concat(seen.blocks, F.array(seen.block))))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Words between ASCII white space, in order, unchanged."""
    return F.array_remove(F.split(text, f"[{SPACES}]+", -1), "")


def run_folder(spark: SparkSession) -> str:
    """A new folder in the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    This cuts the lineage, survives the loss of executors, and gives later
    joins the table's real size.
    """
    path = run_folder(table.sparkSession)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
