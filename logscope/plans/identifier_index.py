"""Which log files mention an order, request or other identifier.

The index is stored in folders by a hash of the identifier and sorted within them, so a
search reads one folder, and of that only the row groups that can hold the identifier.
Runs add the landings they are given. When a file was rewritten, the entries of its
earlier version stay stored but are no longer read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions import lines as L
from logscope.sources.objects import current_objects, current_versions, with_key_fields
from logscope.sources.tables import LOG_OBJECTS, read_table
from logscope.streaming.storage import BatchTables, new_work_dir

# A whole run of ASCII letters and digits with at least one digit.
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
SLOTS = 64

FILES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("copies", T.LongType()),
    T.StructField("replaces", T.TimestampType()),
])
VERSION_SCHEMA = T.StructType(FILES_SCHEMA.fields[:2])
ENTRY_SCHEMA = T.StructType([
    T.StructField("identifier", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("app", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("slot", T.IntegerType()),
])
INDEX_COLUMNS = ("identifier", "object_key", "app", "lines", "first_seen", "last_seen")


def slot_of(identifier: Column) -> Column:
    return F.pmod(F.xxhash64(identifier), F.lit(SLOTS)).cast("int")


def mentions(objects: DataFrame) -> DataFrame:
    """Per stored file and identifier, the event lines that mention it and their time span.

    A file's lines are grouped in the row that holds them, so nothing is shuffled.
    """
    def identifiers(line: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(L.layout_group(line, 5), F.lit(IDENTIFIER), F.lit(0)))

    events = F.filter(F.transform(L.raw_pieces("content"), L.strip_one_cr), lambda line: L.line_kind(line) == "event")
    lines = F.transform(events, lambda line: F.struct(
        identifiers(line).alias("identifiers"), L.event_time(line, F.col("log_date")).alias("seen")))
    found = F.flatten(F.transform(lines, lambda line: F.transform(
        line.identifiers, lambda identifier: F.struct(identifier.alias("identifier"), line.seen.alias("seen")))))
    # Sorted by identifier and time, each identifier is one stretch from its first line to its last.
    at = F.col("found")
    starts = F.filter(F.sequence(F.lit(0), F.size(at)), lambda i: (i == 0) | (i == F.size(at)) | (
        F.get(at, i).identifier != F.get(at, i - 1).identifier))
    stretches = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda start, n: F.struct(
        start.alias("start"), F.get("starts", n + 1).alias("end")))
    entries = F.transform(stretches, lambda s: F.struct(
        F.get(at, s.start).identifier.alias("identifier"), (s.end - s.start).cast("long").alias("lines"),
        F.get(at, s.start).seen.alias("first_seen"), F.get(at, s.end - 1).seen.alias("last_seen")))
    return (with_key_fields(objects.select("object_key", "landed_at", "content")).where("app is not null and log_date is not null")
            .select("object_key", "landed_at", "app", F.sort_array(found).alias("found"))
            .select("*", starts.alias("starts"))
            .select("object_key", "landed_at", "app", F.inline(entries)))


class IdentifierIndex:
    """An index in ``folder`` that runs extend."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = BatchTables(spark, folder)

    def add(self, landings: DataFrame) -> bool:
        """Index the files that are new or newer than their indexed version; tells whether there were any.

        Landings may come in any order and more than once.
        """
        run_id = self.tables.next_run()
        indexed = (self.tables.read("files", FILES_SCHEMA, before=run_id)
                   .groupBy("object_key").agg(F.max("landed_at").alias("replaces")))
        newer = current_versions(landings).join(indexed, "object_key", "left").where("replaces is null or landed_at > replaces")
        if newer.isEmpty():
            return False
        self.tables.write("files", newer.select(*FILES_SCHEMA.fieldNames()), run_id)
        files = self.tables.read_batch("files", FILES_SCHEMA, run_id)
        # Files that landed before all new ones aren't read again.
        since = files.agg(F.min("landed_at")).first()[0]
        recent = landings.where(F.col("landed_at") >= F.lit(since))
        # Keys that are stored more than once, or not new. Spark knows the written list's size, and moves no content for a short one.
        special = (recent.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows"))
                   .join(files.select("object_key", "landed_at"), "object_key", "left").where("rows > 1 or landed_at is null"))
        self.tables.write("special", special.select(*VERSION_SCHEMA.fieldNames()), run_id)
        entries = mentions(current_objects(recent, self.tables.read_batch("special", VERSION_SCHEMA, run_id)))
        placed = entries.withColumn("slot", slot_of(F.col("identifier"))).select(*ENTRY_SCHEMA.fieldNames())
        # One shuffle brings each slot together; Spark splits the large ones.
        ordered = placed.hint("rebalance", F.col("slot")).sortWithinPartitions("slot", "identifier")
        self.tables.write("entries", ordered, run_id, partition_by=("slot",))
        self.tables.finish_run(run_id)
        return True

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        """All entries, and the file versions whose entries are no longer read."""
        run_id = self.tables.next_run()
        replaced = (self.tables.read("files", FILES_SCHEMA, before=run_id).where("replaces is not null")
                    .select("object_key", F.col("replaces").alias("landed_at")))
        return self.tables.read("entries", ENTRY_SCHEMA, before=run_id), replaced

    def read(self) -> DataFrame:
        entries, replaced = self._stored()
        # Written first, the list has a known size; the entries then stay in place while it is short.
        folder = new_work_dir(self.tables.spark, "replaced_files")
        replaced.write.parquet(folder)
        replaced = self.tables.spark.read.schema(VERSION_SCHEMA).parquet(folder)
        return entries.join(replaced, VERSION_SCHEMA.fieldNames(), "left_anti").select(*INDEX_COLUMNS)

    def search(self, identifier: str) -> DataFrame:
        """The files that mention one identifier."""
        entries, replaced = self._stored()
        found = entries.where((F.col("slot") == slot_of(F.lit(identifier))) & (F.col("identifier") == identifier))
        return found.join(replaced, VERSION_SCHEMA.fieldNames(), "left_anti").select(*INDEX_COLUMNS)


def identifier_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Bring the index up to date with the log store and return it."""
    index = IdentifierIndex(spark, index_dir or new_work_dir(spark, "identifier_index"))
    index.add(read_table(spark, tables_dir, LOG_OBJECTS))
    return index.read()
