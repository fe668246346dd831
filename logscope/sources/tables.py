"""Stored tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

LOG_OBJECTS = "log_objects"
ARRIVAL_NOTICES = "arrival_notices"
BUCKET_EVENTS = "bucket_events"
STAT_RECORDS = "stat_records"
DELIVERY_REPORTS = "delivery_reports"
EVENTS = "events"

# Schemas of the stored inputs, given explicitly to streaming reads.
SCHEMAS = {
    LOG_OBJECTS: T.StructType([
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("meta_app", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    ARRIVAL_NOTICES: T.StructType([
        T.StructField("notice_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    BUCKET_EVENTS: T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    STAT_RECORDS: T.StructType([
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def bounded(reader: DataStreamReader, max_files: int | None = None, max_bytes: int | None = None) -> DataStreamReader:
    """Limit what a file stream takes in at once: by number of files if given, else by their bytes.

    Spark takes one of the two options only. A batch holds one file at least.
    """
    if max_files:
        return reader.option("maxFilesPerTrigger", int(max_files))
    return reader.option("maxBytesPerTrigger", int(max_bytes)) if max_bytes else reader


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of the files that land in its folder.

    A file stream needs a directory, so the folder is read with a glob that
    keeps only this table's files; ``<name>.parquet`` may be a single file or
    a directory of part files.
    """
    reader = bounded(spark.readStream.schema(SCHEMAS[name]).format("parquet"),
                     max_files_per_trigger, max_bytes_per_trigger)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").load(path)
    # A single file is read from its folder; partition inference is turned off
    # so that partitioned tables beside it do not confuse the listing.
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .option("recursiveFileLookup", "true").load(tables_dir))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
