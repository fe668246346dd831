"""Log files read straight from a folder of an object store or file system.

``scan_whole_files`` reads every file whole, as one row, with Spark's text
source (``wholetext``) and names it by its path below the root: the store's
object key. ``stream_new_files`` does the same as a file stream, so each
file is picked up once as it lands. Both give rows shaped like the stored
``log_objects`` table, so every job runs on them unchanged.

File paths come back as percent-encoded URIs; the key is the path below the
root, decoded, with a literal ``+`` kept as it is. Spark's file sources skip empty
files, so the scan adds their rows from the folder's listing; the stream gives
no row for them. Names that start with ``_`` or ``.`` are hidden files to Spark
and are left out. A whole-file read cannot split a file across tasks; very
large files are better read by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.sources.tables import bounded


def qualified_root(spark: SparkSession, root: str) -> str:
    """The root folder as the URI prefix Spark reports in file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def key_below_root(file_path: Column, root_uri: str) -> Column:
    """Decoded path of a file below ``root_uri``."""
    relative = F.substring(file_path, len(root_uri) + 2, 1 << 30)
    protected = F.replace(relative, F.lit("+"), F.lit("%2B"))
    return F.when(file_path.startswith(root_uri + "/"), F.coalesce(F.try_url_decode(protected), relative))


def _as_objects(df: DataFrame, root_uri: str) -> DataFrame:
    meta = F.col("_metadata")
    return df.select(
        key_below_root(meta["file_path"], root_uri).alias("object_key"),
        meta["file_modification_time"].alias("landed_at"),
        meta["file_size"].alias("size_bytes"),
        F.lit(None).cast("string").alias("meta_app"),
        F.col("value").alias("content"),
    )


def _empty_files(spark: SparkSession, root: str, glob: str) -> list[tuple[str, int]]:
    """Key and modification time in milliseconds of each empty file below ``root``."""
    prefix = qualified_root(spark, root) + "/"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, wanted = hadoop.Path(root), hadoop.GlobFilter(glob)
    folders, found = [folder], []
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while folders:
        for status in fs.listStatus(folders.pop()):
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                folders.append(path)
            elif status.getLen() == 0 and wanted.accept(path):
                found.append((path.toString().removeprefix(prefix), status.getModificationTime()))
    return found


def scan_whole_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``object_key, landed_at, size_bytes, meta_app, content``, one row per file.

    ``glob`` restricts the file names. An empty file has empty content.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
          .text(root, wholetext=True))
    objects = _as_objects(df, qualified_root(spark, root))
    empty = _empty_files(spark, root, glob)
    if not empty:
        return objects
    return objects.unionByName(spark.createDataFrame(empty, "object_key string, modified long").select(
        "object_key",
        F.timestamp_millis("modified").alias("landed_at"),
        F.lit(0).cast("long").alias("size_bytes"),
        F.lit(None).cast("string").alias("meta_app"),
        F.lit("").alias("content")))


def stream_new_files(spark: SparkSession, root: str, glob: str = "*",
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``scan_whole_files`` with content, as a stream of newly landed files."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    reader = bounded(reader, max_files_per_trigger, max_bytes_per_trigger)
    return _as_objects(reader.text(root, wholetext=True), qualified_root(spark, root))
