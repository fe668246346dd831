"""Stored tables that repeated runs extend, each row once.

``AppendOnceTable`` holds rows with a key. A run adds the rows whose key is not stored
yet and leaves stored rows as they are, so a job can be run again over all of its input,
also after it broke off. Runs are recorded once their rows are written; what a broken run
left behind is never read, and the next run replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions.keys import log_date_from_key
from logscope.sources.objects import every_version
from logscope.sources.tables import LOG_OBJECTS, SCHEMAS
from logscope.streaming.storage import BatchTables


class AppendOnceTable:
    """A table in ``folder`` with a unique, never null ``key``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: tuple[str, ...],
                 partition_by: tuple[str, ...] = ()):
        self.tables = BatchTables(spark, folder)
        self.schema = schema
        self.key = list(key)
        self.partition_by = partition_by

    def add(self, rows: DataFrame) -> bool:
        """Store the rows whose key is new; ``rows`` holds each key once. Tells whether there were any."""
        run_id = self.tables.next_run()
        stored = self.tables.read("rows", self.schema, before=run_id).select(*self.key)
        # Only keys are read to find out that nothing is new.
        if rows.select(*self.key).join(stored, self.key, "left_anti").isEmpty():
            return False
        new = rows.join(stored, self.key, "left_anti").select(*self.schema.fieldNames())
        self.tables.write("rows", new, run_id, partition_by=self.partition_by)
        self.tables.finish_run(run_id)
        return True

    def read(self) -> DataFrame:
        return self.tables.read("rows", self.schema, before=self.tables.next_run())


class LogStoreByDay:
    """A copy of the log store with a folder for each day that keys name (``log_day``).

    A notice-driven fetch over it reads only the days that are announced. Every version of
    a key is kept, exact repeats once, and keys that name no day have a null ``log_day``.
    Landings come in the order of time, so a task writes few days, and file content is
    not shuffled.
    """

    DAY = "log_day"

    def __init__(self, spark: SparkSession, folder: str):
        schema = T.StructType([*SCHEMAS[LOG_OBJECTS].fields, T.StructField(self.DAY, T.DateType())])
        self.table = AppendOnceTable(spark, folder, schema, ("object_key", "landed_at"), (self.DAY,))

    def add(self, log_objects: DataFrame) -> bool:
        """Store the landings that the copy lacks."""
        return self.table.add(every_version(log_objects).withColumn(self.DAY, log_date_from_key(F.col("object_key"))))

    def read(self) -> DataFrame:
        return self.table.read()
