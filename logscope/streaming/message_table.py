"""The message table of a log stream, with the small files of its batches merged by day.

``merge`` copies what finished batches have written into few large files per day and then
records up to which batch it went. Readers take merged messages up to there and the
stream's own files after it. So every message is read once, whenever a merge runs or
breaks off. Merged batches are never deleted here; an expiry rule of the storage can
remove them once no reader started before the merge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions.times import utc_date
from logscope.streaming.log_stream import MESSAGE_SCHEMA, LogObjectStream
from logscope.streaming.storage import BatchTables

BY_DAY = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])
UNTIL_SCHEMA = T.StructType([T.StructField("until", T.LongType())])


def _with_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("day", utc_date(F.timestamp_millis("timestamp"))).select(*BY_DAY.fieldNames())


class MessageTable:
    def __init__(self, stream: LogObjectStream):
        self.spark = stream.spark
        self.batches = stream.tables
        self.merged = BatchTables(stream.spark, stream.tables.path("merged"))

    def _until(self, run_id: int) -> int:
        """The first batch that the runs before ``run_id`` have not merged."""
        row = self.merged.read_batch("until", UNTIL_SCHEMA, run_id - 1).first()
        return row.until if row else 0

    def _batches_from(self, first: int, before: int | None = None) -> DataFrame:
        rows = self.batches.read_with_batch("messages", MESSAGE_SCHEMA, before=before)
        return _with_day(rows.where(F.col("batch_id") >= first))

    def merge(self) -> bool:
        """Merge the batches finished since the last merge; tells whether there were any."""
        run_id, finished = self.merged.next_run(), self.batches.next_run()
        first = self._until(run_id)
        if first == finished:
            return False
        # Rebalancing joins small days' rows in one file each and splits large days.
        rows = self._batches_from(first, before=finished).hint("rebalance", F.col("day"))
        self.merged.write("messages", rows, run_id, partition_by=("day",))
        self.merged.write("until", self.spark.createDataFrame([(finished,)], UNTIL_SCHEMA).coalesce(1), run_id)
        self.merged.finish_run(run_id)
        return True

    def read(self) -> DataFrame:
        run_id = self.merged.next_run()
        return self.merged.read("messages", BY_DAY, before=run_id).unionByName(self._batches_from(self._until(run_id)))
