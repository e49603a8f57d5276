"""A table's records kept for joins with a stream, in folders that are merged as they grow old.

Every micro-batch adds a folder. Whenever ``MERGE_AT`` folders of one size stand side by side
they are merged into one of the next size, so after n micro-batches a join reads at most
``MERGE_AT - 1`` folders of each of about log n sizes. Merging drops records that no event can
meet any more: those replaced before the newest event time less the allowed lateness.

Which folders are read follows from the number of the micro-batch alone. So a replayed
micro-batch reads what it read before, and nothing needs to be locked or looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from keyflow.sources.sinks import publish

MERGE_AT = 8
RECORDS_PER_FILE = 1_000_000


class VersionTable:
    """The records of a table received in numbered micro-batches, with a ``key``, ``ts`` and ``offset``.

    ``schema`` is that of the records. ``lateness`` is how far events may be behind the newest
    one, for example ``"1 day"``; None keeps all records for ever.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, lateness: str | None):
        self.spark, self.path, self.key, self.lateness = spark, path.rstrip("/"), key, lateness
        # One row of each folder has no record but the time of the newest event.
        self.columns, self.schema = schema.names, StructType([*schema.fields, StructField("_newest", TimestampType())])

    def _folder(self, start: int, size: int) -> str:
        return f"{self.path}/from-{start}-batches-{size}"

    def folders(self, batches: int) -> list[str]:
        """The folders that hold the first ``batches`` micro-batches, the largest first."""
        size, start, found = 1, 0, []
        while size * MERGE_AT <= batches:
            size *= MERGE_AT
        while size:
            while start + size <= batches:
                found.append(self._folder(start, size))
                start += size
            size //= MERGE_AT
        return found

    def _write(self, records: DataFrame, newest: DataFrame, folder: str) -> None:
        files = 1 + records.count() // RECORDS_PER_FILE
        # A coalesce would let the few writing tasks read the whole micro-batch, events included.
        publish(records.unionByName(newest, allowMissingColumns=True).select(*self.schema.names).repartition(files), folder)

    def add(self, batch_id: int, records: DataFrame, events: DataFrame) -> None:
        """Keep the ``records`` of a micro-batch, and the newest ``ts`` of its ``events``; merge folders if it is time."""
        self._write(records, events.agg(F.max("ts").alias("_newest")), self._folder(batch_id, 1))
        size = MERGE_AT
        while (batch_id + 1) % size == 0:
            self._merge(batch_id + 1 - size, size)
            size *= MERGE_AT

    def _merge(self, start: int, size: int) -> None:
        part = size // MERGE_AT
        rows = self.spark.read.schema(self.schema).parquet(*(self._folder(start + i * part, part) for i in range(MERGE_AT)))
        records, newest = rows.where(F.col(self.key).isNotNull()), rows.agg(F.max("_newest").alias("_newest"))
        if self.lateness:
            # An event meets the record with the highest offset up to its time. Of the records
            # older than all events to come, that can only be the last one of each key.
            settled = F.col("ts") <= F.lit(newest.first()._newest) - F.expr(f"INTERVAL {self.lateness}")
            last = records.where(settled).groupBy(self.key).agg(F.max_by(F.struct(*self.schema.names), "offset").alias("r"))
            records = records.where(~F.coalesce(settled, F.lit(False))).union(last.select("r.*"))
        self._write(records, newest, self._folder(start, size))

    def read(self, batch_id: int) -> DataFrame:
        """The records received up to micro-batch ``batch_id`` that events may still meet."""
        rows = self.spark.read.schema(self.schema).parquet(*self.folders(batch_id + 1))
        return rows.where(F.col(self.key).isNotNull()).select(*self.columns)
