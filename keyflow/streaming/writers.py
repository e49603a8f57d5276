"""Actions outside Spark for single records of a stream, such as calls to another service.

:func:`each_record` is a sink for ``keyflow.streaming.runner.start``. It hands records to a
writer part by part and keeps a ledger of finished parts, so a micro-batch that is replayed
after a failure goes on where it stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources.sinks import publish

# Shipped by value, so that workers need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordWriter:
    """What to do with the records of a part. Subclass it; a copy is sent to each task."""

    def open(self, batch_id: int, part: int) -> None:
        """Called before a part's first record, for example to connect."""

    def process(self, record: Row) -> None:
        """Called for each record."""
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        """Called after the last record, or with the ``error`` that stopped the part."""


def each_record(writer: RecordWriter, path: str, order: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that hands every record to ``writer``, those of one part in the ``order`` of some columns.

    A micro-batch is first saved under ``<path>/records``, so its parts hold the same records
    when it is replayed. ``<path>/finished`` gets a file for each part once ``close`` has
    returned; such a part is never handed over again. A part that fails starts anew from its
    first record. A writer that acts only in ``close``, in one transaction, thus acts once per
    record unless the task is lost between ``close`` and its file in the ledger; give the other
    side ``batch_id`` and ``part`` to recognise that case. Keep speculative execution off.
    ``path`` must be storage that PyArrow can write to from all workers.
    """
    path = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        saved = f"{path}/records/batch={batch_id}"
        publish(batch.withColumn("_part", F.spark_partition_id()), saved)
        ledger = f"{path}/finished/batch={batch_id}"

        def run(records: Iterator[Row]) -> None:
            files, folder = FileSystem.from_uri(ledger)
            files.create_dir(folder)
            for part, rows in groupby(records, key=lambda r: r["_part"]):
                done = f"{folder}/part={part}"
                if files.get_file_info(done).type != FileType.NotFound:
                    continue
                writer.open(batch_id, part)
                try:
                    for row in rows:
                        writer.process(Row(*row.__fields__[:-1])(*row[:-1]))
                except BaseException as error:
                    writer.close(error)
                    raise
                writer.close(None)
                files.open_output_stream(done).close()

        schema = T.StructType([*batch.schema.fields, T.StructField("_part", T.IntegerType())])
        parts = batch.sparkSession.read.schema(schema).parquet(saved)
        parts.repartition("_part").sortWithinPartitions("_part", *order).foreachPartition(run)

    return write
