"""Writing results: topic messages, text lines, ordered message files.

Batch writes go to a new location (``errorifexists``) so a job never overwrites
its input or an earlier run. Topic messages carry the columns Spark's Kafka sink
expects (``key``, ``value`` as binary, optional ``timestamp``), so the same
DataFrame can be written to a broker with ``format("kafka")``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_messages(messages: DataFrame, path: str) -> None:
    """Write key/value messages as a Parquet topic folder."""
    messages.write.mode("errorifexists").parquet(path)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write key/value messages to a broker topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_in_file_order(messages: DataFrame, path: str, order: list[str]) -> None:
    """Write messages range-partitioned and sorted by ``order``, so files keep the input order.

    Part files are numbered in range order and each is sorted, so reading them in
    name order gives the rows in ``order``.
    """
    messages.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to the new folder ``path``, which appears only when it is complete.

    The files are written to a hidden folder beside it, which is then renamed. A folder that is
    there already stays as it is, and the result is False; so a job that repeats a step after a
    failure neither writes its output twice nor takes away files that others are reading. What a
    stopped job leaves in hidden folders is ignored by readers. Needs a file system that renames
    folders at once, as HDFS and local ones do.
    """
    context = df.sparkSession.sparkContext
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    at = lambda folder: context._jvm.org.apache.hadoop.fs.Path(folder)
    files = at(path).getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(at(path)):
        return False
    df.write.format(fmt).save(hidden)
    if not files.rename(at(hidden), at(path)):
        raise OSError(f"could not rename {hidden} to {path}")
    return True


@contextmanager
def saved(df: DataFrame, parent: str) -> Iterator[DataFrame]:
    """``df`` computed once and read from files, in a new folder under ``parent`` that is deleted in the end.

    A cached partition is read by one task, however large it is. Files are read in parts of
    ``spark.sql.files.maxPartitionBytes``, and only the columns in use.
    """
    context = df.sparkSession.sparkContext
    folder = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        at = context._jvm.org.apache.hadoop.fs.Path(folder)
        at.getFileSystem(context._jsc.hadoopConfiguration()).delete(at, True)
