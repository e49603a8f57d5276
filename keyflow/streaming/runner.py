"""Running Structured Streaming jobs over topic archives and reading their state.

A job is started with a checkpoint location; starting it again with the same
location resumes where it stopped, with its state, and processes only new
input. ``run_available`` processes everything available now and stops, which
is how a scheduled job (or a replay) drives a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import STATE_CONF
from keyflow.sources.sinks import publish
from keyflow.sources.topics import RAW_SCHEMA


def use_keyed_state(spark: SparkSession) -> None:
    """Let streams that this session starts from now on keep their state in RocksDB, with a log of changes."""
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)


def topic_stream(
    spark: SparkSession,
    base: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The archive ``<base>/<table>.parquet`` (one file or a folder of files) as a stream.

    The path is given as a pattern, so a single-file archive is a valid source
    and files added beside it later are picked up by a restarted job.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base.rstrip('/')}/{table}.parque[t]")


def folder_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream (for example a topic written by another job)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``trigger(availableNow=True)`` has drained its input."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a checkpoint, writing through ``sink`` (foreachBatch) or to a Parquet ``path``.

    With ``processing_time`` (for example ``"10 seconds"``) the query keeps running and looks
    for new input that often; every job passes it on as ``every``. Otherwise it stops once
    the input available now is drained.
    """
    use_keyed_state(df.sparkSession)
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").start(path)


def state_operator_id(spark: SparkSession, checkpoint: str, operator_name: str) -> int:
    """The id of the stateful operator named ``operator_name`` in a job's checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    row = meta.filter(F.col("operatorName") == operator_name).select("operatorId").first()
    if row is None:
        raise ValueError(f"no {operator_name} state in {checkpoint}")
    return int(row[0])


def state_operator_name(spark: SparkSession, checkpoint: str) -> str:
    """The name of the first stateful operator recorded in a job's checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    return meta.orderBy("operatorId").select("operatorName").first()[0]


def state_table(spark: SparkSession, checkpoint: str, operator_name: str) -> DataFrame:
    """The current keyed state of one operator of a job, read as a table (key, value)."""
    op = state_operator_id(spark, checkpoint, operator_name)
    return spark.read.format("statestore").option("operatorId", op).load(checkpoint)


def state_updates(spark: SparkSession, checkpoint: str, operator_name: str, first_batch: int = 0, last_batch: int | None = None) -> DataFrame:
    """Every change of one operator's keyed state in a range of micro-batches: batch_id, change_type, key, value.

    Without ``last_batch`` the range ends with the newest one. The store keeps the changes of
    its newest ``spark.sql.streaming.minBatchesToRetain`` micro-batches, 100 unless set.
    """
    reader = (
        spark.read.format("statestore").option("operatorId", state_operator_id(spark, checkpoint, operator_name))
        .option("readChangeFeed", "true").option("changeStartBatchId", first_batch)
    )
    return (reader if last_batch is None else reader.option("changeEndBatchId", last_batch)).load(checkpoint)


def append_batches(path: str, lines_path: str | None = None, line: Column | None = None,
                   topic_path: str | None = None, messages: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each micro-batch to ``path/batch=<id>``.

    With ``lines_path``, ``line`` of each row also goes to a text folder; with ``topic_path``,
    ``messages`` of the rows go to a folder of topic messages. All outputs come from one
    computation. Each folder appears when it is complete and then stays as it is, also when
    the micro-batch is replayed after a failure. So output is written once, and another job
    can read the folders as a stream while this one runs, stops or starts again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        at = lambda folder: f"{folder.rstrip('/')}/batch={batch_id}"
        batch.persist()
        publish(batch, at(path))
        if lines_path:
            publish(batch.select(line.alias("value")), at(lines_path), "text")
        if topic_path:
            publish(messages(batch), at(topic_path))
        batch.unpersist()

    return write


def state_fields(state: DataFrame, key_names: list[str], value_names: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Name a state table's key and value fields by position; columns in ``keep`` stay in front.

    The state store keeps grouping keys and aggregation buffers in declaration
    order; their stored names follow the plan's internal attributes.
    """

    def field(column: str, at: int) -> Column:
        # Two aggregates of one kind have fields of the same name, so each gets one of its own.
        fields = state.schema[column].dataType.fields
        own = T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)])
        return F.col(column).cast(own).getField(f"_{at}")

    return state.select(
        *keep,
        *[field("key", i).alias(n) for i, n in enumerate(key_names)],
        *[field("value", i).alias(n) for i, n in enumerate(value_names)],
    )
