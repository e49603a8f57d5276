"""Bulk loading of ``key,value`` text lines as keyed messages, and the order log.

A line is split at its first comma: the key is the text before it, unchanged;
the value is everything after it, later commas and a trailing carriage return
included. Lines without a comma, blank ones included, are skipped. The order
log decodes each value as {orderId, text} and writes one description line per
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.sinks import write_in_file_order
from keyflow.streaming.runner import append_batches, run_available, start


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ``order_lines`` table: source_file, line_no, line."""
    return spark.read.parquet(f"{base.rstrip('/')}/order_lines.parquet")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as source_file, line_no, line (line numbers from 1 per file).

    A large file is read as several splits, possibly out of order. Each split
    is numbered on its own (row order within a split is file order), and gets
    as a carry the number of lines in the earlier splits of its file, from a
    small per-split count; no file is ever numbered by a single task.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("source_file"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    per_split = lines.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_split.select("source_file", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    in_split = Window.partitionBy("source_file", "_split").orderBy("_pos")
    return lines.join(carry, ["source_file", "_split"]).select(
        "source_file",
        (F.col("_carry") + F.row_number().over(in_split)).cast("long").alias("line_no"),
        "line",
    )


def keyed_messages(lines: DataFrame) -> DataFrame:
    """Lines holding a comma, split into key and value at the first one."""
    pos = F.instr(F.col("line"), ",")
    return lines.filter(pos > 0).select(
        "source_file",
        "line_no",
        F.expr("substring(line, 1, instr(line, ',') - 1)").alias("key"),
        F.expr("substring(line, instr(line, ',') + 1)").alias("value"),
    )


def ingest_keyed_lines_query(spark: SparkSession, base: str) -> DataFrame:
    """Every line with a comma as a (key, value) message, written to files in file order and read back."""
    at, order = fresh_location(spark, "keyed-messages"), ["source_file", "line_no"]
    write_in_file_order(keyed_messages(read_lines(spark, base)), at, order)
    return spark.read.parquet(at)


def log_lines(messages: DataFrame) -> DataFrame:
    """One 'MessageId: <key>, Order(ID:<orderId>, Text:<text>)' line per decodable message."""
    # As records of the order notes, so that the staged decoder reads each value once.
    records = messages.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(0).alias("partition"), F.col("line_no").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "source_file", "line_no", F.col("key").alias("message_key"))
    return (
        decode_topic(records, "order_notes", keep=["source_file", "line_no", "message_key"])
        .filter("decoded")
        .select(
            "source_file",
            "line_no",
            F.format_string(
                "MessageId: %s, Order(ID:%s, Text:%s)", F.col("message_key"), F.col("value.orderId"), F.col("value.text")
            ).alias("out"),
        )
    )


def order_log_query(spark: SparkSession, base: str) -> DataFrame:
    """The order log over all loaded lines."""
    return log_lines(keyed_messages(read_lines(spark, base)))


ORDER_LINES_SCHEMA = "source_file string, line_no bigint, line string"


def order_log_job(spark: SparkSession, lines_path: str, checkpoint: str, out_path: str, max_files_per_trigger: int | None = None,
                  every: str | None = None, rows_path: str | None = None) -> StreamingQuery:
    """Log order lines continuously: new line files are loaded as messages and their
    description lines appended to the text folder ``out_path``.

    A description may hold line breaks; ``rows_path`` keeps each as one row of a Parquet
    folder too. The checkpoint records which input files were processed, and a repeated
    micro-batch overwrites its own output, so after a stop a restart reads only new files
    and writes no line twice. With ``every`` the job keeps running and looks for new files
    that often.
    """
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    logged = log_lines(keyed_messages(reader.parquet(lines_path)))
    sink = append_batches(rows_path or f"{checkpoint.rstrip('/')}-rows", out_path, F.col("out"))
    return start(logged, checkpoint, "append", sink=sink, processing_time=every)


def order_log_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming order log over the line files, then once more from the same
    checkpoint (a restart with no new input), and return the logged lines.

    Every line appears once: the restart finds nothing new to write.
    """
    root = fresh_location(spark, "order-log")
    lines_path = f"{base.rstrip('/')}/order_lines.parque[t]"
    for _ in range(2):
        q = order_log_job(spark, lines_path, f"{root}/checkpoint", f"{root}/log", rows_path=f"{root}/rows")
        run_available(q)
    return spark.read.parquet(f"{root}/rows").select("out")
