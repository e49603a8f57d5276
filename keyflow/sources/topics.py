"""Topic archives as DataFrames: raw rows, distinct records, key texts, values.

A topic archive holds the columns of Spark's Kafka source::

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp

so the same jobs run on a broker (``format("kafka")``) or on Parquet copies of
topics. A record is one (partition, offset); an archive may hold identical
copies of a record, which every job counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import decode_json_string

RAW_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp"
)
RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_ID = ["partition", "offset"]


def topic_path(base_dir: str, table: str) -> str:
    """Where the archive ``table`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, base_dir: str, table: str, min_partitions: int | None = None) -> DataFrame:
    """A topic archive as a batch DataFrame with the raw topic schema.

    Decoding runs in the scan's tasks. An archive that is one large row group scans as a
    single task; ``min_partitions`` spreads its rows by record id first, at the price of a
    shuffle. Copies of a record stay together.
    """
    df = spark.read.schema(RAW_SCHEMA).parquet(topic_path(base_dir, table))
    return df if min_partitions is None else df.repartition(min_partitions, *RECORD_ID)


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """A broker topic with the same raw columns (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(*RAW_COLUMNS)
    )


DECODE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each record (partition, offset) once, keeping ``columns`` (default: all but ``topic``).

    Copies of a record are identical in every column, so a plain ``distinct``
    keeps exactly one row per (partition, offset). It runs as a hash
    aggregation keyed on the whole row (partial aggregation first, so copies
    that meet on one task never cross the network), where a ``dropDuplicates``
    on the record id would have to keep the binary key and value in an
    aggregation buffer and sort the whole archive instead. A distinct reads
    every column it is given, so callers name only the columns they use.
    """
    cols = columns if columns is not None else [c for c in df.columns if c != "topic"]
    return df.select(*cols).distinct()


def raw_key(key: Column | None = None) -> Column:
    """Key text of a topic whose keys are the text itself (null stays null)."""
    return (F.col("key") if key is None else key).cast("string")


def json_key(key: Column | None = None) -> Column:
    """Key text of a topic whose keys are JSON strings; anything else is null."""
    return decode_json_string((F.col("key") if key is None else key).cast("string"))


def key_text(fmt: str) -> Column:
    """Key text for a topic whose keys are ``raw`` text or ``json`` strings."""
    if fmt == "raw":
        return raw_key()
    if fmt == "json":
        return json_key()
    raise ValueError(f"unknown key format {fmt!r}")


def value_text() -> Column:
    """The value bytes as UTF-8 text (null for a tombstone)."""
    return F.col("value").cast("string")


def json_key_times(raw: DataFrame) -> DataFrame:
    """``user_key`` and ``ts`` of every archived record with JSON keys, without decoding values.

    The one-row generator keeps later filters on the key from repeating its parse.
    """
    rows = raw.select(json_key().alias("user_key"), F.col("timestamp").alias("ts"))
    return rows.select(F.inline(F.array(F.struct("user_key", "ts"))))
