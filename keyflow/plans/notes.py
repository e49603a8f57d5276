"""Order notes: describe them with the member known at order time, pair them with paid notes.

``order_notes`` and ``paid_notes`` are streams keyed by JSON user keys;
``member_changes`` is the member changelog of the same users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import as_of_join, interval_anti_join, interval_join
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import json_key_times, read_topic

PAIR_WINDOW_MS = 10_000


def order_note_rows(raw: DataFrame) -> DataFrame:
    """Decodable order notes (copies kept): user_key, order_id, text, ts, partition, offset."""
    d = decode_topic(raw, "order_notes").filter("decoded")
    return d.select(
        F.col("key_text").alias("user_key"),
        F.col("value.orderId").alias("order_id"),
        F.col("value.text").alias("text"),
        "ts",
        "partition",
        "offset",
    )


def paid_note_rows(raw: DataFrame) -> DataFrame:
    """Decodable paid notes: paid_key, paid_id, paid_ts, paid_partition, paid_offset."""
    d = decode_topic(raw, "paid_notes").filter("decoded")
    return d.select(
        F.col("key_text").alias("paid_key"),
        F.col("value.paidId").alias("paid_id"),
        F.col("ts").alias("paid_ts"),
        F.col("partition").alias("paid_partition"),
        F.col("offset").alias("paid_offset"),
    )


def member_versions(raw: DataFrame) -> DataFrame:
    """Member changelog as versions; undecodable values act as deletes (state null)."""
    d = decode_topic(raw, "member_changes")
    return d.select(F.col("key_text").alias("user_key"), "ts", "offset", F.col("value").alias("state"))


def describe_orders(notes: DataFrame, members: DataFrame, key_times: DataFrame | None = None) -> DataFrame:
    """One description line per keyed order note whose user had a live member record."""
    joined = as_of_join(
        notes.filter(F.col("user_key").isNotNull()), members, "user_key", "ts", "state", key_times=key_times
    )
    m = F.col("match.state")
    line = F.format_string(
        "UserId: '%s'. OrderId: '%s'. Ordered '%s'. user name: '%s', age: '%s'",
        m.getField("userId"),
        F.col("order_id"),
        F.col("text"),
        m.getField("name"),
        m.getField("age").cast("string"),
    )
    return joined.filter(m.isNotNull()).select("user_key", line.alias("line"), "ts", "partition", "offset")


def order_descriptions_query(spark: SparkSession, base: str) -> DataFrame:
    """Each order note described with its user's id, name and age as known at order time."""
    raw = read_topic(spark, base, "order_notes")
    members = member_versions(read_topic(spark, base, "member_changes"))
    key_times = json_key_times(raw)
    return describe_orders(order_note_rows(raw), members, key_times)


def pair_notes(notes: DataFrame, paid: DataFrame) -> DataFrame:
    """Every (order note, paid note) of one user within ten seconds, as 'orderId : paidId'."""
    pairs = interval_join(notes, paid, "user_key", "paid_key", "ts", "paid_ts", PAIR_WINDOW_MS)
    return pairs.select(
        "user_key",
        F.concat(F.col("order_id"), F.lit(" : "), F.col("paid_id")).alias("line"),
        F.greatest("ts", "paid_ts").alias("ts"),
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "paid_partition",
        "paid_offset",
    )


def order_payment_pairs_query(spark: SparkSession, base: str) -> DataFrame:
    """Order and paid notes of the same user within ten seconds of each other.

    Copies are removed after decoding, on the few columns the pairing reads.
    """
    notes = order_note_rows(read_topic(spark, base, "order_notes")).drop("text").distinct()
    paid = paid_note_rows(read_topic(spark, base, "paid_notes")).distinct()
    return pair_notes(notes, paid)


def unpaired_order_notes_query(spark: SparkSession, base: str) -> DataFrame:
    """Keyed order notes with no paid note of the same user within ten seconds."""
    notes = order_note_rows(read_topic(spark, base, "order_notes")).drop("text").distinct()
    paid = paid_note_rows(read_topic(spark, base, "paid_notes"))
    lonely = interval_anti_join(notes, paid, "user_key", "paid_key", "ts", "paid_ts", PAIR_WINDOW_MS)
    return lonely.select("user_key", "order_id", "ts", "partition", "offset")
