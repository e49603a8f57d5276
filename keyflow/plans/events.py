"""Event enrichment: add the person known at event time to each activity event.

``activity_events`` is a stream keyed by JSON user keys; ``person_changes`` the
person changelog. Enriched events are republished as compact JSON to a topic
other than the input. Enriched records written back to the input lack
``text``, so they fail to decode there and enrichment skips them: feeding the
output back adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import encode_record
from keyflow.operators.joins import as_of_join
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import json_key_times, read_topic


def event_rows(raw: DataFrame) -> DataFrame:
    """Decodable activity events (copies kept): user_key, event_text, ts, partition, offset."""
    d = decode_topic(raw, "activity_events").filter("decoded")
    return d.select(
        F.col("key_text").alias("user_key"),
        F.col("value.text").alias("event_text"),
        "ts",
        "partition",
        "offset",
    )


def person_versions(raw: DataFrame) -> DataFrame:
    """Person changelog as versions; undecodable values act as deletes (state null)."""
    d = decode_topic(raw, "person_changes")
    return d.select(F.col("key_text").alias("user_key"), "ts", "offset", F.col("value").alias("state"))


def events_as_of_person(events: DataFrame, persons: DataFrame, key_times: DataFrame | None = None) -> DataFrame:
    """Distinct keyed events, each with ``match``: its as-of person record or null."""
    return as_of_join(
        events.filter(F.col("user_key").isNotNull()), persons, "user_key", "ts", "state", key_times=key_times
    )


def enrich(as_of: DataFrame) -> DataFrame:
    m = F.col("match.state")
    return as_of.filter(m.isNotNull()).select(
        "user_key",
        m.getField("id").alias("user_id"),
        "event_text",
        m.getField("name").alias("name"),
        m.getField("age").alias("age"),
        "ts",
        "partition",
        "offset",
    )


def _as_of(spark: SparkSession, base: str) -> DataFrame:
    raw = read_topic(spark, base, "activity_events")
    persons = person_versions(read_topic(spark, base, "person_changes"))
    key_times = json_key_times(raw)
    return events_as_of_person(event_rows(raw), persons, key_times)


def enrich_events_query(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed activity event with the id, name and age of its person at event time."""
    return enrich(_as_of(spark, base))


def events_without_person_query(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events enrichment drops: no person record yet ('none') or a deleted one ('deleted')."""
    a = _as_of(spark, base)
    return a.filter(F.col("match").isNull() | F.col("match.state").isNull()).select(
        "user_key",
        F.when(F.col("match").isNull(), F.lit("none")).otherwise(F.lit("deleted")).alias("reason"),
        "ts",
        "partition",
        "offset",
    )


def enriched_events_per_user_query(spark: SparkSession, base: str) -> DataFrame:
    """Enriched events per user, with the name and age of the user's latest event."""
    e = enrich(_as_of(spark, base))
    latest = F.max_by(F.struct("name", "age"), F.struct("ts", "partition", "offset"))
    return e.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("ts").alias("last_ts"),
        latest.alias("_l"),
    ).select("user_key", "events", "last_ts", F.col("_l.name").alias("name"), F.col("_l.age").alias("age"))


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Enriched events as topic messages keyed by user: {userId, eventText, name, age}."""
    value = encode_record(
        [
            ("userId", F.col("user_id")),
            ("eventText", F.col("event_text")),
            ("name", F.col("name")),
            ("age", F.col("age")),
        ]
    )
    return enriched.select(
        F.col("user_key").alias("_k"), value.alias("_v"), F.col("ts").alias("timestamp")
    ).select(
        F.to_json(F.col("_k").cast("variant")).cast("binary").alias("key"),
        F.col("_v").cast("binary").alias("value"),
        "timestamp",
    )
