"""Changelog topics read as tables: latest values, compaction, snapshots, history.

``profile_changes`` maps raw user keys to raw profile texts; ``member_changes``
and ``person_changes`` map JSON user keys to member and person records. The
highest offset of a key wins; a winning tombstone, or a value that fails to
decode, deletes the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.tables import compact, latest_by_key, snapshot_as_of
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import distinct_records, read_topic

DEFAULT_AS_OF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _versions(raw: DataFrame, table: str) -> DataFrame:
    d = decode_topic(raw, table)
    return d.select(F.col("key_text").alias("user_key"), "offset", "ts", "value")


def latest_profiles_query(spark: SparkSession, base: str) -> DataFrame:
    """Each live user's latest profile text (case and spaces kept)."""
    v = _versions(read_topic(spark, base, "profile_changes"), "profile_changes")
    latest = latest_by_key(v, "user_key", columns=["value", "offset", "ts"])
    return latest.filter(F.col("value").isNotNull()).select(
        "user_key", F.col("value").alias("profile"), "offset", "ts"
    )


def _latest_records(versions: DataFrame, fields: list[str]) -> DataFrame:
    latest = latest_by_key(versions, "user_key", columns=["value", "offset", "ts"])
    return latest.filter(F.col("value").isNotNull()).select(
        "user_key", *[F.col(f"value.{f}").alias(f) for f in fields], "offset", "ts"
    )


def member_table(raw_members: DataFrame) -> DataFrame:
    """Live members: user_key, userId, name, age, offset, ts."""
    return _latest_records(_versions(raw_members, "member_changes"), ["userId", "name", "age"])


def latest_members_query(spark: SparkSession, base: str) -> DataFrame:
    """Each live user's latest decoded member record."""
    m = member_table(read_topic(spark, base, "member_changes"))
    return m.select("user_key", F.col("userId").alias("user_id"), "name", "age", "offset", "ts")


def latest_persons_query(spark: SparkSession, base: str) -> DataFrame:
    """Each live user's latest decoded person record."""
    v = _versions(read_topic(spark, base, "person_changes"), "person_changes")
    return _latest_records(v, ["id", "name", "age"])


def members_as_of_query(spark: SparkSession, base: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The member table as it stood at time ``at``: changes after it are ignored."""
    v = _versions(read_topic(spark, base, "member_changes"), "member_changes")
    m = _latest_records(snapshot_as_of(v, "ts", F.lit(at)), ["userId", "name", "age"])
    return m.select("user_key", F.col("userId").alias("user_id"), "name", "age", "offset")


def compact_profile_changelog_query(spark: SparkSession, base: str) -> DataFrame:
    """The profile changelog reduced to its last record per raw key, tombstones kept."""
    path = fresh_location(spark, "compacted-profiles")
    write_compacted(compact(read_topic(spark, base, "profile_changes")), path)
    return spark.read.parquet(path)


def compact_member_changelog_query(spark: SparkSession, base: str) -> DataFrame:
    """The member changelog reduced to its last record per raw key, whatever its value."""
    path = fresh_location(spark, "compacted-members")
    write_compacted(compact(read_topic(spark, base, "member_changes")), path)
    return spark.read.parquet(path)


def write_compacted(df: DataFrame, path: str) -> None:
    """Write a compacted changelog to a new location (never over its source)."""
    df.write.mode("errorifexists").parquet(path)


def decode_member_changes_query(spark: SparkSession, base: str) -> DataFrame:
    """Every member record typed, with tombstones told apart from undecodable values."""
    d = decode_topic(distinct_records(read_topic(spark, base, "member_changes")), "member_changes")
    return d.select(
        "partition",
        "offset",
        F.col("key_text").alias("user_key"),
        "tombstone",
        "decoded",
        F.col("value.userId").alias("user_id"),
        F.col("value.name").alias("name"),
        F.col("value.age").alias("age"),
    )


def member_history_query(spark: SparkSession, base: str) -> DataFrame:
    """From when to when each decodable member record was in force, by producer time.

    A record ends at the earliest time among its user's later records, tombstones and
    undecodable ones included; one that ends before it begins gives no row.
    """
    d = decode_topic(read_topic(spark, base, "member_changes"), "member_changes").filter(F.col("key_text").isNotNull())
    d = d.select("key_text", "partition", "offset", "ts", "value").distinct()
    later = Window.partitionBy("key_text").orderBy(F.desc("offset")).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("valid_to", F.min("ts").over(later))
    return d.filter("value IS NOT NULL AND (valid_to IS NULL OR valid_to > ts)").select(
        F.col("key_text").alias("user_key"),
        F.col("value.userId").alias("user_id"),
        F.col("value.name").alias("name"),
        F.col("value.age").alias("age"),
        F.col("ts").alias("valid_from"),
        "valid_to",
        "partition",
        "offset",
    )


def profile_churn_query(spark: SparkSession, base: str) -> DataFrame:
    """Per user: profile changes, deletions, distinct profile texts and whether still live."""
    d = _versions(distinct_records(read_topic(spark, base, "profile_changes")), "profile_changes")
    d = d.filter(F.col("user_key").isNotNull())
    return d.groupBy("user_key").agg(
        F.count("value").alias("changes"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("deletes"),
        F.count_distinct("value").alias("distinct_profiles"),
        F.max_by(F.col("value").isNotNull(), "offset").alias("live"),
    )


def profile_changes_per_day_query(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: profile changes, deletions and users touched, from the profile changelog."""
    d = _versions(distinct_records(read_topic(spark, base, "profile_changes")), "profile_changes")
    d = d.filter(F.col("user_key").isNotNull())
    # UTC day number since the epoch, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_millis("ts") / F.lit(86_400_000)).cast("int"))
    return d.groupBy(day.alias("day")).agg(
        F.count("value").alias("changes"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("deletes"),
        F.count_distinct("user_key").alias("users"),
    )
