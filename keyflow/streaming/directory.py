"""One directory of users, kept from the member and the person changelog as both change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.streaming.runner import append_batches, run_available, start, state_fields, state_table, topic_stream


def _changes(raw: DataFrame, table: str) -> DataFrame:
    d = decode_topic(raw, table).where("key_text IS NOT NULL")
    record = F.struct(F.col("decoded").alias("live"), F.col("value.name").alias("name"), F.col("value.age").alias("age"), "ts")
    return d.select(F.col("key_text").alias("user_key"), F.lit(table).alias("table"), "offset", record.alias("record"))


def _entry(member: Column, person: Column) -> list[Column]:
    in_members, in_persons = (F.coalesce(r.live, F.lit(False)) for r in (member, person))
    use_member = in_members & (~in_persons | (member.ts >= person.ts))
    chosen = F.when(use_member, member).when(in_persons, person)
    return [chosen["name"].alias("name"), chosen["age"].alias("age"), in_members.alias("in_members"), in_persons.alias("in_persons"),
            chosen["ts"].alias("updated_at")]


def user_directory_job(raw_members: DataFrame, raw_persons: DataFrame, checkpoint: str, updates_path: str, every: str | None = None) -> StreamingQuery:
    """Keep each user's latest record of both changelogs as state, and write the entries that change.

    An update holds the user's whole entry. For a user who is in neither table any more, both
    flags are false and the rest is null. Name and age come from the newer record, by producer
    time, or from the member record if both are equally new. Records may arrive in any order and
    more than once.
    """
    latest = lambda table: F.max_by("record", F.when(F.col("table") == table, F.col("offset")))
    changes = _changes(raw_members, "member_changes").union(_changes(raw_persons, "person_changes"))
    users = changes.groupBy("user_key").agg(latest("member_changes").alias("m"), latest("person_changes").alias("p"))
    updates = users.select("user_key", *_entry(F.col("m"), F.col("p")))
    return start(updates, checkpoint, "update", sink=append_batches(updates_path), processing_time=every)


def user_directory(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The directory as the job's state has it: the users that are in one of the tables."""
    # Each of the two aggregates keeps the winning record and its offset.
    state = state_fields(state_table(spark, checkpoint, "stateStoreSave"), ["user_key"], ["m", "m_offset", "p", "p_offset"])
    return state.select("user_key", *_entry(F.col("m"), F.col("p"))).where("in_members OR in_persons")


def user_directory_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per user found in the member or the person table, with name and age from the newer record."""
    root = fresh_location(spark, "user-directory")
    members, persons = (topic_stream(spark, base, t) for t in ("member_changes", "person_changes"))
    run_available(user_directory_job(members, persons, f"{root}/checkpoint", f"{root}/updates"))
    return user_directory(spark, f"{root}/checkpoint")
