"""Erasure of deleted users from the topic archives, their orders' payments included.

A user is deleted if the last record of their key in ``member_changes`` is a tombstone.
Tombstones stay, so that readers still learn of deletions. Every other record that names a
deleted user goes, whether or not its value decodes: by its key, or by ``userId`` or ``id`` in
its JSON. With an order go the payments for it, and with a member record go keyless member
records of the same ``userId``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import with_object_fields
from keyflow.operators.joins import broadcast_if_small
from keyflow.operators.tables import latest_by_key
from keyflow.plans.orders import order_rows
from keyflow.schemas import TOPICS
from keyflow.session import cut_lineage, fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import RECORD_ID, key_text, read_topic, value_text

#: Topics keyed by user.
USER_TABLES = ["member_changes", "person_changes", "user_orders", "profile_changes", "order_notes", "paid_notes", "activity_events"]
ERASURE_TABLES = [*USER_TABLES, "payment_events"]
ERASED = ["table_name", *RECORD_ID]
MAX_BROADCAST_ROWS = 1_000_000


def _keyed(raw: DataFrame, table: str, *columns: Column | str) -> DataFrame:
    rows = raw.select(*columns, key_text(TOPICS[table][0]).alias("key_text"))
    # The one-row generator keeps later filters on the key from repeating its parse.
    return rows.select(*rows.columns[:-1], F.inline(F.array(F.struct("key_text"))))


def deleted_users(raw_members: DataFrame) -> DataFrame:
    """Key texts (``name``) whose last member record is a tombstone; undecodable values delete nobody."""
    keys = _keyed(raw_members, "member_changes", "offset", F.col("value").isNull().alias("deleted"))
    return latest_by_key(keys, "key_text", columns=["deleted"]).where("deleted").select(F.col("key_text").alias("name"))


def user_mentions(raw: DataFrame, table: str) -> DataFrame:
    """Records other than tombstones: their id, key text and the texts of ``userId`` and ``id`` in their JSON."""
    rows = _keyed(raw.where(F.col("value").isNotNull()), table, *RECORD_ID, value_text().alias("_text"))
    rows = with_object_fields(rows, "_text", "_fields")

    def text_of(name: str) -> Column:
        found = F.filter("_fields", lambda f: (f["name"] == name) & (f["type"] == "string"))
        return F.try_variant_get(F.get(found, F.lit(0)).value, "$", "string")

    return rows.select(F.lit(table).alias("table_name"), *RECORD_ID, "key_text", text_of("userId").alias("user_id"), text_of("id").alias("id"))


def _naming(records: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Ids of the records with one of ``names`` in one of ``columns``."""
    named = records.select(*ERASED, F.explode(F.array_distinct(F.array(*columns))).alias("name"))
    return named.join(names, "name", "left_semi").select(*ERASED)


def _small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, MAX_BROADCAST_ROWS)[0]


def records_to_erase(raw: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``partition`` and ``offset`` of every record to erase from the archives ``raw``."""
    names = _small(cut_lineage(deleted_users(raw["member_changes"])))
    members = user_mentions(raw["member_changes"], "member_changes")
    of_deleted = members.where("user_id IS NOT NULL").join(names, F.col("key_text") == F.col("name"), "left_semi")
    member_ids = _small(cut_lineage(of_deleted.select(F.col("user_id").alias("name")).distinct()))

    keyed = reduce(DataFrame.union, [user_mentions(raw[table], table) for table in USER_TABLES])
    erased = _naming(keyed, names, "key_text", "user_id", "id")
    erased = erased.union(_naming(user_mentions(raw["payment_events"], "payment_events"), names, "user_id", "id"))
    erased = cut_lineage(erased.union(_naming(members.where("key_text IS NULL"), member_ids, "user_id", "id")).distinct())

    orders = order_rows(raw["user_orders"].join(_small(erased.where("table_name = 'user_orders'")), RECORD_ID, "left_semi"))
    order_ids = _small(cut_lineage(orders.select(F.col("order_id").alias("name")).distinct()))
    payments = decode_topic(raw["payment_events"], "payment_events").where(~F.col("tombstone")).select(
        F.lit("payment_events").alias("table_name"), *RECORD_ID, "key_text", F.col("value.orderId").alias("order_id"))
    return erased.union(_naming(payments, order_ids, "key_text", "order_id")).distinct()


def erase_deleted_users(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the archives under ``base`` without deleted users to the new folder ``out``.

    Each cleaned archive, ``<out>/<table>.parquet``, has all other rows unchanged, copies
    included. The list of erased records (``table_name``, ``partition``, ``offset``) is kept
    under ``<out>/erased`` and returned. Erasing again from ``out`` erases nothing.
    """
    out = out.rstrip("/")
    raw = {table: read_topic(spark, base, table) for table in ERASURE_TABLES}
    records_to_erase(raw).write.parquet(f"{out}/erased")
    erased = spark.read.schema("table_name string, partition int, offset bigint").parquet(f"{out}/erased")
    for table, records in raw.items():
        gone = _small(erased.where(F.col("table_name") == table).select(*RECORD_ID))
        records.join(gone, RECORD_ID, "left_anti").select(*records.columns).write.parquet(f"{out}/{table}.parquet")
    return erased


def erase_deleted_users_query(spark: SparkSession, base: str) -> DataFrame:
    """Every record erased with a deleted user; the cleaned archives go to a new folder."""
    return erase_deleted_users(spark, base, fresh_location(spark, "without-deleted-users"))
