"""Reports on users across topics: their activity in sessions, and all that is known of each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.plans import changelogs, orders
from keyflow.plans.events import event_rows
from keyflow.sources.topics import read_topic

SESSION_GAP_MS = 1_800_000


def _slot(ts: Column) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(SESSION_GAP_MS)).cast("long")


def activity_sessions(events: DataFrame) -> DataFrame:
    """``user_key, started_at, ended_at, events`` of every session of ``events`` (``user_key``, ``ts``, each once).

    A session goes on while the next event comes at most 30 minutes after the one before. So
    events of the same half hour always share a session: they are aggregated first, and only
    one row for each user and half hour is put in order, however busy the user is.
    """
    slots = events.groupBy("user_key", _slot(F.col("ts")).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_key").orderBy("slot")
    gap = F.unix_millis("first") - F.lag(F.unix_millis("last")).over(order)
    marked = slots.withColumn("begins", F.coalesce(gap > SESSION_GAP_MS, F.lit(True)).cast("int"))
    numbered = marked.withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_key", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("events")).drop("session")


def orders_in_sessions(sessions: DataFrame, placed: DataFrame) -> DataFrame:
    """``sessions`` with ``orders``: the distinct order ids placed from a session's start to 30 minutes after its end.

    Both sides meet by user and half hour, so a busy user is spread over time.
    """
    slots = F.sequence(_slot(F.col("started_at")), _slot(F.col("ended_at")) + 1)
    open_slots = sessions.select("user_key", "started_at", "ended_at", F.explode(slots).alias("slot"))
    placed = placed.select("user_key", _slot(F.col("ts")).alias("slot"), "order_id", "ts")
    in_time = (F.col("ts") >= F.col("started_at")) & (F.unix_millis("ts") - F.unix_millis("ended_at") <= SESSION_GAP_MS)
    found = placed.join(open_slots, ["user_key", "slot"]).where(in_time).select("user_key", "started_at", "order_id").distinct()
    counts = found.groupBy("user_key", "started_at").agg(F.count(F.lit(1)).alias("orders"))
    return sessions.join(counts, ["user_key", "started_at"], "left").select(
        "user_key", "started_at", "ended_at", "events", F.coalesce("orders", F.lit(0)).alias("orders"))


def _keyed_events(spark: SparkSession, base: str) -> DataFrame:
    events = event_rows(read_topic(spark, base, "activity_events")).where("user_key is not null")
    return events.select("user_key", "ts", "partition", "offset").distinct()


def _keyed_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_rows(read_topic(spark, base, "user_orders")).where("user_key is not null")


def activity_sessions_query(spark: SparkSession, base: str) -> DataFrame:
    """Each user's activity cut into sessions at pauses over 30 minutes, with the orders placed in each."""
    return orders_in_sessions(activity_sessions(_keyed_events(spark, base)), _keyed_orders(spark, base))


def customer_overview_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per user: member data, profile, orders, paid orders and their amount, events, last seen."""
    counted = lambda rows, name: rows.groupBy("user_key").agg(F.count(F.lit(1)).alias(name), F.max("ts").alias(f"{name}_ts"))
    known = [
        changelogs.latest_members_query(spark, base).select("user_key", "name", "age"),
        changelogs.latest_profiles_query(spark, base).select("user_key", "profile"),
        counted(_keyed_orders(spark, base).select("user_key", "ts", "partition", "offset").distinct(), "orders"),
        counted(_keyed_events(spark, base), "events"),
    ]
    # An order that several payments matched counts once.
    paid = orders.paid_orders_query(spark, base).select("user_id", "order_partition", "order_offset", "amount").distinct()
    paid = paid.groupBy(F.col("user_id").alias("user_key")).agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("paid_amount"))
    users = reduce(lambda a, b: a.join(b, "user_key", "full"), known).join(paid, "user_key", "left")
    number = lambda name, zero=0: F.coalesce(name, F.lit(zero)).alias(name)
    return users.select(
        "user_key", "name", "age", "profile", number("orders"), number("paid_orders"), number("paid_amount", 0.0),
        number("events"), F.greatest("orders_ts", "events_ts").alias("last_seen"))
