"""What a replay of the paid-orders job over old orders would charge wrongly.

The job looks discounts up in today's table, which suits orders as they arrive. Replayed
months later, an order would get a discount that wasn't in force when it was placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import broadcast_if_small, interval_join
from keyflow.plans.orders import (
    MAX_BROADCAST_DISCOUNTS, PAID, PAYMENT_WINDOW_MS, discount_table, order_key_times, order_rows, orders_as_of_profile, payment_rows,
    profile_versions, with_profile,
)
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import read_topic


def discount_periods(raw_discounts: DataFrame) -> DataFrame:
    """From when to when each discount was in force: ``profile_key``, ``since``, ``until``, ``true_discount``.

    At any time it is that of the highest offset among the records up to then, null if that one is
    a tombstone or undecodable. ``until`` is exclusive, and null for the last period.
    """
    d = decode_topic(raw_discounts, "discount_changes").where("key_text IS NOT NULL")
    d = d.select(F.col("key_text").alias("profile_key"), F.col("ts").alias("since"), "offset", F.col("value.amount").alias("amount"))
    times = Window.partitionBy("profile_key").orderBy("since")
    known = d.select("profile_key", "since", F.max(F.struct("offset", "amount")).over(times).alias("w")).distinct()
    return known.select("profile_key", "since", F.lead("since").over(times).alias("until"), F.col("w.amount").alias("true_discount"))


def replay_discount_errors(orders: DataFrame, raw_discounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders whose discount today differs from that at order time; ``orders`` have their ``profile``.

    ``overcharge`` is what the replay would charge too much, null if it or the order had no discount.
    """
    periods, _ = broadcast_if_small(discount_periods(raw_discounts), MAX_BROADCAST_DISCOUNTS)
    today = discount_table(raw_discounts).select(F.col("profile_key").alias("today_key"), F.col("amount").alias("replay_discount"))
    today, _ = broadcast_if_small(today, MAX_BROADCAST_DISCOUNTS)
    in_force = (F.col("profile") == F.col("profile_key")) & (F.col("ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    both = orders.join(periods, in_force, "left").join(today, F.col("profile") == F.col("today_key"), "left")
    wrong = both.where(~F.col("replay_discount").eqNullSafe(F.col("true_discount"))).select(
        "order_id", "user_key", "profile", "replay_discount", "true_discount",
        (F.col("true_discount") - F.col("replay_discount")).alias("overcharge"), "partition", "offset", "ts")
    paid = payments.where(F.col("status") == PAID).select("order_key", F.col("ts").alias("payment_ts"))
    pairs = interval_join(wrong, paid, "order_id", "order_key", "ts", "payment_ts", PAYMENT_WINDOW_MS)
    return pairs.select(*[c for c in wrong.columns if c != "ts"]).distinct()


def replay_discount_errors_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders that a replay with today's discounts would charge wrongly, and by how much."""
    raw_orders = read_topic(spark, base, "user_orders")
    profiles = profile_versions(read_topic(spark, base, "profile_changes"))
    orders = with_profile(orders_as_of_profile(order_rows(raw_orders), profiles, order_key_times(raw_orders)))
    return replay_discount_errors(orders, read_topic(spark, base, "discount_changes"), payment_rows(read_topic(spark, base, "payment_events")))
