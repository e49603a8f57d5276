"""Paid orders: discount each order by its user's profile and match it to PAID payments.

The pipeline, and the reports built on its intermediate results:

1. orders (``user_orders``, keyed by user) meet the user's profile as it stood
   at the order's time (as-of join with ``profile_changes``);
2. the profile's latest discount (``discount_changes``, a small replicated
   table) is subtracted from the amount, which may go negative;
3. the order is re-keyed by its order id and emitted once per payment with
   status exactly ``PAID`` within five minutes either side (interval join with
   ``payment_events``).

Pipeline functions take DataFrames; the ``*_query`` functions read the topic
archives under a base folder and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import as_of_join, broadcast_if_small, interval_anti_join, interval_join
from keyflow.operators.tables import live_latest
from keyflow.functions.json_codec import encode_record, nan_as_null
from keyflow.session import cut_lineage, fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.sinks import write_messages
from keyflow.sources.topics import raw_key, read_topic

PAYMENT_WINDOW_MS = 300_000
PAID = "PAID"
MAX_BROADCAST_DISCOUNTS = 100_000


# -- inputs -----------------------------------------------------------------

def order_rows(raw_orders: DataFrame) -> DataFrame:
    """Decodable orders (copies not yet removed), null user keys kept."""
    d = decode_topic(raw_orders, "user_orders").filter("decoded")
    return d.select(
        F.col("key_text").alias("user_key"),
        F.col("value.orderId").alias("order_id"),
        F.col("value.userId").alias("user_id"),
        F.col("value.products").alias("products"),
        F.col("value.amount").alias("amount"),
        "ts",
        "partition",
        "offset",
    )


def profile_versions(raw_profiles: DataFrame) -> DataFrame:
    """The user-to-profile changelog: key, ts, offset, state (profile text; null deletes)."""
    d = decode_topic(raw_profiles, "profile_changes")
    return d.select(F.col("key_text").alias("user_key"), "ts", "offset", F.col("value").alias("state"))


def discount_table(raw_discounts: DataFrame) -> DataFrame:
    """Latest discount per profile key; deleted or undecodable winners drop the profile."""
    d = decode_topic(raw_discounts, "discount_changes").select(
        F.col("key_text").alias("profile_key"), "offset", "value"
    )
    latest = live_latest(d, "profile_key", "value")
    return latest.select(
        "profile_key",
        F.col("value.profile").alias("profile"),
        F.col("value.amount").alias("amount"),
        "offset",
    )


def payment_rows(raw_payments: DataFrame) -> DataFrame:
    """Distinct decodable payments: order_key (key text, null kept), status, ts, record id.

    Copies decode identically, so they are removed after decoding, on these five
    small columns; filters on them (such as the PAID test) are applied before
    that shuffle.
    """
    d = decode_topic(raw_payments, "payment_events").filter("decoded")
    return d.select(
        F.col("key_text").alias("order_key"),
        F.col("value.status").alias("status"),
        "ts",
        "partition",
        "offset",
    ).distinct()


# -- pipeline stages --------------------------------------------------------

def order_key_times(raw_orders: DataFrame) -> DataFrame:
    """User key and time of every archived order, without decoding values."""
    return raw_orders.select(raw_key().alias("user_key"), F.col("timestamp").alias("ts"))


def orders_as_of_profile(orders: DataFrame, profiles: DataFrame, key_times: DataFrame | None = None) -> DataFrame:
    """Distinct keyed orders, each with ``match``: its as-of profile record or null."""
    return as_of_join(
        orders.filter(F.col("user_key").isNotNull()),
        profiles,
        key="user_key",
        ts="ts",
        table_state="state",
        key_times=key_times,
    )


def with_profile(as_of: DataFrame) -> DataFrame:
    """Orders whose as-of profile record exists and is not a delete."""
    return as_of.filter(F.col("match.state").isNotNull()).withColumn("profile", F.col("match.state")).drop("match")


def without_profile(as_of: DataFrame) -> DataFrame:
    """Orders dropped for want of a live profile, with reason 'none' or 'deleted'."""
    return as_of.filter(F.col("match").isNull() | F.col("match.state").isNull()).select(
        "order_id",
        "user_key",
        F.when(F.col("match").isNull(), F.lit("none")).otherwise(F.lit("deleted")).alias("reason"),
        "partition",
        "offset",
    )


def _discounts_for_join(discounts: DataFrame) -> DataFrame:
    small, _ = broadcast_if_small(
        discounts.select("profile_key", F.col("amount").alias("discount")), MAX_BROADCAST_DISCOUNTS
    )
    return small


def apply_discount(orders_with_profile: DataFrame, discounts: DataFrame) -> DataFrame:
    """Subtract the profile's discount; orders whose profile has no live discount drop out."""
    d = _discounts_for_join(discounts)
    return (
        orders_with_profile.join(d, F.col("profile") == F.col("profile_key"), "inner")
        .withColumn("amount", F.col("amount") - F.col("discount"))
        .drop("profile_key")
    )


def missing_discount(orders_with_profile: DataFrame, discounts: DataFrame) -> DataFrame:
    """Orders with a profile whose text finds no live discount."""
    d = _discounts_for_join(discounts)
    return orders_with_profile.join(d, F.col("profile") == F.col("profile_key"), "left_anti")


def match_paid(discounted: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per (order, PAID payment) pair within five minutes either side."""
    paid = payments.filter(F.col("status") == PAID).select(
        F.col("order_key"),
        F.col("ts").alias("payment_ts"),
        F.col("partition").alias("payment_partition"),
        F.col("offset").alias("payment_offset"),
    )
    pairs = interval_join(
        discounted, paid, "order_id", "order_key", "ts", "payment_ts", PAYMENT_WINDOW_MS
    )
    return pairs.select(
        "order_id",
        "user_id",
        "products",
        "amount",
        F.greatest("ts", "payment_ts").alias("ts"),
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "payment_partition",
        "payment_offset",
        "profile",
    )


def paid_orders_pipeline(
    raw_orders: DataFrame,
    raw_profiles: DataFrame,
    raw_discounts: DataFrame,
    raw_payments: DataFrame,
    materialise_discounted: bool = False,
) -> DataFrame:
    """The full paid-orders job over raw topic DataFrames (keeps ``profile`` for reports).

    With ``materialise_discounted`` the discounted orders are saved under the
    shared checkpoint folder before the payment join, so a lost executor in the
    last stage does not recompute the decoding and as-of join.
    """
    as_of = orders_as_of_profile(
        order_rows(raw_orders), profile_versions(raw_profiles), order_key_times(raw_orders)
    )
    discounted = apply_discount(with_profile(as_of), discount_table(raw_discounts))
    if materialise_discounted:
        discounted = cut_lineage(discounted)
    return match_paid(discounted, payment_rows(raw_payments))


PAID_ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "products",
    "amount",
    "ts",
    "order_partition",
    "order_offset",
    "payment_partition",
    "payment_offset",
]


def paid_order_messages(paid: DataFrame) -> DataFrame:
    """Paid orders as topic messages: key = order id, value = compact JSON order."""
    value = encode_record(
        [
            ("orderId", F.col("order_id")),
            ("userId", F.col("user_id")),
            ("products", F.col("products")),
            ("amount", nan_as_null(F.col("amount"))),
        ],
        doubles=["amount"],
    )
    return paid.select(
        F.col("order_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.col("ts").alias("timestamp"),
    )


# -- queries over a base folder ---------------------------------------------

def _read(spark: SparkSession, base: str, *tables: str) -> list[DataFrame]:
    return [read_topic(spark, base, t) for t in tables]


def paid_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Discounted orders emitted once per PAID payment within five minutes, keyed by order id."""
    o, p, d, pay = _read(spark, base, "user_orders", "profile_changes", "discount_changes", "payment_events")
    return paid_orders_pipeline(o, p, d, pay).select(*PAID_ORDER_COLUMNS)


def orders_with_profile_query(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed order with the user's profile text as it stood at the order's time."""
    o, p = _read(spark, base, "user_orders", "profile_changes")
    owp = with_profile(orders_as_of_profile(order_rows(o), profile_versions(p), order_key_times(o)))
    return owp.select("order_id", "user_key", "profile", "ts", "partition", "offset")


def orders_without_profile_query(spark: SparkSession, base: str) -> DataFrame:
    """Keyed orders that no live profile covered at order time, and why."""
    o, p = _read(spark, base, "user_orders", "profile_changes")
    return without_profile(orders_as_of_profile(order_rows(o), profile_versions(p), order_key_times(o)))


def discounted_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders with an as-of profile, their discount and the discounted amount."""
    o, p, d = _read(spark, base, "user_orders", "profile_changes", "discount_changes")
    owp = with_profile(orders_as_of_profile(order_rows(o), profile_versions(p), order_key_times(o)))
    return apply_discount(owp, discount_table(d)).select(
        "order_id", "user_key", "profile", "discount", "amount", "partition", "offset"
    )


def orders_without_discount_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders with a profile but no live discount for its exact text."""
    o, p, d = _read(spark, base, "user_orders", "profile_changes", "discount_changes")
    owp = with_profile(orders_as_of_profile(order_rows(o), profile_versions(p), order_key_times(o)))
    return missing_discount(owp, discount_table(d)).select(
        "order_id", "user_key", "profile", "partition", "offset"
    )


def discount_lookup_query(spark: SparkSession, base: str) -> DataFrame:
    """The replicated discount table: latest live discount per profile key."""
    (d,) = _read(spark, base, "discount_changes")
    return discount_table(d)


def _paid_full(spark: SparkSession, base: str) -> DataFrame:
    o, p, d, pay = _read(spark, base, "user_orders", "profile_changes", "discount_changes", "payment_events")
    return paid_orders_pipeline(o, p, d, pay)


def paid_revenue_by_profile_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid-order rows, distinct orders and non-NaN revenue per as-of profile text."""
    paid = _paid_full(spark, base)
    return paid.groupBy("profile").agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.count_distinct("order_partition", "order_offset").alias("orders"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("revenue"),
    )


def paid_orders_per_user_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid-order emissions, distinct paid orders and amount range per user id."""
    paid = _paid_full(spark, base)
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return paid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.count_distinct("order_partition", "order_offset").alias("paid_orders"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )


def duplicate_paid_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders emitted more than once because several PAID payments matched."""
    paid = _paid_full(spark, base)
    return (
        paid.groupBy("order_partition", "order_offset")
        .agg(F.first("order_id").alias("order_id"), F.count(F.lit(1)).alias("emitted"))
        .filter(F.col("emitted") > 1)
    )


def negative_amount_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders whose discount exceeded the amount (NaN is not negative)."""
    paid = _paid_full(spark, base)
    return (
        paid.filter((F.col("amount") < 0) & ~F.isnan("amount"))
        .select("order_partition", "order_offset", "order_id", "user_id", "amount")
        .dropDuplicates(["order_partition", "order_offset"])
    )


def order_payment_matches_query(spark: SparkSession, base: str) -> DataFrame:
    """Every order-payment pair within five minutes either side, whatever the status."""
    o, pay = _read(spark, base, "user_orders", "payment_events")
    orders = order_rows(o).select("order_id", "ts", "partition", "offset").distinct()
    payments = payment_rows(pay).filter(F.col("order_key").isNotNull()).select(
        "order_key",
        "status",
        F.col("ts").alias("payment_ts"),
        F.col("partition").alias("payment_partition"),
        F.col("offset").alias("payment_offset"),
    )
    pairs = interval_join(orders, payments, "order_id", "order_key", "ts", "payment_ts", PAYMENT_WINDOW_MS)
    return pairs.select(
        "order_id",
        "status",
        "gap_ms",
        F.greatest("ts", "payment_ts").alias("ts"),
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "payment_partition",
        "payment_offset",
    )


def unpaid_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders with no PAID payment within five minutes either side."""
    o, pay = _read(spark, base, "user_orders", "payment_events")
    orders = order_rows(o).select("order_id", "user_key", "amount", "ts", "partition", "offset").distinct()
    paid = payment_rows(pay).filter(F.col("status") == PAID).select("order_key", F.col("ts").alias("payment_ts"))
    # Orders with a null order id can never be paid; the anti join drops null keys.
    keyed = interval_anti_join(orders, paid, "order_id", "order_key", "ts", "payment_ts", PAYMENT_WINDOW_MS)
    no_id = orders.filter(F.col("order_id").isNull())
    return keyed.unionByName(no_id).select("order_id", "user_key", "amount", "ts", "partition", "offset")


def order_payment_latency_query(spark: SparkSession, base: str) -> DataFrame:
    """For each order paid in the window: earliest PAID payment, its gap and the count."""
    o, pay = _read(spark, base, "user_orders", "payment_events")
    orders = order_rows(o).select("order_id", "ts", "partition", "offset").distinct()
    paid = payment_rows(pay).filter(F.col("status") == PAID).select(
        "order_key", F.col("ts").alias("payment_ts")
    )
    pairs = interval_join(orders, paid, "order_id", "order_key", "ts", "payment_ts", PAYMENT_WINDOW_MS)
    return pairs.groupBy("partition", "offset").agg(
        F.first("order_id").alias("order_id"),
        F.min("payment_ts").alias("first_paid_ts"),
        F.min("gap_ms").alias("gap_ms"),
        F.count(F.lit(1)).alias("paid_count"),
    ).select("order_id", "partition", "offset", "first_paid_ts", "gap_ms", "paid_count")


def orphan_payments_query(spark: SparkSession, base: str) -> DataFrame:
    """Keyed payments whose key matches no decodable order's orderId at any time."""
    o, pay = _read(spark, base, "user_orders", "payment_events")
    order_ids = order_rows(o).select(F.col("order_id").alias("_oid")).filter(F.col("_oid").isNotNull()).distinct()
    payments = payment_rows(pay).filter(F.col("order_key").isNotNull())
    return payments.join(order_ids, F.col("order_key") == F.col("_oid"), "left_anti").select(
        "order_key", "status", "ts", "partition", "offset"
    )


def payment_paid_flags_query(spark: SparkSession, base: str) -> DataFrame:
    """Each decodable payment with a flag for status exactly PAID."""
    (pay,) = _read(spark, base, "payment_events")
    return payment_rows(pay).select(
        "order_key",
        "status",
        F.coalesce(F.col("status") == PAID, F.lit(False)).alias("is_paid"),
        "partition",
        "offset",
    )


def payment_retry_chains_query(spark: SparkSession, base: str) -> DataFrame:
    """Each order's payments in time order with their statuses, to find orders paid after failures."""
    d = decode_topic(read_topic(spark, base, "payment_events"), "payment_events").filter("decoded AND key_text IS NOT NULL")
    # A set: copies of a record are equal. An order has few payments.
    payment = F.struct("ts", "partition", "offset", F.col("value.status").alias("status"))
    chains = d.groupBy(F.col("key_text").alias("order_key")).agg(F.array_sort(F.collect_set(payment)).alias("p"))
    failed = F.array_position("statuses", "FAILED")
    rest = F.slice("statuses", F.greatest(failed, F.lit(1)).cast("int"), F.size("statuses"))
    return chains.select("order_key", F.col("p.status").alias("statuses"), F.col("p.ts").alias("times")).withColumn(
        "paid_after_failure", (failed > 0) & F.array_contains(rest, PAID))


def payment_status_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Payments and distinct keyed orders per exact status text."""
    (pay,) = _read(spark, base, "payment_events")
    return payment_rows(pay).groupBy("status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_key").alias("orders"),
    )


def hourly_paid_revenue_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid-order emissions, distinct paid orders and non-NaN revenue per UTC hour of emission.

    The hour is that of each emitted row's timestamp (the later of order and
    payment), so the series follows the output topic as it is written.
    """
    paid = _paid_full(spark, base)
    # Whole hours since the epoch, so the buckets do not depend on the session time zone.
    hour = F.timestamp_millis(F.floor(F.unix_millis("ts") / F.lit(3_600_000)) * F.lit(3_600_000))
    return paid.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.count_distinct("order_partition", "order_offset").alias("orders"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("revenue"),
    )


def paid_order_topic_query(spark: SparkSession, base: str) -> DataFrame:
    """Publish paid orders as JSON messages keyed by order id to a new topic folder, and read it back."""
    path = fresh_location(spark, "paid-orders-topic")
    write_messages(paid_order_messages(paid_orders_query(spark, base)), path)
    return spark.read.parquet(path)
