"""Record-level jobs over the orders topic (``user_orders``): decode, clean, reshape, count.

Orders are keyed by user id (raw text keys). Each job counts a record once;
re-delivered copies are identical, so they are removed by a hash aggregation
on the whole record, which spreads evenly whatever the key skew. Counts per
key are then partial aggregations, so a user owning a large share of all
orders is pre-counted on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import encode_record, nan_as_null
from keyflow.operators.joins import broadcast_if_small
from keyflow.operators.running import running_count
from keyflow.plans.orders import order_rows
from keyflow.operators.sketches import heavy_hitters
from keyflow.session import cut_lineage, fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.sinks import write_messages
from keyflow.sources.topics import RAW_COLUMNS, distinct_records, read_topic

OFFSET_BUCKET = 1 << 16
# Rank error of the quantile sketch is 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.005
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0001
# Products bought together in at least one of this many orders are reported.
PAIR_ONE_IN = 1000
MAX_BROADCAST_PRODUCTS = 1_000_000


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_topic(spark, base, "user_orders")


def decoded_orders(raw: DataFrame) -> DataFrame:
    """One row per record: typed order fields, or nulls and decoded=false."""
    d = decode_topic(distinct_records(raw), "user_orders")
    return d.select(
        "partition",
        "offset",
        F.col("key_text").alias("user_key"),
        F.col("value.orderId").alias("order_id"),
        F.col("value.userId").alias("user_id"),
        F.col("value.products").alias("products"),
        F.col("value.amount").alias("amount"),
        "decoded",
        "ts",
    )


def decode_user_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """The whole orders topic as typed rows; undecodable values give nulls, never partial rows."""
    return decoded_orders(_orders(spark, base))


def dedup_user_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """The orders archive with re-delivered copies removed, columns as stored."""
    path = fresh_location(spark, "deduplicated-orders")
    write_deduplicated(distinct_records(_orders(spark, base), RAW_COLUMNS), path)
    return spark.read.parquet(path)


def write_deduplicated(df: DataFrame, path: str) -> None:
    """Write a cleaned archive as a Parquet table at a new ``path``."""
    df.write.mode("errorifexists").parquet(path)


def _distinct_orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Decodable orders once per record, with only ``columns`` plus the record id.

    Copies decode identically, so they are removed after decoding and
    projecting: the shuffle carries just the columns the job reads.
    """
    cols = list(columns) or ["user_key", "order_id", "user_id", "products", "amount", "ts"]
    return order_rows(_orders(spark, base)).select(*cols, "partition", "offset").distinct()


def expensive_orders_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders with amount strictly above 1000 (1000 itself and NaN excluded)."""
    o = _distinct_orders(spark, base, "user_key", "order_id", "amount")
    return o.filter((F.col("amount") > 1000) & ~F.isnan("amount")).select(
        "user_key", "order_id", "amount", "partition", "offset"
    )


def order_product_lists_query(spark: SparkSession, base: str) -> DataFrame:
    """Each order replaced by its product list, under the user key."""
    return _distinct_orders(spark, base, "user_key", "products").select("user_key", "products", "partition", "offset")


def order_products_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per product of each order, repeats kept, with its position."""
    o = _distinct_orders(spark, base, "user_key", "products")
    return o.select(
        "user_key", "partition", "offset", F.posexplode("products").alias("position", "product")
    ).select("user_key", "product", F.col("position").cast("int").alias("position"), "partition", "offset")


def orders_by_order_id_query(spark: SparkSession, base: str) -> DataFrame:
    """The order stream re-keyed by the order id inside each order."""
    o = _distinct_orders(spark, base, "order_id", "user_key", "amount", "ts")
    return o.select(
        F.col("order_id").alias("order_key"), "user_key", "amount", "ts", "partition", "offset"
    )


def product_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Per product: occurrences across all lists and the number of orders listing it.

    Two-level aggregation: per (order, product) first, then per product, each
    with map-side partial aggregation.
    """
    o = _distinct_orders(spark, base, "products")
    per_order = (
        o.select("partition", "offset", F.explode("products").alias("product"))
        .groupBy("partition", "offset", "product")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_order.groupBy("product").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("orders")
    )


def frequent_pairs(orders: DataFrame, one_in: int = PAIR_ONE_IN) -> DataFrame:
    """``product_a, product_b, orders, lift`` of the pairs that at least one of ``one_in`` orders holds.

    ``orders`` has one row per order (``partition``, ``offset``, ``products``). A product of a
    frequent pair is frequent itself. At most ``one_in`` times the mean list length can be, so
    the lists shrink to these few products before any pairs are made, and pairs are counted
    on each task before they are shuffled. ``lift`` above 1 means together more often than by chance.
    """
    orders = cut_lineage(orders.select("partition", "offset", F.array_distinct("products").alias("products")))
    n = orders.count()
    items = orders.select("partition", "offset", F.explode("products").alias("product"))
    often = F.col("orders") * one_in >= n
    single = cut_lineage(items.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).where(often))
    few, _ = broadcast_if_small(single.select("product"), MAX_BROADCAST_PRODUCTS)
    lists = items.join(few, "product").groupBy("partition", "offset").agg(F.array_sort(F.collect_list("product")).alias("products"))
    firsts = lists.select("products", F.posexplode("products").alias("i", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(often)
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("orders") * F.lit(float(n)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def frequent_product_pairs_query(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that at least one of a thousand orders holds together, and how strongly they attract each other."""
    return frequent_pairs(_distinct_orders(spark, base, "products"))


def user_order_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Decodable order records per non-null user key."""
    o = _distinct_orders(spark, base, "user_key").filter(F.col("user_key").isNotNull())
    return o.groupBy("user_key").agg(F.count(F.lit(1)).alias("orders"))


def running_order_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """For every keyed order, its user's order count so far in offset order."""
    o = _distinct_orders(spark, base, "user_key").filter(F.col("user_key").isNotNull())
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)).cast("long")
    counted = running_count(
        o.select("user_key", "partition", "offset"),
        "user_key",
        ["offset", "partition"],
        bucket,
        out="orders_so_far",
    )
    return counted.select("user_key", "partition", "offset", "orders_so_far")


def order_messages(orders: DataFrame) -> DataFrame:
    """Decoded orders as compact JSON messages keyed by user (NaN amount written as null)."""
    value = encode_record(
        [
            ("orderId", F.col("order_id")),
            ("userId", F.col("user_id")),
            ("products", F.col("products")),
            ("amount", nan_as_null(F.col("amount"))),
        ],
        doubles=["amount"],
    )
    return orders.select("partition", "offset", F.col("user_key").alias("key"), value.cast("binary").alias("value"))


def encode_orders_json_query(spark: SparkSession, base: str) -> DataFrame:
    """Each decodable order as a compact JSON message keyed by its user key, written to a new topic folder and read back."""
    path = fresh_location(spark, "encoded-orders")
    write_messages(order_messages(_distinct_orders(spark, base)), path)
    return spark.read.parquet(path)


def approx_distinct_buyers_query(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null user keys among decodable orders.

    Copies cannot change a distinct count, so no de-duplication shuffle is run.
    """
    o = order_rows(_orders(spark, base)).filter(F.col("user_key").isNotNull())
    return o.agg(F.approx_count_distinct("user_key", rsd=DISTINCT_RSD).cast("double").alias("buyers"))


def approx_amount_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    """Median and 99th percentile of order amounts (NaN excluded) from a mergeable sketch."""
    o = _distinct_orders(spark, base, "amount").filter(~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.99], QUANTILE_ACCURACY)
    return o.agg(q.alias("_q")).select(F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def approx_top_products_query(spark: SparkSession, base: str) -> DataFrame:
    """Products making up at least a tenth of a percent of all list elements, with counts from a mergeable sketch."""
    o = _distinct_orders(spark, base, "products")
    items = o.select(F.explode("products").alias("product"))
    return heavy_hitters(items, "product", HEAVY_SHARE, HEAVY_ERROR, "est_occurrences")
