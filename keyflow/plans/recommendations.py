"""Products to recommend to each user, learned from what is ordered together with products they know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import broadcast_if_small
from keyflow.plans.order_stream import PAIR_ONE_IN, frequent_pairs
from keyflow.plans.orders import order_rows
from keyflow.session import cut_lineage
from keyflow.sources.topics import read_topic

MAX_BROADCAST_PAIRS = 1_000_000


def product_recommendations(orders: DataFrame, per_user: int = 10, one_in: int = PAIR_ONE_IN) -> DataFrame:
    """``user_key, product, score, rank``: up to ``per_user`` products that the user hasn't ordered yet.

    ``orders`` has one row per order (``user_key``, ``partition``, ``offset``, ``products``). Two
    products are as similar as the cosine between the sets of orders that hold them, counted
    for pairs that one of ``one_in`` orders holds. A product's score is the sum of its
    similarities to all products that the user ordered. Users who never ordered a product of such a
    pair get no row, nor do orders without a user.
    """
    orders = cut_lineage(orders)
    cosine = F.sqrt(F.col("orders") * F.col("lift") / F.lit(float(max(orders.count(), 1))))
    pairs = cut_lineage(frequent_pairs(orders, one_in).select("product_a", "product_b", cosine.alias("similarity")))
    similar = pairs.select(F.col("product_a").alias("known"), F.col("product_b").alias("product"), "similarity").union(
        pairs.select("product_b", "product_a", "similarity"))
    similar, _ = broadcast_if_small(similar, MAX_BROADCAST_PAIRS)
    ordered = orders.where("user_key IS NOT NULL").select("user_key", F.explode("products").alias("known")).distinct()
    # Rounded, so that the order in which similarities are added doesn't decide between equal scores.
    scores = ordered.join(similar, "known").groupBy("user_key", "product").agg(F.round(F.sum("similarity"), 9).alias("score"))
    new = scores.join(ordered.withColumnRenamed("known", "product"), ["user_key", "product"], "left_anti")
    best = Window.partitionBy("user_key").orderBy(F.desc("score"), "product")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_user)


def product_recommendations_query(spark: SparkSession, base: str) -> DataFrame:
    """Each user's ten best products that they have not ordered yet, by what is ordered together with theirs."""
    orders = order_rows(read_topic(spark, base, "user_orders"))
    return product_recommendations(orders.select("user_key", "partition", "offset", "products").distinct())
