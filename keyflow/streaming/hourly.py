"""Hourly order totals that never change once they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.running import newest_before
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.sinks import publish
from keyflow.sources.topics import read_topic
from keyflow.streaming.runner import run_available, start, topic_stream
from keyflow.streaming.stateful import pass_once

HOUR_MS = 3_600_000
CLOCKS = "partition int, newest bigint"
TOTALS = "hour_ms bigint, orders bigint, amount double"
LATE_ORDERS = "hour_ms bigint, partition int, offset bigint, order_id string, user_key string, amount double, ts timestamp"


def _totals(orders: DataFrame) -> DataFrame:
    amount = F.sum(F.when(F.isnan("amount"), 0.0).otherwise(F.col("amount")))
    return orders.groupBy("hour_ms").agg(F.count(F.lit(1)).alias("orders"), amount.alias("amount"))


def hourly_order_totals_job(
    raw_orders: DataFrame, checkpoint: str, path: str, grace_minutes: int = 10, partitions: int = 1, every: str | None = None,
) -> StreamingQuery:
    """Write each hour's orders and their value to ``<path>/hours`` once the hour is closed.

    Each partition has a clock, the newest time it has delivered; records must arrive in offset
    order. An order is late if its partition's clock was at the end of the order's hour plus
    the grace, or beyond, before the order came. Late orders go to ``<path>/late``. An hour is closed when
    all clocks are that far, so that no order can change its figures any more. ``partitions``
    is how many the topic has: no hour closes before that many have delivered records.

    Clocks and the totals of open hours are saved per micro-batch under ``<path>/state``. A
    micro-batch reads only what the one before saved, so its cost doesn't grow with time.
    """
    path, grace = path.rstrip("/"), grace_minutes * 60_000
    d = decode_topic(raw_orders, "user_orders")
    records = pass_once(d.select(
        "partition", "offset", "ts", "decoded", F.col("key_text").alias("user_key"), F.col("value.orderId").alias("order_id"),
        F.col("value.amount").alias("amount")))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def saved(name: str, schema: str) -> DataFrame:
            if batch_id == 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{path}/state/{name}/batch={batch_id - 1}")

        batch.persist()
        # One row per partition of the topic.
        clocks = saved("clocks", CLOCKS)
        timed = newest_before(batch.withColumn("ms", F.unix_millis("ts")), "ms").join(F.broadcast(clocks), "partition", "left")
        hour = (F.floor(F.col("ms") / HOUR_MS) * HOUR_MS).cast("bigint")
        clock = F.greatest("newest_before", "newest")
        orders = timed.where("decoded").withColumn("hour_ms", hour).withColumn(
            "late", F.coalesce(clock >= F.col("hour_ms") + HOUR_MS + grace, F.lit(False)))
        late_columns = [c.split()[0] for c in LATE_ORDERS.split(", ")]
        publish(orders.where("late").select(*late_columns), f"{path}/late/batch={batch_id}")

        now = batch.select("partition", F.unix_millis("ts").alias("newest")).union(clocks)
        now = now.groupBy("partition").agg(F.max("newest").alias("newest"))
        publish(now, f"{path}/state/clocks/batch={batch_id}")
        slowest = now.agg(F.when(F.count(F.lit(1)) >= partitions, F.min("newest"))).first()[0]
        closed = F.lit(False) if slowest is None else F.col("hour_ms") + HOUR_MS + grace <= slowest
        hours = saved("open", TOTALS).union(_totals(orders.where("NOT late"))).groupBy("hour_ms").agg(
            F.sum("orders").alias("orders"), F.sum("amount").alias("amount")).persist()
        publish(hours.where(closed).select(F.timestamp_millis("hour_ms").alias("hour"), "orders", "amount"), f"{path}/hours/batch={batch_id}")
        publish(hours.where(~closed), f"{path}/state/open/batch={batch_id}")
        hours.unpersist()
        batch.unpersist()

    return start(records, checkpoint, "append", sink=fold, processing_time=every)


def hourly_order_totals(spark: SparkSession, path: str) -> DataFrame:
    """All hours with orders so far, open ones included, from the folder of a job.

    ``hour``, its ``orders`` and their ``amount``, and ``late_orders`` with their ``late_amount``.
    """
    path = path.rstrip("/")
    last = spark.read.parquet(f"{path}/state/clocks").agg(F.max("batch")).first()[0]
    published = spark.read.schema("hour timestamp, orders bigint, amount double").parquet(f"{path}/hours").drop("batch")
    still_open = spark.read.schema(TOTALS).parquet(f"{path}/state/open/batch={last}")
    on_time = published.union(still_open.withColumn("hour_ms", F.timestamp_millis("hour_ms")))
    late = _totals(spark.read.schema(LATE_ORDERS).parquet(f"{path}/late")).select(
        F.timestamp_millis("hour_ms").alias("hour"), F.col("orders").alias("late_orders"), F.col("amount").alias("late_amount"))
    return on_time.join(late, "hour", "full").na.fill(0)


def hourly_order_totals_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders and their value per hour, and apart from them those that came after the hour was closed."""
    root = fresh_location(spark, "hourly-orders")
    partitions = read_topic(spark, base, "user_orders").select("partition").distinct().count()
    run_available(hourly_order_totals_job(topic_stream(spark, base, "user_orders"), f"{root}/checkpoint", f"{root}/out", partitions=partitions))
    return hourly_order_totals(spark, f"{root}/out")
