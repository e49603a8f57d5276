"""Continuous pipelines built on the streaming stream-table join.

* enrich events with the person known at event time and republish them;
* describe order notes with the member known at order time;
* paid orders: discount each order by its as-of profile, then pair it with
  PAID payments within five minutes. This runs as two chained queries: the
  first writes discounted orders to an intermediate folder, one part per
  micro-batch, the second reads that folder as a stream and runs the
  watermarked stream-stream interval join against payments. The discount
  lookup either uses the snapshot taken when the job starts, or follows the
  discount changelog as it gains records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.plans.events import enrich, enriched_messages, event_rows, events_as_of_person, person_versions
from keyflow.plans.health import lateness, watermark_delay
from keyflow.plans.notes import describe_orders, member_versions, order_note_rows
from keyflow.plans.orders import (PAID, apply_discount, discount_table, order_rows, orders_as_of_profile,
                                  paid_order_messages, profile_versions, with_profile)
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import read_topic
from keyflow.streaming.asof import start_with_table
from keyflow.streaming.lookup import LiveLookup
from keyflow.streaming.runner import append_batches, folder_stream, run_available, start, topic_stream
from keyflow.streaming.stateful import pass_once

PAYMENT_WINDOW = "300 seconds"
PAYMENT_WINDOW_MS = 300_000
#: 24 hours less twice the payment window. Producers run hours late; pass a delay measured
#: by ``keyflow.plans.health.watermark_delay`` to keep less state.
DEFAULT_GRACE = "85800 seconds"


# -- enrichment ------------------------------------------------------------------

ENRICHED_COLUMNS = ["user_key", "user_id", "event_text", "name", "age", "ts", "partition", "offset"]


def enrich_events_job(
    raw_events: DataFrame, raw_persons: DataFrame, checkpoint: str, path: str, topic_path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich events as they arrive; rows go to ``path`` and, with ``topic_path``, the
    republished JSON messages {userId, eventText, name, age} keyed by user go to that
    topic folder (never the input topic).
    """
    write = append_batches(path, topic_path=topic_path, messages=enriched_messages)

    def process(events: DataFrame, persons: DataFrame, batch_id: int) -> None:
        write(enrich(events_as_of_person(events, persons)), batch_id)

    return start_with_table(event_rows(pass_once(raw_events)), person_versions(raw_persons), checkpoint, process, every)


def enrich_events_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Events enriched by the streaming job, read back from its output."""
    root = fresh_location(spark, "enrich-events")
    run_available(
        enrich_events_job(
            topic_stream(spark, base, "activity_events"), topic_stream(spark, base, "person_changes"),
            f"{root}/checkpoint", f"{root}/out", f"{root}/enriched-topic",
        )
    )
    return spark.read.parquet(f"{root}/out").select(*ENRICHED_COLUMNS)


# -- order descriptions ----------------------------------------------------------

def order_descriptions_job(raw_notes: DataFrame, raw_members: DataFrame, checkpoint: str, path: str, every: str | None = None,
                           lines_path: str | None = None) -> StreamingQuery:
    """Describe order notes with their member as both streams arrive; with ``lines_path``
    the descriptions also go to that text folder.
    """
    write = append_batches(path, lines_path, F.col("line"))

    def process(notes: DataFrame, members: DataFrame, batch_id: int) -> None:
        write(describe_orders(notes, members), batch_id)

    return start_with_table(order_note_rows(pass_once(raw_notes)), member_versions(raw_members), checkpoint, process, every)


def order_descriptions_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Order descriptions written by the streaming job, read back from its output."""
    root = fresh_location(spark, "order-descriptions")
    run_available(
        order_descriptions_job(
            topic_stream(spark, base, "order_notes"), topic_stream(spark, base, "member_changes"),
            f"{root}/checkpoint", f"{root}/out", lines_path=f"{root}/lines",
        )
    )
    return spark.read.parquet(f"{root}/out").drop("batch")


# -- paid orders -----------------------------------------------------------------

DISCOUNTED_SCHEMA = (
    "user_key string, order_id string, user_id string, products array<string>, amount double, "
    "ts timestamp, partition int, offset bigint, profile string, discount double"
)


def discounted_orders_job(
    spark: SparkSession,
    raw_orders: DataFrame,
    raw_profiles: DataFrame,
    base: str,
    checkpoint: str,
    path: str,
    live_discounts: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """First stage: orders with their as-of profile and discount, to ``path/batch=<id>``.

    With ``live_discounts`` the lookup follows the discount changelog under ``base``: a
    micro-batch that finds new files there builds a new version of the table. Otherwise all
    use the table of the start.
    """
    write = append_batches(path)
    discounts = LiveLookup(spark, lambda session: read_topic(session, base, "discount_changes"), discount_table, "discounts")
    at_start = None if live_discounts else discounts.current(spark)

    def process(orders: DataFrame, profiles: DataFrame, batch_id: int) -> None:
        lookup = discounts.current(orders.sparkSession) if live_discounts else at_start
        write(apply_discount(with_profile(orders_as_of_profile(orders, profiles)), lookup), batch_id)

    return start_with_table(order_rows(pass_once(raw_orders)), profile_versions(raw_profiles), checkpoint, process, every)


def paid_orders_job(
    discounted: DataFrame, raw_payments: DataFrame, checkpoint: str, path: str, grace: str = DEFAULT_GRACE,
    every: str | None = None, topic_path: str | None = None,
) -> StreamingQuery:
    """Second stage: discounted orders paired with PAID payments within five minutes.

    With ``topic_path`` the paid orders also go to that topic folder as JSON messages keyed by
    order id, and rows go to one folder per micro-batch.

    Both sides carry a watermark of ``grace``; join state older than it is
    evicted, and records later than it are dropped.
    """
    # A replayed micro-batch of the first stage may deliver its orders again.
    orders = discounted.withWatermark("ts", grace).dropDuplicates(["partition", "offset", "ts"])
    pay = decode_topic(raw_payments, "payment_events")
    payments = (
        pay.withColumnRenamed("ts", "payment_ts")
        .withWatermark("payment_ts", grace)
        .dropDuplicates(["partition", "offset", "payment_ts"])
        .filter(F.col("decoded") & (F.col("value.status") == PAID) & F.col("key_text").isNotNull())
        .select(
            F.col("key_text").alias("order_key"),
            "payment_ts",
            F.col("partition").alias("payment_partition"),
            F.col("offset").alias("payment_offset"),
        )
    )
    cond = F.expr(
        f"order_id = order_key AND payment_ts >= ts - INTERVAL {PAYMENT_WINDOW} "
        f"AND payment_ts <= ts + INTERVAL {PAYMENT_WINDOW}"
    )
    pairs = orders.join(payments, cond, "inner").select(
        "order_id",
        "user_id",
        "products",
        "amount",
        F.greatest("ts", "payment_ts").alias("ts"),
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "payment_partition",
        "payment_offset",
    )
    sink = append_batches(path, topic_path=topic_path, messages=paid_order_messages) if topic_path else None
    return start(pairs, checkpoint, "append", sink=sink, path=path, processing_time=every)


def _run_paid_orders(spark: SparkSession, base: str, name: str, live: bool) -> DataFrame:
    root = fresh_location(spark, name)
    # Wait as long for late records as producers have been late so far, and for the window on both sides.
    late = [lateness(read_topic(spark, base, t), t) for t in ("user_orders", "payment_events")]
    grace = watermark_delay(late[0].union(late[1]), floor_ms=2 * PAYMENT_WINDOW_MS)
    run_available(
        discounted_orders_job(
            spark,
            topic_stream(spark, base, "user_orders"),
            topic_stream(spark, base, "profile_changes"),
            base,
            f"{root}/checkpoint-discounted",
            f"{root}/discounted",
            live_discounts=live,
        )
    )
    run_available(
        paid_orders_job(
            folder_stream(spark, f"{root}/discounted/batch=*", DISCOUNTED_SCHEMA),
            topic_stream(spark, base, "payment_events"),
            f"{root}/checkpoint-paid",
            f"{root}/paid",
            grace=grace,
            topic_path=f"{root}/paid-topic",
        )
    )
    return spark.read.parquet(f"{root}/paid").drop("batch")


def paid_orders_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders produced by the two chained streaming queries (start-up discount snapshot)."""
    return _run_paid_orders(spark, base, "paid-orders", live=False)


def paid_orders_live_discounts_query(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders produced with a discount lookup that follows discount changes."""
    return _run_paid_orders(spark, base, "paid-orders-live", live=True)
