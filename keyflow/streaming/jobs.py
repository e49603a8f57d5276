"""Continuous versions of the jobs, as Structured Streaming queries with checkpoints.

Every job here reads topic archives as streams, keeps its per-key state in the
checkpoint (RocksDB when configured) and resumes from it after a stop: input
already processed is never read again, and state carries over.

Re-delivered copies of a record are dropped by bitmaps of the offsets seen. Where a
job has an event-time watermark, copies are told by record id and event time instead,
so that this state is evicted with the watermark.

``*_job`` functions start a query and return it; ``*_query`` functions run a
job over everything available under a base folder, in a fresh checkpoint, and
return its result (state or written output) as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.numeric import int32_text, wrapped_multiply
from keyflow.functions.text import tokenize
from keyflow.operators.running import final_products, running_product
from keyflow.plans.notes import PAIR_WINDOW_MS
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.streaming.runner import (
    append_batches,
    run_available,
    start,
    state_fields,
    state_table,
    state_updates,
    topic_stream,
)
from keyflow.streaming.stateful import pass_once

# -- word counts ----------------------------------------------------------------

def _words(raw_lines: DataFrame) -> DataFrame:
    lines = decode_topic(pass_once(raw_lines), "text_lines").filter("decoded")
    return lines.select("ts", F.explode(tokenize(F.col("value"))).alias("word"))


def update_line() -> Column:
    """One printable line per count update: K: '<word>'. V: '<count>'."""
    return F.format_string("K: '%s'. V: '%s'", F.col("word"), F.col("count"))


def word_count_job(
    raw_lines: DataFrame, checkpoint: str, updates_path: str, lines_path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count words continuously; each micro-batch's changed counts go to ``updates_path``
    and, with ``lines_path``, one printable line per changed count to that text folder.
    """
    counts = _words(raw_lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start(counts, checkpoint, "update", sink=append_batches(updates_path, lines_path, update_line()), processing_time=every)


def word_counts_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The word-count job's per-word state: word, count."""
    return state_fields(state_table(spark, checkpoint, "stateStoreSave"), ["word"], ["count"])


def word_count_changes(spark: SparkSession, checkpoint: str, first_batch: int = 0, last_batch: int | None = None) -> DataFrame:
    """The word-count table as a stream of updates: each word's new count in each micro-batch of a range."""
    changes = state_updates(spark, checkpoint, "stateStoreSave", first_batch, last_batch).where("change_type = 'update'")
    return state_fields(changes, ["word"], ["count"], keep=["batch_id"])


def word_count_changes_query(spark: SparkSession, base: str) -> DataFrame:
    """Every update of the word counts kept as streaming state, read back from the log of its changes."""
    root = fresh_location(spark, "word-count-changes")
    lines = topic_stream(spark, base, "text_lines")
    run_available(word_count_job(lines, f"{root}/checkpoint", f"{root}/updates"))
    return word_count_changes(spark, f"{root}/checkpoint")


def word_count_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Word counts kept as streaming state, read back as a table after the input is drained."""
    root = fresh_location(spark, "word-count")
    run_available(
        word_count_job(
            topic_stream(spark, base, "text_lines"), f"{root}/checkpoint", f"{root}/updates", f"{root}/lines"
        )
    )
    return word_counts_state(spark, f"{root}/checkpoint")


def word_last_seen_job(raw_lines: DataFrame, checkpoint: str, updates_path: str, every: str | None = None) -> StreamingQuery:
    """Per word, its count and the newest timestamp of the lines containing it."""
    agg = _words(raw_lines).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.max("ts").alias("last_ts")
    )
    return start(agg, checkpoint, "update", sink=append_batches(updates_path), processing_time=every)


def word_last_seen_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The timestamped per-word state: word, count, last_ts."""
    return state_fields(state_table(spark, checkpoint, "stateStoreSave"), ["word"], ["count", "last_ts"])


def word_last_seen_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Per-word count and newest line timestamp, read from streaming state."""
    root = fresh_location(spark, "word-last-seen")
    run_available(word_last_seen_job(topic_stream(spark, base, "text_lines"), f"{root}/checkpoint", f"{root}/updates"))
    return word_last_seen_state(spark, f"{root}/checkpoint")


# -- orders ----------------------------------------------------------------------

def user_order_counts_job(raw_orders: DataFrame, checkpoint: str, updates_path: str, every: str | None = None) -> StreamingQuery:
    """Running order count per user key as streaming state; copies count once."""
    d = decode_topic(pass_once(raw_orders), "user_orders").filter("decoded AND key_text IS NOT NULL")
    counts = d.groupBy(F.col("key_text").alias("user_key")).agg(F.count(F.lit(1)).alias("orders"))
    return start(counts, checkpoint, "update", sink=append_batches(updates_path), processing_time=every)


def user_order_counts_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Per-user order counts read from the streaming state after the input is drained."""
    root = fresh_location(spark, "user-order-counts")
    run_available(user_order_counts_job(topic_stream(spark, base, "user_orders"), f"{root}/checkpoint", f"{root}/updates"))
    st = state_table(spark, f"{root}/checkpoint", "stateStoreSave")
    return state_fields(st, ["user_key"], ["orders"])


def dedup_topic_job(raw: DataFrame, checkpoint: str, path: str, every: str | None = None) -> StreamingQuery:
    """Pass each record of an archive stream through once, all columns unchanged, to a Parquet folder."""
    return start(pass_once(raw), checkpoint, "append", path=path, processing_time=every)


def dedup_topic_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """The orders archive streamed through de-duplication, read back from its output folder."""
    root = fresh_location(spark, "dedup-orders")
    run_available(dedup_topic_job(topic_stream(spark, base, "user_orders"), f"{root}/checkpoint", f"{root}/out"))
    return spark.read.parquet(f"{root}/out")


# -- changelog as a live table -----------------------------------------------------

def latest_profiles_job(raw_profiles: DataFrame, checkpoint: str, updates_path: str, every: str | None = None) -> StreamingQuery:
    """Maintain each user's latest profile record; updates carry a null profile for deletes."""
    d = decode_topic(raw_profiles, "profile_changes").filter(F.col("key_text").isNotNull())
    latest = d.groupBy(F.col("key_text").alias("user_key")).agg(
        F.max_by(F.struct(F.col("value").alias("profile"), "offset", "ts"), "offset").alias("latest")
    )
    updates = latest.select("user_key", "latest.profile", "latest.offset", "latest.ts")
    return start(updates, checkpoint, "update", sink=append_batches(updates_path), processing_time=every)


def latest_profiles_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """The live user-to-profile table maintained from the changelog stream."""
    root = fresh_location(spark, "latest-profiles")
    run_available(latest_profiles_job(topic_stream(spark, base, "profile_changes"), f"{root}/checkpoint", f"{root}/updates"))
    st = state_table(spark, f"{root}/checkpoint", "stateStoreSave")
    # The first buffer field of max_by is the winning (profile, offset, ts) struct.
    latest = state_fields(st, ["user_key"], ["w"])
    return latest.select(
        "user_key", F.col("w.profile").alias("profile"), F.col("w.offset").alias("offset"), F.col("w.ts").alias("ts")
    ).filter(F.col("profile").isNotNull())


# -- running product -------------------------------------------------------------

#: Every so many micro-batches the products of all accounts are saved, in between only new ones.
BATCHES_PER_SNAPSHOT = 50
PRODUCT_STATE = "account string, product int, inputs long, batch long"


def _latest_products(states: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("product", "inputs"), "batch")
    return states.groupBy("account").agg(latest.alias("s")).select("account", "s.product", "s.inputs")


def running_product_job(raw_factors: DataFrame, checkpoint: str, path: str, every: str | None = None,
                        lines_path: str | None = None) -> StreamingQuery:
    """Per-account running products, continued from micro-batch to micro-batch.

    Rows go to one folder per micro-batch; with ``lines_path`` each product also goes to that
    text folder, one a line. A micro-batch is folded by the same operator as a batch job, which
    spreads a busy account over many tasks, and multiplied by the products saved before it
    under ``<checkpoint>/products``. A replayed micro-batch ignores what later ones saved.
    """
    d = decode_topic(pass_once(raw_factors), "factor_inputs")
    valid = d.select(
        F.col("key_text").alias("account"), "partition", "offset", int32_text(F.col("value")).alias("value")
    ).filter(F.col("account").isNotNull() & F.col("value").isNotNull())
    write = append_batches(path, lines_path, F.col("product").cast("string"))
    at = f"{checkpoint.rstrip('/')}/products"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        saved = spark.createDataFrame([], PRODUCT_STATE)
        if batch_id:
            snapshot = (batch_id - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
            saved = spark.read.schema(PRODUCT_STATE).parquet(at).where(F.col("batch").between(snapshot, batch_id - 1))
        before = _latest_products(saved).select("account", F.col("product").alias("_product"), F.col("inputs").alias("_inputs"))
        earlier = F.coalesce("_product", F.lit(1))

        now = final_products(batch, "account", "value").join(before, "account", "left" if batch_id % BATCHES_PER_SNAPSHOT else "full")
        now.select(
            "account", wrapped_multiply(earlier, F.coalesce("product", F.lit(1))).alias("product"),
            (F.coalesce("_inputs", F.lit(0)) + F.coalesce("inputs", F.lit(0))).alias("inputs"),
        ).write.mode("overwrite").parquet(f"{at}/batch={batch_id}")
        products = running_product(batch, "account", "value").join(before, "account", "left")
        write(products.select("account", "partition", "offset", wrapped_multiply(earlier, F.col("product")).alias("product")), batch_id)
        batch.unpersist()

    return start(valid, checkpoint, "append", sink=fold, processing_time=every)


def factor_quarantine_job(raw_factors: DataFrame, checkpoint: str, path: str, every: str | None = None) -> StreamingQuery:
    """Write the factor records the running product rejects, with the reason, as they arrive."""
    d = decode_topic(pass_once(raw_factors), "factor_inputs", raw_text=True)
    bad = d.filter(
        F.col("key_text").isNotNull()
        & ~F.col("tombstone")
        & (F.col("value").isNull() | int32_text(F.col("value")).isNull())
    ).select(
        F.col("key_text").alias("account"),
        "partition",
        "offset",
        F.col("raw_text").alias("raw"),
        F.when(F.col("value").isNull(), F.lit("undecodable")).otherwise(F.lit("invalid_integer")).alias("reason"),
    )
    return start(bad, checkpoint, "append", path=path, processing_time=every)


def running_product_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running-product job's per-account state: account, product, inputs."""
    return _latest_products(spark.read.schema(PRODUCT_STATE).parquet(f"{checkpoint.rstrip('/')}/products"))


def running_product_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Running products emitted by the streaming job, read from its output folder; a second job sets bad records apart."""
    root = fresh_location(spark, "running-product")
    factors = topic_stream(spark, base, "factor_inputs")
    rejected = factor_quarantine_job(factors, f"{root}/quarantine-checkpoint", f"{root}/quarantine")
    run_available(running_product_job(factors, f"{root}/checkpoint", f"{root}/out"))
    run_available(rejected)
    return spark.read.parquet(f"{root}/out").drop("batch")


# -- note pairs ------------------------------------------------------------------

DEFAULT_JOIN_GRACE = "86380 seconds"  # 24 hours minus twice the 10-second window


def order_payment_pairs_job(
    raw_notes: DataFrame, raw_paid: DataFrame, checkpoint: str, path: str, grace: str = DEFAULT_JOIN_GRACE,
    every: str | None = None, lines_path: str | None = None,
) -> StreamingQuery:
    """Pair order and paid notes within ten seconds as both streams arrive.

    With ``lines_path`` each pair's line also goes to that text folder, and rows go to one
    folder per micro-batch.

    Both inputs carry a watermark of ``grace``: records older than that behind
    the newest event time are dropped as late, and join state older than the
    watermark is evicted. To keep late records, split them off first with
    ``keyflow.streaming.lateness.split_late_job``.

    Notes meet by user and time bucket, so the state of a busy user is spread over many tasks.
    """
    width = 2 * PAIR_WINDOW_MS
    bucket = lambda ts, shift=0: F.floor((F.unix_millis(ts) + shift) / width)
    notes = (
        decode_topic(raw_notes, "order_notes")
        .withWatermark("ts", grace)
        .dropDuplicates(["partition", "offset", "ts"])
        .filter("decoded AND key_text IS NOT NULL")
        .select(
            F.col("key_text").alias("user_key"),
            F.col("value.orderId").alias("order_id"),
            "ts",
            F.col("partition").alias("order_partition"),
            F.col("offset").alias("order_offset"),
            # The ten seconds before and after always lie in two buckets of twenty.
            F.explode(F.array(bucket("ts", -PAIR_WINDOW_MS), bucket("ts", PAIR_WINDOW_MS))).alias("bucket"),
        )
    )
    paid = (
        decode_topic(raw_paid, "paid_notes")
        .withColumnRenamed("ts", "paid_ts")
        .withWatermark("paid_ts", grace)
        .dropDuplicates(["partition", "offset", "paid_ts"])
        .filter("decoded AND key_text IS NOT NULL")
        .select(
            F.col("key_text").alias("paid_key"),
            F.col("value.paidId").alias("paid_id"),
            "paid_ts",
            F.col("partition").alias("paid_partition"),
            F.col("offset").alias("paid_offset"),
            bucket("paid_ts").alias("paid_bucket"),
        )
    )
    within = f"INTERVAL {PAIR_WINDOW_MS // 1000} SECONDS"
    cond = F.expr(f"user_key = paid_key AND bucket = paid_bucket AND paid_ts >= ts - {within} AND paid_ts <= ts + {within}")
    pairs = notes.join(paid, cond, "inner").select(
        "user_key",
        F.concat(F.col("order_id"), F.lit(" : "), F.col("paid_id")).alias("line"),
        F.greatest("ts", "paid_ts").alias("ts"),
        "order_partition",
        "order_offset",
        "paid_partition",
        "paid_offset",
    )
    sink = append_batches(path, lines_path, F.col("line")) if lines_path else None
    return start(pairs, checkpoint, "append", sink=sink, path=path, processing_time=every)


def order_payment_pairs_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Note pairs from the streaming join with the default grace, read from its output."""
    root = fresh_location(spark, "note-pairs")
    run_available(
        order_payment_pairs_job(
            topic_stream(spark, base, "order_notes"), topic_stream(spark, base, "paid_notes"),
            f"{root}/checkpoint", f"{root}/out",
        )
    )
    return spark.read.parquet(f"{root}/out")


def order_payment_pairs_with_grace_query(spark: SparkSession, base: str, grace: str = "1 hour") -> DataFrame:
    """Note pairs from the streaming join with a given grace for late records."""
    root = fresh_location(spark, "note-pairs-grace")
    run_available(
        order_payment_pairs_job(
            topic_stream(spark, base, "order_notes"), topic_stream(spark, base, "paid_notes"),
            f"{root}/checkpoint", f"{root}/out", grace=grace,
        )
    )
    return spark.read.parquet(f"{root}/out")
