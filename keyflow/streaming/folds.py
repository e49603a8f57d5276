"""Jobs that run code of their own over each key's records, with state that survives restarts."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.numeric import int32_text
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.streaming.runner import run_available, start, topic_stream
from keyflow.streaming.stateful import Step, pass_once, stateful_transform

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def multiply(state: Row | None, factor: Row) -> tuple[tuple, list[tuple]]:
    """The account's product so far times the next factor, wrapped to 32 bits."""
    product = factor.value * (state.product if state else 1)
    product = (product + 2**31) % 2**32 - 2**31
    return (product, state.inputs + 1 if state else 1), [(factor.account, factor.partition, factor.offset, product)]


def product_fold_job(raw_factors: DataFrame, checkpoint: str, path: str, every: str | None = None) -> StreamingQuery:
    """Each account's running product, record by record.

    ``running_product_job`` gives the same rows and spreads busy accounts over many tasks;
    this one keeps all state in the checkpoint.
    """
    factors = decode_topic(pass_once(raw_factors), "factor_inputs").select(
        F.col("key_text").alias("account"), "partition", "offset", int32_text(F.col("value")).alias("value")).where("value is not null")
    products = stateful_transform(
        factors, "account", ["offset"], "product int, inputs bigint", "account string, partition int, offset bigint, product int", multiply)
    return start(products, checkpoint, "append", path=path, processing_time=every)


def product_fold_query(spark: SparkSession, base: str) -> DataFrame:
    """Running products kept as state per account by code of our own, read from the job's output."""
    root = fresh_location(spark, "product-fold")
    run_available(product_fold_job(topic_stream(spark, base, "factor_inputs"), f"{root}/checkpoint", f"{root}/out"))
    return spark.read.parquet(f"{root}/out")


def payment_fault(state: Row | None, payment: Row) -> tuple[tuple | None, list[tuple]]:
    """Follows whether an order is paid: a row for a second charge and for a refund of an unpaid order.

    The state is the time of the payment that made the order paid; unpaid orders have none.
    """
    fault = lambda kind, paid_ts: [(payment.order_key, kind, payment.ts, paid_ts, payment.partition, payment.offset)]
    if payment.status == "PAID":
        return (state, fault("double_charge", state.paid_ts)) if state else ((payment.ts,), [])
    if payment.status == "REFUNDED":
        return (None, []) if state else (None, fault("refund_without_payment", None))
    return state, []


def payment_faults_job(
    raw_payments: DataFrame, checkpoint: str, path: str, every: str | None = None,
    rule: Step = payment_fault, state: str = "paid_ts timestamp",
) -> StreamingQuery:
    """Write a row for each payment that doesn't fit the order's payments before it.

    Another ``rule`` with its ``state`` schema can take the place of :func:`payment_fault`; it
    gets records with ``order_key``, ``status``, ``ts``, ``partition`` and ``offset``.
    """
    payments = decode_topic(pass_once(raw_payments), "payment_events").where("decoded").select(
        F.col("key_text").alias("order_key"), "value.status", "ts", "partition", "offset")
    faults = stateful_transform(
        payments, "order_key", ["offset"], state,
        "order_key string, fault string, ts timestamp, paid_ts timestamp, partition int, offset bigint", rule)
    return start(faults, checkpoint, "append", path=path, processing_time=every)


def payment_faults_query(spark: SparkSession, base: str) -> DataFrame:
    """Double charges, and refunds of orders that aren't paid, in the order of each order's payments."""
    root = fresh_location(spark, "payment-faults")
    run_available(payment_faults_job(topic_stream(spark, base, "payment_events"), f"{root}/checkpoint", f"{root}/out"))
    return spark.read.parquet(f"{root}/out")
