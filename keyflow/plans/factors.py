"""Running products of integer texts per account (``factor_inputs``).

A value is valid when it is one JSON string whose whole text is an optional
sign and ASCII digits within 32-bit range. Per account, valid values are
multiplied in offset order with 32-bit wraparound; the first value seeds the
product. Invalid texts are quarantined with a reason and leave the product
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numeric import int32_text
from keyflow.operators.running import final_products, running_product
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import distinct_records, read_topic


def factor_rows(raw: DataFrame) -> DataFrame:
    """Distinct records: account, partition, offset, ts, raw text, JSON text, parsed value."""
    d = decode_topic(distinct_records(raw), "factor_inputs")
    return d.select(
        F.col("key_text").alias("account"),
        "partition",
        "offset",
        "ts",
        "tombstone",
        F.col("value").alias("text"),
        int32_text(F.col("value")).alias("value"),
    )


def _factors(spark: SparkSession, base: str) -> DataFrame:
    return factor_rows(read_topic(spark, base, "factor_inputs"))


def parse_factor_values_query(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON-string factor with its 32-bit value, or null when the text is not one."""
    f = _factors(spark, base).filter(F.col("text").isNotNull())
    return f.select("account", "partition", "offset", "text", "value")


def quarantine(raw: DataFrame) -> DataFrame:
    """Keyed, non-tombstone factor records the running product rejects, with the reason."""
    dec = decode_topic(distinct_records(raw), "factor_inputs", raw_text=True).select(
        F.col("key_text").alias("account"),
        "partition",
        "offset",
        "tombstone",
        F.col("raw_text").alias("raw"),
        F.col("value").alias("text"),
    )
    bad = dec.filter(
        F.col("account").isNotNull()
        & ~F.col("tombstone")
        & (F.col("text").isNull() | int32_text(F.col("text")).isNull())
    )
    reason = F.when(F.col("text").isNull(), F.lit("undecodable")).otherwise(F.lit("invalid_integer"))
    return bad.select("account", "partition", "offset", "raw", reason.alias("reason"))


def factor_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    """Factor records the running product must reject: 'undecodable' or 'invalid_integer'."""
    return quarantine(read_topic(spark, base, "factor_inputs"))


def valid_factors(factors: DataFrame) -> DataFrame:
    return factors.filter(F.col("account").isNotNull() & F.col("value").isNotNull())


def running_product_query(spark: SparkSession, base: str) -> DataFrame:
    """Each account's running wrapped product, one row per valid record in offset order."""
    return running_product(valid_factors(_factors(spark, base)), "account", "value")


def running_product_state_query(spark: SparkSession, base: str) -> DataFrame:
    """Each account's final product and number of valid inputs."""
    return final_products(valid_factors(_factors(spark, base)), "account", "value")
