"""Running aggregates per key in log order: counts so far and wrapping products.

Both are prefix folds over each key's records. A key may hold a large share of
all records, so the fold is split into buckets of the ordering column (time or
offset): a small per-(key, bucket) aggregate gives each bucket the fold of all
earlier buckets, and each bucket then folds its own rows starting from that
carry. No task ever holds more than one bucket of one key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.numeric import wrapped_multiply

# The pandas functions below run in Python workers; shipping them by value
# means the workers need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    out: str = "count_so_far",
) -> DataFrame:
    """Add ``out``: how many rows of the same ``key`` come at or before each row.

    ``order`` must be a total order within a key; ``bucket`` must be a
    non-decreasing function of it (for example the hour of a timestamp that
    leads ``order``). Rows with a null key are dropped.
    """
    rows = df.filter(F.col(key).isNotNull()).withColumn("_b", bucket)
    per_bucket = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(
        key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry")
    )
    # One carry row per bucket sorts ahead of the bucket's own rows.
    data_cols = rows.columns
    marker = carry.select(
        key,
        "_b",
        F.lit(0).alias("_side"),
        F.col("_carry").alias("_w"),
        F.lit(None).cast(rows.select(F.struct(*[F.col(c) for c in data_cols])).schema[0].dataType).alias("_r"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    data = rows.select(
        key,
        "_b",
        F.lit(1).alias("_side"),
        F.lit(1).cast("long").alias("_w"),
        F.struct(*[F.col(c) for c in data_cols]).alias("_r"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    w = (
        Window.partitionBy(key, "_b")
        .orderBy("_side", *[f"_o{i}" for i in range(len(order))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = (
        marker.unionByName(data)
        .withColumn(out, F.sum("_w").over(w))
        .filter(F.col("_side") == 1)
    )
    return result.select(*[F.col(f"_r.{c}").alias(c) for c in data_cols if c != "_b"], out)


#: Offsets that one task scans for the running maximum of a partition.
OFFSETS_PER_TASK = 1 << 16


def newest_before(records: DataFrame, ms: str) -> DataFrame:
    """Add ``newest_before``: the greatest ``ms`` among the records at lower offsets of the same ``partition``.

    Null for a partition's first record. Each record (``partition``, ``offset``) must occur once.
    """
    rows = records.withColumn("_b", F.floor(F.col("offset") / F.lit(OFFSETS_PER_TASK)).cast("long"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("partition", "_b").agg(F.max(ms).alias("_newest"))
    carry = newest.select("partition", "_b", F.max("_newest").over(earlier(Window.partitionBy("partition").orderBy("_b"))).alias("_carry"))
    inside = F.max(ms).over(earlier(Window.partitionBy("partition", "_b").orderBy("offset")))
    return rows.join(carry, ["partition", "_b"], "left").withColumn(
        "newest_before", F.greatest(inside, F.col("_carry"))).drop("_b", "_carry")


def _wrapped_product_of_list(values: Column) -> Column:
    return F.aggregate(values, F.lit(1).cast("int"), lambda acc, x: wrapped_multiply(acc, x))


def _segment_starts(keys: list[np.ndarray]) -> np.ndarray:
    """Positions where any of the (sorted) key arrays changes value, 0 included."""
    n = len(keys[0])
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for k in keys:
        if n > 1:
            change[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(change)


def _exclusive_prefix_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per key, the wrapped product of all earlier buckets' totals.

    Rows arrive sorted by (key, bucket) within the partition, a key's rows
    possibly split over several batches; the running product of the key in
    progress is carried from one batch to the next.
    """
    last_key = None
    running = np.int32(1)
    for pdf in batches:
        keys = pdf["_k"].to_numpy(dtype=object)
        totals = pdf["_total"].to_numpy(dtype=np.int32)
        carry = np.empty(len(pdf), dtype=np.int32)
        starts = _segment_starts([keys])
        ends = np.append(starts[1:], len(pdf))
        with np.errstate(over="ignore"):
            for s, e in zip(starts, ends):
                start = running if keys[s] == last_key else np.int32(1)
                inclusive = np.cumprod(totals[s:e], dtype=np.int32) * start
                carry[s] = start
                carry[s + 1 : e] = inclusive[:-1]
                running = np.int32(inclusive[-1])
                last_key = keys[s]
        yield pd.DataFrame({"_k": keys, "_b": pdf["_b"].to_numpy(), "_carry": carry})


def _bucket_running_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running wrapped products of each (key, bucket), starting from its carry.

    Rows arrive sorted by (key, bucket, offset, partition) within the
    partition; a group split over batches continues from the product reached
    at the end of the previous batch.
    """
    last = None
    running = np.int32(1)
    for pdf in batches:
        keys = pdf["_k"].to_numpy(dtype=object)
        buckets = pdf["_b"].to_numpy()
        values = pdf["_v"].to_numpy(dtype=np.int32)
        carries = pdf["_carry"].to_numpy(dtype=np.int32)
        product = np.empty(len(pdf), dtype=np.int32)
        starts = _segment_starts([keys, buckets])
        ends = np.append(starts[1:], len(pdf))
        with np.errstate(over="ignore"):
            for s, e in zip(starts, ends):
                group = (keys[s], buckets[s])
                start = running if group == last else carries[s]
                product[s:e] = np.cumprod(values[s:e], dtype=np.int32) * start
                running = np.int32(product[e - 1])
                last = group
        yield pd.DataFrame(
            {"_k": keys, "_p": pdf["_p"].to_numpy(dtype=np.int32), "_o": pdf["_o"].to_numpy(dtype=np.int64), "product": product}
        )


def running_product(
    df: DataFrame,
    key: str,
    value: str,
    partition: str = "partition",
    offset: str = "offset",
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """Each key's running product of 32-bit ``value``s in offset order, wrapping at 32 bits.

    Input rows must be distinct records with non-null key and value. Returns
    ``key, partition, offset, product``: one row per input row, where product is
    the wrapped product of the key's values up to and including this one.

    Buckets are ranges of ``bucket_size`` offsets. Rows are hash-partitioned
    by (key, bucket) once; bucket totals are folded on the JVM from that same
    partitioning; the exclusive prefix of totals per key gives each bucket its
    carry; then each partition, sorted by (key, bucket, offset), is folded on
    Arrow batches in NumPy, whose int32 arithmetic wraps exactly as the JVM's
    does. A hot key is spread over as many tasks as it has buckets.
    """
    rows = (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .select(
            F.col(key).cast("string").alias("_k"),
            F.col(partition).alias("_p"),
            F.col(offset).alias("_o"),
            F.col(value).cast("int").alias("_v"),
        )
        .withColumn("_b", F.floor(F.col("_o") / F.lit(bucket_size)).cast("long"))
        .repartition("_k", "_b")
    )
    # Multiplication mod 2^32 is commutative, so a bucket's total needs no order.
    # Reading every column here keeps this branch's shuffle identical to the one
    # below, so Spark writes it once and reuses it.
    totals = rows.groupBy("_k", "_b").agg(
        _wrapped_product_of_list(F.collect_list("_v")).alias("_total"),
        F.max("_o").alias("_last"),
        F.max("_p").alias("_lp"),
    ).select("_k", "_b", "_total")
    carry = (
        totals.repartition("_k")
        .sortWithinPartitions("_k", "_b")
        .mapInPandas(_exclusive_prefix_products, schema="_k string, _b long, _carry int")
    )
    out_schema = "_k string, _p int, _o long, product int"
    products = (
        rows.join(carry, ["_k", "_b"], "left")
        .fillna({"_carry": 1})
        .sortWithinPartitions("_k", "_b", "_o", "_p")
        .mapInPandas(_bucket_running_products, schema=out_schema)
    )
    return products.select(
        F.col("_k").alias(key),
        F.col("_p").alias(partition),
        F.col("_o").alias(offset),
        "product",
    )


def final_products(df: DataFrame, key: str, value: str, offset: str = "offset") -> DataFrame:
    """Each key's product of all its values and how many there are (the fold's final state).

    Rows must be distinct records. Multiplication mod 2^32 is commutative, so
    this is a plain two-level aggregation: per (key, offset bucket) first, then
    per key over the bucket totals.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    per_bucket = rows.groupBy(key, F.floor(F.col(offset) / F.lit(1 << 16)).alias("_b")).agg(
        _wrapped_product_of_list(F.collect_list(F.col(value).cast("int"))).alias("_t"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_bucket.groupBy(key).agg(
        _wrapped_product_of_list(F.collect_list("_t")).alias("product"),
        F.sum("_n").alias("inputs"),
    )
