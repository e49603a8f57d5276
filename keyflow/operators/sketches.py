"""Frequent items with approximate counts, from Spark's mergeable top-k sketch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, column: str, share: float, error: float, out: str) -> DataFrame:
    """Items whose share of all rows is at least ``share``, with counts off by at most ``error`` of all rows.

    Every item with a count of ``share * n`` is reported, and none below ``(share - 2 * error) * n``.
    Each task keeps a sketch of bounded size, so no count per item is shuffled. The sketch is off
    by at most 3.5 / m of all rows, where m is the next power of two from 4/3 of the items it
    tracks. Null items count as rows but aren't reported.
    """
    tracked = ceil(3.5 / error)
    most = ceil(1 / (share - 2 * error))
    counted = items.agg(F.call_function("approx_top_k", column, F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("_n"))
    return counted.select("_n", F.inline("top")).where(F.col("count") >= (share - error) * F.col("_n")).select(
        F.col("item").alias(column), F.col("count").alias(out))
