"""Changelog tables: latest value per key, compaction and point-in-time snapshots.

In a changelog the record with the highest offset of a key wins, even when an
older offset carries a later timestamp. A winning tombstone (or a value that
fails to decode, which acts as a delete) removes the key. The winner is picked
first and deletes are dropped second, or deleted keys would come back.

All of these are one partial-plus-final hash aggregation: ``max_by`` is
computed map-side before the shuffle, so a key holding a large share of the
changelog costs no more than any other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str,
    order: str = "offset",
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the columns of its highest-``order`` record.

    Identical copies of a record do not change the winner, so no de-duplication
    is needed first. Returns ``key`` plus ``columns`` (default: all others).
    """
    cols = columns if columns is not None else [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_w")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner)
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def live_latest(
    df: DataFrame,
    key: str,
    state: str,
    order: str = "offset",
    columns: list[str] | None = None,
) -> DataFrame:
    """``latest_by_key`` with deleted keys removed: the winner's ``state`` must be non-null."""
    latest = latest_by_key(df, key, order, columns)
    return latest.filter(F.col(state).isNotNull())


def compact(df: DataFrame, key: Column | str = "key", order: str = "offset") -> DataFrame:
    """Topic compaction: the last record per non-null key, tombstones kept, columns unchanged."""
    k = F.col(key) if isinstance(key, str) else key
    cols = df.columns
    return (
        df.filter(k.isNotNull())
        .groupBy(k.alias("_ck"))
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    )


class CompactedChangelog:
    """A changelog kept compacted on storage; new records rewrite only the ranges of keys they touch.

    ``path`` is a folder in shared storage. Keys are dealt to ``ranges`` by hash. Each update
    writes the touched ranges anew and a list of which update holds each range; a reader that
    started earlier still finds the files of its list. An update that fails before its list is
    written changes nothing. ``keep_deletes`` is how long a tombstone stays, counted back from
    the newest record of the update, for example ``"7 days"``; None keeps all.
    A record delivered again after its key's tombstone has expired brings the key back. Give
    enough ranges that one fits into a task. One update may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, ranges: int = 256, keep_deletes: str | None = None):
        self.spark, self.path, self.ranges, self.keep_deletes = spark, path.rstrip("/"), ranges, keep_deletes

    def _held(self) -> DataFrame:
        """For each range the latest update that wrote it."""
        empty = self.spark.createDataFrame([], "range int, run string, holds_records boolean")
        try:
            lists = self.spark.read.schema(empty.schema).parquet(f"{self.path}/lists")
        except AnalysisException:  # no update yet
            return empty
        return lists.groupBy("range").agg(F.max(F.struct("run", "holds_records")).alias("r")).select("range", "r.*")

    def read(self, ranges: list[int] | None = None) -> DataFrame | None:
        """The compacted changelog, or only some of its ranges; None before the first update."""
        held = [r for r in self._held().where("holds_records").collect() if ranges is None or r.range in ranges]
        if not held:
            return None
        folders = [f"{self.path}/data/run={r.run}/range={r.range}" for r in held]
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*folders).drop("run", "range")

    def update(self, records: DataFrame) -> list[int]:
        """Take in ``records`` (``key``, ``value``, ``offset``, ``timestamp`` and others); returns the ranges rewritten.

        Records may repeat earlier ones. Those without a key are dropped.
        """
        own = F.pmod(F.xxhash64("key"), F.lit(self.ranges)).cast("int")
        new = records.where(F.col("key").isNotNull())
        touched = sorted(r[0] for r in new.select(own).distinct().collect())
        if not touched:
            return []
        last = self._held().agg(F.max("run")).first()[0]
        run = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:12]}"
        before = self.read(touched)
        merged = compact(new if before is None else before.unionByName(new))
        if self.keep_deletes:
            newest = new.agg(F.max("timestamp")).first()[0]
            merged = merged.where(F.col("value").isNotNull() | (F.col("timestamp") >= F.lit(newest) - F.expr(f"INTERVAL {self.keep_deletes}")))
        merged = merged.withColumn("range", own)
        merged.repartition("range").write.partitionBy("range").parquet(f"{self.path}/data/run={run}")
        written = self.spark.read.schema(merged.schema).parquet(f"{self.path}/data/run={run}").select("range").distinct()
        full = {r.range for r in written.collect()}
        rows = self.spark.createDataFrame([(r, run, r in full) for r in touched], "range int, run string, holds_records boolean")
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/lists")
        return touched


def snapshot_as_of(df: DataFrame, ts: str, at: Column) -> DataFrame:
    """The changelog restricted to records with ``ts <= at`` (before picking winners)."""
    return df.filter(F.col(ts) <= at)
