"""Stream-table (as-of), lookup and time-interval joins.

as_of_join
    Each stream record meets, among the table records of its key with
    ``table.ts <= stream.ts``, the one with the highest offset. Expressed as a
    union of both sides and one running ``max_by`` window. To keep a hot key
    off a single task, the window is partitioned by (key, time bucket); each
    bucket gets one extra "carry" row, the best table record before the bucket,
    computed from per-(key, bucket) partial aggregates. The result is exact for
    any bucket width.

lookup_join
    Inner equi-join with a replicated table. The small side is broadcast only
    after its row count has been checked against a bound; beyond the bound the
    join falls back to a shuffle join.

interval_join
    Inner equi-join of two streams within ``|right.ts - left.ts| <= within``,
    both edges included, every matching pair emitted. Both sides are keyed by
    (key, time bucket of width 2 * within); each left row is sent to exactly the
    two buckets its window touches, so a hot key is split across time and no
    key's rows are compared all-against-all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def _millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def as_of_join(
    stream: DataFrame,
    table: DataFrame,
    key: str,
    ts: str = "ts",
    table_state: str = "state",
    record_id: tuple[str, str] = ("partition", "offset"),
    bucket_ms: int = DEFAULT_BUCKET_MS,
    key_times: DataFrame | None = None,
) -> DataFrame:
    """Attach to each distinct stream record its as-of table record.

    ``stream``: columns ``key``, ``ts`` and the record id columns, plus payload.
    ``table``: columns ``key``, ``ts``, ``offset`` and ``table_state`` (null for a
    delete). Copies of a stream record are emitted once.

    ``key_times`` optionally gives a cheaper DataFrame with columns ``key`` and
    ``ts`` covering at least every stream record (for example the undecoded
    archive); it is used only to list the (key, bucket) pairs that need a
    carry row, and extra pairs cost one small row each.

    Returns the stream's columns plus ``match``: a struct ``(offset, ts, state)``
    of the winning table record, or null when no table record precedes the
    stream record. A winner whose ``state`` is null is a delete.
    """
    part_col, off_col = record_id
    stream_cols = stream.columns
    b = F.floor(_millis(F.col(ts)) / F.lit(bucket_ms)).cast("long")

    s = stream.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"),
        b.alias("_b"),
        F.col(ts).alias("_ts"),
        F.lit(1).alias("_side"),
        F.col(part_col).alias("_p"),
        F.col(off_col).alias("_o"),
        F.struct(*[F.col(c) for c in stream_cols]).alias("_s"),
        F.lit(None).cast("struct<offset:bigint,ts:timestamp,state:%s>" % _state_type(table, table_state)).alias("_v"),
    )
    version = F.struct(
        F.col("offset").alias("offset"), F.col(ts).alias("ts"), F.col(table_state).alias("state")
    )
    t = table.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), b.alias("_b"), F.col(ts).alias("_ts"), version.alias("_v")
    )

    # Best table record of each (key, bucket), then for every (key, bucket) that
    # holds stream rows the best record of all earlier buckets.
    t_best = t.groupBy("_k", "_b").agg(F.max_by("_v", F.col("_v.offset")).alias("_v"))
    if key_times is None:
        s_buckets = s.select("_k", "_b").distinct()
    else:
        s_buckets = (
            key_times.filter(F.col(key).isNotNull())
            .select(F.col(key).alias("_k"), b.alias("_b"))
            .distinct()
        )
    w_carry = (
        Window.partitionBy("_k")
        .orderBy("_b", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        s_buckets.select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(t_best.schema["_v"].dataType).alias("_v"))
        .unionByName(t_best.withColumn("_side", F.lit(1)))
        .withColumn("_c", F.max_by("_v", F.col("_v.offset")).over(w_carry))
        .filter((F.col("_side") == 0) & F.col("_c").isNotNull())
        .select("_k", "_b", F.col("_c.ts").alias("_ts"), F.col("_c").alias("_v"))
    )

    null_s = F.lit(None).cast(s.schema["_s"].dataType)
    table_rows = t.unionByName(carry).select(
        "_k",
        "_b",
        "_ts",
        F.lit(0).alias("_side"),
        F.lit(None).cast("int").alias("_p"),
        F.col("_v.offset").alias("_o"),
        null_s.alias("_s"),
        "_v",
    )
    both = s.unionByName(table_rows)

    w = Window.partitionBy("_k", "_b").orderBy("_ts", "_side", "_p", "_o")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_id = F.lag(F.struct("_side", "_p", "_o")).over(w)
    out = (
        both.withColumn("_m", F.max_by("_v", F.col("_v.offset")).over(running))
        .withColumn("_dup", F.coalesce(prev_id == F.struct("_side", "_p", "_o"), F.lit(False)))
        .filter((F.col("_side") == 1) & ~F.col("_dup"))
    )
    return out.select(*[F.col(f"_s.{c}").alias(c) for c in stream_cols], F.col("_m").alias("match"))


def _state_type(table: DataFrame, state: str) -> str:
    return table.schema[state].dataType.simpleString()


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = 64 << 20) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and about ``max_bytes``
    bytes (measured as its rows' JSON text), else ``df`` unchanged.

    The check runs one small job over ``df``; ``limit`` keeps it from reading
    past the row bound.
    """
    row_text = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_text)).first()
    if n <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df), True
    return df, False


def lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    condition_left: str,
    condition_right: str,
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Inner join of ``stream`` with a small lookup table on equal columns."""
    small, _ = broadcast_if_small(lookup, max_broadcast_rows)
    return stream.join(small, F.col(condition_left) == F.col(condition_right), "inner")


def _single_bucket(ms: Column, width: int) -> Column:
    return F.floor(ms / F.lit(width)).cast("long")


def _two_buckets(ms: Column, within_ms: int, width: int) -> Column:
    # [t - within, t + within] has length 2 * within = width, so it always
    # touches exactly two consecutive buckets.
    return F.array(
        F.floor((ms - F.lit(within_ms)) / F.lit(width)).cast("long"),
        F.floor((ms + F.lit(within_ms)) / F.lit(width)).cast("long"),
    )


def _bucketed(df: DataFrame, key: str, ts: str, within_ms: int, spread: bool, prefix: str) -> DataFrame:
    width = 2 * within_ms
    ms = _millis(F.col(ts))
    out = df.filter(F.col(key).isNotNull()).withColumn(f"{prefix}ms", ms)
    if spread:
        return out.withColumn(f"{prefix}b", F.explode(_two_buckets(F.col(f"{prefix}ms"), within_ms, width)))
    return out.withColumn(f"{prefix}b", _single_bucket(F.col(f"{prefix}ms"), width))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    within_ms: int,
    spread: str = "left",
) -> DataFrame:
    """Every (left, right) pair with equal non-null keys and ``|right - left| <= within_ms``.

    Column names of the two sides must differ. ``spread`` names the side sent
    to two buckets (pick the smaller one); the other side goes to one bucket,
    so each matching pair meets in exactly one bucket. Adds ``gap_ms`` (right
    minus left, in milliseconds).
    """
    lhs = _bucketed(left, left_key, left_ts, within_ms, spread == "left", "_l")
    rhs = _bucketed(right, right_key, right_ts, within_ms, spread == "right", "_r")
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.abs(F.col("_rms") - F.col("_lms")) <= F.lit(within_ms))
    )
    return (
        lhs.join(rhs, cond, "inner")
        .withColumn("gap_ms", F.col("_rms") - F.col("_lms"))
        .drop("_lms", "_lb", "_rms", "_rb")
    )


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    within_ms: int,
) -> DataFrame:
    """Left rows (non-null key) with no right row of an equal key within ``within_ms``.

    The right side is sent to two buckets and each left row to one, so a left
    anti join on (key, bucket) with the exact time test decides every left row
    in one place.
    """
    lhs = _bucketed(left, left_key, left_ts, within_ms, False, "_l")
    rhs = _bucketed(
        right.select(F.col(right_key).alias("_rk"), F.col(right_ts).alias("_rts")),
        "_rk",
        "_rts",
        within_ms,
        True,
        "_r",
    )
    cond = (
        (F.col(left_key) == F.col("_rk"))
        & (F.col("_lb") == F.col("_rb"))
        & (F.abs(F.col("_rms") - F.col("_lms")) <= F.lit(within_ms))
    )
    return lhs.join(rhs, cond, "left_anti").drop("_lms", "_lb")
