"""Archive health: record counts, copies, null keys, tombstones, undecodable values, lateness.

``topic_health`` validates every topic archive in one pass per archive: a
shuffle on the record id collapses copies (counting them on the way), and a
global partial aggregation sums the rest. ``late_record_report`` measures how
far producer timestamps run behind the log order, which is what a streaming
job's watermark delay must cover.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.running import newest_before
from keyflow.schemas import TOPICS
from keyflow.session import fresh_location
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import RAW_COLUMNS, distinct_records, read_topic

TOPIC_TABLES = list(TOPICS)
LATENESS_TABLES = [
    "user_orders",
    "payment_events",
    "text_lines",
    "order_notes",
    "paid_notes",
    "activity_events",
    "profile_changes",
]


def topic_health(raw: DataFrame, table: str) -> DataFrame:
    """rows, records, copies, null_keys, tombstones, undecodable for one archive."""
    # Copies decode alike, so only the record id and three flags are shuffled.
    flags = decode_topic(raw, table).select(
        "partition", "offset", F.col("key_text").isNull().alias("keyless"), "tombstone",
        (~F.col("tombstone") & ~F.col("decoded")).alias("undecodable"),
    )
    counted = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("keyless").alias("null_keys"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_if("undecodable").alias("undecodable"),
    ).select(
        F.lit(table).alias("table_name"),
        F.col("rows").cast("long").alias("rows"),
        "records",
        (F.col("rows") - F.col("records")).cast("long").alias("copies"),
        "null_keys",
        "tombstones",
        "undecodable",
    )


def topic_health_query(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Counts per topic archive: rows, records, copies, null keys, tombstones, undecodable.

    The undecodable records are written, raw, to a new folder per topic, by default under the
    checkpoint folder.
    """
    write_quarantine(spark, base, quarantine or fresh_location(spark, "quarantine"))
    parts = [topic_health(read_topic(spark, base, t), t) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, parts)


def undecodable_records(raw: DataFrame, table: str) -> DataFrame:
    """Raw archive rows (one per record) whose non-null value fails to decode."""
    whole = raw.withColumn("_raw", F.struct(*RAW_COLUMNS))
    bad = decode_topic(whole, table, keep=["_raw"]).filter(~F.col("tombstone") & ~F.col("decoded"))
    return bad.select("_raw.*").distinct()


def write_quarantine(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write each archive's undecodable records, raw, to ``out_dir/<table>``."""
    for t in TOPIC_TABLES:
        undecodable_records(read_topic(spark, base, t), t).write.mode("errorifexists").parquet(
            f"{out_dir.rstrip('/')}/{t}"
        )


def lateness(raw: DataFrame, table: str) -> DataFrame:
    """records, late and max_lateness_ms for one archive.

    A record is late when some lower offset of its partition has a later timestamp.
    """
    rec = distinct_records(raw, ["partition", "offset", "timestamp"]).select(
        "partition", "offset", F.unix_millis("timestamp").alias("ms")
    )
    scored = newest_before(rec, "ms").withColumn("_late", F.col("newest_before") - F.col("ms"))
    return scored.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_late") > 0, 1)).alias("late"),
        F.coalesce(F.max(F.when(F.col("_late") > 0, F.col("_late"))), F.lit(0)).cast("long").alias("max_lateness_ms"),
    ).select(F.lit(table).alias("table_name"), "records", "late", "max_lateness_ms")


def late_record_report_query(spark: SparkSession, base: str) -> DataFrame:
    """Producer lateness per topic: late records and the largest lateness in milliseconds."""
    parts = [lateness(read_topic(spark, base, t), t) for t in LATENESS_TABLES]
    return reduce(DataFrame.unionByName, parts)


def watermark_delay(report: DataFrame, margin: float = 1.25, floor_ms: int = 1_000) -> str:
    """A watermark delay covering the worst producer lateness in a lateness report.

    Takes the report's largest ``max_lateness_ms`` (one small aggregate), adds a
    safety ``margin`` and returns it as an interval string for ``withWatermark``.
    """
    worst = report.agg(F.max("max_lateness_ms")).first()[0] or 0
    ms = max(floor_ms, int(worst * margin))
    return f"{(ms + 999) // 1000} seconds"
