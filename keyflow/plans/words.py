"""Word counting over chat lines (``text_lines``).

A line is a decodable record whose value is one JSON string; each record counts
once. Words come from ``keyflow.functions.tokenize``: lower-cased, split on
U+0020 only, leading and inner empty tokens kept as "".

The per-word count is a partial (map-side) plus final hash aggregation, so a
word that makes up a large share of all tokens is pre-counted on every task
before the shuffle. The running counts that the counting job's changelog emits
are rebuilt by ``running_count``, bucketed by the hour of each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import tokenize
from keyflow.operators.running import running_count
from keyflow.operators.sketches import heavy_hitters
from keyflow.sources.decoded import decode_topic
from keyflow.sources.topics import distinct_records, read_topic

HOUR_MS = 3_600_000
# Relative standard error of the distinct-word sketch: 2% is four of them.
DISTINCT_RSD = 0.005
# Heavy hitters: at least this share of all tokens, counted to within this share.
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0001


def chat_lines(raw_lines: DataFrame) -> DataFrame:
    """Distinct decodable lines: partition, offset, ts, text."""
    d = decode_topic(distinct_records(raw_lines), "text_lines").filter("decoded")
    return d.select("partition", "offset", "ts", F.col("value").alias("text"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: partition, offset, ts, position, token."""
    return lines.select(
        "partition", "offset", "ts", F.posexplode(tokenize(F.col("text"))).alias("position", "token")
    )


def count_words(lines: DataFrame) -> DataFrame:
    """word, count over all tokens."""
    return (
        lines.select(F.explode(tokenize(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return chat_lines(read_topic(spark, base, "text_lines"))


def word_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every lower-cased, space-separated word over all chat lines."""
    return count_words(_lines(spark, base))


def word_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    """Each line's tokens with their 0-based positions."""
    return line_tokens(_lines(spark, base)).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "token"
    )


def word_count_updates_query(spark: SparkSession, base: str) -> DataFrame:
    """Every update of the running word counts in replay order.

    Occurrences are ordered by their line's (timestamp, partition, offset) and
    then by position; the k-th occurrence of a word carries count k.
    """
    tokens = line_tokens(_lines(spark, base)).withColumnRenamed("token", "word")
    bucket = F.floor(F.unix_millis("ts") / F.lit(HOUR_MS)).cast("long")
    counted = running_count(
        tokens, "word", ["ts", "partition", "offset", "position"], bucket, out="count"
    )
    return counted.select("word", "count", "ts")


def word_last_seen_query(spark: SparkSession, base: str) -> DataFrame:
    """Per word: its count and the newest timestamp of the lines containing it."""
    lines = _lines(spark, base)
    return (
        lines.select("ts", F.explode(tokenize(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"), F.max("ts").alias("last_ts"))
    )


def top_words_query(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, with 1-based rank.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged on one task, so
    only ``k`` rows per task ever move.
    """
    top = count_words(_lines(spark, base)).orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def approx_distinct_words_query(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (the empty word included)."""
    # Copies of a line can't change a distinct count, so they stay.
    lines = decode_topic(read_topic(spark, base, "text_lines"), "text_lines").filter("decoded")
    return lines.select(F.explode(tokenize(F.col("value"))).alias("word")).agg(
        F.approx_count_distinct("word", rsd=DISTINCT_RSD).cast("double").alias("distinct_words")
    )


def approx_heavy_words_query(spark: SparkSession, base: str) -> DataFrame:
    """Words making up at least a tenth of a percent of all tokens, with counts within
    a hundredth of a percent of all tokens, from a mergeable sketch."""
    lines = _lines(spark, base)
    words = lines.select(F.explode(tokenize(F.col("text"))).alias("word"))
    return heavy_hitters(words, "word", HEAVY_SHARE, HEAVY_ERROR, "est_count")
