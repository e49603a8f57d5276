"""Finds passages of test sets inside training documents.

Every window of a test item is looked up in the documents. Instead of hashing each window
of a document, only short runs of words at regular steps are looked up first: any window
covers one of them. Around a hit, the whole windows are compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import read_table, text_digest, without_texts
from keyflow.operators.joins import broadcast_if_small
from keyflow.session import fresh_location

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The windows of the test items are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 2_000_000


def normal_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A to Z in lower case; none for null."""
    words = F.split(F.translate(text, CAPITALS, CAPITALS.lower()), SEPARATORS)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item_id``, ``length`` and ``passage`` of every window; a shorter item is one window."""
    words = items.select(F.col(item_id).cast("string").alias("item_id"), normal_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = words.withColumn("length", length).withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    return starts.select("item_id", "length", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("passage")).distinct()


def _probe(words: Column, start: Column, length: int) -> Column:
    step = max(1, length // 2)
    return F.xxhash64(F.lit(length), F.slice(words, start, length - step + 1))


def _probes(words: Column, length: int) -> Column:
    """Hashes of the runs of words at every step: a window of ``length`` words holds one of them whole."""
    step = max(1, length // 2)
    last = F.size(words) - (length - step)
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), _probe(words, i, length).alias("probe")))


def passages_found(docs: DataFrame, items: DataFrame, row: Column, text: str, item_id: str, item_text: str, window: int) -> DataFrame:
    """``row``, ``n_hit`` and ``items`` of the texts that hold windows of items.

    ``row`` is an expression over ``docs``; rows with equal values must have equal texts.
    """
    spark, at = docs.sparkSession, fresh_location(docs.sparkSession, "test-windows")
    item_windows(items, item_id, item_text, window).write.parquet(at)
    windows = spark.read.parquet(at)
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    docs = docs.select(row.alias("row"), normal_words(F.col(text)).alias("words"))
    if not lengths:
        return docs.where("false").select("row", F.lit(0).cast("bigint").alias("n_hit"), F.col("words").alias("items"))

    offset, words = F.col("offset"), F.split("passage", " ")
    probes = F.coalesce(*(F.when(F.col("length") == n, F.array(*(_probe(words, F.lit(i + 1), n) for i in range(max(1, n // 2))))) for n in lengths))
    known, _ = broadcast_if_small(windows.select(F.explode(probes).alias("known")).distinct(), MAX_BROADCAST_ROWS)
    passages, _ = broadcast_if_small(windows, MAX_BROADCAST_ROWS)

    # explode_outer: the plain form repeats the whole expression in a filter
    near = docs.withColumn("p", F.explode_outer(F.concat(*(_probes(F.col("words"), n) for n in lengths))))
    near = near.join(known, F.col("p.probe") == F.col("known"), "left_semi")
    first = F.greatest(F.lit(1), F.col("p.at") - F.greatest(F.lit(1), F.floor(F.col("p.length") / 2).cast("int")) + 1)
    last = F.least(F.col("p.at"), F.size("words") - F.col("p.length") + 1)
    offsets = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    found = (
        near.withColumn("offset", F.explode_outer(offsets))
        .select("row", offset, F.array_join(F.slice("words", offset, F.col("p.length")), " ").alias("passage"))
        .join(passages, "passage")
        .groupBy("row").agg(F.collect_set(F.struct("offset", "length")).alias("places"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["offset"], p["offset"] + p["length"] - 1))))
    return found.select("row", F.size(covered).cast("bigint").alias("n_hit"), "items")


def find_contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``items`` found in it.

    A word is hit if it lies in any occurrence of a window of ``window`` words of an item; an
    item with fewer words is one window. The windows are broadcast if they number at most
    ``MAX_BROADCAST_ROWS``, and joined by shuffling beyond.

    Null texts have no words; null item ids are found but not listed. Rows without an id and
    rows that share one are judged each by its own text. Empty tables give no hits or no rows.
    Other columns are ignored.
    """
    row = F.unhex(F.md5(F.concat_ws("|", F.col(doc_id).cast("string"), text)))
    found = passages_found(docs, items, row, text, item_id, item_text, window)
    sizes = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), F.size(normal_words(F.col(text))).cast("bigint").alias("n_words"))
    return sizes.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns.

    Rows are judged by their text alone, so null and repeated ids don't matter. Rows with null
    texts stay; without items all rows stay.
    """
    found = passages_found(docs, items, text_digest(text), text, item_id, item_text, window)
    return without_texts(docs, found.select("row"), text)


def contamination_query(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items found."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
