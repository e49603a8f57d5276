"""Language identification with one Bloom filter that answers for all languages at once.

Every slot of the filter holds a bit mask of languages, in as many words of 64 bits as they need. An n-gram reads a few slots; the
bits set in all of them name the languages that count it among their frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, read_table

SLOTS = 1 << 16
HASHES = 3
GRAMS_PER_LANGUAGE = 2000
SAMPLE_PER_LANGUAGE = 1500
BLOCK = 1 << 19
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class LanguageModel:
    """``masks``: the languages of each slot, one row per 64 languages. ``false_rate``: how often each answers by chance."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rate: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """All four-byte runs of the lower-cased text between spaces, in blocks."""
    data = np.frombuffer(b" " + text.lower().encode() + b"  ", np.uint8).astype(np.uint32)
    for i in range(0, len(data) - 3, BLOCK):
        x = data[i : i + BLOCK + 3]
        yield x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24


def slots_of(codes: np.ndarray) -> list[np.ndarray]:
    """The slots that an n-gram sets and reads."""
    return [(codes * np.uint32(m)) >> 16 for m in MULTIPLIERS]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE, frequent: int = GRAMS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language, chosen by a hash of their id.

    N-grams are counted on the executors; the driver gets the ``frequent`` most common ones
    of each language. Rows without text or language are left out. Without any other row the
    model knows no language.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).where("lang is not null and text is not null")
    sizes = dict(docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect())
    languages = tuple(sizes)
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    if not languages:
        return LanguageModel(languages, masks, np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, value in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                for codes in grams(value):
                    found, times = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(times)], names=["lang", "gram", "n"])

    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n)))), F.col("lang"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= frequent).select("lang", "gram").toPandas()

    place = {language: i for i, language in enumerate(languages)}
    for language, codes in top.groupby("lang")["gram"]:
        row, bit = divmod(place[language], 64)
        for slots in slots_of(codes.to_numpy().astype(np.uint32)):
            masks[row, slots] |= np.uint64(1 << bit)
    filled = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(languages))]) / SLOTS
    return LanguageModel(languages, masks, filled**HASHES)


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The language with most known n-grams and its share of all languages' hits."""
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return "und", 0.0
    hits, total = np.zeros(len(model.languages)), 0
    for codes in grams(text):
        a, b, c = slots_of(codes)
        answers = [masks[a] & masks[b] & masks[c] for masks in model.masks]
        total += len(codes)
        hits += [np.count_nonzero(answers[i // 64] & np.uint64(1 << i % 64)) for i in range(len(hits))]
    true = np.maximum(hits - total * model.false_rate, 0) / (1 - model.false_rate)
    best = int(np.argmax(true))
    return model.languages[best], float(true[best] / true.sum()) if true.sum() else 0.0


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred`` and ``score`` (0 to 1).

    The language is ``und`` for null texts and texts without a letter, and for all texts if
    the model knows no language. Other columns, null
    ids and repeated rows stay as they are. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, {"lang_pred": "string", "score": "double"}, lambda texts: [predict(shared.value, x) for x in texts])


def language_query(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
