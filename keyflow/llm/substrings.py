"""Removal of long word sequences that already stand in an earlier document.

A difference cover is a set of residues whose differences give every residue of the
period. Texts are hashed only at positions whose residue is in the cover. If two documents
share a window, some position in it is in the cover for both, wherever the window starts in
each, so both hash the same short anchor there. Anchors that occur in different texts lead
to the few places where whole windows need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import map_texts, read_table, saved
from keyflow.llm.windows import window_hashes, word_hashes

WINDOW = 50
PERIOD = 31
#: Differences of these residues give each nonzero residue modulo 31 exactly once.
COVER = (1, 5, 11, 24, 25, 27)

#: Hashes of shared anchors are broadcast up to this many, and joined by shuffling beyond.
MAX_BROADCAST_ROWS = 4_000_000


def cover_positions(n: int) -> np.ndarray:
    """The positions below ``n`` whose residue is in the cover."""
    starts = np.arange(0, max(n, 0) + PERIOD, PERIOD)[:, None] + np.array(COVER)
    return starts.ravel()[: np.searchsorted(starts.ravel(), n)]


def _anchors(window: int):
    """The positions and hashes of each text's anchors; none if it is shorter than a window."""
    width = window - PERIOD + 1

    def compute(texts: list[str | None]) -> list[tuple]:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            hashes = window_hashes(word_hashes(words)[:1], width)[0] if len(words) >= window else np.empty(0, np.uint64)
            at = cover_positions(len(hashes))
            rows.append((at, hashes[at].view(np.int64)))
        return rows

    return compute


def _windows_near(frame: DataFrame, window: int) -> DataFrame:
    """Every window that contains one of the row's shared anchors, by its 128-bit hash."""
    width = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = window_hashes(word_hashes(batch.column("text")[i].as_py().encode().split()), window)
                n = hashes.shape[1]
                anchors = np.asarray(batch.column("anchors")[i].values, np.int64)
                # a window from p holds the anchor at a if a - (window - width) <= p <= a
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, np.maximum(anchors - (window - width), 0), 1)
                np.add.at(change, np.minimum(anchors + 1, n), -1)
                at = np.flatnonzero(np.cumsum(change[:n]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), batch.column("doc_id")[i].as_py(), np.int64)),
                     pa.array(np.full(len(at), batch.column("version")[i].as_py(), np.int32)), pa.array(at.astype(np.int32)),
                     pa.array(hashes[0, at].view(np.int64)), pa.array(hashes[1, at].view(np.int64))],
                    names=["doc_id", "version", "start", "h1", "h2"])

    return frame.select("doc_id", "version", "text", "anchors").mapInArrow(run, "doc_id bigint, version int, start int, h1 bigint, h2 bigint")


def kept_words(words: list[bytes], starts: list[int], window: int) -> list[bytes]:
    """``words`` without those covered by the windows that begin at ``starts``."""
    kept, end = [], 0
    for start in sorted(starts):
        kept += words[end:start]
        end = max(end, start + window)
    return kept + words[end:]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined
    by single spaces), one row per row of ``docs``. Windows are compared on the input, so
    the smallest document that holds a passage keeps it whole.

    A null text has no words. Rows without an id are kept whole and delete nothing. Rows that
    share an id are judged each by its own text, and none deletes text from another of them.
    An empty table gives an empty result; other columns are ignored.
    ``window`` must be at least ``PERIOD``.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # The version tells apart texts that share an id.
    known = docs.where("doc_id is not null").withColumn("version", F.hash("text"))

    # Whole copies are settled by their digest, so only the first of each takes part below.
    digests = known.select("doc_id", "version", F.unhex(F.sha1("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = saved(digests.join(first, "digest").where("doc_id > first").select("doc_id", "version").distinct(), "copies")

    points = map_texts(known.withColumn("content", F.xxhash64("text")), "text", {"at": "array<bigint>", "hash": "array<bigint>"}, _anchors(window))
    points = points.select("doc_id", "version", "content", F.explode_outer(F.arrays_zip("at", "hash")).alias("p")).select(
        "doc_id", "version", "content", F.col("p.at").cast("int").alias("at"), F.col("p.hash").alias("hash"))
    shared = points.groupBy("hash").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b and hash is not null")
    shared = saved(shared.select("hash"), "shared-anchors")
    if shared.count() <= MAX_BROADCAST_ROWS:
        shared = F.broadcast(shared)
    anchors = (
        points.select("hash", "doc_id", "version", "at").join(shared, "hash", "left_semi").join(copies, ["doc_id", "version"], "left_anti")
        .groupBy("doc_id", "version").agg(F.collect_set("at").alias("anchors"))
    )
    windows = _windows_near(known.join(anchors, ["doc_id", "version"]), window)
    earliest = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = (
        windows.join(earliest.drop("last"), ["h1", "h2"]).where("doc_id > first")
        .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts"))
    )
    decided = copies.select("doc_id", "version", F.lit(True).alias("copy"), F.lit(None).cast("array<int>").alias("starts")).unionByName(
        repeats.select("doc_id", "version", F.lit(False).alias("copy"), "starts"))
    nameless = docs.where("doc_id is null").select("*", F.lit(False).alias("copy"), F.lit(None).cast("array<int>").alias("starts"))
    return _cut(known.join(decided, ["doc_id", "version"], "left"), window).union(_cut(nameless, window))


def _cut(frame: DataFrame, window: int) -> DataFrame:
    """Apply the decisions: a copy loses all its words, other rows the windows in ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copy, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "copy", "starts")), strict=True):
                words = (text or "").encode().split()
                kept = [] if copy and len(words) >= window else kept_words(words, starts or [], window)
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return frame.select("doc_id", "text", "copy", "starts").mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages_query(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from each document as repeats of earlier ones, and a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
