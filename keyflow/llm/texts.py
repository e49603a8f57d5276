"""Helpers shared by the text operators: reading tables and running code over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.joins import broadcast_if_small
from keyflow.session import fresh_location

#: A word is a run of characters other than space, tab and line breaks of ASCII.
#: ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = b" \t\n\x0b\x0c\r"

ROWS_AT_ONCE = 512
#: Small tables joined to texts are broadcast up to this many rows and 64 MiB.
MAX_BROADCAST_ROWS = 1_000_000

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` kept as Parquet under ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def map_texts(
    frame: DataFrame,
    text: str,
    outputs: dict[str, str],
    compute: Callable[[list[str | None]], list[tuple]],
) -> DataFrame:
    """Replace the column ``text`` by ``outputs`` (name to type), keeping all other columns.

    ``compute`` gets a list of texts and returns one tuple per text. Rows stay where they
    are: the texts travel in Arrow batches and are handled a few hundred at a time.
    """
    kept = [c for c in frame.columns if c != text]
    fields = [frame.schema[c] for c in kept]
    made = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in outputs.items()))
    names = [*kept, *outputs]
    types = [ARROW_TYPES[t] for t in outputs.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows = compute(batch.column(text).to_pylist())
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in kept]
                    + [pa.array(v, t) for v, t in zip(columns, types, strict=True)],
                    names=names,
                )

    return frame.mapInArrow(run, T.StructType([*fields, *made.fields]))


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new shared folder and read again, so it is computed once and its size is known."""
    at = fresh_location(frame.sparkSession, name)
    frame.write.parquet(at)
    return frame.sparkSession.read.parquet(at)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_digest(text: str = "text") -> Column:
    """128 bits that tell texts apart; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def without_texts(docs: DataFrame, rejected: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has a digest in ``rejected``, a table with that one column.

    Fit for verdicts that depend on the text alone: they hold for all its copies, whatever
    their ids, and for rows without one.
    """
    digest = free_name(docs, "_digest")
    return without_documents(docs.withColumn(digest, text_digest(text)), rejected, digest).drop(digest)


def without_documents(docs: DataFrame, rejected: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected``, a table with the one column of ids.

    Up to ``MAX_BROADCAST_ROWS`` ids are broadcast and leave the texts where they are; more
    are joined by shuffling. Rows without an id stay.
    """
    name = free_name(docs, "_rejected")
    ids, _ = broadcast_if_small(saved(rejected.toDF(name).distinct(), "rejected"), MAX_BROADCAST_ROWS)
    return docs.join(ids, F.col(doc_id) == F.col(name), "left_anti")
