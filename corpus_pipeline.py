"""Prepares a text corpus for training: five stages, each reading what the one before kept.

Run it with :func:`run`, or apply single stages of :data:`STAGES`. A stage takes the session,
the documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and the folder that
holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import without_contaminated
from keyflow.llm.mixing import mix_sources
from keyflow.llm.secrets import redact_secrets
from keyflow.llm.simhash import near_duplicates
from keyflow.llm.texts import free_name, read_table, saved, text_digest, without_documents, without_texts
from keyflow.llm.toxicity import THRESHOLD, labelled_sample, train
from keyflow.session import fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents scored as toxic by a model of the labelled ones. Others stay as they are.

    Scores depend on the text alone, so rows without an id and copies get the same verdict.
    Without labels, and in an empty table, nothing is dropped. A null text counts as empty.
    """
    model = train(labelled_sample(docs, read_table(spark, base, "labels")))
    scored = model.score(docs.select(text_digest().alias("digest"), "text"))
    return without_texts(docs, scored.where(F.col("score") >= THRESHOLD).select("digest"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id.

    Rows are told apart by a number of their own, so of rows that share the smallest id one
    stays, and a row without an id stays only where its whole group has none.
    """
    row = free_name(docs, "_row")
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("rank"), "text")
    groups = near_duplicates(ranked, "rank")
    return without_documents(docs, groups.where("doc_id.row <> component_id.row").select("doc_id.row"), row).drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; rows without an id are judged alike."""
    return without_contaminated(docs, read_table(spark, base, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder and count the characters anew; all documents stay.

    Null texts stay null, with a null count.
    """
    redacted = redact_secrets(docs, fresh_location(spark, "secret-ledger"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their weights.

    ``copy`` counts the copies of a document from 1; if there is such a column already, the new
    one has an underscore in front. Texts without words are left out.
    """
    into, copy = free_name(docs, "_mix"), free_name(docs, "copy")
    mixed = mix_sources(docs, into=into).where(F.col(into)["copies"] > 0)
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(into)["copies"].cast("int")))).drop(into)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; each result is saved and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        at = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
