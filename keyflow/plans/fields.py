"""Which fields, of which JSON types, the values of each topic really hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import with_object_fields
from keyflow.schemas import TOPICS
from keyflow.sources.topics import read_topic, value_text

#: Topics whose values are JSON objects.
OBJECT_TABLES = [table for table, (_, layout) in TOPICS.items() if isinstance(layout, list)]


def object_shapes(raw: DataFrame, table: str) -> DataFrame:
    """One row per distinct record whose value is a JSON object: its time and its fields with their types."""
    texts = raw.where(F.col("value").isNotNull()).select("partition", "offset", F.col("timestamp").alias("ts"), value_text().alias("_text"))
    fields = with_object_fields(texts, "_text", "_fields").where(F.col("_fields").isNotNull())
    shape = F.sort_array(F.transform("_fields", lambda f: F.struct(f["name"].alias("field"), f["type"].alias("json_type"))))
    return fields.select(F.lit(table).alias("table_name"), "partition", "offset", "ts", shape.alias("shape")).distinct()


def topic_fields(shapes: DataFrame) -> DataFrame:
    """Records, and their first and last time, per table, top-level field and JSON type.

    Objects of one producer mostly share their fields, so they are counted by shape before
    the fields are spread to rows.
    """
    counted = shapes.groupBy("table_name", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # One row per table.
    totals = counted.groupBy("table_name").agg(F.sum("n").alias("objects"))
    fields = counted.select("table_name", "n", "first_ts", "last_ts", F.inline("shape")).groupBy("table_name", "field", "json_type").agg(
        F.sum("n").alias("records"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return fields.join(F.broadcast(totals), "table_name").select(
        "table_name", "field", "json_type", "records", "objects", "first_ts", "last_ts")


def topic_fields_query(spark: SparkSession, base: str) -> DataFrame:
    """Fields and their JSON types in all topics of JSON objects, whether or not the values decode."""
    return topic_fields(reduce(DataFrame.unionByName, [object_shapes(read_topic(spark, base, t), t) for t in OBJECT_TABLES]))
