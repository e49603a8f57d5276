"""Typed views of topic archives: key text, decoded value, record id, time.

Decoding is staged over several projections (wrap and parse, unwrap, pick
fields, check types) so that each parse and each field lookup is computed once
per row; Spark keeps a projection separate when merging it would repeat an
expensive expression. The result passes through a one-row generator, which
filters are never pushed below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.json_codec import (
    field_check,
    field_variant,
    is_whole_document,
    record_from_checks,
    string_from_document,
    unwrap_document,
    variant_type,
    wrap_document,
)
from keyflow.schemas import TOPICS


def decode_topic(
    raw: DataFrame,
    table: str,
    raw_text: bool = False,
    keep: list[str] | None = None,
    on_error: str = "null",
) -> DataFrame:
    """Raw archive rows as ``key_text, partition, offset, ts, tombstone, value, decoded``.

    ``value`` is the decoded record (a struct, or a string for string-valued
    topics) and null for tombstones and undecodable values; ``decoded`` tells
    the two apart from a real value. Copies are not removed here. With
    ``raw_text`` the value bytes as UTF-8 text are kept as ``raw_text``; columns
    named in ``keep`` pass through unchanged. With ``on_error="fail"`` the
    job stops at the first non-null value that does not decode, naming its
    record, instead of carrying a null value.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    key_fmt, layout = TOPICS[table]
    extra = list(keep or [])
    base = ["partition", "offset", "ts", "tombstone"] + (["raw_text"] if raw_text else []) + extra
    df = raw.select(
        F.col("key").cast("string").alias("_key"),
        F.col("value").cast("string").alias("_val"),
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("value").isNull().alias("tombstone"),
        *([F.col("value").cast("string").alias("raw_text")] if raw_text else []),
        *extra,
    )
    if key_fmt == "json":
        df = df.withColumn("_kw", wrap_document(F.col("_key")))
        df = df.select(*base, "_val", string_from_document(unwrap_document(F.col("_kw"))).alias("key_text"))
    else:
        df = df.select(*base, "_val", F.col("_key").alias("key_text"))
    cols = ["key_text", *base]

    if layout == "raw":
        out = df.select(*cols, F.col("_val").alias("value"))
    else:
        df = df.select(*cols, wrap_document(F.col("_val")).alias("_vw"))
        if layout == "json-string":
            df = df.select(*cols, unwrap_document(F.col("_vw")).alias("_doc"))
            out = df.select(*cols, string_from_document(F.col("_doc")).alias("value"))
        else:
            # Fields are read from the document inside the wrapping array, so the
            # document itself is never copied out.
            df = df.select(
                *cols,
                is_whole_document(F.col("_vw")).alias("_whole"),
                *[field_variant(F.col("_vw"), n, "$[0]").alias(f"_f{i}") for i, (n, _) in enumerate(layout)],
            )
            df = df.select(
                *cols,
                "_whole",
                *[F.col(f"_f{i}") for i in range(len(layout))],
                *[variant_type(F.col(f"_f{i}")).alias(f"_t{i}") for i in range(len(layout))],
            )
            checks = [field_check(F.col(f"_f{i}"), F.col(f"_t{i}"), k) for i, (_, k) in enumerate(layout)]
            df = df.select(
                *cols,
                "_whole",
                *[ok.alias(f"_ok{i}") for i, (ok, _) in enumerate(checks)],
                *[v.alias(f"_v{i}") for i, (_, v) in enumerate(checks)],
            )
            n = len(layout)
            out = df.select(
                *cols,
                record_from_checks(
                    [F.col("_whole")] + [F.col(f"_ok{i}") for i in range(n)],
                    [F.col(f"_v{i}") for i in range(n)],
                    layout,
                ).alias("value"),
            )
    # Ending with a one-row generator keeps later filters on key_text or value
    # from being pushed below it, where they would repeat the whole decoding.
    rest = [c for c in out.columns if c not in ("key_text", "value")]
    fenced = out.select(*rest, F.inline(F.array(F.struct("key_text", "value"))))
    decoded = F.col("value").isNotNull()
    if on_error == "fail":
        bad = ~F.col("tombstone") & ~decoded
        message = F.format_string("undecodable value in %s at partition %s offset %s", F.lit(table), "partition", "offset")
        decoded = F.when(bad, F.raise_error(message)).otherwise(decoded)
    return fenced.select("key_text", *rest, "value", decoded.alias("decoded"))
