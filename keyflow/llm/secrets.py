"""Secret scanning with a ledger of texts already scanned, so each text is read once per rule set."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyflow.llm.texts import MAX_BROADCAST_ROWS, free_name, map_texts, read_table, saved
from keyflow.operators.joins import broadcast_if_small
from keyflow.session import fresh_location

#: What follows the first line of a private key: its fields and encoded bytes, but no ordinary words.
#: So a text that only names such a line isn't a secret, and a key without its end line is one.
BREAK = r"(?:\s|\\[nr])"
KEY_MATERIAL = (
    rf"(?:{BREAK}*+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n]{{0,80}}"
    r"|(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/=]{8,}+|[A-Za-z]{24,}+))++"
)

#: Kinds of secret with their pattern, in the order in which equal starts are listed. A
#: match counts if the group named has at least the length given.
RULES = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
    ("private_key", re.compile(rf"-----BEGIN ([A-Z ]{{0,40}}PRIVATE KEY(?: BLOCK)?)-----{KEY_MATERIAL}(?:{BREAK}*+[A-Za-z0-9+/=]*+{BREAK}*+-----END \1-----)?"), 0, 30),
    ("service_token", re.compile(r"(?:gh[opsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+"), 0, 20),
)
#: Change this name with the rules: texts are scanned again for a new version.
VERSION = "4"
PLACEHOLDER = "[secret]"

_ASSIGNED = re.compile(rb"password|passwd|secret|token|api_?key")
ORDER = {kind: i for i, (kind, *_) in enumerate(RULES)}


def find_secrets(text: str) -> str:
    """The spans ``kind:start:end`` of all secrets, by start and kind, joined by commas."""
    found = []
    likely = _ASSIGNED.search(text.encode().lower())
    for kind, pattern, group, least in RULES:
        if kind != "assign" or likely:
            found += [(m.start(), ORDER[kind], m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def scan_new_texts(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text", version: str = VERSION) -> DataFrame:
    """Scan the texts that ``ledger`` lacks for this rule version; return its findings.

    A text is known by its SHA-256, whatever documents, paths or revisions hold it. One
    holder of each unseen text is scanned and a row (``blob``, ``spans``) is appended, also
    for texts without secrets. The result has one row per text in the ledger.
    """
    spark = docs.sparkSession
    at = f"{ledger}/rules={version}"
    spark.createDataFrame([], "blob binary, spans string").write.mode("append").parquet(at)
    content = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(F.unhex(F.sha2(content, 256)).alias("blob"), F.xxhash64(F.col(doc_id)).alias("holder"), content.alias("text"))

    first = held.select("blob", "holder").join(spark.read.parquet(at).select("blob").distinct(), "blob", "left_anti")
    chosen = saved(first.groupBy("blob").agg(F.min("holder").alias("holder")), "unseen")
    rest = saved(held.select("blob", "holder").join(chosen, ["blob", "holder"], "left_anti").distinct(), "known")
    # Both joins leave the same rows; the smaller table may be small enough to broadcast.
    smaller, how = (chosen, "left_semi") if chosen.count() < rest.count() else (rest, "left_anti")
    smaller, _ = broadcast_if_small(smaller, MAX_BROADCAST_ROWS)
    unseen = held.join(smaller, ["blob", "holder"], how)
    scanned = map_texts(unseen.select("blob", "text"), "text", {"spans": "string"}, lambda texts: [(find_secrets(x),) for x in texts])
    scanned.dropDuplicates(["blob"]).write.mode("append").parquet(at)
    return spark.read.parquet(at).dropDuplicates(["blob"])


def secrets_in(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``spans`` of all secrets in every row of ``docs``, scanning only new texts.

    ``ledger`` is a folder in shared storage, kept from run to run; a new one is started
    where there is none. Spans count code points from 0, ends excluded. A null text counts
    as empty. Null ids and repeated rows keep their rows. An empty table gives an empty
    result; other columns are ignored.
    """
    found = saved(scan_new_texts(docs, ledger, doc_id, text).where("spans <> ''"), "secret-texts")
    found, _ = broadcast_if_small(found, MAX_BROADCAST_ROWS)
    paths = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("blob"))
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("spans", F.lit("")).alias("spans"))


def hidden(text: str, spans: str) -> str:
    """``text`` with its ``spans`` replaced by a placeholder; spans that overlap become one."""
    pieces, at = [], 0
    for span in spans.split(","):
        _, start, end = span.split(":")
        if int(end) > at:
            if int(start) >= at:
                pieces += [text[at : int(start)], PLACEHOLDER]
            at = int(end)
    return "".join([*pieces, text[at:]])


@F.pandas_udf(StringType())
def _hide(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None or s is None else hidden(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def redact_secrets(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; all columns and rows stay.

    ``ledger`` is as for :func:`secrets_in`. Null texts stay null. Null ids and repeated rows
    are handled like any other; an empty table gives an empty result.
    """
    blob, spans = free_name(docs, "_blob"), free_name(docs, "_spans")
    found = scan_new_texts(docs, ledger, doc_id, text).where("spans <> ''")
    found = saved(found.select(F.col("blob").alias(blob), F.col("spans").alias(spans)), "secret-texts")
    found, _ = broadcast_if_small(found, MAX_BROADCAST_ROWS)
    joined = docs.join(found, F.unhex(F.sha2(F.col(text), 256)) == F.col(blob), "left")
    # Only texts with secrets travel to Python.
    secret = F.when(F.col(spans).isNotNull(), F.col(text))
    return joined.withColumn(text, F.coalesce(_hide(secret, F.col(spans)), F.col(text))).select(*docs.columns)


def secret_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, from a new ledger: counts per basic kind, and all spans."""
    found = secrets_in(read_table(spark, base, "documents"), fresh_location(spark, "secret-ledger"))
    spans = F.split("spans", ",")
    of = lambda *kinds: F.filter(spans, lambda s: F.split(s, ":")[0].isin(*kinds))
    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(F.array_join(of("assign", "access", "hex"), ","), 256).alias("base_sha256"), "spans")
