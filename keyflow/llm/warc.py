"""Web archives: writes pages as WARC records and reads archives back in parallel.

The reader cuts files at every record mark, wherever Spark splits them. A page may contain
such a mark, so the pieces are only candidates. Each names where its successor must begin;
what can't be reached from the start of the file by these steps is part of a payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import MAX_BROADCAST_ROWS, read_table, saved
from keyflow.operators.joins import broadcast_if_small
from keyflow.session import fresh_location

MARK = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS_PER_FILE = 100_000


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of ``content`` in upper-case base 32, as archives write it."""
    digest = F.upper(F.sha1(content))
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest id is a response record and the others are revisits that refer to it, without
    payload. A null page counts as empty. Pages that share an id are told apart by their
    payloads. A page without an id is a response record named ``<urn:page:none>``. A null address
    is written as an empty one; line breaks in addresses become spaces. An empty table gives
    an archive without records; other columns are ignored.
    """
    pages = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", " ").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("html")))
    payloads = pages.where(F.octet_length("html") >= revisit_bytes).select("page_id", "digest")
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    repeats = payloads.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    repeats, _ = broadcast_if_small(saved(repeats, "revisits"), MAX_BROADCAST_ROWS)

    revisit = F.col("first").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    record = F.concat(
        F.lit(MARK),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                                 line("WARC-Refers-To", F.format_string("<urn:page:%d>", "first")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)
    records = pages.join(repeats, ["page_id", "digest"], "left").select(record)
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def reachable(sizes: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Which pieces of a file are records, by pointer jumping from its start.

    ``sizes`` are the bytes of each piece with its mark; ``expected`` those up to its
    successor, negative without a header. In each round the known records mark what they
    point at, and every pointer skips to its target's target, so the rounds number the
    logarithm of the records. The piece before the first mark is never a record.
    """
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    n = len(sizes)
    goal = np.where(expected >= 0, offsets[:-1] + expected, -1)
    jump = np.minimum(np.searchsorted(offsets[:-1], goal), n)
    jump = np.append(np.where((jump < n) & (offsets[np.minimum(jump, n)] == goal), jump, n), n)
    found = np.zeros(n + 1, bool)
    found[1 if n > 1 else n] = True
    while True:
        before = found.sum()
        found[jump[found]] = True
        if found.sum() == before:
            return found[:n]
        jump = jump[jump]


def _records(pieces: pd.DataFrame) -> pd.DataFrame:
    """The records of one file, each with the digests of the pieces that hold it."""
    pieces = pieces.sort_values(["block", "place"], ignore_index=True)
    starts = np.flatnonzero(reachable(pieces["size"].to_numpy(), pieces["expected"].fillna(-1).to_numpy(np.int64)))
    stops = np.append(starts[1:], len(pieces))
    offsets = np.concatenate(([0], np.cumsum(pieces["size"].to_numpy())))
    out = pieces.loc[starts, ["file", "header", "bytes", "digest"]].reset_index(drop=True)
    out["offset"] = offsets[starts] - len(MARK)
    digests = pieces["piece"].to_numpy()
    out["pieces"] = [list(digests[i:j]) if j - i > 1 else None for i, j in zip(starts, stops)]
    return out


def field(name: str) -> Column:
    """A header field of a record, null if absent."""
    found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files under ``path``.

    Returns ``file``, ``offset``, ``header``, ``bytes`` and ``digest`` of the payload as read:
    what follows the HTTP header in the record's block. Large files are read by several
    tasks. Payloads stay where they are read, except those that contain a record mark, whose
    pieces are put together. Per file, one task sees a short row for each record. Files
    without a record give no rows.
    """
    rows = spark.read.option("lineSep", MARK).text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    header = F.substring_index("value", END, 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length:[ \t]*(\d{1,18})", 1)
    block = F.substring("value", F.length("header") + 5, F.length("value"))
    payload = F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4, length(block) - instr(block, '\\r\\n\\r\\n') - 7)")
    pieces = (
        rows.withColumn("header", header).withColumn("block_size", F.when(length != "", length.cast("bigint")))
        .withColumn("start", F.col("block")).withColumn("block", block).withColumn("payload", payload)
        .select(
            "file", F.col("start").alias("block"), F.monotonically_increasing_id().alias("place"),
            (F.octet_length("value") + len(MARK)).cast("bigint").alias("size"),
            (F.octet_length("header") + len(END) + F.col("block_size") + len(END) + len(MARK)).alias("expected"),
            F.when(F.col("block_size").isNotNull(), F.col("header")).alias("header"),
            F.octet_length("payload").cast("bigint").alias("bytes"), base32_sha1(F.col("payload")).alias("digest"), F.sha1("value").alias("piece"))
    )
    schema = "file string, header string, bytes bigint, digest string, offset bigint, pieces array<string>"
    records = saved(pieces.groupBy("file").applyInPandas(_records, schema), "archive-records")

    parts = records.where("pieces is not null").select("file", "offset", "header", F.posexplode("pieces").alias("i", "piece"))
    wanted, _ = broadcast_if_small(parts.select("piece").distinct(), MAX_BROADCAST_ROWS)
    texts = rows.select(F.sha1("value").alias("piece"), "value").join(wanted, "piece", "left_semi").dropDuplicates(["piece"])
    whole = parts.join(texts, "piece").groupBy("file", "offset", "header").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("parts"))
    whole = whole.withColumn("value", F.array_join("parts.value", MARK)).withColumn("block", block).withColumn("payload", payload)
    whole = whole.select("file", "offset", "header", F.octet_length("payload").cast("bigint").alias("bytes"), base32_sha1(F.col("payload")).alias("digest"))
    return records.where("pieces is null").select(*whole.columns).union(whole)


def page_archive_query(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archive back and describe each page's record."""
    path = fresh_location(spark, "archive")
    write_archive(read_table(spark, base, "pages"), path)
    records = read_archive(spark, path)
    number = lambda name: F.nullif(F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1), F.lit(""))
    revisit = field("WARC-Type") == "revisit"
    return records.select(
        number("WARC-Record-ID").cast("bigint").alias("page_id"),
        F.when(revisit, field("WARC-Payload-Length").cast("bigint")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(field("WARC-Payload-Digest"), ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.when(revisit, number("WARC-Refers-To").cast("bigint")).alias("refers_to"))
