"""Near-duplicate documents by fingerprints that differ in a few bits.

Fingerprints are cut into three segments. With at most three differing bits, either one
segment is equal and another differs in one bit at most, or each differs in exactly one.
Equal segments match as they are. Segments one bit apart are matched by the binary Golay
code: every 23-bit word lies within three bits of exactly one codeword, and words one bit
apart have a codeword in common once one of them also counts its codewords at four bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.texts import map_texts, read_table
from keyflow.session import fresh_location

SHINGLE = 3
MAX_DISTANCE = 3
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    last = max(len(words) - shingle + 1, 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:last].tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, stops)), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for i in range(0, last, 65536):
        counts += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last, bitorder="little").tobytes(), "little")


def as_signed(number: int) -> int:
    """An unsigned 64-bit number as the bigint with the same bits."""
    return number - (1 << 64) if number >> 63 else number


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def error_patterns() -> np.ndarray:
    """By syndrome: the errors of at most four bits that lead to a codeword, nearest first, -1 for none."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for error, syndrome in zip(errors, syndromes(errors)):
            table[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return table


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Up to six codeword numbers for each segment, -1 where there are fewer.

    Of two words one bit apart exactly one has an odd number of bits, so it is enough that
    odd words list all codewords within four bits and even words only their nearest.
    """
    errors = error_patterns()[syndromes(segment)]
    found = np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)
    found[np.bitwise_count(segment) % 2 == 0, 1:] = -1
    return found


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: fingerprints at most three bits apart have a key in common."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codeword_indices(p) for p in parts]
    rows, keys = [], []

    def add(kind: int, key: np.ndarray, valid: np.ndarray) -> None:
        where = np.nonzero(valid)
        rows.append(where[0])
        keys.append(key[where] | kind << 40)

    for kind, (x, y) in enumerate((x, y) for x in range(3) for y in range(3) if x != y):
        add(kind, parts[x][:, None] << 12 | near[y], near[y] >= 0)
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    add(6, a << 24 | b << 12 | c, (a >= 0) & (b >= 0) & (c >= 0))
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 4096):
            prints = batch.column(0).slice(i, 4096).to_numpy(zero_copy_only=False)
            rows, keys = bucket_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "print"])


def spanning_links(points: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join whatever is connected within ``points`` by steps of at most ``most`` bits."""
    links, rest, queue = [], points, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        one = queue.pop()
        near = np.bitwise_count(rest ^ one) <= most
        found = rest[near]
        links += [(one, x) for x in found]
        queue += list(found)
        rest = rest[~near]
    return links


def _links(most: int):
    """Links within each run of equal keys; the input is sorted by key."""

    def within(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1)) if len(keys) else np.zeros(1, np.int64)
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= most]
        many = [x for i, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2]) for x in spanning_links(prints[i : i + n], most)]
        found = np.unique(np.concatenate([np.stack([prints[pairs], prints[pairs + 1]], 1), np.array(many, np.uint64).reshape(-1, 2)]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, i].view(np.int64)) if len(found) else pa.array([], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            yield within(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield within(keys, prints)

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable over links, one row per row of ``docs``. Equal fingerprints are
    compared once, and within a bucket only links that join new fingerprints are kept, so
    no group of copies is expanded into pairs.

    A null or blank text has fingerprint zero, linked like any other. Null ids never name a
    group unless all its ids are null. Repeated rows share a group. An empty table gives an
    empty result; other columns are ignored. ``distance`` is 3 at most.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"fingerprints are matched up to {MAX_DISTANCE} differing bits")
    spark = docs.sparkSession
    frame = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    at = fresh_location(spark, "fingerprints")
    map_texts(frame, "text", {"print": "bigint"}, lambda texts: [(as_signed(fingerprint(x, shingle)),) for x in texts]).write.parquet(at)
    prints = spark.read.parquet(at)

    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    keyed = distinct.select("print").mapInArrow(_keyed, "key bigint, print bigint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(distance), "a bigint, b bigint")
    linked = distinct.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left")
    linked = linked.withColumn("root", F.coalesce("root", "print"))
    roots = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(roots, "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
