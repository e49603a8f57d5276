"""Operators against small hand-built inputs and brute-force Python models."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import topic, ts
from keyflow.operators.joins import as_of_join, interval_anti_join, interval_join
from keyflow.operators.running import final_products, running_count, running_product
from keyflow.operators.tables import compact, latest_by_key, live_latest


def _wrap(x: int) -> int:
    return ((x + 2**31) % 2**32) - 2**31


def test_latest_value_wins_by_offset_and_tombstones_delete(spark):
    # Made-up changelog for the test.
    rows = [("a", "1", 0, 1, 50), ("a", "2", 0, 2, 10), ("b", "1", 0, 3, 0), ("b", None, 0, 4, 0), (None, "x", 0, 5, 0)]
    df = topic(spark, rows).select(F.col("key").cast("string").alias("k"), "offset", F.col("value").cast("string").alias("v"))
    got = {r["k"]: r["v"] for r in live_latest(df, "k", "v").collect()}
    assert got == {"a": "2"}
    every = {r["k"]: r["v"] for r in latest_by_key(df, "k").collect()}
    assert every == {"a": "2", "b": None}


def test_compaction_keeps_tombstones_and_columns(spark):
    rows = [("a", "1", 0, 1, 0), ("a", "2", 0, 2, 0), ("b", "1", 1, 3, 0), ("b", None, 1, 4, 0), (None, "z", 1, 5, 0)]
    raw = topic(spark, rows)
    got = sorted((r["key"], r["value"], r["partition"], r["offset"]) for r in compact(raw).collect())
    assert got == [(b"a", b"2", 0, 2), (b"b", None, 1, 4)]
    assert compact(raw).columns == raw.columns


def _as_of_inputs(spark, events, versions):
    stream = spark.createDataFrame(
        [(k, ts(ms), 0, o) for k, ms, o in events], "k string, ts timestamp, partition int, offset long"
    )
    table = spark.createDataFrame(
        [(k, ts(ms), o, s) for k, ms, o, s in versions], "k string, ts timestamp, offset long, state string"
    )
    return stream, table


def test_as_of_join_fixture(spark):
    # Table: v1 at 10, v2 at 20, delete at 30. Events at 5, 10, 25, 35.
    stream, table = _as_of_inputs(
        spark, [("u", 5, 1), ("u", 10, 2), ("u", 25, 3), ("u", 35, 4)], [("u", 10, 1, "v1"), ("u", 20, 2, "v2"), ("u", 30, 3, None)]
    )
    got = {r["offset"]: r["match"] for r in as_of_join(stream, table, "k", bucket_ms=7).collect()}
    assert got[1] is None
    assert got[2]["state"] == "v1"
    assert got[3]["state"] == "v2"
    assert got[4]["offset"] == 3 and got[4]["state"] is None


def test_as_of_join_prefers_highest_offset_over_latest_time(spark):
    stream, table = _as_of_inputs(spark, [("u", 100, 1)], [("u", 50, 9, "late-producer"), ("u", 90, 5, "newer-time")])
    (row,) = as_of_join(stream, table, "k").collect()
    assert row["match"]["state"] == "late-producer"


def _brute_as_of(events, versions):
    out = {}
    for k, ms, o in events:
        cands = [(vo, s) for vk, vms, vo, s in versions if vk == k and vms <= ms]
        out[o] = max(cands)[1] if cands else "<none>"
    return out


def test_as_of_join_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    events = [(rnd.choice(keys), rnd.randrange(0, 500), o) for o in range(400)]
    versions = [(rnd.choice(keys[:-1]), rnd.randrange(0, 500), o, rnd.choice(["x", "y", None])) for o in range(60)]
    # Copies of stream records must come out once.
    stream, table = _as_of_inputs(spark, events + events[:50], versions + versions[:10])
    got = {}
    for r in as_of_join(stream, table, "k", bucket_ms=23).collect():
        assert r["offset"] not in got
        got[r["offset"]] = "<none>" if r["match"] is None else r["match"]["state"]
    want = _brute_as_of([e for e in events if e[0] is not None], versions)
    assert got == want


def _brute_pairs(left, right, within):
    return sorted(
        (lo, ro)
        for lk, lms, lo in left
        for rk, rms, ro in right
        if lk is not None and lk == rk and abs(rms - lms) <= within
    )


def test_interval_join_edges_and_brute_force(spark):
    left = [("k", 0, 0)]
    right = [("k", -10_001, 1), ("k", -10_000, 2), ("k", 10_000, 3), ("k", 10_001, 4)]
    rnd = random.Random(3)
    left += [(rnd.choice(["hot", "hot", "a", None]), rnd.randrange(-50_000, 50_000), o) for o in range(1, 300)]
    right += [(rnd.choice(["hot", "a", "b", None]), rnd.randrange(-50_000, 50_000), o) for o in range(5, 300)]
    l_df = spark.createDataFrame([(k, ts(10**6 + ms), o) for k, ms, o in left], "lk string, lts timestamp, lo long")
    r_df = spark.createDataFrame([(k, ts(10**6 + ms), o) for k, ms, o in right], "rk string, rts timestamp, ro long")
    for spread in ("left", "right"):
        got = sorted((r["lo"], r["ro"]) for r in interval_join(l_df, r_df, "lk", "rk", "lts", "rts", 10_000, spread).collect())
        assert got == _brute_pairs(left, right, 10_000)
    edge = [p for p in _brute_pairs(left[:1], right[:4], 10_000)]
    assert edge == [(0, 2), (0, 3)]
    lonely = sorted(r["lo"] for r in interval_anti_join(l_df, r_df, "lk", "rk", "lts", "rts", 10_000).collect())
    paired = {lo for lo, _ in _brute_pairs(left, right, 10_000)}
    assert lonely == sorted(o for k, _, o in left if k is not None and o not in paired)


def test_running_count_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot"] * 5 + ["a", "b"]), rnd.randrange(0, 1000), o) for o in range(500)]
    df = spark.createDataFrame(rows, "k string, t long, o long")
    got = {r["o"]: r["n"] for r in running_count(df, "k", ["t", "o"], F.floor(F.col("t") / 37), "n").collect()}
    seen = defaultdict(int)
    want = {}
    for k, t, o in sorted(rows, key=lambda r: (r[1], r[2])):
        seen[k] += 1
        want[o] = seen[k]
    assert got == want


def _brute_products(rows):
    out, state = {}, {}
    for k, p, o, v in sorted(rows, key=lambda r: (r[2], r[1])):
        state[k] = v if k not in state else _wrap(state[k] * v)
        out[(p, o)] = state[k]
    return out, state


def test_running_product_examples(spark):
    rows = [("a", 0, 1, 65536), ("a", 0, 2, 65536), ("b", 0, 3, 2147483647), ("b", 0, 4, 2)]
    rows += [("c", 0, 10 + i, i) for i in range(1, 14)]
    df = spark.createDataFrame(rows, "k string, partition int, offset long, v int")
    got = {(r["partition"], r["offset"]): r["product"] for r in running_product(df, "k", "v").collect()}
    assert got[(0, 2)] == 0 and got[(0, 4)] == -2 and got[(0, 23)] == 1932053504


def test_running_product_matches_brute_force_over_buckets_and_batches(spark):
    rnd = random.Random(5)
    rows = []
    for o in range(3000):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        rows.append((k, 0, o * 3, rnd.choice([-3, -1, 1, 3, 5, 7, 65537, 2147483647])))
    df = spark.createDataFrame(rows, "k string, partition int, offset long, v int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = {(r["partition"], r["offset"]): r["product"] for r in running_product(df, "k", "v", bucket_size=97).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, final = _brute_products(rows)
    assert got == want
    state = {r["k"]: (r["product"], r["inputs"]) for r in final_products(df, "k", "v").collect()}
    counts = defaultdict(int)
    for k, *_ in rows:
        counts[k] += 1
    assert state == {k: (final[k], counts[k]) for k in final}


def test_heavy_hitters_keep_their_bounds(spark):
    from collections import Counter

    from keyflow.operators.sketches import heavy_hitters

    rnd = random.Random(2)
    items = [("hot",)] * 3000 + [("warm",)] * 700 + [(f"w{rnd.randrange(4000)}",) for _ in range(20_000)] + [(None,)] * 50
    rnd.shuffle(items)
    df = spark.createDataFrame(items, "w string").repartition(7)
    share, error = 0.02, 0.005
    got = {r.w: r.n for r in heavy_hitters(df, "w", share, error, "n").collect()}
    exact, n = Counter(w for (w,) in items if w), len(items)
    assert {w for w, c in exact.items() if c >= share * n} <= got.keys()
    assert all(exact[w] >= (share - 2 * error) * n and abs(est - exact[w]) <= error * n for w, est in got.items())
    assert heavy_hitters(df.where("false"), "w", share, error, "n").count() == 0


def test_broadcast_only_below_both_bounds(spark):
    from keyflow.operators.joins import broadcast_if_small

    df = spark.createDataFrame([(str(i), float(i)) for i in range(50)], "k string, v double")
    assert broadcast_if_small(df, 100)[1]
    assert not broadcast_if_small(df, 10)[1]
    assert not broadcast_if_small(df, 100, max_bytes=100)[1]
