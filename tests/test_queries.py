"""Every query against its SQL statement (DuckDB), and the sketch queries against exact answers."""

from __future__ import annotations

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from frames import diff, duck_rows
from keyflow.functions.json_codec import decode_record
from keyflow.plans import changelogs, customers, erasure, events, factors, fields, health, lines, notes, order_stream, orders, recommendations, replay, words
from keyflow.plans import oracle_sql
from keyflow.schemas import ORDER
from keyflow.streaming import directory, folds, hourly

PLAN_MODULES = [orders, order_stream, words, changelogs, notes, events, factors, lines, health, customers, folds, fields, erasure, replay, recommendations, hourly, directory]


def _checked_queries():
    out = {}
    for const in dir(oracle_sql):
        if not const.endswith("_SQL"):
            continue
        name = const[: -len("_SQL")].lower()
        for mod in PLAN_MODULES:
            fn = getattr(mod, f"{name}_query", None)
            if fn is not None:
                out[name] = (fn, getattr(oracle_sql, const))
    return out


CHECKED = _checked_queries()


def test_every_statement_has_a_query():
    statements = [c for c in dir(oracle_sql) if c.endswith("_SQL")]
    assert len(CHECKED) == len(statements)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_statement(spark, name, scale):
    fn, sql = CHECKED[name]
    base = scale_dir(scale)
    problem = diff(fn(spark, base), base, sql)
    assert not problem, problem


def _exact(base, sql):
    return duck_rows(base, sql)[1]


def test_approx_distinct_words_within_two_percent(spark):
    base = scale_dir("sf0.01")
    exact = len(_exact(base, oracle_sql.WORD_COUNT_SQL))
    est = words.approx_distinct_words_query(spark, base).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_buyers_within_two_percent(spark):
    base = scale_dir("sf0.01")
    exact = len(_exact(base, oracle_sql.USER_ORDER_COUNTS_SQL))
    est = order_stream.approx_distinct_buyers_query(spark, base).first()["buyers"]
    assert abs(est - exact) <= 0.02 * exact


def _check_heavy(reported, exact_counts):
    n = sum(exact_counts.values())
    for item, count in exact_counts.items():
        if count >= 0.001 * n:
            assert item in reported
    for item, est in reported.items():
        assert exact_counts.get(item, 0) >= 0.0005 * n
        assert abs(est - exact_counts[item]) <= 0.0001 * n


def test_approx_heavy_words_bounds(spark):
    base = scale_dir("sf0.01")
    exact = dict(_exact(base, oracle_sql.WORD_COUNT_SQL))
    reported = {r["word"]: r["est_count"] for r in words.approx_heavy_words_query(spark, base).collect()}
    _check_heavy(reported, exact)


def test_approx_top_products_bounds(spark):
    base = scale_dir("sf0.01")
    exact = {p: occ for p, occ, _ in _exact(base, oracle_sql.PRODUCT_COUNTS_SQL)}
    reported = {r["product"]: r["est_occurrences"] for r in order_stream.approx_top_products_query(spark, base).collect()}
    _check_heavy(reported, exact)


def test_approx_amount_quantiles_rank_bounds(spark):
    base = scale_dir("sf0.01")
    amounts = sorted(
        a for (a,) in duck_rows(base, f"SELECT amount FROM ({oracle_sql.decoded('user_orders')}) WHERE decoded")[1]
        if not math.isnan(a)
    )
    n = len(amounts)
    row = order_stream.approx_amount_quantiles_query(spark, base).first()
    for q, value in ((0.5, row["p50"]), (0.99, row["p99"])):
        lo = sum(1 for a in amounts if a < value) + 1
        hi = sum(1 for a in amounts if a <= value)
        assert hi >= lo, "estimate must be a value from the data"
        assert lo - 0.001 * n <= q * n <= hi + 0.001 * n


def test_encoded_orders_decode_back_and_re_encode_identically(spark):
    base = scale_dir("sf0.01")
    enc = order_stream.encode_orders_json_query(spark, base)
    dec = order_stream.decode_user_orders_query(spark, base).filter("decoded")
    assert enc.count() == dec.count()
    back = enc.select("partition", "offset", "key", decode_record(F.col("value").cast("string"), ORDER).alias("r"))
    joined = back.join(dec, ["partition", "offset"])
    bad = joined.filter(
        F.col("r").isNull()
        | (F.col("r.orderId") != F.col("order_id"))
        | (F.col("r.userId") != F.col("user_id"))
        | (F.col("r.products") != F.col("products"))
        | ~((F.col("r.amount") == F.col("amount")) | (F.isnan("amount") & F.isnan("r.amount")))
        | ~F.col("key").eqNullSafe(F.col("user_key"))
    )
    assert bad.count() == 0
    again = order_stream.order_messages(
        back.select(
            "partition", "offset", F.col("key").alias("user_key"), F.col("r.orderId").alias("order_id"),
            F.col("r.userId").alias("user_id"), F.col("r.products").alias("products"), F.col("r.amount").alias("amount"),
        )
    )
    assert again.exceptAll(enc).count() == 0


def _reject_constant(name):
    raise ValueError(name)


def _strict_record(text):
    """Python model of record decoding for {orderId, text}: one JSON object, both fields strings."""
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    if not isinstance(doc.get("orderId"), str) or not isinstance(doc.get("text"), str):
        return None
    return doc


def test_order_log_matches_python_model(spark):
    base = scale_dir("sf0.01")
    got = {(r["source_file"], r["line_no"]): r["out"] for r in lines.order_log_query(spark, base).collect()}
    con = duckdb.connect()
    table = con.sql(f"SELECT source_file, line_no, line FROM read_parquet('{base}/order_lines.parquet')").fetchall()
    want = {}
    for source, no, line in table:
        if "," not in line:
            continue
        key, value = line.split(",", 1)
        doc = _strict_record(value)
        if doc is not None:
            want[(source, no)] = f"MessageId: {key}, Order(ID:{doc['orderId']}, Text:{doc['text']})"
    assert got == want


def test_enriched_messages_fed_back_add_no_rows(spark, tmp_path):
    # Appending the enrichment output, as JSON messages, to the event topic adds nothing.
    from keyflow.plans.events import enriched_messages, enrich_events_query
    from keyflow.sources.topics import read_topic

    base = scale_dir("sf0.01")
    enriched = enrich_events_query(spark, base)
    raw = read_topic(spark, base, "activity_events")
    fed = enriched_messages(enriched).select(
        "key", "value", F.lit("activity_events").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(10**12)).alias("offset"), "timestamp",
    )
    folder = tmp_path / "topics"
    raw.unionByName(fed).write.parquet(str(folder / "activity_events.parquet"))
    for t in ("person_changes",):
        read_topic(spark, base, t).write.parquet(str(folder / f"{t}.parquet"))
    again = enrich_events_query(spark, str(folder))
    assert again.count() == enriched.count()


def test_paid_order_topic_round_trips(spark):
    base = scale_dir("sf0.01")
    topic_rows = orders.paid_order_topic_query(spark, base)
    decoded = topic_rows.select(F.col("key").cast("string").alias("k"), decode_record(F.col("value").cast("string"), ORDER).alias("r"))
    assert decoded.filter(F.col("r").isNull() | (F.col("k") != F.col("r.orderId"))).count() == 0
    assert topic_rows.count() == orders.paid_orders_query(spark, base).count()


def test_order_log_stream_equals_batch(spark):
    base = scale_dir("sf0.01")
    got = sorted(r[0] for r in lines.order_log_stream_query(spark, base).collect())
    want = sorted(r[0] for r in lines.order_log_query(spark, base).select("out").collect())
    assert got == want


def test_materialised_pipeline_gives_the_same_rows(spark):
    from keyflow.sources.topics import read_topic

    base = scale_dir("sf0.01")
    raw = [read_topic(spark, base, t) for t in ("user_orders", "profile_changes", "discount_changes", "payment_events")]
    plain = orders.paid_orders_pipeline(*raw)
    cut = orders.paid_orders_pipeline(*raw, materialise_discounted=True)
    assert cut.exceptAll(plain).count() == 0 and plain.exceptAll(cut).count() == 0
