"""State of its own per key: user code over each key's records, and bitmaps of offsets seen."""

from __future__ import annotations

from conftest import scale_dir, topic
from frames import diff
from keyflow.plans import oracle_sql
from keyflow.streaming import folds, jobs
from keyflow.streaming.runner import run_available, start, topic_stream
from keyflow.streaming.stateful import OFFSETS_PER_BLOCK, fold_state, stateful_transform
from test_streaming import SOURCE, _two_runs


def test_product_fold_survives_a_restart(spark, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    _two_runs(spark, tmp_path, "factor_inputs", 4, lambda s: folds.product_fold_job(s, ck, out), copies_last=25)
    problem = diff(spark.read.parquet(out), scale_dir(SOURCE), oracle_sql.RUNNING_PRODUCT_SQL)
    assert not problem, problem
    problem = diff(fold_state(spark, ck), scale_dir(SOURCE), oracle_sql.RUNNING_PRODUCT_STATE_SQL)
    assert not problem, problem


def test_payment_faults_survive_a_restart(spark, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    _two_runs(spark, tmp_path, "payment_events", 4, lambda s: folds.payment_faults_job(s, ck, out), copies_last=25)
    problem = diff(spark.read.parquet(out), scale_dir(SOURCE), oracle_sql.PAYMENT_FAULTS_SQL)
    assert not problem, problem
    paid = f"""WITH last AS (SELECT key_text, arg_max(status, "offset") AS status FROM ({oracle_sql.decoded('payment_events')})
               WHERE decoded AND key_text IS NOT NULL AND status IN ('PAID', 'REFUNDED') GROUP BY key_text)
               SELECT key_text AS order_key FROM last WHERE status = 'PAID'"""
    problem = diff(fold_state(spark, ck).select("order_key"), scale_dir(SOURCE), paid)
    assert not problem, problem


def test_a_rule_of_ones_own_takes_the_place_of_the_payment_rule(spark, tmp_path):
    # Payments made up for the test: report every second failure of an order.
    def failures(state, payment):
        n = (state.n if state else 0) + (payment.status == "FAILED")
        return (n % 2,), [(payment.order_key, "failed_twice", payment.ts, None, payment.partition, payment.offset)] if n == 2 else []

    rows = [("o", '{"orderId":"o","status":"%s"}' % s, 0, i, i) for i, s in enumerate(["FAILED", "PAID", "FAILED", "FAILED", "FAILED"])]
    topic(spark, rows).write.parquet(str(tmp_path / "payment_events.parquet"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_available(folds.payment_faults_job(topic_stream(spark, str(tmp_path), "payment_events"), ck, out, rule=failures, state="n int"))
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [2, 4]
    assert [tuple(r) for r in fold_state(spark, ck).collect()] == [("o", 0)]


def test_a_batch_table_is_folded_in_order_and_state_can_be_forgotten(spark):
    def runs(state, r):  # counts up to the next reset
        return (None, [(r.k, state.n if state else 0)]) if r.v is None else ((state.n + 1 if state else 1,), [])

    rows = [("a", 3, None), ("a", 1, 5), ("a", 2, 5), ("a", 4, 1), ("b", 1, None), (None, 1, 1), ("a", 5, None)]
    frame = spark.createDataFrame(rows, "k string, at int, v int").repartition(3)
    got = stateful_transform(frame, "k", ["at"], "n int", "k string, n int", runs)
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("a", 2), ("b", 0)]
    assert stateful_transform(frame.where("false"), "k", ["at"], "n int", "k string, n int", runs).count() == 0


def test_many_keys_share_few_rows_of_state(spark, tmp_path):
    base, ck, out = str(tmp_path), str(tmp_path / "ck"), str(tmp_path / "out")
    count = lambda state, r: ((n := state.n + 1 if state else 1,), [(r.key_text, n, len(r))])
    for run in range(2):
        topic(spark, [(f"k{i}", "v", 0, run * 300 + i, i) for i in range(300)]).coalesce(1).write.mode("append").parquet(f"{base}/text_lines.parquet")
        records = topic_stream(spark, base, "text_lines").selectExpr("cast(key AS string) AS key_text", "offset")
        run_available(start(stateful_transform(records, "key_text", ["offset"], "n int", "k string, n int, width int", count, blocks=8), ck, "append", path=out))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted((f"k{i}", n, 2) for i in range(300) for n in (1, 2))
    assert sorted(map(tuple, fold_state(spark, ck).collect())) == sorted((f"k{i}", 2) for i in range(300))
    assert spark.read.format("statestore").option("stateVarName", "state").load(ck).count() == 8


def test_keys_of_all_types_are_told_apart_as_spark_groups_them(spark):
    count = lambda state, r: ((n := state.n + 1 if state else 1,), [(n,)])
    for keys, kind in (([float("nan")] * 2 + [0.0, -0.0], "double"), ([[1], [1], [2], [2]], "array<int>"), ([b"a", b"a", b"b", b"b"], "binary")):
        frame = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], f"k {kind}, at int")
        got = stateful_transform(frame, "k", ["at"], "n int", "n int", count, blocks=1)
        assert sorted(r.n for r in got.collect()) == [1, 1, 2, 2], kind


def test_late_copies_are_dropped_and_state_grows_with_blocks(spark, tmp_path):
    """Twelve micro-batches; the last brings copies of the first, eleven batches late."""
    base, ck, out = str(tmp_path), str(tmp_path / "ck"), str(tmp_path / "out")
    step = OFFSETS_PER_BLOCK // 4
    batches = [[("u", None, p, i * step + k, i) for p in (0, 1) for k in range(200)] for i in range(11)]
    for rows in [*batches, batches[0] + batches[0][:5] + [("u", None, 1, 3, 0), ("u", None, 1, 203, 0)]]:
        topic(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/user_orders.parquet")
        run_available(jobs.dedup_topic_job(topic_stream(spark, base, "user_orders"), ck, out))
    got = spark.read.parquet(out)
    assert got.count() == got.select("partition", "offset").distinct().count() == 11 * 400 + 1
    state = spark.read.format("statestore").option("stateVarName", "seen").load(ck)
    assert state.count() == 2 * 3  # two partitions, eleven quarter blocks of offsets
