"""Streaming jobs: equal to batch under any micro-batch split, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir, topic
from frames import diff
from keyflow.plans import oracle_sql
from keyflow.streaming import jobs, pipelines
from keyflow.streaming.runner import run_available, topic_stream

SOURCE = "sf0.01"


def _split(table: str, parts: int, copies_last: int = 0) -> list[pa.Table]:
    """``table`` sorted by offset, cut into ``parts`` consecutive chunks.

    The last ``copies_last`` rows of the first part are repeated in the last
    part, as a re-delivered batch would be.
    """
    t = pq.read_table(os.path.join(scale_dir(SOURCE), f"{table}.parquet")).sort_by([("offset", "ascending")])
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if copies_last:
        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(max(0, chunks[0].num_rows - copies_last))])
    return chunks


def _write(chunks, folder, start, stop):
    """Write chunks as files whose modification times rise with their number.

    The file source takes new files oldest first; distinct times make that the
    order the chunks were cut in.
    """
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture
def work(tmp_path):
    return tmp_path


def _two_runs(spark, work, table, parts, start_job, copies_last=0):
    """Run a job over the first half of the files, stop, add the rest, run again."""
    base = str(work / "topics")
    folder = os.path.join(base, f"{table}.parquet")
    chunks = _split(table, parts, copies_last)
    _write(chunks, folder, 0, parts // 2)
    run_available(start_job(topic_stream(spark, base, table, max_files_per_trigger=1)))
    _write(chunks, folder, parts // 2, parts)
    run_available(start_job(topic_stream(spark, base, table, max_files_per_trigger=1)))
    return base


def test_word_count_stream_restarts_without_recounting(spark, work):
    ck, upd = str(work / "ck"), str(work / "updates")
    _two_runs(spark, work, "text_lines", 4, lambda s: jobs.word_count_job(s, ck, upd), copies_last=30)
    state = jobs.word_counts_state(spark, ck)
    problem = diff(state, scale_dir(SOURCE), oracle_sql.WORD_COUNT_SQL)
    assert not problem, problem
    updates = spark.read.parquet(upd)
    last = updates.groupBy("word").agg({"count": "max"}).withColumnRenamed("max(count)", "count")
    assert last.exceptAll(state).count() == 0


def test_updates_of_any_range_of_batches_are_those_the_job_wrote(spark, work):
    ck, upd = str(work / "ck"), str(work / "updates")
    _two_runs(spark, work, "text_lines", 4, lambda s: jobs.word_count_job(s, ck, upd))
    written = spark.read.parquet(upd).select(F.col("batch").cast("long"), "word", "count")
    for first, last in ((0, None), (1, 2), (3, 3)):
        got = jobs.word_count_changes(spark, ck, first, last)
        want = written.where(F.col("batch").between(first, 3 if last is None else last))
        assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_word_last_seen_state(spark, work):
    ck, upd = str(work / "ck"), str(work / "updates")
    _two_runs(spark, work, "text_lines", 3, lambda s: jobs.word_last_seen_job(s, ck, upd))
    problem = diff(jobs.word_last_seen_state(spark, ck), scale_dir(SOURCE), oracle_sql.WORD_LAST_SEEN_SQL)
    assert not problem, problem


def test_running_product_stream_resumes_per_key_products(spark, work, monkeypatch):
    ck, out = str(work / "ck"), str(work / "out")
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 2)
    _two_runs(spark, work, "factor_inputs", 6, lambda s: jobs.running_product_job(s, ck, out), copies_last=25)
    problem = diff(spark.read.parquet(out).drop("batch"), scale_dir(SOURCE), oracle_sql.RUNNING_PRODUCT_SQL)
    assert not problem, problem
    problem = diff(jobs.running_product_state(spark, ck), scale_dir(SOURCE), oracle_sql.RUNNING_PRODUCT_STATE_SQL)
    assert not problem, problem


def test_dedup_stream_passes_each_record_once(spark, work):
    ck, out = str(work / "ck"), str(work / "out")
    _two_runs(spark, work, "user_orders", 4, lambda s: jobs.dedup_topic_job(s, ck, out), copies_last=40)
    problem = diff(spark.read.parquet(out), scale_dir(SOURCE), oracle_sql.DEDUP_USER_ORDERS_SQL)
    assert not problem, problem


def test_user_order_counts_stream_counts_late_copies_once(spark, work):
    ck, upd = str(work / "ck"), str(work / "updates")
    _two_runs(spark, work, "user_orders", 4, lambda s: jobs.user_order_counts_job(s, ck, upd), copies_last=40)
    from keyflow.streaming.runner import state_fields, state_table

    state = state_fields(state_table(spark, ck, "stateStoreSave"), ["user_key"], ["orders"])
    problem = diff(state, scale_dir(SOURCE), oracle_sql.USER_ORDER_COUNTS_SQL)
    assert not problem, problem


def test_latest_profiles_stream_emits_deletes_and_ends_equal(spark, work):
    ck, upd = str(work / "ck"), str(work / "updates")
    _two_runs(spark, work, "profile_changes", 4, lambda s: jobs.latest_profiles_job(s, ck, upd))
    updates = spark.read.parquet(upd)
    assert updates.filter("profile IS NULL").count() > 0
    from keyflow.streaming.runner import state_fields, state_table

    w = state_fields(state_table(spark, ck, "stateStoreSave"), ["user_key"], ["w"])
    table = w.selectExpr("user_key", "w.profile AS profile", "w.offset AS offset", "w.ts AS ts").filter("profile IS NOT NULL")
    problem = diff(table, scale_dir(SOURCE), oracle_sql.LATEST_PROFILES_SQL)
    assert not problem, problem


def test_enrichment_stream_equals_batch_for_in_order_input(spark, work):
    ck, out = str(work / "ck"), str(work / "out")
    base = scale_dir(SOURCE)
    q = pipelines.enrich_events_job(
        topic_stream(spark, base, "activity_events"), topic_stream(spark, base, "person_changes"), ck, out
    )
    run_available(q)
    problem = diff(spark.read.parquet(out).drop("batch"), base, oracle_sql.ENRICH_EVENTS_SQL)
    assert not problem, problem


def _notes_topics(spark, base, order_rows, paid_rows):
    for name, rows in (("order_notes", order_rows), ("paid_notes", paid_rows)):
        folder = os.path.join(base, f"{name}.parquet")
        topic(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_note_pairs_drop_records_later_than_the_grace(spark, work):
    # Made-up notes: one user, batches at 0 s, 1000 s and 2000 s, then a record at 1 s.
    base = str(work / "topics")
    order = '{"orderId":"o%d","text":"t"}'
    paid = '{"paidId":"p%d","text":"t"}'
    ck, out = str(work / "ck"), str(work / "out")
    batches = [0, 1_000_000, 2_000_000, 1_000]
    for i, ms in enumerate(batches):
        _notes_topics(spark, base, [('"u"', order % i, 0, i, ms)], [('"u"', paid % i, 0, i, ms + 500)])
        run_available(
            jobs.order_payment_pairs_job(
                topic_stream(spark, base, "order_notes"), topic_stream(spark, base, "paid_notes"), ck, out, grace="60 seconds"
            )
        )
    lines = sorted(r["line"] for r in spark.read.parquet(out).collect())
    assert lines == ["o0 : p0", "o1 : p1", "o2 : p2"]


def test_running_product_state_and_quarantine_stream(spark, work):
    base = scale_dir(SOURCE)
    ck, out = str(work / "ck"), str(work / "out")
    run_available(jobs.running_product_job(topic_stream(spark, base, "factor_inputs"), ck, out))
    problem = diff(jobs.running_product_state(spark, ck), base, oracle_sql.RUNNING_PRODUCT_STATE_SQL)
    assert not problem, problem
    qck, qout = str(work / "qck"), str(work / "quarantine")
    run_available(jobs.factor_quarantine_job(topic_stream(spark, base, "factor_inputs"), qck, qout))
    problem = diff(spark.read.parquet(qout), base, oracle_sql.FACTOR_QUARANTINE_SQL)
    assert not problem, problem


def test_order_log_stream_writes_each_line_once_across_restarts(spark, work):
    from keyflow.plans.lines import order_log_job, order_log_query

    src = pq.read_table(os.path.join(scale_dir(SOURCE), "order_lines.parquet"))
    folder, ck, out = str(work / "lines"), str(work / "ck"), str(work / "log")
    half = src.num_rows // 2
    _write([src.slice(0, half), src.slice(half)], folder, 0, 1)
    run_available(order_log_job(spark, folder, ck, out, max_files_per_trigger=1))
    run_available(order_log_job(spark, folder, ck, out, max_files_per_trigger=1))
    _write([src.slice(0, half), src.slice(half)], folder, 1, 2)
    run_available(order_log_job(spark, folder, ck, out, max_files_per_trigger=1))
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    expected = sorted(r["out"] for r in order_log_query(spark, scale_dir(SOURCE)).collect())
    assert written == expected


def test_order_log_keeps_a_text_with_line_breaks_as_one_row(spark, work):
    from keyflow.plans.lines import order_log_job

    # Lines made up for the test.
    rows = [("f", 1, 'k,{"orderId":"1","text":"a\\nb"}'), ("f", 2, 'k,{"orderId":"2","text":"c"}')]
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(str(work / "lines"))
    run_available(order_log_job(spark, str(work / "lines"), str(work / "ck"), str(work / "log"), rows_path=str(work / "rows")))
    got = sorted(r["out"] for r in spark.read.parquet(str(work / "rows")).collect())
    assert got == ["MessageId: k, Order(ID:1, Text:a\nb)", "MessageId: k, Order(ID:2, Text:c)"]


def test_paid_orders_stream_resumes_without_lost_or_repeated_rows(spark, work):
    import pyarrow.compute as pc

    from keyflow.streaming.runner import folder_stream

    base = str(work / "topics")
    tables = ["user_orders", "profile_changes", "discount_changes", "payment_events"]
    src = {t: pq.read_table(os.path.join(scale_dir(SOURCE), f"{t}.parquet")) for t in tables}
    cut = pc.min_max(src["user_orders"]["timestamp"])
    middle = cut["min"].value + (cut["max"].value - cut["min"].value) // 2
    mid = pa.scalar(middle, type=src["user_orders"]["timestamp"].type)
    halves = {
        t: [tab.filter(pc.less(tab["timestamp"], mid)), tab.filter(pc.greater_equal(tab["timestamp"], mid))]
        for t, tab in src.items()
    }
    ck1, ck2 = str(work / "ck1"), str(work / "ck2")
    inter, out = str(work / "discounted"), str(work / "paid")
    for half in (0, 1):
        for t in tables:
            if t == "discount_changes":
                if half == 0:
                    _write([src[t]], os.path.join(base, f"{t}.parquet"), 0, 1)
                continue
            _write(halves[t], os.path.join(base, f"{t}.parquet"), half, half + 1)
        run_available(
            pipelines.discounted_orders_job(
                spark, topic_stream(spark, base, "user_orders"), topic_stream(spark, base, "profile_changes"),
                base, ck1, inter,
            )
        )
        run_available(
            pipelines.paid_orders_job(
                folder_stream(spark, f"{inter}/batch=*", pipelines.DISCOUNTED_SCHEMA), topic_stream(spark, base, "payment_events"),
                ck2, out, grace="24 hours",
            )
        )
    problem = diff(spark.read.parquet(out), scale_dir(SOURCE), oracle_sql.PAID_ORDERS_SQL)
    assert not problem, problem


def test_word_count_stream_prints_one_line_per_update(spark, work):
    ck, upd, lines = str(work / "ck"), str(work / "updates"), str(work / "lines")
    _two_runs(spark, work, "text_lines", 2, lambda s: jobs.word_count_job(s, ck, upd, lines))
    import re

    updates = spark.read.parquet(upd)
    printed = spark.read.text(lines)
    # Words keep newlines inside them, so one printed update can span several text lines.
    physical = sum(len(re.split(r"\r\n|\r|\n", f"K: '{r['word']}'. V: '{r['count']}'")) for r in updates.collect())
    assert printed.count() == physical
    sample = updates.filter(~updates.word.rlike("[\r\n]")).first()
    assert printed.filter(printed.value == f"K: '{sample['word']}'. V: '{sample['count']}'").count() >= 1


def test_order_descriptions_stream_equals_batch_for_in_order_input(spark):
    problem = diff(
        pipelines.order_descriptions_stream_query(spark, scale_dir(SOURCE)), scale_dir(SOURCE), oracle_sql.ORDER_DESCRIPTIONS_SQL
    )
    assert not problem, problem


def test_paid_orders_with_live_discounts_equals_batch_when_discounts_do_not_change(spark):
    problem = diff(
        pipelines.paid_orders_live_discounts_query(spark, scale_dir(SOURCE)), scale_dir(SOURCE), oracle_sql.PAID_ORDERS_SQL
    )
    assert not problem, problem


def test_paid_orders_in_arrival_order_lose_no_late_rows_and_ignore_replays(spark, work):
    """Many micro-batches with late producers and a replayed batch of orders, all with default settings."""
    from keyflow.streaming.runner import folder_stream

    base, first, inter, out = str(work / "topics"), str(work / "first"), str(work / "discounted"), str(work / "paid")
    source = scale_dir(SOURCE)
    run_available(
        pipelines.discounted_orders_job(
            spark, topic_stream(spark, source, "user_orders"), topic_stream(spark, source, "profile_changes"), source,
            str(work / "ck-first"), first,
        )
    )
    discounted = pq.read_table(first, partitioning=None).sort_by([("offset", "ascending")])
    ts = discounted.column_names.index("ts")
    discounted = discounted.set_column(ts, "ts", discounted["ts"].cast(pa.timestamp("us", "UTC")))
    n = discounted.num_rows
    parts = [discounted.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5) for i in range(5)]
    _write([*parts, parts[1]], inter, 0, 6)
    _write(_split("payment_events", 6), os.path.join(base, "payment_events.parquet"), 0, 6)
    orders = folder_stream(spark, inter, pipelines.DISCOUNTED_SCHEMA, 1)
    run_available(pipelines.paid_orders_job(orders, topic_stream(spark, base, "payment_events", 1), str(work / "ck"), out))
    problem = diff(spark.read.parquet(out), scale_dir(SOURCE), oracle_sql.PAID_ORDERS_SQL)
    assert not problem, problem


def test_a_job_keeps_running_and_picks_up_new_files(spark, work):
    import time

    folder, out = os.path.join(str(work), "user_orders.parquet"), str(work / "out")
    chunks = _split("user_orders", 2)
    _write(chunks, folder, 0, 1)
    query = jobs.dedup_topic_job(topic_stream(spark, str(work), "user_orders"), str(work / "ck"), out, every="1 second")
    try:
        query.processAllAvailable()
        before = spark.read.parquet(out).count()
        _write(chunks, folder, 1, 2)
        deadline = time.time() + 60
        while spark.read.parquet(out).count() == before and time.time() < deadline:
            time.sleep(1)
        assert query.isActive and spark.read.parquet(out).count() > before
    finally:
        query.stop()


def test_late_events_and_busy_keys_join_the_record_of_their_time(spark, work):
    """One key owns most events, some of them arrive a batch late; its join runs in several tasks."""
    # Members and orders made up for the test.
    base, ck, out, lines = (str(work / x) for x in ("topics", "ck", "out", "lines"))
    hour = 3_600_000
    member = lambda age, at: ('"kim"', f'{{"userId":"1","name":"Kim","age":{age}}}', 0, age, at)
    order = lambda i, at: ('"kim"', f'{{"orderId":"{i}","text":"t"}}', 0, i, at)
    batches = [
        ([member(20, 0)], [order(i, i * hour) for i in range(1, 9)]),
        ([member(30, 10 * hour)], [order(i, i * hour) for i in (9, 10, 11)]),
        ([member(40, 20 * hour)], [order(21, 21 * hour), order(22, 5 * hour), order(23, 12 * hour)]),
    ]
    for members, orders in batches:
        topic(spark, members).coalesce(1).write.mode("append").parquet(f"{base}/member_changes.parquet")
        topic(spark, orders).coalesce(1).write.mode("append").parquet(f"{base}/order_notes.parquet")
        run_available(pipelines.order_descriptions_job(
            topic_stream(spark, base, "order_notes"), topic_stream(spark, base, "member_changes"), ck, out, lines_path=lines))
    rows = spark.read.parquet(out)
    ages = {int(r["line"].split("'")[3]): int(r["line"].split("'")[-2]) for r in rows.collect()}
    assert ages == {i: 20 for i in (*range(1, 10), 22)} | {10: 30, 11: 30, 23: 30} | {21: 40}
    assert sorted(r[0] for r in spark.read.text(lines).select("value").collect()) == sorted(r["line"] for r in rows.collect())


def test_a_job_started_from_the_command_line_keeps_running(spark, work, monkeypatch):
    """The command blocks until the job is stopped; started again, it goes on where it was."""
    import threading
    import time

    import keyflow.__main__ as command

    base, out = str(work / "topics"), str(work / "live")
    chunks = _split("text_lines", 2)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # the session of all tests goes on
    written = lambda: spark.read.parquet(f"{out}/updates").count() if os.path.exists(f"{out}/updates/batch=0") else 0
    seen = 0
    for i in (0, 1):
        _write(chunks, os.path.join(base, "text_lines.parquet"), i, i + 1)
        run = threading.Thread(target=command.main, args=(["word_count", "--base", base, "--out", out, "--every", "1 second"],))
        run.start()
        deadline = time.time() + 90
        while written() == seen and time.time() < deadline:
            time.sleep(0.5)
        seen = written()
        time.sleep(2)
        assert run.is_alive()
        for query in spark.streams.active:
            query.stop()
        run.join(60)
        assert not run.is_alive()
    problem = diff(jobs.word_counts_state(spark, f"{out}/checkpoint"), scale_dir(SOURCE), oracle_sql.WORD_COUNT_SQL)
    assert not problem, problem
