"""Hourly totals and the user directory: the same rows under any split into micro-batches, stops included."""

from __future__ import annotations

import json
import os

from conftest import scale_dir, topic
from frames import diff
from keyflow.plans import oracle_sql
from keyflow.streaming.directory import user_directory, user_directory_job
from keyflow.streaming.hourly import hourly_order_totals, hourly_order_totals_job
from keyflow.streaming.runner import run_available, topic_stream
from test_streaming import SOURCE, _split, _write

HOUR = 3_600_000


def test_hours_are_published_once_and_restarts_change_nothing(spark, tmp_path):
    chunks = _split("user_orders", 6, copies_last=20)
    for stop in (3, 6):
        _write(chunks, f"{tmp_path}/user_orders.parquet", 0 if stop == 3 else 3, stop)
        orders = topic_stream(spark, str(tmp_path), "user_orders", max_files_per_trigger=1)
        run_available(hourly_order_totals_job(orders, f"{tmp_path}/checkpoint", f"{tmp_path}/out", partitions=8))
    totals = hourly_order_totals(spark, f"{tmp_path}/out")
    problem = diff(totals, scale_dir(SOURCE), oracle_sql.HOURLY_ORDER_TOTALS_SQL)
    assert not problem, problem

    published = spark.read.parquet(f"{tmp_path}/out/hours")
    assert published.select("batch").distinct().count() > 1
    assert published.count() == published.select("hour").distinct().count() > 24
    final = totals.join(published.select("hour", "orders"), ["hour", "orders"], "left_semi")
    assert final.count() == published.count()


def test_an_hour_stays_open_until_all_partitions_passed_it(spark, tmp_path):
    # Orders made up for the test: partition 1 is two hours behind.
    order = json.dumps({"orderId": "o", "userId": "u", "products": [], "amount": None})
    files = [
        [("u", order, 0, 1, 0), ("u", order, 0, 2, HOUR + 600_000), ("u", order, 0, 3, HOUR - 1)],
        [("u", order, 1, 1, 5), ("u", "{cut off", 1, 2, 3 * HOUR), ("u", order, 1, 3, 10)],
    ]
    for i, rows in enumerate(files):
        topic(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_orders.parquet")
        run_available(hourly_order_totals_job(topic_stream(spark, str(tmp_path), "user_orders"), f"{tmp_path}/checkpoint", f"{tmp_path}/out", partitions=2))
        published = spark.read.schema("orders bigint").parquet(f"{tmp_path}/out/hours").collect()
        assert [r.orders for r in published] == ([] if i == 0 else [2])
    got = [tuple(r)[1:] for r in hourly_order_totals(spark, f"{tmp_path}/out").orderBy("hour").collect()]
    assert got == [(2, 0.0, 2, 0.0), (1, 0.0, 0, 0.0)]


def test_directory_is_the_same_in_any_order_and_tells_of_deletions(spark, tmp_path):
    base = str(tmp_path)
    run = lambda: run_available(user_directory_job(
        *(topic_stream(spark, base, t, max_files_per_trigger=1) for t in ("member_changes", "person_changes")), f"{base}/checkpoint", f"{base}/updates"))
    for table in ("member_changes", "person_changes"):
        chunks = _split(table, 3, copies_last=10)
        _write(chunks[::-1] if table == "person_changes" else chunks, os.path.join(base, f"{table}.parquet"), 0, 3)
        os.makedirs(f"{base}/person_changes.parquet", exist_ok=True)
        run()
    problem = diff(user_directory(spark, f"{base}/checkpoint"), scale_dir(SOURCE), oracle_sql.USER_DIRECTORY_SQL)
    assert not problem, problem

    gone = user_directory(spark, f"{base}/checkpoint").where("in_members AND NOT in_persons").first().user_key
    last = 10**9
    topic(spark, [(json.dumps(gone), None, 0, last, 0)]).coalesce(1).write.mode("append").parquet(f"{base}/member_changes.parquet")
    run()
    newest = spark.read.parquet(f"{base}/updates").where(f"user_key = '{gone}'").orderBy("batch", ascending=False).first()
    assert (newest.name, newest.in_members, newest.in_persons) == (None, False, False)
    assert user_directory(spark, f"{base}/checkpoint").where(f"user_key = '{gone}'").isEmpty()
