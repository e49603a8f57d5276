"""Table records kept for streaming joins, and output folders that other jobs can read at any time."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir, ts
from keyflow.operators.joins import as_of_join
from keyflow.sources.sinks import publish
from keyflow.streaming.asof import start_with_table
from keyflow.streaming.runner import folder_stream, run_available
from keyflow.streaming.versions import MERGE_AT, VersionTable

TIME = ("ts", pa.timestamp("us", "UTC"))
RECORD = pa.schema([("k", pa.string()), TIME, ("offset", pa.int64()), ("state", pa.string())])
EVENT = pa.schema([("k", pa.string()), TIME, ("partition", pa.int32()), ("offset", pa.int64())])


def test_joins_over_two_hundred_batches_read_few_files_and_equal_the_batch_join(spark, tmp_path):
    # Records and events made up for the test: events come up to 30 minutes late.
    rnd, minute = random.Random(1), 60_000
    frame = lambda rows, schema: spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)).coalesce(1)
    kept = VersionTable(spark, str(tmp_path / "v"), frame([], RECORD).schema, "k", "30 minutes")
    records, results, expected = [], [], []
    for b in range(200):
        new = [(rnd.choice("abcdef"), ts((b * 10 + rnd.randrange(-40, 10)) * minute), b * 10 + i, rnd.choice(["x", "y", None])) for i in range(4)]
        records += new
        events = [(rnd.choice("abcdefg"), ts((b * 10 - rnd.randrange(30)) * minute), 0, b * 10 + i) for i in range(5)] + [("a", ts(b * 10 * minute), 1, b)]
        arrived = frame(events, EVENT)
        kept.add(b, frame(new, RECORD), arrived)
        if b % 62 == 0 or b == 199:
            files = kept.read(b).inputFiles()
            assert len(files) <= 3 * (MERGE_AT - 1)
            join = lambda table: sorted(map(str, as_of_join(arrived, table, "k").collect()))
            results.append(join(kept.read(b)))
            expected.append(join(frame(records, RECORD)))
    assert results == expected
    assert kept.read(199).count() < len(records) / 2


def test_a_large_micro_batch_is_not_read_by_the_task_that_writes_its_records(spark, tmp_path):
    def readers(batches):  # each record tells which task read it
        from pyspark import TaskContext
        for b in batches:
            yield b.assign(offset=TaskContext.get().partitionId())

    record = "k string, ts timestamp, offset long, state string"
    records = spark.range(0, 40, 1, 4).selectExpr("'a' AS k", "current_timestamp() AS ts", "id AS offset", "'x' AS state").mapInPandas(readers, record)
    kept = VersionTable(spark, str(tmp_path / "v"), records.schema, "k", None)
    kept.add(0, records, records)
    assert sorted(r.offset for r in kept.read(0).collect()) == [task for task in range(4) for _ in range(10)]


def test_the_events_of_a_large_micro_batch_are_read_by_many_tasks(spark, tmp_path):
    at, seen = str(tmp_path), []
    rows = spark.range(0, 40, 1, 1).selectExpr("'a' AS k", "timestamp_seconds(id) AS ts", "0 AS partition", "id AS offset", "'x' AS state")
    rows.write.parquet(f"{at}/events")
    rows.limit(1).write.parquet(f"{at}/table")
    schema = "k string, ts timestamp, partition int, offset bigint, state string"

    def process(events, versions, batch_id):
        per_task = events.groupBy(F.spark_partition_id()).count().collect()
        seen.append(([r["count"] for r in per_task], as_of_join(events, versions, "k").where("match.state = 'x'").count()))

    # Small files stand for large ones, which are read in parts.
    small = {"spark.sql.files.maxRecordsPerFile": 10, "spark.sql.files.maxPartitionBytes": 2000, "spark.sql.files.openCostInBytes": 2000}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        run_available(start_with_table(
            folder_stream(spark, f"{at}/events", schema), folder_stream(spark, f"{at}/table", schema), f"{at}/ck", process, key="k"))
    finally:
        for name in small:
            spark.conf.unset(name)
    (per_task, joined), = seen
    assert sum(per_task) == joined == 40 and max(per_task) <= 10
    assert not os.listdir(f"{at}/ck-received")


def test_a_folder_appears_whole_and_then_stays(spark, tmp_path):
    at = str(tmp_path / "out" / "batch=0")
    failing = spark.range(4).repartition(4).selectExpr("CASE WHEN id = 3 THEN raise_error('stopped') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped"):
        publish(failing, at)
    assert not os.path.exists(at)  # what the stopped job left is hidden from readers
    assert publish(spark.range(3), at) and not publish(spark.range(9), at)
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).select("id").collect()) == [0, 1, 2]


def test_a_stopped_first_job_neither_stops_the_second_nor_changes_its_rows(spark, tmp_path, monkeypatch):
    """The first paid-orders job dies in its second micro-batch, the second job runs, then both go on."""
    from frames import diff
    from keyflow.plans import oracle_sql
    from keyflow.streaming import pipelines, runner
    from keyflow.streaming.runner import folder_stream, run_available, topic_stream
    from test_streaming import SOURCE, _split, _write

    base, inter, out, source = str(tmp_path / "topics"), str(tmp_path / "discounted"), str(tmp_path / "paid"), scale_dir(SOURCE)
    _write(_split("user_orders", 3), os.path.join(base, "user_orders.parquet"), 0, 3)

    def first():
        run_available(pipelines.discounted_orders_job(
            spark, topic_stream(spark, base, "user_orders", 1), topic_stream(spark, source, "profile_changes"), source, str(tmp_path / "ck1"), inter))

    def second():
        run_available(pipelines.paid_orders_job(
            folder_stream(spark, f"{inter}/batch=*", pipelines.DISCOUNTED_SCHEMA), topic_stream(spark, source, "payment_events"),
            str(tmp_path / "ck2"), out, grace="8 days"))

    def dying(df, path, fmt="parquet"):
        if "discounted/batch=1" in path:
            df = df.selectExpr("*", "raise_error('killed') AS x") if dying.first else df
        return publish(df, path, fmt)

    dying.first = True
    monkeypatch.setattr(runner, "publish", dying)
    with pytest.raises(Exception, match="killed"):
        first()
    second()
    dying.first = False
    first()
    second()
    problem = diff(spark.read.parquet(out), source, oracle_sql.PAID_ORDERS_SQL)
    assert not problem, problem


def test_the_discount_lookup_is_built_anew_only_for_new_discounts(spark, tmp_path, monkeypatch):
    from conftest import topic
    from keyflow.plans.orders import discount_table
    from keyflow.streaming import pipelines
    from keyflow.streaming.runner import run_available, topic_stream

    # Orders and discounts made up for the test: one order in each micro-batch.
    base, builds = str(tmp_path), []
    order = lambda i: ("u", '{"orderId":"o%d","userId":"u","products":[],"amount":100}' % i, 0, i, 1000 + i)
    add = lambda table, *rows: topic(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")
    monkeypatch.setattr(pipelines, "discount_table", lambda changes: builds.append(1) or discount_table(changes))
    add("profile_changes", ("u", "p", 0, 0, 0))
    add("discount_changes", ("p", '{"profile":"p","amount":1}', 0, 0, 0))

    def process_all(query):
        query.processAllAvailable()
        return sorted((r.order_id, r.amount) for r in spark.read.parquet(f"{base}/out").collect())

    add("user_orders", order(0))
    query = pipelines.discounted_orders_job(
        spark, topic_stream(spark, base, "user_orders"), topic_stream(spark, base, "profile_changes"), base, f"{base}/ck", f"{base}/out",
        live_discounts=True, every="100 milliseconds")
    try:
        process_all(query)
        add("user_orders", order(1))
        assert process_all(query) == [("o0", 99.0), ("o1", 99.0)] and len(builds) == 1
        add("discount_changes", ("p", '{"profile":"p","amount":5}', 0, 1, 0))
        add("user_orders", order(2))
        assert process_all(query) == [("o0", 99.0), ("o1", 99.0), ("o2", 95.0)] and len(builds) == 2
    finally:
        query.stop()
