"""Late records of a stream are kept apart, and the rest loses nothing in a join with a watermark."""

from __future__ import annotations

import os

from conftest import scale_dir
from keyflow.plans.notes import order_payment_pairs_query
from keyflow.sources.topics import RAW_SCHEMA
from keyflow.streaming import jobs
from keyflow.streaming.lateness import split_late_job
from keyflow.streaming.runner import folder_stream, run_available, topic_stream
from test_streaming import SOURCE, _split, _write


def test_joined_and_late_notes_account_for_every_record(spark, tmp_path):
    base, grace = str(tmp_path), "30 minutes"
    tables = ("order_notes", "paid_notes")
    for t in tables:
        _write(_split(t, 5, copies_last=10), os.path.join(base, f"{t}.parquet"), 0, 5)
        run_available(split_late_job(topic_stream(spark, base, t, 1), f"{base}/ck-{t}", f"{base}/on-time/{t}.parquet", f"{base}/late/{t}", grace, "timestamp"))
        late, on_time = spark.read.parquet(f"{base}/late/{t}"), spark.read.parquet(f"{base}/on-time/{t}.parquet")
        everything = spark.read.parquet(f"{base}/{t}.parquet")
        assert late.count() > 0 and late.count() + on_time.count() == everything.count()
        both = late.union(on_time).drop("batch")
        assert both.exceptAll(everything).isEmpty()

    stream = lambda t: folder_stream(spark, f"{base}/on-time/{t}.parquet/batch=*", RAW_SCHEMA)
    run_available(jobs.order_payment_pairs_job(stream("order_notes"), stream("paid_notes"), f"{base}/ck", f"{base}/pairs", grace=grace))
    pairs = spark.read.parquet(f"{base}/pairs")
    expected = order_payment_pairs_query(spark, f"{base}/on-time").select(*pairs.columns)
    assert expected.count() > 100 and pairs.exceptAll(expected).isEmpty() and expected.exceptAll(pairs).isEmpty()
    assert order_payment_pairs_query(spark, scale_dir(SOURCE)).count() > expected.count()
