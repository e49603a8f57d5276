"""A key holding a third of all rows is spread over many tasks, not left on one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import ts
from keyflow.operators.joins import as_of_join, interval_join
from keyflow.operators.running import running_product

HOUR = 3_600_000


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _events(n_hot: int, n_cold: int, hours: int):
    rnd = random.Random(1)
    rows = [("hot", rnd.randrange(hours * HOUR), o) for o in range(n_hot)]
    rows += [(f"k{rnd.randrange(500)}", rnd.randrange(hours * HOUR), n_hot + o) for o in range(n_cold)]
    return rows


def _tasks_of_hot_key(df, key_col):
    return df.filter(F.col(key_col) == "hot").select(F.spark_partition_id().alias("pid")).distinct().count()


def test_as_of_join_spreads_a_hot_key(no_coalescing):
    spark = no_coalescing
    events = _events(3000, 6000, 48)
    stream = spark.createDataFrame(
        [(k, ts(ms), 0, o) for k, ms, o in events], "k string, ts timestamp, partition int, offset long"
    )
    table = spark.createDataFrame(
        [(k, ts(ms), o, "v") for k, ms, o in events[::50]], "k string, ts timestamp, offset long, state string"
    )
    out = as_of_join(stream, table, "k", bucket_ms=HOUR)
    assert _tasks_of_hot_key(out, "k") >= 6


def test_interval_join_spreads_a_hot_key(no_coalescing):
    spark = no_coalescing
    events = _events(3000, 6000, 48)
    left = spark.createDataFrame([(k, ts(ms), o) for k, ms, o in events], "lk string, lts timestamp, lo long")
    right = spark.createDataFrame([(k, ts(ms + 1000), o) for k, ms, o in events], "rk string, rts timestamp, ro long")
    out = interval_join(left, right, "lk", "rk", "lts", "rts", 300_000)
    assert _tasks_of_hot_key(out, "lk") >= 6


def test_running_product_spreads_a_hot_key(no_coalescing):
    spark = no_coalescing
    rows = [("hot" if o % 3 == 0 else f"k{o % 97}", 0, o, 3) for o in range(30_000)]
    df = spark.createDataFrame(rows, "k string, partition int, offset long, v int")
    out = running_product(df, "k", "v", bucket_size=1000)
    assert _tasks_of_hot_key(out, "k") >= 6
