"""Shared fixtures: one local Spark session and helpers to build topic rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from keyflow.session import RECOMMENDED_CONF
from keyflow.sources.topics import RAW_SCHEMA

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("keyflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.local.dir", str(scratch / "local"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def ts(ms: int) -> dt.datetime:
    """A UTC timestamp ``ms`` milliseconds after 2026-03-02."""
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def topic(spark, rows, name="t"):
    """Raw topic rows from (key text, value text, partition, offset, time in ms) tuples."""
    data = [
        (
            None if k is None else k.encode("utf-8"),
            None if v is None else v.encode("utf-8"),
            name,
            p,
            o,
            ts(ms),
        )
        for k, v, p, o, ms in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def scale_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)
