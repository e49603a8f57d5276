"""Physical plans: broadcasts where intended, no all-pairs joins, Python only where needed."""

from __future__ import annotations

import contextlib
import io
import re
from functools import cache

import pytest

from conftest import scale_dir
from keyflow.plans import changelogs, customers, events, factors, health, lines, notes, order_stream, orders, words

PLAN_MODULES = [orders, order_stream, words, changelogs, notes, events, factors, lines, health, customers]
ALL = {
    name[: -len("_query")]: getattr(mod, name)
    for mod in PLAN_MODULES
    for name in dir(mod)
    if name.endswith("_query")
}


@cache
def _plan_of(spark, name) -> str:
    """The plan of a query over the smallest tables, made once for all tests."""
    return _plan(ALL[name](spark, scale_dir("sf0.001")))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_all_pairs_joins(spark, name):
    plan = _plan_of(spark, name)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(ALL))
def test_python_runs_only_in_the_running_product(spark, name):
    plan = _plan_of(spark, name)
    uses_python = bool(re.search(r"MapInPandas|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython", plan))
    assert uses_python == (name in ("running_product",))


def test_discount_table_is_broadcast(spark):
    plan = _plan(orders.paid_orders_query(spark, scale_dir("sf0.001")))
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("name", sorted(ALL))
def test_decoding_is_not_repeated_inside_filters(spark, name):
    plan = _plan_of(spark, name)
    filters = [line for line in plan.splitlines() if line.startswith("Condition") and "parseJson" in line]
    assert filters == []


def test_orders_scan_reads_only_needed_columns(spark):
    plan = _plan(order_stream.user_order_counts_query(spark, scale_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("topic" not in s for s in schemas)
