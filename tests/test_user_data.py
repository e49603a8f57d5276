"""Erasure of deleted users, field reports and discount replays on small archives made up for the tests."""

from __future__ import annotations

import json

from conftest import scale_dir, topic, ts
from keyflow.plans.erasure import ERASURE_TABLES, erase_deleted_users
from keyflow.plans.fields import object_shapes, topic_fields
from keyflow.plans.orders import payment_rows
from keyflow.plans.recommendations import product_recommendations
from keyflow.plans.replay import replay_discount_errors
from keyflow.sources.topics import read_topic


def _archives(spark, folder, rows):
    for table in ERASURE_TABLES:
        topic(spark, rows.get(table, []), table).write.parquet(f"{folder}/{table}.parquet")


def test_erasure_follows_orders_and_member_ids_and_keeps_tombstones(spark, tmp_path):
    order = lambda order_id, user: json.dumps({"orderId": order_id, "userId": user, "products": [], "amount": 1})
    _archives(spark, tmp_path / "in", {
        "member_changes": [
            ('"ann"', '{"userId":"17","name":"Ann","age":30}', 0, 1, 0),
            ('"ann"', None, 0, 2, 0),
            ('"bob"', None, 0, 3, 0),
            ('"bob"', "{cut off", 0, 4, 0),  # not a tombstone, so Bob stays
            (None, '{"userId":"17"}', 0, 5, 0),
            (None, '{"userId":"18"}', 0, 6, 0),
        ],
        "user_orders": [
            ("ann", order("o1", "ann"), 0, 1, 0),
            ("ann", order("o1", "ann"), 0, 1, 0),
            ("bob", order("o2", "bob"), 0, 2, 0),
            (None, '{"userId":"eve","userId":"ann"}', 0, 3, 0),
            ("Ann", order("o3", "Ann"), 0, 4, 0),
            ("ann", "{cut off", 0, 5, 0),
            ("bob", '{"userId":17}', 0, 6, 0),
        ],
        "payment_events": [
            ("o1", '{"orderId":"?","status":"PAID"}', 0, 1, 0),
            ("?", '{"orderId":"o1","status":"PAID"}', 0, 2, 0),
            ("?", '{"orderId":"o1"}', 0, 3, 0),  # undecodable, and its key names no order
            ("o2", '{"orderId":"o2","status":"PAID"}', 0, 4, 0),
            ("o1", None, 0, 5, 0),
        ],
    })
    erased = erase_deleted_users(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, erased.collect())) == [
        ("member_changes", 0, 1), ("member_changes", 0, 5), ("payment_events", 0, 1), ("payment_events", 0, 2),
        ("user_orders", 0, 1), ("user_orders", 0, 3), ("user_orders", 0, 5)]
    assert sorted(r.offset for r in read_topic(spark, str(tmp_path / "out"), "user_orders").collect()) == [2, 4, 6]


def test_erasing_again_erases_nothing_and_other_rows_stay(spark, tmp_path):
    base, out = scale_dir("sf0.001"), str(tmp_path / "out")
    erased = erase_deleted_users(spark, base, out)
    assert erased.count() > 0
    for table in ERASURE_TABLES:
        ids = erased.where(f"table_name = '{table}'").drop("table_name")
        expected = read_topic(spark, base, table).join(ids, ["partition", "offset"], "left_anti")
        cleaned = read_topic(spark, out, table).select(*expected.columns)
        assert cleaned.exceptAll(expected).isEmpty() and expected.exceptAll(cleaned).isEmpty()
    assert erase_deleted_users(spark, out, str(tmp_path / "again")).isEmpty()


def test_fields_are_told_by_name_and_type(spark):
    values = ['{"a":1,"b":"25"}', ' {"b" : "x", "a" : 25.0}\n', '{"a":null}', '{"a":1,"a":"last"}', '{"A":[],"a":{"x":true}}', "{}",
              '{"a":1} {"a":2}', '{"a":1},{"b":1}', "[1]", '"a"', '{"a":', "", None, "{'a':1}", '{"a":NaN}']
    raw = topic(spark, [("k", v, 0, i, i) for i, v in enumerate(values)] + [("k", values[0], 0, 0, 0)])
    got = {(r.field, r.json_type): (r.records, r.objects, r.first_ts, r.last_ts) for r in topic_fields(object_shapes(raw, "t")).collect()}
    at = lambda ms: ts(ms).replace(tzinfo=None)
    assert got == {
        ("a", "number"): (2, 6, at(0), at(1)), ("b", "string"): (2, 6, at(0), at(1)), ("a", "null"): (1, 6, at(2), at(2)),
        ("a", "string"): (1, 6, at(3), at(3)), ("A", "array"): (1, 6, at(4), at(4)), ("a", "object"): (1, 6, at(4), at(4))}


def test_telling_fields_parses_each_value_once(spark):
    plan = object_shapes(topic(spark, [("k", '{"a":1}', 0, 0, 0)]), "t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("schemaOfVariant(") == 1


def test_replay_errors_need_a_discount_newer_than_the_order(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", "ann", profile, ts(at), 0, i) for i, (profile, at) in enumerate([("gold", 100), ("gold", 300), ("lead", 100), ("none", 100)])],
        "order_id string, user_key string, profile string, ts timestamp, partition int, offset bigint")
    discount = lambda amount: json.dumps({"profile": "p", "amount": amount})
    payments = payment_rows(topic(spark, [(f"o{i}", json.dumps({"orderId": f"o{i}", "status": "PAID"}), 0, 10 * i + j, 500 + j)
                                          for i in range(4) for j in range(2)]))
    old = [("gold", discount(5), 0, 1, 50), ("lead", discount(None), 0, 2, 50), ("lead", discount(None), 0, 3, 60)]
    assert replay_discount_errors(orders, topic(spark, old), payments).isEmpty()

    # A higher offset with an earlier time was in force from then on; a deleted discount is null.
    new = old + [("gold", discount(7), 0, 4, 200), ("lead", None, 0, 5, 900), ("gold", discount(6), 0, 6, 250)]
    rows = replay_discount_errors(orders, topic(spark, new), payments).collect()
    got = {r.order_id: (r.replay_discount, str(r.true_discount), r.overcharge) for r in rows}
    assert got == {"o0": (6.0, "5.0", -1.0), "o2": (None, "nan", None)} and len(rows) == 2


def test_recommendations_follow_what_is_ordered_together(spark):
    lists = [("ann", ["tea", "cup"]), ("bob", ["tea", "cup", "cup"]), ("cat", ["tea"]), ("dan", ["nail"]), (None, ["tea", "pot"]), ("eve", [])]
    orders = spark.createDataFrame([(u, 0, i, p) for i, (u, p) in enumerate(lists)], "user_key string, partition int, offset bigint, products array<string>")
    got = [tuple(r) for r in product_recommendations(orders).orderBy("user_key", "rank").collect()]
    # Cups share two of four tea orders, the pot one.
    cup, pot = round(2 / (4 * 2) ** 0.5, 9), round(1 / 4 ** 0.5, 9)
    assert got == [("ann", "pot", pot, 1), ("bob", "pot", pot, 1), ("cat", "cup", cup, 1), ("cat", "pot", pot, 2)]
    assert [r.product for r in product_recommendations(orders, per_user=1).where("user_key = 'cat'").collect()] == ["cup"]
    assert product_recommendations(orders.limit(0)).isEmpty()
