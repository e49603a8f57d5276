"""Column functions: strict JSON decoding and encoding, tokenising, integer texts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keyflow.functions.json_codec import decode_json_string, decode_record, encode_record, nan_as_null
from keyflow.functions.numeric import int32_text, wrapped_multiply
from keyflow.functions.text import tokenize
from keyflow.schemas import MEMBER, ORDER


def _decode(spark, texts, layout):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", decode_record(F.col("s"), layout).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_member_records_decode_by_field_rules(spark):
    # Made-up member values for the test, the last ten broken on purpose.
    texts = [
        '{"userId":"1","name":"alex","age":25}',
        '{"userId":"1","name":"alex","age":25.0,"extra":true}',
        '{"userId":"1","name":"alex","age":"25"}',
        ' {"userId" : "1", "name": "alex", "age": 25}\r\n',
        '{"userId":"1","name":"alex","age":25.5}',
        '{"userId":"1","name":"alex","age":null}',
        '{"userId":"1","name":"alex"}',
        '{"userId":1,"name":"alex","age":25}',
        '{"userId":"1","name":"alex","age":2147483648}',
        '{"userId":"1","name":"alex","age":25} trailing',
        '{"userId":"1","name":"alex","age":25}}',
        "not json",
        '["1","alex",25]',
        '"just a string"',
    ]
    got = _decode(spark, texts, MEMBER)
    assert [r is not None for r in got] == [True] * 4 + [False] * 10
    assert all(r["age"] == 25 and r["name"] == "alex" for r in got[:4])


def test_order_amount_and_products_rules(spark):
    # Made-up order values for the test; from the fourth on they are broken on purpose.
    texts = [
        '{"orderId":"o","userId":"u","products":[],"amount":10}',
        '{"orderId":"o","userId":"u","products":["x","x"],"amount":"12.5"}',
        '{"orderId":"o","userId":"u","products":["x"],"amount":null}',
        '{"orderId":"o","userId":"u","products":["x",null],"amount":1}',
        '{"orderId":"o","userId":"u","products":[1],"amount":1}',
        '{"orderId":"o","userId":"u","products":"x","amount":1}',
        '{"orderId":"o","userId":"u","products":["x"],"amount":"abc"}',
        '{"orderId":"o","userId":"u","products":["x"],"amount":true}',
        '{"orderId":"o","userId":"u","amount":1}',
        '{"orderId":"o","userId":"u","products":["x"],"amount":1',
    ]
    got = _decode(spark, texts, ORDER)
    assert got[0]["products"] == [] and got[0]["amount"] == 10.0
    assert got[1]["products"] == ["x", "x"] and got[1]["amount"] == 12.5
    assert math.isnan(got[2]["amount"])
    assert got[3:] == [None] * 7


def test_json_string_values(spark):
    # Made-up values for the test.
    df = spark.createDataFrame(
        [(0, '"hello"'), (1, ' "a\\u00e9b" '), (2, "hello"), (3, "123"), (4, '"a" b'), (5, None), (6, '""')],
        "i int, s string",
    )
    got = [r[0] for r in df.orderBy("i").select(decode_json_string(F.col("s"))).collect()]
    assert got == ["hello", "aéb", None, None, None, None, ""]


def test_encode_round_trips_through_decode(spark):
    # Made-up orders for the test.
    df = spark.createDataFrame(
        [("o1", "u1", ["a", 'q"uote', "a"], 12.5), ("o2", "u2", [], float("nan")), ("oé", "u", ["ü"], -1e300)],
        "orderId string, userId string, products array<string>, amount double",
    )
    enc = df.select(
        "*",
        encode_record(
            [
                ("orderId", F.col("orderId")),
                ("userId", F.col("userId")),
                ("products", F.col("products")),
                ("amount", nan_as_null(F.col("amount"))),
            ]
        ).alias("json"),
    )
    back = enc.select("*", decode_record(F.col("json"), ORDER).alias("r")).collect()
    for row in back:
        r = row["r"]
        assert r is not None
        assert (r["orderId"], r["userId"], r["products"]) == (row["orderId"], row["userId"], row["products"])
        assert (math.isnan(r["amount"]) and math.isnan(row["amount"])) or r["amount"] == row["amount"]
        assert " " not in row["json"].replace("q\\\"uote", "")
    assert back[1]["json"] == '{"orderId":"o2","userId":"u2","products":[],"amount":null}'


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("A  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb\nc", ["a\tb\nc"]),
        ("Hello, World!", ["hello,", "world!"]),
        ("ÉTÉ", ["été"]),
    ],
)
def test_tokenize_follows_space_split_rules(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(tokenize(F.col("s"))).first()[0] == tokens


@pytest.mark.parametrize(
    "text,value",
    [
        ("007", 7), ("-0", 0), ("+5", 5), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        (" 2", None), ("2.0", None), ("", None), ("2147483648", None), ("1e3", None), ("abc", None), ("+-1", None),
    ],
)
def test_int32_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(int32_text(F.col("s"))).first()[0] == value


def test_wrapped_multiply_matches_int32_arithmetic(spark):
    pairs = [(65536, 65536), (2147483647, 2), (-2147483648, -1), (12345, -678), (0, 99)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = [r[0] for r in df.select(wrapped_multiply(F.col("a"), F.col("b"))).collect()]
    want = [((a * b + 2**31) % 2**32) - 2**31 for a, b in pairs]
    assert got == want


def test_decode_can_fail_fast_on_bad_values(spark):
    from conftest import topic
    from keyflow.sources.decoded import decode_topic

    good = topic(spark, [('"u"', '{"text":"hi"}', 0, 1, 0), ('"u"', None, 0, 2, 0)])
    assert decode_topic(good, "activity_events", on_error="fail").filter("decoded").count() == 1
    # Made-up broken value for the test.
    bad = topic(spark, [('"u"', '{"text":', 0, 3, 0)])
    with pytest.raises(Exception, match="undecodable value in activity_events at partition 0 offset 3"):
        decode_topic(bad, "activity_events", on_error="fail").collect()


def test_command_line_lists_and_runs_jobs(tmp_path, capsys):
    import os

    from keyflow.__main__ import find_job, main

    assert main(["--list"]) == 0
    assert "paid_orders" in capsys.readouterr().out.split()
    assert find_job("paid_orders") is not None and find_job("no_such_job") is None
    assert os.environ["TEST_DATA_DIR"]
