"""Small end-to-end examples of the jobs' rules."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import topic
from keyflow.functions.json_codec import decode_record, encode_record
from keyflow.functions.numeric import int32_text
from keyflow.functions.text import tokenize
from keyflow.operators.running import running_product
from keyflow.plans.factors import factor_rows, valid_factors
from keyflow.plans.health import topic_health
from keyflow.plans.lines import keyed_messages, log_lines
from keyflow.plans.notes import describe_orders, member_versions, order_note_rows, pair_notes, paid_note_rows
from keyflow.plans.words import chat_lines, count_words


def test_word_count_folds_case_and_keeps_punctuation(spark):
    # Chat lines made up for the test.
    lines = topic(spark, [('"m1"', '"Rain again, rain tonight"', 0, 4, 0), ('"m2"', '"No rain  here"', 1, 9, 5)])
    counts = {r["word"]: r["count"] for r in count_words(chat_lines(lines)).collect()}
    assert counts == {"rain": 3, "again,": 1, "tonight": 1, "no": 1, "": 1, "here": 1}


def test_order_descriptions_use_the_member_known_at_order_time(spark):
    # Members and orders made up for the test: the member is renamed between two orders.
    members = topic(spark, [
        ('"kim"', '{"userId":"77","name":"Kim A","age":52}', 2, 10, 0),
        ('"kim"', '{"userId":"77","name":"Kim B","age":53}', 2, 11, 500),
    ])
    notes = topic(spark, [('"kim"', '{"orderId":"z9","text":"lamp"}', 1, 3, 499), ('"kim"', '{"orderId":"z10","text":"desk"}', 1, 4, 500),
                          ('"lee"', '{"orderId":"z11","text":"rug"}', 1, 5, 600)])
    got = sorted(r["line"] for r in describe_orders(order_note_rows(notes), member_versions(members)).collect())
    assert got == ["UserId: '77'. OrderId: 'z10'. Ordered 'desk'. user name: 'Kim B', age: '53'",
                   "UserId: '77'. OrderId: 'z9'. Ordered 'lamp'. user name: 'Kim A', age: '52'"]


def test_notes_pair_up_to_ten_seconds_apart(spark):
    # Orders and payments made up for the test.
    notes = topic(spark, [('"kim"', '{"orderId":"z9","text":"lamp"}', 0, 1, 20_000)])
    paid = topic(spark, [('"kim"', f'{{"paidId":"p{i}","text":"x"}}', 0, i, ms) for i, ms in enumerate([9_999, 10_000, 30_000, 30_001])])
    got = sorted(r["line"] for r in pair_notes(order_note_rows(notes), paid_note_rows(paid)).collect())
    assert got == ["z9 : p1", "z9 : p2"]


def test_running_product_skips_texts_that_are_not_integers(spark):
    texts = ["-4", "2\\n", "7", "1.5", "+3"]
    factors = topic(spark, [('"acc"', f'"{v}"', 3, i, i) for i, v in enumerate(texts)])
    rows = running_product(valid_factors(factor_rows(factors)), "account", "value").orderBy("offset").collect()
    assert [r["product"] for r in rows] == [-4, -28, -84]


def test_numbers_followed_by_a_line_break_are_rejected(spark):
    ends = ["", "\n", "\r", "\r\n"]
    texts = spark.createDataFrame([(i, f"25{e}") for i, e in enumerate(ends)], "i int, s string")
    assert [r[0] for r in texts.orderBy("i").select(int32_text(F.col("s"))).collect()] == [25, None, None, None]
    values = spark.createDataFrame([(i, json.dumps({"a": f"25{e}", "b": f"2.5{e}"})) for i, e in enumerate(ends)], "i int, s string")
    for field in (("a", "int"), ("b", "double")):
        got = [r[0] for r in values.orderBy("i").select(decode_record("s", [field])).collect()]
        assert got[0] is not None and got[1:] == [None, None, None]


def test_infinite_amounts_survive_json(spark):
    fields = [("orderId", "string"), ("amount", "double")]
    rows = [('"amount":"Infinity"', float("inf")), ("Infinity", float("-inf")), ("x", 1.5)]
    df = spark.createDataFrame(rows, "orderId string, amount double")
    text = encode_record([(n, F.col(n)) for n, _ in fields], doubles=["amount"])
    assert sorted(tuple(r[0]) for r in df.select(text.alias("t")).select(decode_record("t", fields)).collect()) == sorted(rows)


def test_health_of_an_empty_archive_is_all_zero(spark):
    row = topic_health(topic(spark, []), "text_lines").first()
    assert tuple(row) == ("text_lines", 0, 0, 0, 0, 0, 0)


def test_keyed_lines_split_at_the_first_comma(spark):
    # File made up for the test: blank, without a comma, and with commas in the value.
    text = ["", "no comma here", 'k 1,{"orderId":"q,1","text":"a, b"}']
    df = spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(text)], "source_file string, line_no bigint, line string")
    assert [r["out"] for r in log_lines(keyed_messages(df)).collect()] == ["MessageId: k 1, Order(ID:q,1, Text:a, b)"]


def _java_split_lower(text: str) -> list[str]:
    """The split rules in plain Python: lower-case, split on spaces, drop trailing empties."""
    if text == "":
        return [""]
    parts = text.lower().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aB é\tÜx,", max_size=12), min_size=1, max_size=8))
def test_tokenize_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(tokenize(F.col("s"))).collect()]
    assert got == [_java_split_lower(t) for t in texts]
