"""The cleaning rule on hand-made messages, one per edge case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions import json_fields as J
from candlewick.operators import cleaning

# Invented messages covering each way a value can be read or rejected.
CASES = [
    ('{"symbol":"A","price":1.5,"eventTime":1704067200123}', ("A", 1.5, 1704067200123)),
    ('{"symbol":"A","price":"1.5","eventTime":"1704067200123"}', ("A", 1.5, 1704067200123)),
    ('{"symbol":"A","price":2,"eventTime":1704067200123,"x":1}', ("A", 2.0, 1704067200123)),
    ('{"symbol":12,"price":1,"eventTime":1704067200123}', ("12", 1.0, 1704067200123)),
    ('{"symbol":"","price":1,"eventTime":1704067200123}', ("", 1.0, 1704067200123)),
    ('{"symbol":" a ","price":-1,"eventTime":1704067200123}', (" a ", -1.0, 1704067200123)),
    ('{"symbol":"A","price":"NaN","eventTime":1704067200123}', ("A", float("nan"), 1704067200123)),
    ('{"symbol":"A","price":1,"eventTime":"1704067200123.9"}', ("A", 1.0, 1704067200123)),
    ('{"symbol":"A","price":1,"eventTime":1704067200}', ("A", 1.0, 1704067200)),
    ('{"symbol":"A","symbol":"B","price":1,"eventTime":1704067200123}', ("B", 1.0, 1704067200123)),
    ('{ "eventTime": 1704067200123, "price": 4.609E+04, "symbol": "Ü" }', ("Ü", 46090.0, 1704067200123)),
    ('{"symbol":"A","price":1,"eventTime":1704067200123.0}', "bad_time"),
    ('{"symbol":"A","price":1,"eventTime":9223372036854775807}', "bad_time"),
    ('{"symbol":"A","price":"n/a","eventTime":1704067200123}', "bad_price"),
    ('{"symbol":"A","price":true,"eventTime":1704067200123}', "bad_price"),
    ('{"price":1,"eventTime":1704067200123}', "no_symbol"),
    ('{"symbol":null,"price":1,"eventTime":1704067200123}', "no_symbol"),
    ('{"symbol":"A","price":1,"eventTime":null}', "bad_time"),
    ('{"Symbol":"A","price":1,"eventTime":1704067200123}', "no_symbol"),
    ('{"symbol":"A","price":1,"eventTime":1704067200123', "not_json"),
    ('[{"symbol":"A","price":1,"eventTime":1704067200123}]', "not_json"),
    ("not json", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "offset bigint, value binary").selectExpr("0 AS partition", "*")


def test_clean_ticks_keep_and_drop(messages):
    got = {r["offset"]: r for r in cleaning.clean_ticks(messages, keep=["offset"]).collect()}
    for i, (_, expected) in enumerate(CASES):
        if isinstance(expected, str):
            assert i not in got, CASES[i]
            continue
        row = got[i]
        assert row["symbol"] == expected[0]
        if math.isnan(expected[1]):
            assert math.isnan(row["price"])
        else:
            assert row["price"] == expected[1]
        assert row["event_time"] == expected[2]


def test_every_message_is_kept_or_quarantined(messages):
    reasons = {r["offset"]: r["reason"] for r in cleaning.quarantine(messages).collect()}
    kept = {r["offset"] for r in cleaning.clean_ticks(messages, keep=["offset"]).collect()}
    assert not (set(reasons) & kept)
    assert set(reasons) | kept == set(range(len(CASES)))
    for i, (_, expected) in enumerate(CASES):
        if isinstance(expected, str):
            assert reasons[i] == expected, CASES[i]


def test_event_timestamp_keeps_milliseconds(messages):
    row = cleaning.clean_ticks(messages, keep=["offset"]).filter("offset = 0").first()
    assert row["event_timestamp"].microsecond == 123000


def test_extract_fields_texts(messages):
    got = {r["offset"]: r for r in cleaning.extract_fields(messages).collect()}
    assert (got[1]["symbol"], got[1]["price"], got[1]["event_time"]) == ("A", "1.5", "1704067200123")
    assert got[9]["symbol"] == "B"
    assert got[15]["symbol"] is None and got[15]["price"] == "1"
    assert all(got[i][c] is None for i in (19, 20, 21, 22, 23) for c in ("symbol", "price", "event_time"))


def test_one_json_parse_per_row(messages):
    plan = cleaning.clean_ticks(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_message_fields_are_each_looked_up_once(spark):
    """The plan names each field's path once, however many rules use the field."""
    messages = spark.createDataFrame([('{"symbol":"A","price":"1.5","eventTime":1}',)], "value string")
    plan = cleaning.clean_ticks(messages)._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"$[0].{name}") for name in ("symbol", "price", "eventTime")] == [1, 1, 1]


# Invented messages in or near the compact form, and whether they are read without a parse.
FORMS = [
    ('{"symbol":"A","price":1.50,"eventTime":1704067200123}', True),
    ('{"symbol":" Ü:,}{ ","price":0.30000000000000004,"eventTime":0}', False),  # too many digits
    ('{"symbol":" Ü:,}{ ","price":123456789012345.123456789012345,"eventTime":0}', True),
    ('{"symbol":"","price":0,"eventTime":999999999999999}', True),
    ('{"symbol":"A","price":-0.0,"eventTime":1}', False),
    ('{"symbol":"A","price":01,"eventTime":1}', False),
    ('{"symbol":"A","price":1.,"eventTime":1}', False),
    ('{"symbol":"A\\"","price":1,"eventTime":1}', False),
    ('{"symbol":"A\\u0042","price":1,"eventTime":1}', False),
    ('{"symbol":"A\t","price":1,"eventTime":1}', False),
    ('{"symbol":"A","price":1,"eventTime":1}\n', False),
    ('{"symbol":"A","price":1,"eventTime":1} ', False),
    ('{"symbol":"A","price":1,"eventTime":1}{}', False),
    ('{"symbol":"A","price":1,"eventTime":1,"price":2}', False),
    (None, False),
]


def test_compact_messages_read_as_the_parser_reads_them(spark, monkeypatch):
    texts = [text for text, _ in FORMS] + [text for text, _ in CASES]
    messages = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    found = {r[0]: r[1] for r in messages.select("id", J.is_compact_message(F.col("value"))).collect()}
    assert [found[i] for i in range(len(FORMS))] == [compact for _, compact in FORMS]

    def read():
        return {r["id"]: str(r) for r in cleaning.with_message_fields(messages).collect()}

    mixed = read()
    monkeypatch.setattr(J, "is_compact_message", lambda text: F.lit(False))
    assert mixed == read()
