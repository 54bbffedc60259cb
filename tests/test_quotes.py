"""Quote response decoding, rejects and message encoding on hand-made responses."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from candlewick.operators import quotes

T = dt.datetime(2025, 2, 3, 0, 0, 1, 234567)
# Invented poller responses, one per check of the decoding rule.
RESPONSES = [
    (1, "AAA", 200, '{"symbol":"AAA","price":"50000.10000000"}', T, None),
    (2, "AAA", 429, '{"msg":"slow down"}', T, "http_error"),
    (3, "AAA", None, None, T, "http_error"),
    (4, "AAA", 200, "<html>", T, "malformed_json"),
    (5, "AAA", 200, "", T, "malformed_json"),
    (6, "AAA", 200, '{"price":"1.5"}', T, "bad_symbol"),
    (7, "AAA", 200, '{"symbol":7,"price":"1.5"}', T, "bad_symbol"),
    (8, "AAA", 200, '[1,2]', T, "bad_symbol"),
    (9, "AAA", 200, '{"symbol":"AAA","price":1.5}', T, "bad_price"),
    (10, "AAA", 200, '{"symbol":"AAA","price":"n/a"}', T, "bad_price"),
    (11, "AAA", 200, '{"symbol":"AAA","price":""}', T, "bad_price"),
    (12, "AAA", 204, ' { "symbol" : "bbb" , "price" : "-2.5", "extra": "x" } ', T, None),
    (13, "AAA", 200, '{"symbol":"AAA","price":"123456789012345678901.5"}', T, "bad_price"),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(
        [r[:5] for r in RESPONSES],
        "response_id bigint, requested_symbol string, status int, body string, fetched_at timestamp",
    )


def test_decode_and_rejects_partition_the_input(responses):
    ticks = {r["response_id"]: r for r in quotes.decode_quotes(responses).collect()}
    rejects = {r["response_id"]: r["error"] for r in quotes.quote_rejects(responses).collect()}
    for rid, *_, expected in RESPONSES:
        if expected is None:
            assert rid in ticks and rid not in rejects
        else:
            assert rejects[rid] == expected, rid
    assert ticks[1]["price"] == Decimal("50000.1")
    assert ticks[12]["symbol"] == "bbb" and ticks[12]["price"] == Decimal("-2.5")
    assert ticks[1]["event_time"] == int(T.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_encoded_messages_parse_back(responses):
    for row in quotes.encode_messages(quotes.decode_quotes(responses)).collect():
        body = json.loads(row["value"], parse_float=Decimal)
        assert set(body) == {"symbol", "price", "eventTime"}
        assert row["key"] == body["symbol"]
        assert isinstance(body["price"], Decimal) and isinstance(body["eventTime"], int)
