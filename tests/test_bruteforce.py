"""Queries without DuckDB SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import bisect
import json
import math
import os
from collections import Counter, defaultdict

import re

import pyarrow.parquet as pq
import pytest

from candlewick.plans import batch

MIN_MS, MAX_MS = -62135596800000, 253402300799999


def _pairs(kv):
    return dict(kv)  # a repeated key keeps its last value


def _clean(text):
    """The cleaning rule in plain Python: (symbol, price, event_time) or None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_float=lambda s: ("float", s),
                         parse_int=lambda s: ("int", s), parse_constant=lambda s: ("const", s))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    s, p, t = obj.get("symbol"), obj.get("price"), obj.get("eventTime")
    if isinstance(s, str):
        sym = s
    elif isinstance(s, tuple) and s[0] in ("int", "float"):
        sym = s[1]
    else:
        return None
    if isinstance(p, tuple) and p[0] in ("int", "float"):
        price = float(p[1])
    elif isinstance(p, str):
        if not (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", p) or p == "NaN"):
            return None
        price = float(p)
    else:
        return None
    if isinstance(t, tuple) and t[0] == "int":
        et = int(t[1])
    elif isinstance(t, str):
        if not re.fullmatch(r"[0-9]+(\.[0-9]*)?", t):
            return None
        et = int(t.split(".")[0])
    else:
        return None
    if not (MIN_MS <= et <= MAX_MS):
        return None
    return sym, price, et


@pytest.fixture(scope="module")
def messages(sf001):
    return pq.read_table(os.path.join(sf001, "tick_messages.parquet")).to_pylist()


def _text(v):
    return None if v is None else bytes(v).decode("utf-8", errors="replace")


def test_clean_count_matches_python(spark, sf001, messages):
    expected = sum(1 for m in messages if _clean(_text(m["value"])) is not None)
    assert batch.clean_tick_messages(spark, sf001).count() == expected


def test_late_tick_audit_matches_a_sequential_scan(spark, sf001, messages):
    expected = Counter()
    bound = None
    for m in messages:
        tick = _clean(_text(m["value"]))
        if tick is None:
            continue
        et = tick[2]
        if bound is not None:
            window_end = et - (et % 60000) + 60000
            if window_end <= bound - 120000:
                expected[(m["partition"], m["offset"])] += 1
        bound = et if bound is None else max(bound, et)
    got = Counter((r["partition"], r["offset"]) for r in batch.late_tick_audit(spark, sf001).collect())
    assert got == expected


def test_extract_fields_numbers_and_texts(spark, sf001, messages):
    got = batch.extract_message_fields(spark, sf001).collect()
    assert len(got) == len(messages)
    by_key = defaultdict(list)
    for r in got:
        by_key[(r["partition"], r["offset"])].append(r)
    for m in messages:
        text = _text(m["value"])
        try:
            obj = json.loads(text, object_pairs_hook=_pairs) if text else None
        except ValueError:
            obj = None
        rows = by_key[(m["partition"], m["offset"])]
        if not isinstance(obj, dict):
            continue
        want = obj.get("price")
        if isinstance(want, (int, float)) and not isinstance(want, bool):
            assert any(r["price"] is not None and math.isclose(float(r["price"]), want) for r in rows)


def test_heavy_keys_are_exact(spark, sf001, messages):
    keys = Counter(_text(m["key"]) for m in messages if m["key"] is not None)
    n = sum(keys.values())
    got = {r["key_text"]: r["est_messages"] for r in batch.approx_top_symbols(spark, sf001).collect()}
    assert got == {k: c for k, c in keys.items() if c >= 0.01 * n}


def test_price_percentiles_within_one_percent_of_rank(spark, sf001):
    ticks = pq.read_table(os.path.join(sf001, "price_ticks.parquet")).to_pylist()
    groups = defaultdict(list)
    for t in ticks:
        if not math.isnan(t["price"]):
            groups[(t["symbol"], t["event_timestamp"].date())].append(t["price"])
    for r in batch.approx_price_quantiles(spark, sf001).collect():
        prices = sorted(groups[(r["symbol"], r["day"])])
        assert r["ticks"] == len(prices)
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            lo, hi = bisect.bisect_left(prices, v), bisect.bisect_right(prices, v)
            target = q * len(prices)
            assert lo - 0.01 * len(prices) - 1 <= target <= hi + 0.01 * len(prices) + 1


def test_distinct_symbols_within_five_percent(spark, sf001):
    ticks = pq.read_table(os.path.join(sf001, "price_ticks.parquet")).to_pylist()
    hours = defaultdict(set)
    rows = Counter()
    for t in ticks:
        h = t["event_timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        hours[h].add(t["symbol"])
        rows[h] += 1
    got = batch.approx_distinct_symbols(spark, sf001).collect()
    assert len(got) == len(hours)
    for r in got:
        assert r["rows"] == rows[r["hour"]]
        assert abs(r["symbols"] - len(hours[r["hour"]])) <= 0.05 * len(hours[r["hour"]])


def test_delay_percentiles_within_one_percent_of_rank(spark, sf001, messages):
    delays = defaultdict(list)
    for m in messages:
        tick = _clean(_text(m["value"]))
        if tick is None:
            continue
        ts = m["timestamp"]
        broker_ms = (int(ts.timestamp()) * 1000) + ts.microsecond // 1000
        delays[ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(broker_ms - tick[2])
    got = batch.ingest_delay_quantiles(spark, sf001).collect()
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[r["hour"]])
        assert r["ticks"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * len(values) - 1 <= q * len(values) <= hi + 0.01 * len(values) + 1
