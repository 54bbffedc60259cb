"""Candle laws on generated ticks, against a brute-force candle builder."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators import analysis, candles

T0 = 1738540800000  # 2025-02-03 00:00:00 UTC in epoch milliseconds

ticks_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", " A", ""]),
        st.one_of(st.floats(min_value=-5, max_value=5, allow_nan=False), st.just(float("nan")), st.just(1.0)),
        st.integers(min_value=-200_000, max_value=400_000),
    ),
    min_size=1,
    max_size=60,
)


def _brute(rows, size_ms):
    def key(p):  # Spark orders NaN above every number
        return (1, 0.0) if math.isnan(p) else (0, p)

    groups = defaultdict(list)
    for sym, price, t in rows:
        groups[(sym, (T0 + t) - (T0 + t) % size_ms)].append((T0 + t, price))
    out = {}
    for k, g in groups.items():
        ordered = sorted(g, key=lambda x: (x[0], key(x[1])))
        prices = [p for _, p in g]
        out[k] = (ordered[0][1], max(prices, key=key), min(prices, key=key), ordered[-1][1], len(g))
    return out


def _df(spark, rows, parts):
    data = [(s, p, T0 + t) for s, p, t in rows]
    df = spark.createDataFrame(data, "symbol string, price double, event_time bigint")
    return df.selectExpr("*", "timestamp_millis(event_time) AS event_timestamp").repartition(parts)


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks_strategy, parts=st.integers(min_value=1, max_value=5))
def test_ohlc_matches_brute_force_whatever_the_partitioning(spark, rows, parts):
    expected = _brute(rows, 60_000)
    got = candles.ohlc(_df(spark, rows, parts), "1 minute").collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["symbol"], int(r["window_start"].timestamp() * 1000))]
        actual = (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["trade_count"])
        assert all(_same(x, y) for x, y in zip(actual, e)), (actual, e)
        if not any(math.isnan(x) for x in actual[:4]):
            assert r["low_price"] <= min(r["open_price"], r["close_price"])
            assert r["high_price"] >= max(r["open_price"], r["close_price"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks_strategy)
def test_previous_tick_matches_a_sorted_scan(spark, rows):
    def key(p):
        return (1, 0.0) if math.isnan(p) else (0, p)

    df = _df(spark, rows, 3)
    got = sorted(
        (r["symbol"], r["event_time"], r["prev_event_time"] if r["prev_event_time"] is not None else -1)
        for r in analysis.with_previous_tick(df).collect()
    )
    expected = []
    by_symbol = defaultdict(list)
    for s, p, t in rows:
        by_symbol[s].append((T0 + t, p))
    for s, ticks in by_symbol.items():
        ordered = sorted(ticks, key=lambda x: (x[0], key(x[1])))
        for i, (t, _) in enumerate(ordered):
            expected.append((s, t, ordered[i - 1][0] if i else -1))
    assert got == sorted(expected)


def test_rollup_of_minutes_equals_hourly_candles(spark):
    rows = [("A", float(i % 7), i * 13_000) for i in range(600)] + [("B", 2.0, 5)]
    df = _df(spark, rows, 4)
    minute = candles.ohlc(df, "1 minute")
    rolled = {(r["symbol"], r["window_start"]): r for r in candles.rollup(minute, "1 hour").collect()}
    hourly = {(r["symbol"], r["window_start"]): r for r in candles.ohlc(df, "1 hour").collect()}
    assert rolled.keys() == hourly.keys()
    for k, h in hourly.items():
        r = rolled[k]
        assert (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["trade_count"]) == (
            h["open_price"], h["high_price"], h["low_price"], h["close_price"], h["trade_count"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    minutes=st.lists(st.integers(min_value=0, max_value=8 * 1440), min_size=1, max_size=40, unique=True),
    symbols=st.lists(st.sampled_from(["A", "B"]), min_size=40, max_size=40),
)
def test_moving_close_crosses_day_boundaries(spark, minutes, symbols):
    import datetime as dt

    start = dt.datetime(2025, 2, 3)
    rows = [(symbols[i], start + dt.timedelta(minutes=m), float(m % 11)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, close_price double")
    got = {(r["symbol"], r["window_start"]): (r["ma_close"], r["candles_used"])
           for r in candles.moving_close(df, 5).collect()}
    for sym in {"A", "B"}:
        series = sorted((w, c) for s, w, c in rows if s == sym)
        for i, (w, _) in enumerate(series):
            window = [c for _, c in series[max(0, i - 4): i + 1]]
            ma, used = got[(sym, w)]
            assert used == len(window)
            assert math.isclose(ma, sum(window) / len(window))
