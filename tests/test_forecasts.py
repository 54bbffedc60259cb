"""Hourly forecasts: cycles found in made-up series, a plain regression, held-out accuracy, odd candles."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from candlewick.operators import candles, forecasts
from candlewick.plans import jobs
from candlewick.session import new_work_dir
from candlewick.sources.tables import CANDLE_LOG, read_table

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "symbol string, window_start timestamp, close_price double"


def at(minute: int) -> dt.datetime:
    return T + dt.timedelta(minutes=minute)


def forecast(spark, rows, start=None):
    df = jobs.forecast_hourly_closes(spark, spark.createDataFrame(rows, SCHEMA), new_work_dir(spark, "cycles"), start)
    return {(r["symbol"], r["hour"].replace(tzinfo=dt.timezone.utc)): r for r in df.collect()}


def made_up(symbol: str, days: int, seed: int):
    """Prices with a daily and an hourly cycle and a slow random walk."""
    rng, level = random.Random(seed), 0.0
    for minute in range(days * 1440):
        level += rng.gauss(0, 1e-4)
        if rng.random() < 0.5:
            wave = 0.04 * math.sin(2 * math.pi * minute / 1440 + seed) + 0.02 * math.cos(2 * math.pi * minute / 60 + seed)
            yield symbol, at(minute), 10 * math.exp(level + wave)


def test_cycles_equal_plain_regression(spark):
    rows = [r for i, s in enumerate("AB") for r in made_up(s, 3, i)]
    model = {r["symbol"]: r for r in forecasts.learn_cycles(forecasts.hourly_closes(spark.createDataFrame(rows, SCHEMA))).collect()}

    def parts(symbol):
        last = {}
        for s, t, close in rows:
            if s == symbol:
                last[(t - T) // dt.timedelta(hours=1)] = ((t - T).total_seconds() / 60, math.log(close))
        minutes, closes = np.array([last[h] for h in sorted(last)]).T
        phases = np.column_stack([f(2 * np.pi * minutes / p) for p in (1440, 60) for f in (np.cos, np.sin)])
        moved, weight = np.diff(phases, axis=0), 1 / (1 + np.diff(minutes) / 60)
        return moved.T @ (moved * weight[:, None]), moved.T @ (np.diff(closes) * weight), (minutes % 60).mean()

    sums = {s: parts(s) for s in "AB"}
    prior = 0.3 * np.eye(4)
    together = np.linalg.solve(sums["A"][0] + sums["B"][0] + prior, sums["A"][1] + sums["B"][1])
    assert np.allclose(model[None]["cycles"], together)
    for s, (products, moments, minute) in sums.items():
        assert np.allclose(model[s]["cycles"], np.linalg.solve(products + prior, moments + prior @ together))
        assert model[s]["close_minute"] == pytest.approx(minute)


def test_rows_and_known_closes(spark):
    rows = [("A", at(10), 2.0), ("A", at(1500), 3.0), ("A", at(1510), 4.0), ("A", at(1630), 5.0), ("B", at(1570), 7.0), ("C", at(1445), math.nan)]
    got = forecast(spark, rows)
    day = 24
    want = {("A", day): (2.0, None), ("A", day + 1): (2.0, 4.0), ("A", day + 2): (4.0, None), ("A", day + 3): (4.0, 5.0),
            ("A", day + 4): (5.0, None), ("B", day + 3): (7.0, None), ("B", day + 4): (7.0, None)}
    assert {k: (r["last_close"], r["actual_close"]) for k, r in got.items()} == {(s, at(60 * h)): v for (s, h), v in want.items()}


def test_later_candles_change_nothing(spark):
    rows = [r for i, s in enumerate("AB") for r in made_up(s, 4, i)]
    start, cut = at(3 * 1440), at(3 * 1440 + 600)
    full = forecast(spark, rows, start)
    known = forecast(spark, [r if r[1] < cut else (r[0], r[1], r[2] * 1.7) for r in rows], start)
    upto = [k for k in full if k[1] <= cut]
    assert len(upto) == 22 and all(full[k]["forecast"] == known[k]["forecast"] for k in upto)


def test_forecasts_beat_the_last_close(spark, sf001):
    made = forecast(spark, [r for i in range(5) for r in made_up(str(i), 6, i)]).values()
    final = candles.final_candles(read_table(spark, sf001, CANDLE_LOG))
    real = jobs.forecast_hourly_closes(spark, final, new_work_dir(spark, "cycles")).collect()
    for rows, most in ((made, 0.5), (real, 0.85)):
        known = [r for r in rows if r["actual_close"] is not None]
        error = {c: sum(abs(math.log(r[c] / r["actual_close"])) for r in known) for c in ("forecast", "last_close")}
        assert len(known) > 100 and error["forecast"] < most * error["last_close"]


def test_odd_candles(spark):
    assert forecast(spark, []) == {}
    # The least and the largest doubles, a single candle, repeated rows, no history before the start.
    rows = [("A", at(60 * h + h % 7), (5e-324, 1.7e308)[h % 2]) for h in range(50)] + [("B", at(2900), 1.0)] * 2
    got = forecast(spark, rows)
    assert {s for s, _ in got} == {"A", "B"} and all(0 < r["forecast"] < math.inf for r in got.values())
    assert all(r["forecast"] == r["last_close"] for r in forecast(spark, rows[:5]).values())
