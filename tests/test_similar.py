"""Similar price windows against every pair of windows, on small made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from candlewick.operators import similar

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("stretches,patterns,day", [(64, 512, 1440), (1, 2, 10)])
def test_matches_equal_brute_force(spark, monkeypatch, stretches, patterns, day):
    for name, value in (("STRETCHES", stretches), ("PATTERNS", patterns), ("DAY", day)):
        monkeypatch.setattr(similar, name, value)
    rng, length, k = random.Random(8), 6, 3
    series = {s: (rng.randint(0, 30), [rng.gauss(0, 1) * 10**i for _ in range(50)]) for i, s in enumerate("ABCDE")}
    series["B"][1][20] = math.nan
    series["C"][1][-9:] = [5.0] * 9  # no shape, so no pattern
    series["F"] = (0, [1.0, 2.0, 4.0])  # too short
    series["G"] = (45, [1.0, 3.0, 2.0, 5.0, 4.0, 9.0])
    rows = [(s, T + dt.timedelta(minutes=first + i), c) for s, (first, closes) in series.items() for i, c in enumerate(closes)]
    got: dict = {}
    df = similar.similar_windows(spark.createDataFrame(rows, "symbol string, window_start timestamp, close_price double"), length, k)
    for r in df.orderBy("symbol", "rank").collect():
        minutes = [round((t.replace(tzinfo=dt.timezone.utc) - T).total_seconds() / 60) for t in (r["pattern_start"], r["match_start"])]
        got.setdefault(r["symbol"], []).append((r["rank"], minutes[0], r["match_symbol"], minutes[1], round(r["correlation"], 9)))

    want = {}
    for s, (first, closes) in series.items():
        pattern, start = closes[-length:], first + len(closes) - length
        if len(pattern) < length or len(set(pattern)) == 1:
            continue
        best = []
        for other, (begun, values) in series.items():
            windows = [(values[i : i + length], begun + i) for i in range(len(values) - length + 1) if begun + i + length <= start]
            scores = [(np.corrcoef(pattern, w)[0, 1], at) for w, at in windows if all(map(math.isfinite, w)) and len(set(w)) > 1]
            if scores:
                best.append((*max(scores), other))
        best.sort(reverse=True)
        want[s] = [(i + 1, start, other, at, round(c, 9)) for i, (c, at, other) in enumerate(best[:k])]
    assert got == want and set(want) == set("ABDEG")
