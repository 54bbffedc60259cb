"""Jobs that can stop anywhere: the whole feed, late ticks, alerts, rollups and price summaries."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles, charts, quotes
from candlewick.plans import jobs as batch_jobs
from candlewick.sources import keyed, topic
from candlewick.sources.tables import CANDLE_SCHEMA, MESSAGE_SCHEMA, QUOTE_SCHEMA, TICK_TABLE_SCHEMA
from candlewick.streaming import __main__ as command
from candlewick.streaming import jobs, late_ticks, pipeline, rollups
from compare import diff, rows_of_spark

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def _at(seconds: float) -> dt.datetime:
    return T + dt.timedelta(seconds=seconds)


def _append(spark, folder, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def _quotes(first: int, count: int) -> list[tuple]:
    """Made-up quote responses, ten seconds apart; every seventh is no good."""
    good = '{"symbol":"%s","price":"%d.5"}'
    return [(i, "A", 200, "oops" if i % 7 == 0 else good % ("AB"[i % 2], i), _at(10 * i)) for i in range(first, first + count)]


def test_the_feed_can_stop_between_its_hops(spark, tmp_path):
    landed, out = tmp_path / "quotes", str(tmp_path / "out")
    paths, hop = pipeline.PipelinePaths.under(out), topic.FolderTopic(f"{out}/topic")

    def responses():
        return topic.read_landed(spark, str(landed), QUOTE_SCHEMA)

    _append(spark, landed, _quotes(0, 40), QUOTE_SCHEMA)
    pipeline.run_feed(spark, responses, hop, paths, DRAIN, DRAIN, DRAIN)
    _append(spark, landed, _quotes(40, 30), QUOTE_SCHEMA)
    # The job dies after it has published the new quotes, before anything read them.
    jobs.publish_quotes(responses(), hop, f"{paths.checkpoints}/publish", DRAIN).awaitTermination()
    _append(spark, landed, _quotes(70, 30), QUOTE_SCHEMA)
    assert command.main([out, "--quotes", str(landed), "--landed", hop.path, "--drain"]) == 0

    everything = spark.createDataFrame(_quotes(0, 100), QUOTE_SCHEMA)
    ticks = quotes.quote_ticks_for_candles(quotes.decode_quotes(everything)).withColumn("price", F.col("price").cast("double"))
    want = candles.ohlc(ticks).select(*candles.CANDLE_COLUMNS)
    assert not diff(rows_of_spark(keyed.read_keyed(spark, paths.candles, "part_hour")), rows_of_spark(want))
    assert spark.read.parquet(paths.raw).count() == spark.read.parquet(paths.clean).count() == 85
    assert sorted(r["response_id"] for r in spark.read.parquet(paths.rejects).collect()) == list(range(0, 100, 7))


def test_all_parts_of_the_feed_stop_when_one_fails(spark, tmp_path):
    landed = tmp_path / "quotes"
    _append(spark, landed, _quotes(0, 5), QUOTE_SCHEMA)
    paths = pipeline.PipelinePaths.under(str(tmp_path / "out"))
    bad = pipeline.JdbcCandles("jdbc:nowhere:x", "candles")
    with pytest.raises(Exception):
        pipeline.run_feed(spark, lambda: topic.read_landed(spark, str(landed), QUOTE_SCHEMA), topic.FolderTopic(str(tmp_path / "t")), paths,
                          {"processingTime": "1 second"}, {"processingTime": "1 second"}, {"processingTime": "1 second"}, jdbc_candles=bad)
    assert not spark.streams.active


def _messages(ticks) -> list[tuple]:
    return [(b"k", json.dumps({"symbol": s, "price": p, "eventTime": int(_at(t).timestamp() * 1000)}).encode(), "t", 0, i, _at(t), 0)
            for i, (s, p, t) in enumerate(ticks)]


def test_each_tick_is_in_a_streamed_candle_or_in_the_late_table(spark, tmp_path):
    rng = random.Random(4)
    # Made-up ticks over two hours, most in order, some up to half an hour late.
    ticks = [(rng.choice("AB"), float(rng.randint(1, 50)), 30 * i - (rng.random() < 0.2) * rng.randint(0, 3600)) for i in range(240)]
    landed, table, late, staging = (str(tmp_path / n) for n in ("in", "candles", "late", "staging"))

    def run():
        source = topic.read_landed(spark, landed, max_files_per_trigger=1)
        late_ticks.candles_and_late_ticks(source, table, late, str(tmp_path / "ck"), staging, trigger=DRAIN).awaitTermination()

    for i in range(0, 240, 40):
        _append(spark, landed, _messages(ticks[i : i + 40]), MESSAGE_SCHEMA)
        run()
        if i == 160:
            late_ticks.correct_candles(spark, table, late, staging)
    streamed = late_ticks.read_candles(spark, table).agg(F.sum("trade_count") - F.sum("late_count")).first()[0]
    found = spark.read.parquet(late)
    # By hand: late are ticks whose minute ended two minutes or more before the newest up to the batch before the last.
    want = [t for k, (_, _, t) in enumerate(ticks) if k >= 80 and t // 60 * 60 + 60 <= max(x[2] for x in ticks[: k // 40 * 40 - 40]) - 120]
    assert found.count() == len(want) > 2 and streamed + len(want) == 240

    for _ in range(2):  # a second correction changes nothing
        late_ticks.correct_candles(spark, table, late, staging)
        got = late_ticks.read_candles(spark, table)
        rows = spark.createDataFrame([(s, p, int(_at(t).timestamp() * 1000), _at(t)) for s, p, t in ticks], "symbol string, price double, event_time bigint, event_timestamp timestamp")
        assert not diff(rows_of_spark(got.drop("late_count")), rows_of_spark(candles.ohlc(rows).select(*candles.CANDLE_COLUMNS)))
        assert got.agg(F.sum("late_count")).first()[0] == len(want)


def test_parts_are_added_once(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "s")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("batch").alias("batch"))

    for batch, rows in ((1, [("a", 1), ("b", 2)]), (1, [("a", 1), ("b", 2)]), (2, [("a", 5), ("c", 1)]), (1, [("a", 1)])):
        parts = spark.createDataFrame([(*r, batch) for r in rows], "k string, n bigint, batch bigint")
        keyed.accumulate(parts, path, ["k"], merge, "batch", staging=staging)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", 6, 2), ("b", 2, 1), ("c", 1, 2)]


def test_a_quote_is_answered_at_both_ends_of_its_wait(spark):
    asked = spark.createDataFrame([(i, s, _at(t)) for i, (s, t) in enumerate([("A", 0), ("A", 0.000001), ("A", 301), ("a", 0), ("B", 30), ("B", 29.999999), ("C", 0)])],
                                  "response_id bigint, symbol string, fetched_at timestamp")
    heard = spark.createDataFrame([(s, _at(t)) for s, t in [("A", 0), ("A", 0), ("A", 601), ("B", 330), ("C", 400)]], "symbol string, timestamp timestamp")
    assert sorted(r["response_id"] for r in quotes.unanswered(asked, heard, 5).collect()) == [1, 3, 5, 6]


@pytest.mark.parametrize("wait", [1, 5])
def test_quotes_meet_only_the_minutes_near_them(spark, capsys, wait):
    rng = random.Random(wait)
    # Made-up times of one symbol over five hours, some of them on full minutes.
    asked, heard = ([rng.choice([rng.randint(0, 300) * 60, rng.randint(0, 18_000)]) for _ in range(n)] for n in (400, 60))
    alerts = quotes.unanswered(
        spark.createDataFrame([(i, "A", _at(t)) for i, t in enumerate(asked)], "response_id bigint, symbol string, fetched_at timestamp"),
        spark.createDataFrame([("A", _at(t)) for t in heard], "symbol string, timestamp timestamp"), wait)
    want = [i for i, t in enumerate(asked) if not any(t <= h <= t + 60 * wait for h in heard)]
    assert sorted(r["response_id"] for r in alerts.collect()) == want and 0 < len(want) < 400
    alerts.explain()
    # The join's keys hold the time as well, so a busy symbol isn't compared with all of its history.
    assert re.search(r"Join \[symbol#\d+, stretch#\d+L\], \[heard#\d+, near#\d+L\]", capsys.readouterr().out)


def test_rollups_redo_only_changed_hours(spark, tmp_path):
    def candle(minute: int, close: float, count: int, seconds: int = 60):
        return (_at(60 * minute), _at(60 * minute + seconds), "A", 1.0, close + 1, 0.5, close, count)

    landed, paths = str(tmp_path / "in"), rollups.RollupPaths.under(str(tmp_path / "out"))

    def run(rows):
        _append(spark, landed, rows, CANDLE_SCHEMA)
        rollups.keep_rollups(topic.read_landed(spark, landed, CANDLE_SCHEMA), paths, str(tmp_path / "ck"), DRAIN).awaitTermination()
        return {(r["level"], r["window_start"].hour): (r["close_price"], r["trade_count"], r["minutes"]) for r in rollups.read_rollups(spark, paths).collect()}

    assert run([candle(0, 2.0, 1), candle(5, 3.0, 1), candle(70, 4.0, 2)]) == {("hour", 0): (3.0, 2, 2), ("hour", 1): (4.0, 2, 1), ("day", 0): (4.0, 4, 3)}
    # A repeat, an older revision and a new one; then an hour whose only candle turns out not to be a minute.
    assert run([candle(0, 2.0, 1), candle(70, 9.0, 1), candle(5, 7.0, 5)]) == {("hour", 0): (7.0, 6, 2), ("hour", 1): (4.0, 2, 1), ("day", 0): (4.0, 8, 3)}
    assert run([candle(70, 4.0, 3, seconds=90)]) == {("hour", 0): (7.0, 6, 2), ("day", 0): (7.0, 6, 2)}
    changed = [sorted(r["hour"].hour for r in spark.read.parquet(f"{paths.changes}/batch={i}").collect()) for i in range(3)]
    assert changed == [[0, 1], [0], [1]]


def _ticks(rows) -> list[tuple]:
    return [(int(_at(t).timestamp() * 1000), _at(t), s, p) for s, p, t in rows]


def test_price_summaries_add_up(spark, tmp_path):
    rng = random.Random(2)
    # Made-up prices: one symbol has more ticks than a summary keeps.
    rows = [("A", rng.gauss(100, 9), rng.random() * 9000) for _ in range(30_000)] + [("B", 5.0, 10.0), ("B", math.nan, 20.0), ("C", math.nan, 1.0)]
    store, staging = str(tmp_path / "store"), str(tmp_path / "s")
    for load, part in ((1, rows[::2]), (2, rows[1::2]), (2, rows[1::2])):
        batch_jobs.add_price_summaries(spark.createDataFrame(_ticks(part), TICK_TABLE_SCHEMA), store, load, staging)
    for lo, hi in ((None, None), (_at(3600), None), (_at(3600), _at(7200))):
        prices = sorted(p for s, p, t in rows if s == "A" and (not lo or t >= 3600) and (not hi or t < 7200))
        got = {r["symbol"]: r for r in batch_jobs.price_percentiles(spark, store, lo, hi).collect()}
        assert got["A"]["ticks"] == len(prices) and set(got) == ({"A"} if lo else {"A", "B"})
        for p, at in ((5, "p05"), (50, "p50"), (95, "p95")):
            assert abs(prices.index(got["A"][at]) + 1 - p / 100 * len(prices)) <= 0.01 * len(prices)
    assert tuple(batch_jobs.price_percentiles(spark, store).filter("symbol = 'B'").first())[1:] == (1, 5.0, 5.0, 5.0)


@pytest.mark.parametrize("many", [1000, 5])
def test_chart_points_equal_a_sequential_version(spark, monkeypatch, many):
    monkeypatch.setattr(charts, "MANY", many)
    monkeypatch.setattr(charts, "CHUNK", 100)
    rng, n = random.Random(6), 12
    # Made-up series: a dense one with an empty stretch, a short one, and one at a single time.
    series = {"A": [(rng.randint(0, 400) + 4000 * rng.randint(0, 1), float(rng.randint(0, 60))) for _ in range(900)],
              "B": [(i, float(i)) for i in range(n)], "C": [(7, float(i * i)) for i in range(40)]}
    rows = [(s, p, t) for s, points in series.items() for t, p in points] * 2 + [("A", math.nan, 1), ("D", math.inf, 1)]
    got: dict = {}
    for r in charts.chart_points(spark.createDataFrame(_ticks(rows), TICK_TABLE_SCHEMA), n).collect():
        got.setdefault(r["symbol"], []).append((r["event_timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() - T.timestamp(), r["price"]))
    assert set(got) == set("ABC") and sorted(got["B"]) == series["B"] and len(got["C"]) == 3
    points = sorted(set(series["A"]))
    first, last, slices = points[0], points[-1], {}
    for x in points[1:-1]:
        slices.setdefault(min(n - 3, (x[0] - first[0]) * (n - 2) // (last[0] - first[0])), []).append(x)
    kept, groups = [first], [slices[k] for k in sorted(slices)]

    def area(a, b, c):
        return abs((a[0] - c[0]) * (b[1] - a[1]) - (a[0] - b[0]) * (c[1] - a[1]))

    answer = sorted(got["A"])
    assert answer[0] == first and answer[-1] == last and len(answer) == len(groups) + 2
    for i, group in enumerate(groups):
        after = groups[i + 1] if i + 1 < len(groups) else [last]
        mean = tuple(sum(x[k] for x in after) / len(after) for k in (0, 1))
        assert area(answer[i], answer[i + 1], mean) == pytest.approx(max(area(answer[i], b, mean) for b in group))
