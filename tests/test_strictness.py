"""Rules that only odd input shows: strict JSON, exact prices, crashed upserts, file order."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from candlewick.operators import audits, candles, cleaning, quotes
from candlewick.sources import keyed
from candlewick.sources.tables import CANDLE_SCHEMA, MESSAGE_SCHEMA

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GOOD = '{"symbol":"A","price":1.5,"eventTime":1700000000000}'


@pytest.mark.parametrize("after,kept", [("", 1), (" \n", 1), (" x", 0), ('{"b":1}', 0), ("]", 0), (',"~end~"', 0), ("],[1", 0)])
def test_text_after_the_object_makes_a_message_unreadable(spark, after, kept):
    raw = spark.createDataFrame([(GOOD + after,)], "value string")
    assert cleaning.clean_ticks(raw).count() == kept


@pytest.mark.parametrize("price,good", [("1.123456789012345678", True), ("1.1234567890123456780", True), ("1.1234567890123456781", False)])
def test_quoted_prices_are_never_rounded(spark, price, good):
    rows = spark.createDataFrame(
        [(1, "A", 200, f'{{"symbol":"A","price":"{price}"}}', T)],
        "response_id bigint, requested_symbol string, status int, body string, fetched_at timestamp")
    assert quotes.decode_quotes(rows).count() == good
    assert quotes.quote_rejects(rows).count() == (not good)


def _candle(minute: int, close: float, seconds: int = 60):
    start = T + dt.timedelta(minutes=minute)
    return (start, start + dt.timedelta(seconds=seconds), "A", 1.0, 1.0, 1.0, close, 1)


def test_volatility_takes_candles_by_their_start(spark):
    rows = spark.createDataFrame([_candle(0, 1.0), _candle(1, 2.0, seconds=30), _candle(2, 1.0)], CANDLE_SCHEMA)
    assert candles.hourly_volatility(rows).count() == 1


def test_a_retried_upsert_restores_an_hour_lost_in_a_crash(spark, tmp_path):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    rows = keyed.hour_partition(spark.createDataFrame([_candle(0, 1.0), _candle(1, 2.0)], CANDLE_SCHEMA))
    update = keyed.hour_partition(spark.createDataFrame([_candle(1, 3.0)], CANDLE_SCHEMA))
    merged = keyed.hour_partition(spark.createDataFrame([_candle(0, 1.0), _candle(1, 3.0)], CANDLE_SCHEMA))
    # As if the process had died after merging and deleting the hour, before writing it.
    os.makedirs(f"{path}/.spark-staging-left-behind")
    merged.write.parquet(f"{staging}/merged")
    keyed.upsert(update, path, ["symbol", "window_start"], "part_hour", staging=staging)
    assert sorted(r["close_price"] for r in keyed.read_keyed(spark, path, "part_hour", rows.schema).collect()) == [1.0, 3.0]


def test_an_empty_keyed_table_reads_as_no_rows(spark, tmp_path):
    rows = keyed.hour_partition(spark.createDataFrame([], CANDLE_SCHEMA))
    keyed.upsert(rows, str(tmp_path / "t"), ["symbol", "window_start"], "part_hour", staging=str(tmp_path / "s"))
    assert keyed.read_keyed(spark, str(tmp_path / "t"), "part_hour", rows.schema).count() == 0


def test_lateness_follows_file_names_not_file_sizes(spark, tmp_path):
    def land(name: str, first: int, count: int) -> None:
        rows = [(b"A", GOOD.replace("1700000000000", str(1700000000000 + 600_000 * i)).encode(), "t", 0, i, T, 0) for i in range(first, first + count)]
        folder = tmp_path / uuid.uuid4().hex
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(folder))
        os.makedirs(tmp_path / "topic", exist_ok=True)
        next(folder.glob("part-*.parquet")).rename(tmp_path / "topic" / name)

    land("a.parquet", 0, 3)
    land("b.parquet", 3, 200)
    assert audits.late_ticks(spark.read.parquet(str(tmp_path / "topic"))).count() == 0


@pytest.mark.parametrize("after", [",{}", "]", '],["x"', ',"~end~"]', ',"end1"]', " x"])
def test_a_quote_with_text_after_its_object_is_malformed(spark, after):
    rows = spark.createDataFrame(
        [(1, "A", 200, '{"symbol":"A","price":"1.5"}' + after, T), (2, "A", 200, after, T), (3, "A", 200, "[1]", T)],
        "response_id bigint, requested_symbol string, status int, body string, fetched_at timestamp")
    found = {r["response_id"]: r["error"] for r in quotes.quote_rejects(rows).collect()}
    assert found == {1: "malformed_json", 2: "malformed_json", 3: "bad_symbol"}


def test_an_upsert_after_a_crashed_one_keeps_its_own_rows(spark, tmp_path):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    first = keyed.hour_partition(spark.createDataFrame([_candle(0, 1.0), _candle(1, 2.0)], CANDLE_SCHEMA))
    keyed.upsert(first, path, ["symbol", "window_start"], "part_hour", staging=staging)
    # As if the next run had died after merging; then the job is run with corrected rows.
    keyed.hour_partition(spark.createDataFrame([_candle(0, 1.0), _candle(1, 3.0)], CANDLE_SCHEMA)).write.parquet(f"{staging}/merged")
    fixed = keyed.hour_partition(spark.createDataFrame([_candle(1, 4.0), _candle(90, 5.0)], CANDLE_SCHEMA))
    keyed.upsert(fixed, path, ["symbol", "window_start"], "part_hour", staging=staging)
    assert sorted(r["close_price"] for r in keyed.read_keyed(spark, path, "part_hour").collect()) == [1.0, 4.0, 5.0]


def test_an_upsert_that_touches_many_partitions_equals_one_that_names_them(spark, tmp_path, monkeypatch):
    rows = keyed.hour_partition(spark.createDataFrame([_candle(40 * i, 1.0) for i in range(9)], CANDLE_SCHEMA))
    update = keyed.hour_partition(spark.createDataFrame([_candle(80 * i, 2.0) for i in range(4)], CANDLE_SCHEMA))
    tables = []
    for limit in (1000, 1):
        monkeypatch.setattr(keyed, "PRUNED_PARTITIONS", limit)
        path = str(tmp_path / f"t{limit}")
        for df in (rows, update):
            keyed.upsert(df, path, ["symbol", "window_start"], "part_hour", staging=f"{path}-staging")
        tables.append(sorted(map(tuple, keyed.read_keyed(spark, path, "part_hour").collect())))
    assert tables[0] == tables[1] and len(tables[0]) == 9


def test_an_upsert_lists_touched_hours_only_and_gathers_each_in_one_file(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = keyed.hour_partition(spark.createDataFrame([_candle(i, 1.0) for i in range(240)], CANDLE_SCHEMA))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's session
    try:
        keyed.upsert(rows.repartition(8), path, ["symbol", "window_start"], "part_hour", staging=f"{path}-staging")
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(list((tmp_path / "table").glob("*/*.parquet"))) == len(list((tmp_path / "table").glob("part_hour=*"))) == 4
    touched = rows.limit(0).select("part_hour").union(rows.agg({"part_hour": "max"})).union(spark.range(1))  # hour 0 isn't stored
    stored = keyed.stored_rows(spark, path, touched, "part_hour", rows.schema)
    assert len(stored.inputFiles()) == 1 and stored.count() == 60


def test_gaps_of_centuries_are_filled_day_by_day(spark):
    late = dt.datetime(2074, 1, 1, tzinfo=dt.timezone.utc)
    rows = [_candle(0, 2.0), _candle(2, 3.0), (late, late + dt.timedelta(minutes=1), "A", 1.0, 1.0, 1.0, 1.0, 1)]
    filled = candles.fill_gaps(spark.createDataFrame(rows, CANDLE_SCHEMA))
    minutes = int((late - T).total_seconds()) // 60 + 1
    assert filled.agg({"window_start": "count"}).first()[0] == filled.select("window_start").distinct().count() == minutes
