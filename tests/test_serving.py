"""Serving-table operators: NOT NULL, dedup, insert-only merge, keyed upsert, layouts."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from candlewick.operators import analysis, serving
from candlewick.sources import keyed, lake
from candlewick.sources.tables import CANDLE_SCHEMA, PRICE_TICKS, TICK_TABLE_SCHEMA, read_table

T = dt.datetime(2024, 1, 1, 0, 0)


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_conform_orders_columns_and_fails_on_null(spark):
    df = spark.createDataFrame([("A", 1.0, 1, T)], "symbol string, price double, event_time bigint, event_timestamp timestamp")
    assert serving.conform_ticks(df).columns == ["event_time", "event_timestamp", "symbol", "price"]
    bad = spark.createDataFrame([("A", None, 1, T)], "symbol string, price double, event_time bigint, event_timestamp timestamp")
    with pytest.raises(Exception, match="NULL in NOT NULL column price"):
        serving.conform_ticks(bad).collect()
    nan = spark.createDataFrame([("A", float("nan"), 1, T)], "symbol string, price double, event_time bigint, event_timestamp timestamp")
    assert math.isnan(serving.conform_ticks(nan).first()["price"])


def test_dedup_treats_nan_as_equal_and_keeps_case(spark):
    rows = [(1, T, "A", float("nan")), (1, T, "A", float("nan")), (1, T, "a", 1.0), (1, T, "A ", 1.0), (1, T, "A", 1.0)]
    df = spark.createDataFrame(rows, TICK_TABLE_SCHEMA)
    assert serving.dedup_ticks(df).count() == 4


def test_insert_only_merge_is_idempotent(spark):
    table = spark.createDataFrame([(1, T, "A", 1.0), (1, T, "A", 1.0)], TICK_TABLE_SCHEMA)
    new = spark.createDataFrame([(1, T, "A", 1.0), (2, T, "B", float("nan")), (2, T, "B", float("nan"))], TICK_TABLE_SCHEMA)
    once = serving.merged_ticks(table, new)
    assert once.count() == 2
    assert serving.rows_to_insert(once, new).count() == 0


def test_keyed_upsert_replaces_rows_and_reruns_the_same(spark):
    path = f"{_tmp()}/candles"
    schema = CANDLE_SCHEMA
    first = spark.createDataFrame(
        [(T, T + dt.timedelta(minutes=1), "A", 1.0, 2.0, 0.5, 1.5, 3), (T + dt.timedelta(hours=3), T + dt.timedelta(hours=3, minutes=1), "A", 1.0, 1.0, 1.0, 1.0, 1)],
        schema,
    )
    keyed.upsert(keyed.hour_partition(first), path, ["symbol", "window_start"], "part_hour")
    update = spark.createDataFrame([(T, T + dt.timedelta(minutes=1), "A", 1.0, 3.0, 0.5, 2.5, 5)], schema)
    for _ in range(2):
        keyed.upsert(keyed.hour_partition(update), path, ["symbol", "window_start"], "part_hour")
    rows = sorted((r["window_start"], r["trade_count"]) for r in keyed.read_keyed(spark, path, "part_hour").collect())
    assert rows == [(T, 5), (T + dt.timedelta(hours=3), 1)]


def test_compaction_writes_fewer_files_to_a_new_path(spark):
    root = _tmp()
    spark.range(1000).selectExpr("CAST(id AS STRING) AS value").repartition(10).write.parquet(f"{root}/small")
    out = lake.compact(spark, f"{root}/small", f"{root}/big")
    assert out.count() == 1000
    assert len(glob.glob(f"{root}/big/*.parquet")) < len(glob.glob(f"{root}/small/*.parquet"))
    lake.compact(spark, f"{root}/small", f"{root}/as_many", target_file_bytes=1)
    assert len(glob.glob(f"{root}/as_many/*.parquet")) <= len(glob.glob(f"{root}/small/*.parquet"))
    with pytest.raises(ValueError):
        lake.compact(spark, f"{root}/small", f"{root}/small")


def test_clustered_layout_partitions_by_day(spark):
    root = _tmp()
    rows = [(int((T + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
             T + dt.timedelta(hours=h), "A" if h % 2 else "B", float(h)) for h in range(60)]
    lake.write_clustered(spark.createDataFrame(rows, TICK_TABLE_SCHEMA), f"{root}/t")
    days = sorted(os.path.basename(p) for p in glob.glob(f"{root}/t/day=*"))
    assert days == ["day=2024-01-01", "day=2024-01-02", "day=2024-01-03"]
    got = lake.read_clustered_range(spark, f"{root}/t", "A", T + dt.timedelta(hours=20), T + dt.timedelta(hours=30))
    assert [r["price"] for r in got.collect()] == [21.0, 23.0, 25.0, 27.0, 29.0]


def test_interleaved_layout_suits_reads_by_symbol_and_by_hour(spark, sf001):
    ticks = read_table(spark, sf001, PRICE_TICKS)
    path = f"{_tmp()}/t"
    lake.write_interleaved(ticks, path, files=64)
    assert spark.read.parquet(path).exceptAll(ticks).isEmpty() and spark.read.parquet(path).count() == ticks.count()
    groups = [f.metadata.row_group(i) for f in map(pq.ParquetFile, glob.glob(f"{path}/*.parquet")) for i in range(f.metadata.num_row_groups)]

    def read_for(column: str, value) -> float:
        """Share of the row groups whose statistics don't rule the value out."""
        at = ticks.columns.index(column)
        return sum(g.column(at).statistics.min <= value <= g.column(at).statistics.max for g in groups) / len(groups)

    symbols = [r[0] for r in ticks.select("symbol").distinct().sort("symbol").collect()]
    hours = [dt.datetime(2025, 2, day, 12, 30, tzinfo=dt.timezone.utc) for day in range(3, 10)]
    assert len(groups) >= 60
    assert sum(read_for("symbol", s) for s in symbols) / len(symbols) < 0.25
    assert sum(read_for("event_timestamp", h) for h in hours) / len(hours) < 0.25
    lake.write_interleaved(ticks.limit(0), f"{path}-empty")
    assert spark.read.schema(ticks.schema).parquet(f"{path}-empty").count() == 0


def test_seed_style_rows_through_the_newest_list(spark):
    # A hand-loaded candle that is neither minute-aligned nor computed from ticks.
    start = T - dt.timedelta(seconds=17)
    log = spark.createDataFrame(
        [(start, start + dt.timedelta(minutes=1), "QVXUSDZ", 3.5, 4.25, 3.0, 4.0, 7)], CANDLE_SCHEMA
    )
    top = analysis.latest_candles(log, 100).collect()
    assert len(top) == 1 and top[0]["rank"] == 1 and top[0]["trade_count"] == 7
