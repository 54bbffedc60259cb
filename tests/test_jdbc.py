"""JDBC append, read and keyed upsert against an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import uuid

from candlewick.sources import jdbc


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    jdbc.execute(spark, url, [
        'CREATE TABLE candles ("symbol" VARCHAR(64) NOT NULL, "window_start" TIMESTAMP NOT NULL, '
        '"close_price" DOUBLE NOT NULL, "trade_count" BIGINT NOT NULL, PRIMARY KEY ("symbol", "window_start"))'
    ])
    t = dt.datetime(2025, 2, 3, 0, 0)
    schema = "symbol string, window_start timestamp, close_price double, trade_count bigint"
    first = spark.createDataFrame([("A", t, 1.0, 1), ("B", t, 2.0, 1)], schema)
    jdbc.upsert(first, url, "candles", ["symbol", "window_start"], "stage1",
                create_table_column_types="symbol VARCHAR(64)")
    update = spark.createDataFrame([("A", t, 3.0, 2), ("C", t, 4.0, 1)], schema)
    for _ in range(2):
        jdbc.upsert(update, url, "candles", ["symbol", "window_start"], "stage1",
                    create_table_column_types="symbol VARCHAR(64)")
    rows = sorted(tuple(r) for r in jdbc.read(spark, url, "candles").collect())
    assert rows == [("A", t, 3.0, 2), ("B", t, 2.0, 1), ("C", t, 4.0, 1)]
    jdbc.append(spark.createDataFrame([("D", t, 5.0, 1)], schema), url, "candles")
    assert jdbc.read(spark, url, "candles").count() == 4


def test_stream_delivers_upserted_candles_over_jdbc(spark):
    import os
    import tempfile

    from candlewick.sources import topic
    from candlewick.streaming import jobs
    from test_streams import BATCHES, _land

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/in")
    _land(spark, f"{folder}/in", BATCHES)
    url = f"jdbc:derby:memory:s{uuid.uuid4().hex[:8]};create=true"
    cols = ('"window_start" TIMESTAMP NOT NULL, "window_end" TIMESTAMP NOT NULL, "symbol" VARCHAR(64) NOT NULL, '
            '"open_price" DOUBLE NOT NULL, "high_price" DOUBLE NOT NULL, "low_price" DOUBLE NOT NULL, '
            '"close_price" DOUBLE NOT NULL, "trade_count" BIGINT NOT NULL')
    jdbc.execute(spark, url, [
        f'CREATE TABLE candles ({cols}, PRIMARY KEY ("symbol", "window_start"))',
        f"CREATE TABLE stage ({cols})",
        f"CREATE TABLE log ({cols})",
    ])
    def src():
        return topic.read_landed(spark, f"{folder}/in", max_files_per_trigger=1)
    jobs.candle_jdbc(src(), url, "candles", f"{folder}/ck1", staging_table="stage",
                     trigger={"availableNow": True}).awaitTermination()
    jobs.candle_jdbc(src(), url, "log", f"{folder}/ck2", trigger={"availableNow": True}).awaitTermination()
    assert jdbc.read(spark, url, "candles").count() == 6
    assert jdbc.read(spark, url, "log").count() == 8


def test_tick_load_fails_on_null(spark):
    import pytest
    from pyspark.errors import PySparkException

    from candlewick.plans import jobs

    url = f"jdbc:derby:memory:n{uuid.uuid4().hex[:8]};create=true"
    ticks = spark.createDataFrame([("A", None, 1, None)], "symbol string, price double, event_time bigint, event_timestamp timestamp")
    with pytest.raises(PySparkException, match="NOT NULL column"):
        jobs.load_ticks_jdbc(ticks, url, "ticks")


def test_tick_load_appends_clean_ticks(spark):
    from candlewick.plans import jobs

    url = f"jdbc:derby:memory:l{uuid.uuid4().hex[:8]};create=true"
    jdbc.execute(spark, url, [
        'CREATE TABLE ticks ("symbol" VARCHAR(64) NOT NULL, "price" DOUBLE NOT NULL, '
        '"event_time" BIGINT NOT NULL, "event_timestamp" TIMESTAMP NOT NULL)'
    ])
    t = dt.datetime(2025, 2, 3, 0, 0)
    schema = "symbol string, price double, event_time bigint, event_timestamp timestamp"
    ticks = spark.createDataFrame([("A", 1.5, 1738540800000, t), ("B", 2.5, 1738540800000, t)], schema)
    jobs.load_ticks_jdbc(ticks, url, "ticks")
    got = jdbc.read(spark, url, "ticks").select("symbol", "price", "event_time", "event_timestamp")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ticks.collect()))


def test_streaming_command_drains_a_landed_folder_into_either_candle_table(spark, tmp_path):
    from candlewick.sources import keyed
    from candlewick.streaming.__main__ import main
    from test_streams import BATCHES, _land

    landed = tmp_path / "in"
    landed.mkdir()
    _land(spark, str(landed), BATCHES)
    assert main([str(tmp_path / "out"), "--landed", str(landed), "--drain"]) == 0
    raw, clean = (spark.read.parquet(str(tmp_path / "out" / name)).count() for name in ("raw", "clean"))
    assert (raw, clean) == (12, 12)
    expected = keyed.read_keyed(spark, str(tmp_path / "out" / "candles"), "part_hour")

    url = f"jdbc:derby:memory:c{uuid.uuid4().hex[:8]};create=true"
    cols = ('"window_start" TIMESTAMP NOT NULL, "window_end" TIMESTAMP NOT NULL, "symbol" VARCHAR(64) NOT NULL, '
            '"open_price" DOUBLE NOT NULL, "high_price" DOUBLE NOT NULL, "low_price" DOUBLE NOT NULL, '
            '"close_price" DOUBLE NOT NULL, "trade_count" BIGINT NOT NULL')
    jdbc.execute(spark, url, [
        f'CREATE TABLE candles ({cols}, PRIMARY KEY ("symbol", "window_start"))', f"CREATE TABLE stage ({cols})"])
    assert main([str(tmp_path / "relational"), "--landed", str(landed), "--drain",
                 "--jdbc-url", url, "--jdbc-staging", "stage"]) == 0
    keys = ["symbol", "window_start", "trade_count"]
    got = jdbc.read(spark, url, "candles").select(keys)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(keys).collect()))
