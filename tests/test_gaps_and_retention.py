"""Filled candle charts, and the retention of the stored candle table."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

from candlewick.operators import candles
from candlewick.plans import batch, jobs, oracles
from candlewick.sources import keyed
from candlewick.sources.tables import CANDLE_SCHEMA


def test_filled_candles_match_sql(spark, odd, tmp_path):
    """The result has a row per symbol and minute, so DuckDB compares it where it was written."""
    batch.candle_gap_fill(spark, odd).write.parquet(f"{tmp_path}/filled")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW candle_log AS FROM read_parquet('{odd}/candle_log.parquet')")
    con.execute(f"CREATE TABLE want AS {oracles.CANDLE_GAP_FILL_SQL}")
    con.execute(f"""CREATE TABLE got AS SELECT * REPLACE (window_start AT TIME ZONE 'UTC' AS window_start,
        window_end AT TIME ZONE 'UTC' AS window_end) FROM read_parquet('{tmp_path}/filled/*.parquet')""")
    for a, b in (("want", "got"), ("got", "want")):
        assert con.sql(f"FROM {a} EXCEPT ALL FROM {b}").fetchall() == []


def _table(spark, path):
    """Made-up candles: three in one hour, one of them off the minute, and one the day after."""
    rows = [(datetime(2025, 1, 1, 5, m, s), datetime(2025, 1, 1, 5, m + 1, s), "A", float(m), m + 2.0, m - 1.0, m + 1.0, 2)
            for m, s in ((3, 0), (4, 30), (50, 0))]
    rows.append((datetime(2025, 1, 2), datetime(2025, 1, 2, 0, 1), "A", 1.0, 1.0, 1.0, 1.0, 1))
    keyed.upsert(keyed.hour_partition(spark.createDataFrame(rows, CANDLE_SCHEMA)), path, ["symbol", "window_start"], "part_hour")


def _stored(spark, path):
    return sorted(tuple(r) for r in keyed.read_keyed(spark, path, "part_hour").select(*candles.CANDLE_COLUMNS).collect())


def test_retention_can_be_repeated_and_resumed(spark, tmp_path, monkeypatch):
    path, cutoff = f"{tmp_path}/candles", datetime(2025, 1, 2)
    _table(spark, path)

    def dies(*_):
        raise OSError("made up: the run ends before the partitions are replaced")

    with monkeypatch.context() as m:
        m.setattr(keyed, "_partitioned_writer", dies)
        with pytest.raises(OSError):
            jobs.retain_candles(spark, path, cutoff, f"{tmp_path}/staging")
    assert len(_stored(spark, path)) == 4
    for _ in range(2):
        jobs.retain_candles(spark, path, cutoff, f"{tmp_path}/staging")
        assert _stored(spark, path) == [
            (datetime(2025, 1, 1, 5), datetime(2025, 1, 1, 6), "A", 3.0, 52.0, 2.0, 51.0, 6),
            (datetime(2025, 1, 2), datetime(2025, 1, 2, 0, 1), "A", 1.0, 1.0, 1.0, 1.0, 1),
        ]
