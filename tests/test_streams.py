"""Stream replay: one landed file per micro-batch, watermark and upsert behaviour."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from candlewick.sources import keyed, topic
from candlewick.sources.tables import MESSAGE_SCHEMA
from candlewick.streaming import jobs, pipeline

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds
# Made-up ticks per micro-batch: (symbol, price, seconds after T0).
BATCHES = [
    [("A", 100.0, 10), ("A", 105.0, 20), ("B", 10.0, 30)],
    [("A", 95.0, 5), ("A", 102.0, 59.999), ("A", 110.0, 60)],
    [("A", 120.0, 330)],
    [("A", 90.0, 30)],
    [("A", 1.0, 40), ("A", 130.0, 190)],
    [("A", 126.0, 360), ("A", 125.0, 360)],
]


def _land(spark, folder, batches):
    offset = 0
    for i, ticks in enumerate(batches):
        rows = []
        for sym, price, secs in ticks:
            value = json.dumps({"symbol": sym, "price": price, "eventTime": T0 + round(secs * 1000)})
            rows.append((sym.encode(), value.encode(), "t", 0, offset, None, 0))
            offset += 1
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
        tmp = f"{folder}/_w{i}"
        df.coalesce(1).write.parquet(tmp)
        name = next(f for f in os.listdir(tmp) if f.startswith("part-"))
        target = f"{folder}/b{i:03d}.parquet"
        os.replace(f"{tmp}/{name}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, f"{folder}/in", BATCHES) if os.makedirs(f"{folder}/in") is None else None
    return folder


def _source(spark, folder):
    return topic.read_landed(spark, f"{folder}/in", max_files_per_trigger=1)


def _candle(r):
    minute = (int(r["window_start"].timestamp() * 1000) - T0) // 60000
    return (r["batch_id"], minute, r["symbol"], r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["trade_count"])


def test_update_mode_revisions(spark, landed):
    q = jobs.candle_revisions(_source(spark, landed), f"{landed}/log", f"{landed}/ck", {"availableNow": True})
    q.awaitTermination()
    got = sorted(_candle(r) for r in spark.read.parquet(f"{landed}/log").collect())
    assert got == [
        (0, 0, "A", 100.0, 105.0, 100.0, 105.0, 2),
        (0, 0, "B", 10.0, 10.0, 10.0, 10.0, 1),
        (1, 0, "A", 95.0, 105.0, 95.0, 102.0, 4),
        (1, 1, "A", 110.0, 110.0, 110.0, 110.0, 1),
        (2, 5, "A", 120.0, 120.0, 120.0, 120.0, 1),
        (3, 0, "A", 95.0, 105.0, 90.0, 102.0, 5),
        (4, 3, "A", 130.0, 130.0, 130.0, 130.0, 1),
        (5, 6, "A", 125.0, 126.0, 125.0, 126.0, 2),
    ]


def test_append_mode_waits_for_the_watermark(spark, landed):
    q = jobs.candle_revisions(
        _source(spark, landed), f"{landed}/log", f"{landed}/ck", {"availableNow": True}, output_mode="append"
    )
    q.awaitTermination()
    minutes = sorted((_candle(r)[1], r["symbol"]) for r in spark.read.parquet(f"{landed}/log").collect())
    assert minutes == [(0, "A"), (0, "B"), (1, "A"), (3, "A")]


def test_pipeline_upserts_one_row_per_window_and_keeps_late_ticks_in_the_lake(spark, landed):
    paths = pipeline.PipelinePaths.under(f"{landed}/out")
    drain = {"availableNow": True}
    pipeline.run_pipeline(spark, lambda: _source(spark, landed), paths, drain, drain)
    table = keyed.read_keyed(spark, paths.candles, "part_hour")
    got = sorted(
        ((int(r["window_start"].timestamp() * 1000) - T0) // 60000, r["symbol"], r["trade_count"])
        for r in table.collect()
    )
    assert got == [(0, "A", 5), (0, "B", 1), (1, "A", 1), (3, "A", 1), (5, "A", 1), (6, "A", 2)]
    assert spark.read.parquet(paths.clean).count() == 12
    assert spark.read.parquet(paths.raw).count() == 12
    # Running again from the same checkpoints adds nothing.
    pipeline.run_pipeline(spark, lambda: _source(spark, landed), paths, drain, drain)
    assert keyed.read_keyed(spark, paths.candles, "part_hour").count() == 6
    assert spark.read.parquet(paths.clean).count() == 12


def test_restart_reads_new_files_once(spark, landed):
    out, ck = f"{landed}/clean", f"{landed}/ck"
    jobs.clean_lake(_source(spark, landed), out, ck, {"availableNow": True}).awaitTermination()
    _land(spark, f"{landed}/in2", BATCHES[:2])
    for name in sorted(os.listdir(f"{landed}/in2")):
        if name.endswith(".parquet"):
            os.replace(f"{landed}/in2/{name}", f"{landed}/in/late-{name}")
            os.utime(f"{landed}/in/late-{name}", (1_800_000_000, 1_800_000_000))
    jobs.clean_lake(_source(spark, landed), out, ck, {"availableNow": True}).awaitTermination()
    assert spark.read.parquet(out).count() == 12 + 6
