"""Physical plans: pushdown, pruning, shuffles and no Python in the row path."""

from __future__ import annotations

import pytest

from candlewick.plans import batch, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
         and getattr(getattr(batch, n), "__module__", "") == batch.__name__]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_series_filters_reach_the_scan(spark, sf001):
    plan = _plan(batch.price_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(event_timestamp), EqualTo(symbol" in plan


def test_range_scan_prunes_day_partitions(spark, sf001):
    plan = _plan(jobs.clustered_range_scan(spark, sf001))
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "EqualTo(symbol" in plan


def test_candles_shuffle_once_and_read_one_column(spark, sf001):
    plan = _plan(batch.ohlc_candles_1m(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_previous_tick_window_is_bucketed_not_per_symbol(spark):
    from candlewick.operators import analysis

    # Made-up ticks of one hot symbol spread over many minutes.
    rows = [("HOT", float(i), 1738540800000 + i * 7_000) for i in range(2000)]
    df = spark.createDataFrame(rows, "symbol string, price double, event_time bigint")
    plan = _plan(analysis.with_previous_tick(df))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(symbol" in line]
    per_symbol = [line for line in exchanges if "_bucket" not in line]
    # Only the lag over per-bucket summaries (one row per symbol and minute) is
    # partitioned by symbol alone; every exchange of tick rows includes the bucket.
    assert len(exchanges) > len(per_symbol) and len(per_symbol) == 1
