"""Approximate summaries: percentiles, distinct counts and heavy-hitter keys.

Spark's sketches merge per partition before the shuffle, so one hot symbol or
hour costs one small sketch per input split rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets how many prices a stored summary keeps: ranks are then within about 0.2%.
SUMMARY_SIZE = 2000

# Accuracy parameter of percentile_approx: rank error at most 1/accuracy of the group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def daily_price_percentiles(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: tick count and the 5th, 50th and 95th price percentiles.

    NaN prices are left out.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        ticks.filter(~F.isnan("price"))
        .groupBy("symbol", F.to_date("event_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
        .select(
            "symbol",
            "day",
            "ticks",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def hourly_distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Per UTC hour: exact row count and an estimate of distinct symbols."""
    return ticks.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols"),
    )


def hourly_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: ticks and the 50th, 95th, 99th delay percentiles."""
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        delays.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
        .select(
            "hour",
            "ticks",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Message keys holding at least ``share`` of all keyed messages, with their counts.

    Counts are exact: a grouped count combines per partition before the
    shuffle, so it costs one row per key and split, and hot keys add no skew.
    """
    keyed = messages.filter(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("key_text"))
    counts = keyed.groupBy("key_text").agg(F.count(F.lit(1)).alias("est_messages"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_messages") >= total * F.lit(share)).select(
        "key_text", "est_messages"
    )


def hourly_price_summaries(ticks: DataFrame) -> DataFrame:
    """``symbol, hour, ticks, summary``: the prices of each hour as a mergeable sketch; NaN is left out.

    A summary holds an hour of a few thousand ticks whole. For longer ones it keeps a
    selection of bounded size.
    """
    hour = F.date_trunc("hour", "event_timestamp").alias("hour")
    return ticks.filter(~F.isnan("price")).groupBy("symbol", hour).agg(
        F.count(F.lit(1)).alias("ticks"), F.kll_sketch_agg_double("price", F.lit(SUMMARY_SIZE)).alias("summary"))


def summary_percentiles(summaries: DataFrame) -> DataFrame:
    """``symbol, ticks, p05, p50, p95`` over all hours in ``summaries``.

    Each percentile is one of the prices. Its rank is off by well under 1% of the ticks,
    however many summaries are merged.
    """
    merged = summaries.groupBy("symbol").agg(F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("all"))
    at = [F.kll_sketch_get_quantile_double("all", F.lit(p / 100)).alias(f"p{p:02}") for p in (5, 50, 95)]
    return merged.select("symbol", "ticks", *at)
