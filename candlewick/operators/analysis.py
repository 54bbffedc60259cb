"""Analysis queries over clean ticks and candles: averages, series, boards, alerts.

Symbols are exact text throughout: case and spaces separate series, and the
empty symbol is a series of its own. Time buckets are UTC.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ordered import previous_row
from candlewick.operators.candles import ohlc


def minute_average(ticks: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Unweighted mean price per symbol and UTC minute (one NaN makes it NaN)."""
    return ticks.groupBy("symbol", F.date_trunc("minute", time_col).alias("minute_bucket")).agg(
        F.avg("price").alias("avg_price")
    )


def ranked_top(df: DataFrame, order: Sequence[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position as ``rank`` (1 to n).

    Spark plans the limit over a sort as a top-k per partition followed by one
    merge of at most ``n`` rows per partition, so nothing else is shuffled.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # The window runs over at most n rows, after the limit.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_minute_averages(ticks: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` minute averages across all symbols (newest first, then symbol)."""
    ranked = ranked_top(
        minute_average(ticks), [F.col("minute_bucket").desc(), F.col("symbol").asc()], n
    )
    return ranked.select("rank", "symbol", "minute_bucket", "avg_price")


def latest_candles(candles: DataFrame, n: int = 100, by_count: bool = True) -> DataFrame:
    """The newest ``n`` candles across all symbols: window start descending, then symbol,
    then (for a revision log) trade count descending."""
    order = [F.col("window_start").desc(), F.col("symbol").asc()]
    if by_count:
        order.append(F.col("trade_count").desc())
    ranked = ranked_top(candles, order, n)
    return ranked.select(
        "rank",
        "symbol",
        "window_start",
        "window_end",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "trade_count",
    )


def price_series(ticks: DataFrame, symbol: str, t_from, t_to) -> DataFrame:
    """One symbol's ticks with ``t_from <= event_timestamp < t_to``, in time order."""
    return (
        ticks.filter(
            (F.col("symbol") == F.lit(symbol))
            & (F.col("event_timestamp") >= F.lit(t_from))
            & (F.col("event_timestamp") < F.lit(t_to))
        )
        .select("symbol", "event_timestamp", "price")
        .orderBy("event_timestamp", "price")
    )


def candle_series(candles: DataFrame, symbol: str, t_from, t_to) -> DataFrame:
    """One symbol's candles with ``t_from <= window_start < t_to``: close, high, low."""
    return (
        candles.filter(
            (F.col("symbol") == F.lit(symbol))
            & (F.col("window_start") >= F.lit(t_from))
            & (F.col("window_start") < F.lit(t_to))
        )
        .select("symbol", "window_start", "close_price", "high_price", "low_price")
        .orderBy("window_start")
    )


def latest_per_symbol(ticks: DataFrame) -> DataFrame:
    """Each symbol's tick with the largest event time; the higher price wins a tie."""
    best = F.max(F.struct("event_time", "price", "event_timestamp")).alias("_t")
    return ticks.groupBy("symbol").agg(best).select(
        "symbol", "_t.price", "_t.event_time", "_t.event_timestamp"
    )


def latest_candle_per_symbol(candles: DataFrame) -> DataFrame:
    """Each symbol's candle with the largest window start."""
    rest = ["window_start", "window_end", "open_price", "high_price", "low_price", "close_price", "trade_count"]
    best = F.max(F.struct(*rest)).alias("_c")
    return candles.groupBy("symbol").agg(best).select("symbol", *[f"_c.{c}" for c in rest])


def daily_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: ticks, active minutes, min, max and mean price."""
    return ticks.groupBy("symbol", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_distinct(F.date_trunc("minute", "event_timestamp")).alias("active_minutes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def top_movers(daily: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` symbols with the largest absolute open-to-close change."""
    eligible = daily.filter(
        (F.col("open_price") > 0) & ~F.isnan("open_price") & ~F.isnan("close_price")
    ).select(
        F.to_date("window_start").alias("day"),
        "symbol",
        "open_price",
        "close_price",
        (F.col("close_price") / F.col("open_price") - 1).alias("change"),
    )
    w = Window.partitionBy("day").orderBy(F.abs("change").desc(), F.col("symbol").asc())
    # One row per symbol and day goes into each day's window: bounded by the symbol count.
    return (
        eligible.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("day", "rank", "symbol", "open_price", "close_price", "change")
    )


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Daily candles placed by ``event_timestamp`` (microsecond order decides open/close)."""
    return ohlc(ticks, "1 day", order="event_timestamp")


Stage = Callable[[DataFrame], DataFrame]


def with_previous_tick(ticks: DataFrame, stage: Stage | None = None) -> DataFrame:
    """Each tick with the price and time of the symbol's tick just before it.

    Order is event time, then price; repeated ticks are neighbours of each other.
    ``stage`` materialises the intermediate rows that several branches read.
    """
    return previous_row(
        ticks,
        key="symbol",
        order=["event_time", "price"],
        bucket=F.floor(F.col("event_time") / F.lit(60_000)),
        carry=["event_time", "price"],
        stage=stage,
    )


def price_spikes(ticks: DataFrame, threshold: float = 0.05, stage: Stage | None = None) -> DataFrame:
    """Ticks whose price moves more than ``threshold`` from the previous tick's price."""
    with_prev = with_previous_tick(ticks, stage)
    change = F.col("price") / F.col("prev_price") - 1
    return with_prev.filter(
        (F.col("prev_price") > 0)
        & ~F.isnan("prev_price")
        & ~F.isnan("price")
        & (F.abs(change) > F.lit(threshold))
    ).select(
        "symbol",
        "event_time",
        "event_timestamp",
        "prev_price",
        "price",
        change.alias("change"),
    )


def sessions(ticks: DataFrame, gap_ms: int = 5 * 60_000) -> DataFrame:
    """Split each symbol's ticks into sessions separated by pauses longer than ``gap_ms``.

    Ticks in one stretch of ``gap_ms`` always share a session, so they are summed up first.
    Only these sums, one per symbol and stretch, are then put in order.
    """
    stretches = ticks.groupBy("symbol", F.floor(F.col("event_time") / F.lit(gap_ms + 1)).alias("stretch")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("ticks"))
    in_order = Window.partitionBy("symbol").orderBy("stretch")
    pause = F.col("first") - F.lag("last").over(in_order)
    numbered = stretches.withColumn("opens", F.when(pause <= gap_ms, 0).otherwise(1)).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("symbol", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("ticks").alias("ticks"),
    ).drop("session")


def stale_symbols(ticks: DataFrame, as_of, limit_minutes: int = 15) -> DataFrame:
    """Symbols whose last tick at or before ``as_of`` is more than the limit before it."""
    as_of_col = F.lit(as_of).cast("timestamp")
    last = (
        ticks.filter(F.col("event_timestamp") <= as_of_col)
        .groupBy("symbol")
        .agg(F.max("event_timestamp").alias("last_tick"))
    )
    silent_us = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_tick"))
    return last.filter(silent_us > F.lit(limit_minutes * 60_000_000)).select(
        "symbol",
        "last_tick",
        F.floor(silent_us / F.lit(60_000_000)).cast("bigint").alias("silent_minutes"),
    )


def symbol_counts(ticks: DataFrame) -> DataFrame:
    """Clean ticks per symbol and the largest event time seen."""
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.max("event_time").alias("last_event_time")
    )
