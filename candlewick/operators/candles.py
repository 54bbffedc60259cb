"""Open/high/low/close candles: building, collapsing, rolling up and checking them.

Candles group ticks by symbol and an epoch-aligned event-time window
``[window_start, window_end)``. Open and close are the prices of the earliest
and latest tick by event time, ties broken by price (lower first), so the result
does not depend on how rows arrive or are partitioned. High and low follow
Spark's double ordering, where NaN ranks above every number.

Every function works on batch DataFrames; :func:`ohlc` also works on a streaming
DataFrame with a watermark. Aggregations are plain ``groupBy().agg()``, so Spark
runs a partial aggregation before the shuffle on ``(window, symbol)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDLE_COLUMNS = [
    "window_start",
    "window_end",
    "symbol",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "trade_count",
]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def ohlc_aggregates(price: str = "price", order: str = "event_time") -> list[Column]:
    """Aggregates of one candle: open, high, low, close and the tick count."""
    first_last = F.struct(F.col(order).alias("t"), F.col(price).alias("p"))
    return [
        F.min(first_last)["p"].alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max(first_last)["p"].alias("close_price"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def ohlc(
    ticks: DataFrame,
    size: str = "1 minute",
    slide: str | None = None,
    time_col: str = "event_timestamp",
    order: str = "event_time",
    price: str = "price",
    watermark: str | None = None,
) -> DataFrame:
    """Candles per symbol and event-time window.

    ``size`` and ``slide`` take Spark interval strings; without ``slide`` the
    windows tumble. ``order`` is the column that decides open and close (the
    epoch milliseconds by default). ``watermark`` applies an event-time
    watermark to ``time_col`` first, which bounds the state of a streaming
    aggregation and drops ticks whose window has closed; it does nothing in batch.
    """
    if watermark:
        ticks = ticks.withWatermark(time_col, watermark)
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = ticks.groupBy(window.alias("window"), F.col("symbol"))
    return grouped.agg(*ohlc_aggregates(price, order)).select(
        "symbol",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "trade_count",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def candle_parts(ticks: DataFrame, *by: str) -> DataFrame:
    """One-minute candles that can still be merged: with the times of the first and last tick.

    ``by`` names further columns to group on, such as the batch that a tick came in.
    """
    minute = F.date_trunc("minute", "event_timestamp")
    first_last = F.struct("event_time", "price")
    return ticks.groupBy("symbol", minute.alias("window_start"), *by).agg(
        F.min(first_last).alias("opened"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max(first_last).alias("closed"), F.count(F.lit(1)).alias("trade_count"))


def merge_parts(parts: DataFrame, sums: Sequence[str] = (), largest: Sequence[str] = ()) -> DataFrame:
    """The parts of each (symbol, window_start) as one; further columns are summed up or keep their largest value."""
    return parts.groupBy("symbol", "window_start").agg(
        F.min("opened").alias("opened"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max("closed").alias("closed"), *[F.sum(c).alias(c) for c in ("trade_count", *sums)],
        *[F.max(c).alias(c) for c in largest])


def candles_of_parts(parts: DataFrame, *keep: str) -> DataFrame:
    """Merged parts in the form of candles, with the columns named by ``keep``."""
    return parts.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "symbol",
        F.col("opened.price").alias("open_price"), "high_price", "low_price", F.col("closed.price").alias("close_price"),
        "trade_count", *keep)


def sliding_candles(ticks: DataFrame, minutes: int) -> DataFrame:
    """Candles of ``minutes`` whole minutes that slide by one, with the columns of candles.

    Ticks are first summed up per minute, so only minutes are repeated for the windows they are in.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    starts = F.sequence(F.col("window_start") - minute * (minutes - 1), "window_start", minute)
    merged = merge_parts(candle_parts(ticks).withColumn("window_start", F.explode(starts)))
    return candles_of_parts(merged).withColumn("window_end", F.col("window_start") + minute * minutes)


def final_candles(candle_log: DataFrame) -> DataFrame:
    """Collapse an appended revision log to one final candle per (symbol, window_start).

    Revisions are cumulative, so the final one has the largest ``trade_count``;
    ties (replayed identical rows) resolve deterministically by the other columns.
    This is an aggregation, so it runs as a partial aggregate per input split and
    one shuffle on the key, however many revisions a window has.
    """
    rest = [c for c in CANDLE_COLUMNS if c not in ("symbol", "window_start")]
    best = F.max(
        F.struct(
            F.col("trade_count").alias("_n"),
            *[F.col(c) for c in rest],
        )
    ).alias("_best")
    return (
        candle_log.groupBy("symbol", "window_start")
        .agg(best)
        .select(*[F.col(f"_best.{c}") if c in rest else F.col(c) for c in CANDLE_COLUMNS])
    )


def is_minute_candle(df: DataFrame) -> Column:
    """True for a window that starts on a whole minute and lasts exactly one minute."""
    start_us = F.unix_micros(df["window_start"])
    return (F.pmod(start_us, F.lit(60_000_000)) == 0) & (
        F.unix_micros(df["window_end"]) - start_us == F.lit(60_000_000)
    )


def rollup(candles: DataFrame, size: str = "1 hour") -> DataFrame:
    """Roll finer candles up into coarser epoch-aligned windows, without ticks.

    Open is the open of the earliest candle, close the close of the latest; high
    and low are the largest high and smallest low; counts add up; ``minutes``
    counts the candles used, or the minutes of candles that were rolled up before.
    """
    minutes = F.sum("minutes") if "minutes" in candles.columns else F.count(F.lit(1))
    window = F.window("window_start", size)
    first_last_open = F.struct(F.col("window_start").alias("t"), F.col("open_price").alias("p"))
    first_last_close = F.struct(F.col("window_start").alias("t"), F.col("close_price").alias("p"))
    return (
        candles.groupBy("symbol", window.alias("w"))
        .agg(
            F.min(first_last_open)["p"].alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max(first_last_close)["p"].alias("close_price"),
            F.sum("trade_count").alias("trade_count"),
            minutes.alias("minutes"),
        )
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "trade_count",
            "minutes",
        )
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close log return of each daily candle against the day just before.

    Both closes must be above zero and not NaN. The previous day is found with an
    equi-join on (symbol, day - 1), so no window spans a symbol's history.
    """
    day = daily.select("symbol", F.to_date("window_start").alias("day"), "close_price")
    prev = day.select(
        "symbol", F.date_add("day", 1).alias("day"), F.col("close_price").alias("prev_close")
    )
    ok = (
        (F.col("close_price") > 0) & (F.col("prev_close") > 0)
        & ~F.isnan("close_price") & ~F.isnan("prev_close")
    )
    return day.join(prev, ["symbol", "day"]).filter(ok).select(
        "symbol",
        "day",
        "prev_close",
        "close_price",
        F.log(F.col("close_price") / F.col("prev_close")).alias("log_return"),
    )


def sanity_problems(candles: DataFrame) -> DataFrame:
    """Candle rows breaking a candle law, with the first failing check as ``problem``.

    Checks in order: ``misaligned`` (start not on a whole minute), ``bad_length``
    (end not start plus one minute), ``nan_price``, ``bad_range`` (low above open
    or close, or high below either) and ``bad_count`` (count below 1).
    """
    start_us = F.unix_micros(F.col("window_start"))
    any_nan = F.lit(False)
    for c in PRICE_COLUMNS:
        any_nan = any_nan | F.isnan(c)
    bad_range = (
        (F.col("low_price") > F.col("open_price"))
        | (F.col("low_price") > F.col("close_price"))
        | (F.col("high_price") < F.col("open_price"))
        | (F.col("high_price") < F.col("close_price"))
    )
    problem = (
        F.when(F.pmod(start_us, F.lit(60_000_000)) != 0, F.lit("misaligned"))
        .when(F.unix_micros(F.col("window_end")) - start_us != F.lit(60_000_000), F.lit("bad_length"))
        .when(any_nan, F.lit("nan_price"))
        .when(bad_range, F.lit("bad_range"))
        .when(F.col("trade_count") < 1, F.lit("bad_count"))
    )
    return (
        candles.select(*CANDLE_COLUMNS, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def revision_audit(candle_log: DataFrame) -> DataFrame:
    """Windows stored more than once: all rows, distinct rows, first and final counts."""
    distinct_rows = F.count_distinct(
        F.struct(*[F.col(c) for c in CANDLE_COLUMNS if c not in ("symbol", "window_start")])
    )
    return (
        candle_log.groupBy("symbol", "window_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            distinct_rows.alias("revisions"),
            F.min("trade_count").alias("first_count"),
            F.max("trade_count").alias("final_count"),
        )
        .filter(F.col("rows") > 1)
    )


def _null_safe_equal(a: Column, b: Column) -> Column:
    # NaN equals NaN in Spark's double comparison, so only NULL needs care.
    return a.eqNullSafe(b)


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare two candle tables window by window.

    ``status`` is ``only_stored``, ``only_recomputed``, ``match`` (open, high,
    low, close and count all equal; NaN equals NaN) or ``mismatch``.
    """
    cols = PRICE_COLUMNS + ["trade_count"]
    s = stored.select("symbol", "window_start", *[F.col(c).alias(f"s_{c}") for c in cols]).withColumn(
        "_s", F.lit(True)
    )
    r = recomputed.select("symbol", "window_start", *[F.col(c).alias(f"r_{c}") for c in cols]).withColumn(
        "_r", F.lit(True)
    )
    joined = s.join(r, ["symbol", "window_start"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & _null_safe_equal(F.col(f"s_{c}"), F.col(f"r_{c}"))
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_recomputed"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "symbol",
        "window_start",
        status.alias("status"),
        F.col("s_trade_count").alias("stored_count"),
        F.col("r_trade_count").alias("recomputed_count"),
    )


def dropped_per_window(streamed: DataFrame, complete: DataFrame) -> DataFrame:
    """Streamed final candles with ``dropped_ticks``: ticks the complete (batch) candle
    counts but the stream did not, per window.

    Windows whose every tick was dropped appear with NULL prices and a zero count.
    """
    s = streamed.select(*CANDLE_COLUMNS)
    c = complete.select("symbol", "window_start", F.col("window_end").alias("_end"),
                        F.col("trade_count").alias("_all"))
    joined = s.join(c, ["symbol", "window_start"], "full_outer")
    counted = F.coalesce(F.col("trade_count"), F.lit(0))
    return joined.select(
        "window_start",
        F.coalesce("window_end", "_end").alias("window_end"),
        "symbol",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        counted.alias("trade_count"),
        (F.coalesce(F.col("_all"), counted) - counted).alias("dropped_ticks"),
    )


def moving_close(candles: DataFrame, span: int = 5) -> DataFrame:
    """Mean close over each candle and up to ``span - 1`` candles before it, per symbol.

    The window runs per (symbol, UTC day), never over a symbol's whole history.
    Each day gets the last ``span - 1`` candles before it as carried-in rows: a
    day's tail (at most ``span - 1`` candles) is summarised per (symbol, day), and
    the tails of the ``span - 1`` previous non-empty days, which always hold
    enough candles, are gathered with a window over those one-row summaries.
    """
    k = span - 1
    base = candles.select("symbol", "window_start", "close_price").withColumn(
        "_day", F.to_date("window_start")
    )
    by_day_desc = Window.partitionBy("symbol", "_day").orderBy(F.col("window_start").desc())
    tails = (
        base.withColumn("_r", F.row_number().over(by_day_desc))
        .filter(F.col("_r") <= k)
        .groupBy("symbol", "_day")
        .agg(F.collect_list(F.struct("window_start", "close_price")).alias("_tail"))
    )
    prev_days = Window.partitionBy("symbol").orderBy("_day").rowsBetween(-k, -1)
    carry = tails.select(
        "symbol",
        "_day",
        # The last k of the sorted tails (slice from the end of the reversed array).
        F.reverse(
            F.slice(F.reverse(F.array_sort(F.flatten(F.collect_list("_tail").over(prev_days)))), 1, k)
        ).alias("_carry"),
    )
    carried = carry.select(
        "symbol", "_day", F.explode("_carry").alias("_c")
    ).select(
        "symbol", "_day", "_c.window_start", "_c.close_price", F.lit(True).alias("_carried")
    )
    rows = base.withColumn("_carried", F.lit(False)).unionByName(carried)
    w = Window.partitionBy("symbol", "_day").orderBy("window_start").rowsBetween(-k, 0)
    return (
        rows.select(
            "symbol",
            "window_start",
            "close_price",
            "_carried",
            F.avg("close_price").over(w).alias("ma_close"),
            F.count(F.lit(1)).over(w).cast("int").alias("candles_used"),
        )
        .filter(~F.col("_carried"))
        .drop("_carried")
    )


def hourly_volatility(candles: DataFrame) -> DataFrame:
    """Sample standard deviation of minute-to-minute log returns of closes, per hour.

    A return needs two minute candles of a symbol exactly one minute apart in the
    same UTC hour, both closes above zero and not NaN.
    """
    minute = candles.filter(F.date_trunc("minute", "window_start") == F.col("window_start"))
    prev = minute.select(
        "symbol",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_start"),
        F.col("close_price").alias("prev_close"),
    )
    pairs = minute.join(prev, ["symbol", "window_start"]).filter(
        (F.col("close_price") > 0)
        & (F.col("prev_close") > 0)
        & ~F.isnan("close_price")
        & ~F.isnan("prev_close")
        & (F.date_trunc("hour", "window_start") == F.date_trunc("hour", F.col("window_start") - F.expr("INTERVAL 1 MINUTE")))
    )
    returns = pairs.select(
        "symbol",
        F.date_trunc("hour", "window_start").alias("hour"),
        F.log(F.col("close_price") / F.col("prev_close")).alias("r"),
    )
    return returns.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("returns"), F.stddev_samp("r").alias("volatility")
    )


def fill_gaps(candles: DataFrame) -> DataFrame:
    """Minute candles with every empty minute between a symbol's first and last one filled.

    A filled minute has the latest earlier close as all four prices, no trades and
    ``filled`` true. Each candle is repeated up to the next one. That is looked up
    within the (symbol, UTC day); the day's last candle takes the first one of the
    symbol's next day with candles, from one row per day.
    """
    base = candles.select(*CANDLE_COLUMNS).withColumn("_day", F.to_date("window_start"))
    days = base.groupBy("symbol", "_day").agg(F.min("window_start").alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy("symbol").orderBy("_day"))
    in_day = F.lead("window_start").over(Window.partitionBy("symbol", "_day").orderBy("window_start"))
    minute = F.expr("INTERVAL 1 MINUTE")
    known = base.withColumn("_next", in_day).join(days.select("symbol", "_day", next_day.alias("_next_day")), ["symbol", "_day"])
    until = F.coalesce("_next", "_next_day", F.col("window_start") + minute)
    # Days first, then the minutes of each: a gap of years is never one array.
    day, one_day = F.date_trunc("day", "window_start"), F.expr("INTERVAL 1 DAY")
    days_on = known.withColumn("_last", until - minute).withColumn("_from", F.explode(F.sequence(day, "_last", one_day)))
    rows = days_on.withColumn("_minute", F.explode(F.sequence(
        F.greatest("window_start", "_from"), F.least("_last", F.col("_from") + one_day - minute), minute)))
    filled = F.col("_minute") > F.col("window_start")
    prices = [F.when(filled, F.col("close_price")).otherwise(F.col(c)).alias(c) for c in PRICE_COLUMNS]
    return rows.select(
        F.col("_minute").alias("window_start"),
        (F.col("_minute") + minute).alias("window_end"),
        "symbol",
        *prices,
        F.when(filled, F.lit(0)).otherwise(F.col("trade_count")).cast("bigint").alias("trade_count"),
        filled.alias("filled"),
    )


def lead_symbol(candles: DataFrame) -> str | None:
    """The symbol with the most trades; ties go to the first in byte order."""
    total = candles.groupBy("symbol").agg(F.sum("trade_count").alias("n"))
    row = total.orderBy(F.col("n").desc(), "symbol").first()
    return None if row is None else row["symbol"]


def hourly_returns(candles: DataFrame) -> DataFrame:
    """``symbol, hour, r``: the log return of each hour's last close on that of the hour before.

    Both hours must have a candle, and both closes must be finite and above zero.
    """
    last = F.max(F.struct("window_start", "close_price"))["close_price"]
    closes = candles.groupBy("symbol", F.date_trunc("hour", "window_start").alias("hour")).agg(last.alias("close"))
    closes = closes.filter((F.col("close") > 0) & (F.col("close") < float("inf")))
    before = closes.select("symbol", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("before"))
    return closes.join(before, ["symbol", "hour"]).select("symbol", "hour", (F.log("close") - F.log("before")).alias("r"))


def lead_beta(returns: DataFrame, lead: str | None) -> DataFrame:
    """``symbol, pairs, correlation, beta`` of each symbol's returns (see :func:`hourly_returns`) against ``lead``'s.

    Only hours in which both have a return count. Returns that are all equal have no
    correlation, and if they are the lead's, no beta either.
    """
    led = returns.filter(F.col("symbol") == F.lit(lead)).select("hour", F.col("r").alias("lead_r"))
    pairs = returns.filter(F.col("symbol") != F.lit(lead)).join(led, "hour")
    lead_varies = F.min("lead_r") < F.max("lead_r")
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(lead_varies & (F.min("r") < F.max("r")), F.corr("r", "lead_r")).alias("correlation"),
        F.when(lead_varies, F.covar_pop("r", "lead_r") / F.nullif(F.var_pop("lead_r"), F.lit(0.0))).alias("beta"),
    )
