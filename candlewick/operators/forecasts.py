"""Forecasts of each symbol's next hourly close from the daily and hourly cycles of its prices.

A close is forecast as the last known one, moved by what the symbol's cycles usually do
between the two times. The cycles are learned by regression: the log change from one
hourly close to the next is explained by how the phases of the day and of the hour changed.
All that the regression needs are sums per symbol, so a busy symbol is no burden to one task.
A symbol with little history is drawn towards the cycles of all symbols together, and one
without any takes those.
"""

from __future__ import annotations

from datetime import datetime
from math import log, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Minutes of the cycles; each has a cosine and a sine.
PERIODS = (1440, 60)
TERMS = 2 * len(PERIODS)
# How much evidence the cycles of all symbols count for.
PRIOR = 0.3
# Changes to more than twice or less than half the price count as that, in learning and in forecasts.
LARGEST_CHANGE = log(2)
SMALLEST_PRICE, LARGEST_PRICE = 5e-324, 1.7976931348623157e308


def _phases(minute: Column, periods: tuple[int, ...] = PERIODS) -> list[Column]:
    return [wave(minute % period * (2 * pi / period)) for period in periods for wave in (F.cos, F.sin)]


def _bounded(change: Column) -> Column:
    return F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change))


def hourly_closes(candles: DataFrame) -> DataFrame:
    """``symbol, hour, minute, close``: the latest candle of each hour and its minute since 1970.

    Candles whose close isn't finite and above zero are left out.
    """
    usable = candles.filter((F.col("close_price") > 0) & (F.col("close_price") < float("inf")))
    last = F.max(F.struct("window_start", "close_price")).alias("last")
    return usable.groupBy("symbol", F.date_trunc("hour", "window_start").alias("hour")).agg(last).select(
        "symbol", "hour", F.floor(F.unix_micros("last.window_start") / 60_000_000).alias("minute"), F.col("last.close_price").alias("close"))


@F.pandas_udf(ArrayType(DoubleType()))
def _solved(products: pd.Series, moments: pd.Series, towards: pd.Series) -> pd.Series:
    """Ridge regression per row, drawn to ``towards`` instead of zero."""
    left = np.stack(products.to_list()).reshape(-1, TERMS, TERMS) + PRIOR * np.eye(TERMS)
    right = np.stack(moments.to_list()) + PRIOR * np.stack(towards.to_list())
    return pd.Series(list(np.linalg.solve(left, right[..., None])[..., 0]))


def learn_cycles(closes: DataFrame) -> DataFrame:
    """The model: ``symbol, cycles, close_minute, close_phases``, with a row of NULL symbol for all together.

    ``closes`` is as :func:`hourly_closes` gives it. ``cycles`` weighs the phases of
    the day and of the hour. ``close_minute`` and ``close_phases`` say when in an hour the
    symbol's last candle usually comes. Without closes there are no rows.
    """
    before = Window.partitionBy("symbol").orderBy("hour")  # one row an hour
    phases = closes.withColumn("phases", F.array(*_phases(F.col("minute"))))
    steps = phases.select(
        "symbol", "minute", "phases",
        F.lag("phases").over(before).alias("from"),
        _bounded(F.log("close") - F.log(F.lag("close").over(before))).alias("change"),
        # The longer the step, the more else moves the price.
        (60 / (60 + F.col("minute") - F.lag("minute").over(before))).alias("weight"))
    moved = [F.col("phases")[i] - F.col("from")[i] for i in range(TERMS)]
    others = [F.col("weight") * m for m in moved]

    def total(values: list[Column]) -> Column:
        return F.array(*[F.coalesce(F.sum(v), F.lit(0.0)) for v in values])

    sums = steps.groupBy("symbol").agg(
        total([a * b for a in others for b in moved]).alias("products"),
        total([a * F.col("change") for a in others]).alias("moments"),
        total([(F.col("minute") % 60).cast("double"), F.col("phases")[TERMS - 2], F.col("phases")[TERMS - 1]]).alias("ends"),
        F.count("*").alias("n"))

    def model(rows: DataFrame, towards: list[float]) -> DataFrame:
        drawn = F.array(*[F.lit(w) for w in towards])
        minute, *phases = [F.col("ends")[i] / F.col("n") for i in range(3)]
        return rows.select("symbol", _solved("products", "moments", drawn).alias("cycles"), minute.alias("close_minute"), F.array(*phases).alias("close_phases"))

    together = sums.agg(
        F.lit(None).cast("string").alias("symbol"), *[total([F.col(c)[i] for i in range(size)]).alias(c) for c, size in (
            ("products", TERMS**2), ("moments", TERMS), ("ends", 3))], F.sum("n").alias("n")).filter("n > 0")
    shared = model(together, [0.0] * TERMS)
    row = shared.first()  # the weights of all symbols together
    return shared if row is None else shared.unionByName(model(sums, row["cycles"]))


def forecast_closes(closes: DataFrame, model: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """``symbol, hour, last_close, forecast, actual_close`` for each hour from ``start`` to ``end``, both included.

    ``closes`` is as :func:`hourly_closes` gives it and ``model`` as :func:`learn_cycles`
    does. A symbol has a row for every hour that it has a close before. Only the latest of
    those is used; ``actual_close`` is there to compare with and NULL if the hour has none.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    following = Window.partitionBy("symbol").orderBy("hour")  # one row an hour
    # A close is the latest one for the hours after its own, up to that of the next close.
    known = closes.select(
        "symbol", "minute", "close", F.greatest(F.col("hour") + hour, first).alias("from"),
        F.least(F.lead("hour").over(following), last).alias("to"),
        F.lead("hour").over(following).alias("next_hour"), F.lead("close").over(following).alias("next_close"))
    asked = known.filter(F.col("from") <= F.col("to")).withColumn("hour", F.explode(F.sequence("from", "to", hour)))

    own = model.filter("symbol IS NOT NULL")
    matched = asked.join(own, "symbol", "left")
    shared = model.filter("symbol IS NULL").first()
    if shared is not None:
        for name in ("cycles", "close_phases"):
            matched = matched.withColumn(name, F.coalesce(name, F.array(*[F.lit(v) for v in shared[name]])))
        matched = matched.withColumn("close_minute", F.coalesce("close_minute", F.lit(shared["close_minute"])))
    # The minute of the close to come isn't known: take the symbol's mean minute and mean phases.
    expected = F.floor(F.unix_micros("hour") / 60_000_000) + F.col("close_minute")
    then = [*_phases(expected, PERIODS[:-1]), F.col("close_phases")[0], F.col("close_phases")[1]]
    change = sum((F.col("cycles")[i] * (a - b) for i, (a, b) in enumerate(zip(then, _phases(F.col("minute"))))), F.lit(0.0))
    moved = F.col("close") * F.exp(_bounded(F.coalesce(change, F.lit(0.0))))
    return matched.select(
        "symbol", "hour", F.col("close").alias("last_close"),
        F.greatest(F.lit(SMALLEST_PRICE), F.least(F.lit(LARGEST_PRICE), moved)).alias("forecast"),
        F.when(F.col("hour") == F.col("next_hour"), F.col("next_close")).alias("actual_close"))
