"""Past stretches whose price curve looks like each symbol's latest one.

A window of minutes is compared by correlation, so level and size of the moves don't
matter. Every series is cut into days that overlap by a window's length. A task takes a
batch of such days and a block of patterns. With all windows brought to mean zero and
length one, one matrix product gives a day's correlations with the whole block. Only
the best window of a day is handed on for each pattern.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stretches of a series that a task takes at once, and patterns in a block.
STRETCHES, PATTERNS = 64, 512
DAY = 1440


def _normed(closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a series with mean zero and length one, and which of them have a shape at all."""
    windows = np.lib.stride_tricks.sliding_window_view(closes, length)
    usable = np.isfinite(windows).all(axis=1)
    usable[usable] = windows[usable].min(axis=1) < windows[usable].max(axis=1)
    # Brought to at most 1 first, so that squares neither overflow nor vanish.
    kept = windows[usable] / np.abs(windows[usable]).max(axis=1, keepdims=True)
    kept -= kept.mean(axis=1, keepdims=True)
    size = np.linalg.norm(kept, axis=1, keepdims=True)
    return kept / np.where(size > 0, size, 1), np.flatnonzero(usable)


def _best_matches(length: int):
    def match(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy(zero_copy_only=False)
        symbols, starts, closes = (rows.column(c).to_numpy() for c in ("symbol", "first", "closes"))
        patterns = []
        for i in np.flatnonzero(asks):
            normed, usable = _normed(closes[i], length)
            if len(usable):
                patterns.append((symbols[i], starts[i], normed[0]))
        found: list[tuple] = []
        if patterns:
            names, begun, shapes = zip(*patterns)
            begun, shapes = np.array(begun), np.array(shapes).T
            for i in np.flatnonzero(~asks):
                if len(closes[i]) < length:
                    continue
                normed, at = _normed(closes[i], length)
                if not len(at):
                    continue
                over = (starts[i] + at + length)[:, None] <= begun  # ended before the pattern began
                score = np.where(over, normed @ shapes, -np.inf)
                best = score.argmax(axis=0)
                found += [(names[n], begun[n], symbols[i], starts[i] + at[b], min(1.0, max(-1.0, score[b, n])))
                          for n, b in enumerate(best) if over[b, n]]
        columns = zip(*found) if found else [()] * 5
        types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["symbol", "pattern", "match_symbol", "match", "correlation"])

    return match


def similar_windows(series: DataFrame, length: int = 60, k: int = 10) -> DataFrame:
    """``symbol, rank, pattern_start, match_symbol, match_start, correlation``: the ``k`` best matches.

    ``series`` has ``symbol, window_start, close_price`` for every minute from a symbol's
    first to its last, see ``candles.fill_gaps``. A symbol's last ``length`` minutes are its
    pattern. Each symbol offers its best window that ended before the pattern began. Windows
    with a close that isn't finite, or with equal closes only, take no part.
    """
    day = max(DAY, length)
    minute = F.floor(F.unix_micros("window_start") / 60_000_000)
    minutes = series.select("symbol", minute.alias("minute"), "close_price")
    # A window that starts late in a day needs the first minutes of the next.
    days = F.when(F.col("minute") % day < length - 1, F.array(F.floor(F.col("minute") / day), F.floor(F.col("minute") / day) - 1)).otherwise(
        F.array(F.floor(F.col("minute") / day)))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("minute", "close_price"))), lambda x: x["close_price"])
    gathered = [F.min("minute").alias("first"), ordered.alias("closes")]
    stretches = minutes.withColumn("day", F.explode(days)).groupBy("symbol", "day").agg(*gathered).drop("day")
    ends = minutes.groupBy("symbol").agg(F.max("minute").alias("end"))
    patterns = minutes.join(ends, "symbol").filter(F.col("minute") > F.col("end") - length).groupBy("symbol").agg(*gathered)
    patterns = patterns.filter(F.size("closes") == length)

    # Two counts from one row: how many blocks there are of either kind.
    counts = minutes.groupBy("symbol").agg(F.ceil((F.max("minute") - F.min("minute") + 1) / day + 1).alias("days")).agg(
        F.count("*").alias("symbols"), F.sum("days").alias("days")).first()
    blocks, batches = -(-max(1, counts["symbols"]) // PATTERNS), -(-(counts["days"] or 1) // STRETCHES)

    def dealt(n: int, *by: str) -> Column:
        return F.array(F.pmod(F.xxhash64(*by), F.lit(n)).cast("int"))

    def every(n: int) -> Column:
        return F.sequence(F.lit(0), F.lit(n - 1))

    asking = patterns.withColumn("asks", F.lit(True)).withColumn("i", F.explode(dealt(blocks, "symbol"))).withColumn("j", F.explode(every(batches)))
    others = stretches.withColumn("asks", F.lit(False)).withColumn("i", F.explode(every(blocks))).withColumn("j", F.explode(dealt(batches, "symbol", "first")))
    found = asking.unionByName(others).groupBy("i", "j").applyInArrow(
        _best_matches(length), "symbol string, pattern bigint, match_symbol string, match bigint, correlation double")
    best = found.groupBy("symbol", "pattern", "match_symbol").agg(F.max(F.struct("correlation", (-F.col("match")).alias("less"))).alias("best"))
    order = Window.partitionBy("symbol").orderBy(F.desc("best.correlation"), "match_symbol")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "symbol", "rank", F.timestamp_seconds(F.col("pattern") * 60).alias("pattern_start"), "match_symbol",
        F.timestamp_seconds(-F.col("best.less") * 60).alias("match_start"), "best.correlation")
