"""Few points that keep the visible shape of a long price series.

A series is cut into slices of equal time, and each slice keeps the point that forms the
largest triangle with the point kept before it and the mean of the slice after it. For a
given base line the area grows evenly with the distance from it, so only corners of a
slice's convex hull can win. Slices with many points are first reduced to these, in
parallel and in chunks of bounded size. The choice itself then goes through the few
points left per slice, one symbol at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points of a symbol that one task looks at for a hull.
CHUNK = 200_000
# A slice with more points than this is reduced to its hull.
MANY = 1000


def _half_hull(t: list, p: list) -> list[int]:
    """Positions of the lower hull of points in order."""
    kept: list[int] = []
    for i in range(len(t)):
        while len(kept) > 1:
            a, b = kept[-2:]
            if (t[b] - t[a]) * (p[i] - p[a]) - (p[b] - p[a]) * (t[i] - t[a]) > 0:
                break
            kept.pop()
        kept.append(i)
    return kept


def _corners(points: pa.Table) -> pa.Table:
    """The points of one slice that are corners of their convex hull."""
    points = points.sort_by([("t", "ascending"), ("price", "ascending")])
    t = points.column("t").to_numpy()
    t, p = (t - t[0]).astype(float).tolist(), points.column("price").to_pylist()
    return points.take(sorted({*_half_hull(t, p), *_half_hull(t, [-x for x in p])}))


def _largest_triangles(series: pa.Table) -> pa.Table:
    """One symbol's kept points: its ends and one corner for each slice that has any."""
    series = series.sort_by([("slice", "ascending"), ("t", "ascending"), ("price", "ascending")])
    slices, start = series.column("slice").to_numpy(), series.column("t").to_numpy().min()
    t, p = (series.column("t").to_numpy() - start).astype(float), series.column("price").to_numpy()
    mean_t, mean_p = series.column("mean_t").to_numpy() - float(start), series.column("mean_price").to_numpy()
    first = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])  # the first point, each slice, the last point
    kept = [0]
    for lo, hi in zip(first[1:], first[2:]):
        a, c = kept[-1], (mean_t[hi], mean_p[hi])
        area = np.abs((t[a] - c[0]) * (p[lo:hi] - p[a]) - (t[a] - t[lo:hi]) * (c[1] - p[a]))
        kept.append(lo + int(area.argmax()))
    return series.take([*kept, len(series) - 1]).select(["symbol", "t", "price"])


def chart_points(ticks: DataFrame, points: int = 100) -> DataFrame:
    """At most ``points`` (3 or more) of each symbol's ticks: ``symbol, event_timestamp, price``.

    A symbol's points are its distinct pairs of time and finite price. With no more than
    ``points`` it keeps them all. The first and last always stay.
    """
    finite = ~F.isnan("price") & (F.abs("price") < float("inf"))
    series = ticks.filter(finite).select("symbol", F.unix_micros("event_timestamp").alias("t"), "price").distinct()
    point = F.struct("t", "price")
    ends = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.min(point).alias("first"), F.max(point).alias("last"))
    rows = series.join(ends, "symbol")
    passed, span = (F.col("t") - F.col("first.t")).cast("decimal(20,0)"), (F.col("last.t") - F.col("first.t")).cast("decimal(20,0)")
    at = F.coalesce(F.floor(passed * (points - 2) / F.nullif(span, F.lit(0))), F.lit(points))
    rows = rows.withColumn("slice", F.when(point == F.col("first"), -1).when(point == F.col("last"), points)
                           .otherwise(F.least(at, F.lit(points - 3))).cast("int"))
    long = rows.filter(F.col("n") > points)
    means = long.groupBy("symbol", "slice").agg(
        F.count(F.lit(1)).alias("size"), F.avg("t").alias("mean_t"), F.avg("price").alias("mean_price"))
    chunk = F.pmod(F.xxhash64("t"), F.ceil(F.col("n") / CHUNK)).cast("int")
    columns = "symbol string, slice int, chunk int, t bigint, price double"
    sized = long.join(means, ["symbol", "slice"]).select("symbol", "slice", chunk.alias("chunk"), "t", "price", "size")
    corners = sized.filter(F.col("size") > MANY).drop("size")
    for group in (("symbol", "slice", "chunk"), ("symbol", "slice")):
        corners = corners.groupBy(*group).applyInArrow(_corners, columns)
    left = sized.filter(F.col("size") <= MANY).drop("size").unionByName(corners)
    kept = left.drop("chunk").join(means.drop("size"), ["symbol", "slice"]).groupBy("symbol").applyInArrow(
        _largest_triangles, "symbol string, t bigint, price double")
    short = rows.filter(F.col("n") <= points).select("symbol", "t", "price")
    return kept.unionByName(short).select("symbol", F.timestamp_micros("t").alias("event_timestamp"), "price")
