"""Ordered per-key scans that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
hot symbol becomes one huge straggler. These helpers cut each key's rows into
time buckets: the window runs per (key, bucket), and the few rows that need a
neighbour from an earlier bucket get it from a small per-bucket summary (one
row per non-empty bucket) looked up with an equi-join. Results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value in the row just before,
    per ``key`` in ``order``; NULL for the key's first row.

    ``bucket`` must be non-decreasing along ``order`` within a key (such as the
    minute of the first order column). Ties in ``order`` are broken by the
    ``carry`` columns so that the result is deterministic. ``stage``, if given,
    materialises the windowed rows, which three branches read.
    """
    sort_cols = list(order) + [c for c in carry if c not in order]
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*sort_cols)
    b = b.withColumn("_rn", F.row_number().over(in_bucket))
    for c in carry:
        b = b.withColumn(f"prev_{c}", F.lag(c).over(in_bucket))
    if stage:
        b = stage(b)

    # Last row of every non-empty bucket, then the bucket before each bucket.
    last = b.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in sort_cols])).alias("_last")
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    last = last.select(
        key,
        "_bucket",
        F.lag("_last").over(by_bucket).alias("_before"),
    )
    firsts = b.filter(F.col("_rn") == 1).drop(*[f"prev_{c}" for c in carry]).join(
        last, [key, "_bucket"]
    )
    firsts = firsts.select(
        *[c for c in b.columns if not c.startswith("prev_")],
        *[F.col(f"_before.{c}").alias(f"prev_{c}") for c in carry],
    )
    rest = b.filter(F.col("_rn") > 1)
    return rest.unionByName(firsts).drop("_bucket", "_rn")
