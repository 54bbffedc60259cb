"""Default parameters for the dashboard and audit queries, derived from the data.

A dashboard asks for one symbol over a range; by default the busiest symbol
(most rows, ties by text) over the second UTC day of the table, and the stale
feed check looks at noon of that day. Each is one small aggregate.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_symbol(df: DataFrame) -> str | None:
    row = (
        df.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol").asc())
        .select("symbol")
        .first()
    )
    return None if row is None else row[0]


def second_day(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """``[first day + 1 day, first day + 2 days)`` of ``time_col`` (UTC)."""
    row = df.agg(F.date_trunc("day", F.min(time_col)).alias("d")).first()
    start = (row[0] if row and row[0] else datetime(1970, 1, 1)) + timedelta(days=1)
    return start, start + timedelta(days=1)
