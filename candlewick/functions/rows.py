"""Row selection that keeps an expensive per-row computation from being repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as a generator instead of a filter.

    Catalyst pushes a filter below the projections it depends on and inlines
    their expressions, so a filter on fields parsed from JSON would parse the
    text once per use of a field. A filter cannot pass a generator: ``inline`` over a
    one-element array (or NULL, which yields no row) keeps the parse in its own
    projection, evaluated once per row.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))
