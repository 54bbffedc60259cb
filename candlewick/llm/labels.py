"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that a model is fitted on at most, give or take sampling error.
TRAINING_ROWS = 20_000


def training_sample(labels: DataFrame, key: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` of the labelled rows, or all if there are fewer, chosen by a hash of ``key``.

    The choice depends on the keys alone, so reruns fit the same model.
    """
    share = min(1.0, rows / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64(key, F.lit("training")), F.lit(1_000_000)) < share * 1_000_000)
