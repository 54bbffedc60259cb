"""Serving-table contracts: column order, types, non-null columns and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.sources.tables import CANDLE_SCHEMA, TICK_TABLE_SCHEMA

TICK_KEY = ["event_time", "event_timestamp", "symbol", "price"]


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select ``schema``'s columns in its order and types, failing on any NULL.

    Spark's file tables do not enforce NOT NULL, so every value passes through
    ``coalesce(value, raise_error(...))``: a NULL fails the task, and with it the
    write, instead of loading a bad row. NaN is a value, not a NULL.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cols = []
    for f in struct.fields:
        value = F.col(f.name).cast(f.dataType)
        message = F.lit(f"NULL in NOT NULL column {f.name}")
        cols.append(F.coalesce(value, F.raise_error(message).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def conform_candles(candles: DataFrame) -> DataFrame:
    """Candles in the serving table's column order and types, never NULL."""
    return conform(candles, CANDLE_SCHEMA)


def conform_ticks(ticks: DataFrame) -> DataFrame:
    """Clean ticks in the serving table's order: event_time, event_timestamp, symbol, price."""
    return conform(ticks, TICK_TABLE_SCHEMA)


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct rows over all four columns (NaN equals NaN when grouping)."""
    return ticks.select(*TICK_KEY).distinct()


def rows_to_insert(table: DataFrame, new_rows: DataFrame, key: list[str] = TICK_KEY) -> DataFrame:
    """Distinct new rows that the table does not hold yet (a left anti join on ``key``).

    Join keys are null-safe and NaN-normalised, so re-running inserts nothing.
    """
    fresh = new_rows.select(*key).distinct()
    return fresh.join(table.select(*key), key, "left_anti")


def merged_ticks(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table after the merge: one row per distinct tick found in either input."""
    return dedup_ticks(table).unionByName(rows_to_insert(table, new_rows)).distinct()
