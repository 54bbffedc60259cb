"""Readers for the landed tables the jobs start from.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder. Reads
are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import configure

MESSAGES = "tick_messages"
QUOTES = "quote_responses"
QUOTE_REQUESTS = "quote_requests"
RAW_ARCHIVE = "raw_archive"
PRICE_TICKS = "price_ticks"
CANDLE_LOG = "candle_log"

# Schemas of the landed tables, as DDL strings (also used for file streams).
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
QUOTE_SCHEMA = (
    "response_id bigint, requested_symbol string, status int, body string, "
    "fetched_at timestamp"
)
QUOTE_REQUEST_SCHEMA = "response_id bigint, sent_at timestamp"
RAW_SCHEMA = "value string"
TICK_TABLE_SCHEMA = "event_time bigint, event_timestamp timestamp, symbol string, price double"
CANDLE_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, open_price double, "
    "high_price double, low_price double, close_price double, trade_count bigint"
)
CLEAN_TICK_SCHEMA = "symbol string, price double, event_time bigint, event_timestamp timestamp"

SCHEMAS = {
    MESSAGES: MESSAGE_SCHEMA,
    QUOTES: QUOTE_SCHEMA,
    QUOTE_REQUESTS: QUOTE_REQUEST_SCHEMA,
    RAW_ARCHIVE: RAW_SCHEMA,
    PRICE_TICKS: TICK_TABLE_SCHEMA,
    CANDLE_LOG: CANDLE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` (UTC session settings applied)."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))
