"""Batch queries over the landed tables of one folder.

Each function takes a session and the folder holding ``tick_messages``,
``quote_responses``, ``raw_archive``, ``price_ticks`` and ``candle_log`` and
returns a DataFrame. Most are lazy. The few whose plans read one intermediate
result in several branches write it first under the shared working folder, and
the series queries derive their default parameters with one small aggregate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import analysis, audits, candles, charts, cleaning, quotes, serving, similar, sketches
from candlewick.plans import params
from candlewick.sources.lake import staged
from candlewick.sources.tables import (
    CANDLE_LOG,
    MESSAGES,
    PRICE_TICKS,
    QUOTE_REQUESTS,
    QUOTES,
    RAW_ARCHIVE,
    read_table,
)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def _clean(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return cleaning.clean_ticks(_messages(spark, folder), keep=keep)


def _final(spark: SparkSession, folder: str) -> DataFrame:
    return candles.final_candles(read_table(spark, folder, CANDLE_LOG))


# --- cleaning -----------------------------------------------------------------


def clean_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean ticks of every readable topic message, repeats kept."""
    return _clean(spark, folder)


def extract_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The raw texts of the three message fields, before any typing."""
    return cleaning.extract_fields(_messages(spark, folder))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages that the cleaning drops, with the first reason that applies, as a table of their own."""
    return staged(cleaning.quarantine(_messages(spark, folder)), "message-quarantine")


def dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return audits.dedup_messages(_messages(spark, folder))


# --- candles from ticks -------------------------------------------------------


def ohlc_candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles per symbol from the topic's clean ticks."""
    return candles.ohlc(_clean(spark, folder), "1 minute")


def ohlc_candles_1h(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour candles per symbol from the topic's clean ticks."""
    return candles.ohlc(_clean(spark, folder), "1 hour")


def ohlc_candles_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily candles per symbol from the clean-tick serving table."""
    return analysis.daily_candles(read_table(spark, folder, PRICE_TICKS))


def ohlc_sliding_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute candles sliding by one minute."""
    return candles.sliding_candles(_clean(spark, folder), 5).select(
        "symbol", "window_start", "window_end", "open_price", "high_price",
        "low_price", "close_price", "trade_count",
    )


def ohlc_quote_ticks_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles of decoded quote ticks with exact decimal prices."""
    ticks = quotes.quote_ticks_for_candles(quotes.decode_quotes(read_table(spark, folder, QUOTES)))
    df = candles.ohlc(ticks, "1 minute")
    return df.select(
        "symbol", "window_start", "window_end", "open_price", "high_price",
        "low_price", "close_price", "trade_count",
    )


# --- serving-table analysis ---------------------------------------------------


def minute_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per symbol and minute over the clean-tick serving table."""
    return analysis.minute_average(read_table(spark, folder, PRICE_TICKS))


def latest_minute_avg(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 minute averages across all symbols."""
    return analysis.latest_minute_averages(read_table(spark, folder, PRICE_TICKS), 100)


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest symbol's ticks over the table's second day."""
    ticks = read_table(spark, folder, PRICE_TICKS)
    symbol = params.busiest_symbol(ticks)
    t_from, t_to = params.second_day(ticks, "event_timestamp")
    return analysis.price_series(ticks, symbol, t_from, t_to)


def price_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 points per symbol that keep the shape of its whole price series."""
    return charts.chart_points(read_table(spark, folder, PRICE_TICKS), 100)


def symbol_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ticks, active minutes and price range per symbol."""
    return analysis.daily_stats(read_table(spark, folder, PRICE_TICKS))


def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest open-to-close moves of each day."""
    return analysis.top_movers(analysis.daily_candles(read_table(spark, folder, PRICE_TICKS)), 10)


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols silent for over 15 minutes at noon of the table's second day."""
    ticks = read_table(spark, folder, PRICE_TICKS)
    day, _ = params.second_day(ticks, "event_timestamp")
    return analysis.stale_symbols(ticks, day + timedelta(hours=12), 15)


def tick_time_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows whose epoch milliseconds disagree with their timestamp."""
    return audits.time_mismatch(read_table(spark, folder, PRICE_TICKS))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily price percentiles per symbol."""
    return sketches.daily_price_percentiles(read_table(spark, folder, PRICE_TICKS))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct symbols per hour."""
    return sketches.hourly_distinct_symbols(read_table(spark, folder, PRICE_TICKS))


def tick_table_dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct serving-table rows."""
    return serving.dedup_ticks(read_table(spark, folder, PRICE_TICKS))


# --- topic analysis -----------------------------------------------------------


def latest_price_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's most recent clean tick."""
    return analysis.latest_per_symbol(_clean(spark, folder))


def price_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks moving more than 5% from the symbol's previous tick."""
    return analysis.price_spikes(_clean(spark, folder), 0.05, stage=staged)


def feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of activity per symbol separated by pauses over 5 minutes."""
    return analysis.sessions(_clean(spark, folder), 5 * 60_000)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered copies and producer resends per topic partition."""
    return audits.duplicate_report(_messages(spark, folder))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return audits.offset_gaps(_messages(spark, folder))


def future_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ticks stamped over 5 minutes ahead of arrival."""
    return audits.future_ticks(_messages(spark, folder), 5 * 60_000)


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ticks a two-minute watermark may drop, in arrival order."""
    ordered = staged(audits.in_arrival_order(_messages(spark, folder)), "arrival-order")
    return audits.late_ticks_in_order(ordered)


def symbol_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean messages whose key differs from the symbol inside."""
    return audits.key_mismatch(_messages(spark, folder))


def message_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages kept and dropped per partition, hour and reason."""
    return audits.quality_hourly(_messages(spark, folder))


def ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hourly percentiles of the broker delay."""
    return sketches.hourly_delay_percentiles(audits.ingest_delays(_messages(spark, folder)))


def approx_top_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys holding at least 1% of keyed messages."""
    return sketches.heavy_keys(_messages(spark, folder), 0.01)


# --- quotes -------------------------------------------------------------------


def decode_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Good quote responses as ticks with exact decimal prices."""
    return quotes.decode_quotes(read_table(spark, folder, QUOTES))


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write bad quote responses, with the first failing check, as a table of their own."""
    return staged(quotes.quote_rejects(read_table(spark, folder, QUOTES)), "quote-rejects")


def encode_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quote ticks as keyed compact JSON messages."""
    return quotes.encode_messages(quotes.decode_quotes(read_table(spark, folder, QUOTES)))


def quote_error_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per requested symbol, hour and outcome."""
    return quotes.error_hourly(read_table(spark, folder, QUOTES))


def quote_symbol_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Good responses naming another symbol than requested."""
    return quotes.symbol_mismatch(read_table(spark, folder, QUOTES))


def quote_latency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact latency percentiles of the quote endpoint per requested symbol and hour."""
    return quotes.latency_hourly(read_table(spark, folder, QUOTES), read_table(spark, folder, QUOTE_REQUESTS))


def quote_tick_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Good quotes against the topic's latest price for their symbol at that moment."""
    return quotes.with_latest_tick(decode_quote_responses(spark, folder), _clean(spark, folder), staged)


# --- the candle table ---------------------------------------------------------


def candle_log_final(spark: SparkSession, folder: str) -> DataFrame:
    """One final candle per (symbol, window_start) from the revision log."""
    return _final(spark, folder)


def candle_log_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Windows stored more than once and how far their rows disagree."""
    return candles.revision_audit(read_table(spark, folder, CANDLE_LOG))


def latest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 rows of the candle table as stored."""
    return analysis.latest_candles(read_table(spark, folder, CANDLE_LOG), 100, by_count=True)


def latest_final_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 candles after revisions are collapsed."""
    return analysis.latest_candles(_final(spark, folder), 100, by_count=False)


def latest_candle_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's most recent final candle."""
    return analysis.latest_candle_per_symbol(_final(spark, folder))


def candle_series(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest symbol's final candles over the table's second day."""
    final = _final(spark, folder)
    symbol = params.busiest_symbol(read_table(spark, folder, CANDLE_LOG))
    t_from, t_to = params.second_day(final, "window_start")
    return analysis.candle_series(final, symbol, t_from, t_to)


def candle_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles rolled up from final minute candles."""
    final = _final(spark, folder)
    return candles.rollup(final.filter(candles.is_minute_candle(final)), "1 hour")


def candle_rollup_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute candles rolled up from final minute candles."""
    final = _final(spark, folder)
    return candles.rollup(final.filter(candles.is_minute_candle(final)), "5 minutes")


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close-to-close log returns per symbol from the serving ticks."""
    return candles.daily_returns(analysis.daily_candles(read_table(spark, folder, PRICE_TICKS)))


def candle_sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Candle rows that break a candle law, with the first failing check."""
    return candles.sanity_problems(read_table(spark, folder, CANDLE_LOG))


def close_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Five-candle moving average of final closes per symbol."""
    return candles.moving_close(_final(spark, folder), 5)


def hourly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volatility of minute log returns of final closes."""
    return candles.hourly_volatility(_final(spark, folder))


def candle_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Final minute candles with empty minutes filled from the previous close."""
    final = _final(spark, folder)
    return candles.fill_gaps(final.filter(candles.is_minute_candle(final)))


def similar_price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten past hours, of different symbols, that look most like each symbol's latest hour."""
    return similar.similar_windows(candle_gap_fill(spark, folder))


def lead_symbol_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How each symbol's hourly returns follow those of the most traded symbol."""
    final = _final(spark, folder)
    return candles.lead_beta(candles.hourly_returns(final), candles.lead_symbol(final))


def recomputed_minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles recomputed from every serving-table tick, by timestamp."""
    ticks = read_table(spark, folder, PRICE_TICKS)
    return candles.ohlc(ticks, "1 minute", order="event_timestamp")


def candle_reconcile_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored final candles against candles recomputed from the serving ticks."""
    return candles.reconcile(_final(spark, folder), recomputed_minute_candles(spark, folder))


def conform_candle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Minute candles of the topic in serving order and types, failing on a NULL."""
    return serving.conform_candles(ohlc_candles_1m(spark, folder))


def raw_archive_values(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive as stored."""
    return read_table(spark, folder, RAW_ARCHIVE)


def raw_archive_candles(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles of the clean ticks in the raw archive."""
    ticks = cleaning.clean_ticks(read_table(spark, folder, RAW_ARCHIVE))
    return candles.ohlc(ticks, "1 minute").select(*candles.CANDLE_COLUMNS)


def symbol_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ticks and last event time per symbol."""
    return analysis.symbol_counts(_clean(spark, folder))


def message_quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per partition and outcome."""
    return audits.quality_totals(_messages(spark, folder))
