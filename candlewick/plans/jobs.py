"""Batch jobs that write tables: backfills, rebuilds, loads, merges and layouts.

Each job reads the landed tables of one folder, writes its outputs under a
fresh folder of the shared working directory (``spark.checkpoint.dir``) and
returns the written table read back, so the result reflects what was stored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles, cleaning, forecasts, quotes, serving, sketches
from candlewick.plans import params
from candlewick.sources import keyed, lake
from candlewick.sources.tables import CANDLE_LOG, CANDLE_SCHEMA, MESSAGES, PRICE_TICKS, QUOTES, RAW_ARCHIVE, read_table
from candlewick.session import new_work_dir

CANDLE_KEY = ["symbol", "window_start"]
# Topic the producer job publishes to unless told otherwise.
DEFAULT_TOPIC = "price-ticks"


def backfill_lake(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Rebuild the clean lake and the keyed minute-candle table from raw values.

    The clean lake is overwritten as a whole and the candles are upserted on
    (symbol, window_start), so running the job again leaves the same tables.
    Batch runs drop nothing for lateness.
    """
    ticks = cleaning.clean_ticks(raw)
    ticks.write.mode("overwrite").parquet(f"{root}/clean")
    clean = spark.read.parquet(f"{root}/clean")
    minute = keyed.hour_partition(candles.ohlc(clean, "1 minute").select(*candles.CANDLE_COLUMNS))
    keyed.upsert(minute, f"{root}/candles", CANDLE_KEY, "part_hour", staging=f"{root}/_staging")
    return keyed.read_keyed(spark, f"{root}/candles", "part_hour", minute.schema)


def lake_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the raw archive and return the candle table."""
    return backfill_lake(spark, read_table(spark, folder, RAW_ARCHIVE), new_work_dir(spark, "backfill"))


def candle_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Merge candles recomputed from the serving ticks into the deduplicated candle table.

    The final candles are loaded into a keyed table; the recomputed candles are
    written to a staging table and upserted, replacing stored windows. Stored
    rows with misaligned windows stay, as no recomputed window has their key.
    """
    root = new_work_dir(spark, "rebuild")
    final = keyed.hour_partition(candles.final_candles(read_table(spark, folder, CANDLE_LOG)))
    keyed.upsert(final, f"{root}/candles", CANDLE_KEY, "part_hour", staging=f"{root}/_load")
    ticks = read_table(spark, folder, PRICE_TICKS)
    recomputed = candles.ohlc(ticks, "1 minute", order="event_timestamp").select(*candles.CANDLE_COLUMNS)
    recomputed.write.mode("overwrite").parquet(f"{root}/staging")
    staged = keyed.hour_partition(spark.read.parquet(f"{root}/staging"))
    keyed.upsert(staged, f"{root}/candles", CANDLE_KEY, "part_hour", staging=f"{root}/_merge")
    return keyed.read_keyed(spark, f"{root}/candles", "part_hour")


def retain_candles(spark: SparkSession, table: str, cutoff: datetime, staging: str) -> None:
    """Turn the candles before ``cutoff``, the start of a UTC hour, into hourly ones; newer ones stay.

    ``table`` is a keyed candle table partitioned by hour. Only hours that still hold
    other than hourly candles are read whole and replaced, so a daily run touches the
    hours that have come of age since the last. If a run fails, run it again with the
    same ``staging``: no candle is lost.
    """
    keyed.finish_replacement(spark, table, "part_hour", staging)
    stored = spark.read.schema(f"{CANDLE_SCHEMA}, part_hour bigint").parquet(table)
    old = stored.filter((F.col("part_hour") < int(cutoff.strftime("%Y%m%d%H"))))
    hour = F.date_trunc("hour", "window_start")
    hourly = (F.col("window_start") == hour) & (F.col("window_end") == hour + F.expr("INTERVAL 1 HOUR"))
    due = old.join(old.filter(~hourly).select("part_hour").distinct(), "part_hour", "left_semi")
    rolled = keyed.hour_partition(candles.rollup(due, "1 hour").select(*candles.CANDLE_COLUMNS))
    keyed.replace_partitions(rolled, table, "part_hour", staging)


def candle_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the final candles into a keyed table, then keep minutes for its newest day only."""
    root = new_work_dir(spark, "retention")
    final = keyed.hour_partition(candles.final_candles(read_table(spark, folder, CANDLE_LOG)))
    keyed.upsert(final, f"{root}/candles", CANDLE_KEY, "part_hour", staging=f"{root}/_load")
    newest = read_table(spark, folder, CANDLE_LOG).agg(F.date_trunc("day", F.max("window_start")).cast("string")).first()[0]
    if newest:
        retain_candles(spark, f"{root}/candles", datetime.fromisoformat(newest), f"{root}/_retention")
    return keyed.read_keyed(spark, f"{root}/candles", "part_hour", final.schema)


def tick_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the topic's clean ticks to a serving table in its order and types.

    ``conform`` fails the write on any NULL. The load is at-least-once: the
    table has no key, so a repeated load repeats rows.
    """
    root = new_work_dir(spark, "tick-load")
    ticks = serving.conform_ticks(cleaning.clean_ticks(read_table(spark, folder, MESSAGES)))
    ticks.write.mode("append").parquet(f"{root}/price_ticks")
    return spark.read.parquet(f"{root}/price_ticks")


def load_ticks_jdbc(ticks: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append clean ticks to a relational serving table in its order and types.

    The table has no key, so the load is at-least-once; a NULL fails the write.
    """
    from candlewick.sources import jdbc

    jdbc.append(serving.conform_ticks(ticks), url, table, properties)


def tick_table_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the serving table with its distinct rows, as a new table version.

    The distinct rows are written to a new folder that becomes the table; the
    old version stays readable for queries still using it.
    """
    root = new_work_dir(spark, "tick-dedup")
    serving.dedup_ticks(read_table(spark, folder, PRICE_TICKS)).write.parquet(f"{root}/price_ticks")
    return spark.read.parquet(f"{root}/price_ticks")


def insert_missing_ticks(spark: SparkSession, table: str, new_rows: DataFrame, staging: str) -> DataFrame:
    """Append to the table at ``table`` only the rows it does not hold yet.

    The missing rows are staged first, then appended, so the job never reads and
    writes the table's files at once; with nothing missing nothing is written.
    """
    inserts = serving.rows_to_insert(spark.read.parquet(table), new_rows)
    inserts.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    if staged.limit(1).count():
        staged.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def tick_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's clean ticks into the serving table.

    The serving rows are first loaded, without repeats, into a table of this
    job; the merge appends only the clean ticks that table does not hold, so
    running it again inserts nothing.
    """
    root = new_work_dir(spark, "tick-merge")
    table = f"{root}/price_ticks"
    serving.dedup_ticks(read_table(spark, folder, PRICE_TICKS)).write.parquet(table)
    new_rows = serving.conform_ticks(cleaning.clean_ticks(read_table(spark, folder, MESSAGES)))
    return insert_missing_ticks(spark, table, new_rows, f"{root}/_inserts")


def quote_ingest(spark: SparkSession, responses: DataFrame, root: str, topic: str) -> DataFrame:
    """Decode responses, write rejects with their error code, publish keyed messages.

    Messages land as Parquet with the Kafka sink's columns (``key, value, topic``);
    :func:`candlewick.sources.topic.write_topic` sends the same rows to a broker.
    """
    ticks, rejects = quotes.split_quotes(responses)
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    messages = quotes.encode_messages(ticks, as_bytes=True).select(
        "key", "value", F.lit(topic).alias("topic")
    )
    messages.write.mode("overwrite").parquet(f"{root}/messages")
    return spark.read.parquet(f"{root}/messages")


def quote_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The producer job over the landed quote responses."""
    root = new_work_dir(spark, "quote-ingest")
    return quote_ingest(spark, read_table(spark, folder, QUOTES), root, DEFAULT_TOPIC)


def _clustered_copy(spark: SparkSession, folder: str) -> str:
    path = f"{new_work_dir(spark, 'clustered')}/price_ticks"
    lake.write_clustered(read_table(spark, folder, PRICE_TICKS), path)
    return path


def clustered_tick_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table rewritten clustered by day, symbol and time, read back."""
    return spark.read.parquet(_clustered_copy(spark, folder)).select(
        "event_time", "event_timestamp", "symbol", "price", "day"
    )


def interleaved_tick_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table rewritten so that reads of one symbol and reads of one hour are both cheap, read back."""
    path = f"{new_work_dir(spark, 'interleaved')}/price_ticks"
    lake.write_interleaved(read_table(spark, folder, PRICE_TICKS), path)
    return spark.read.parquet(path)


def clustered_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest symbol's ticks over the second day, read from the clustered copy."""
    path = _clustered_copy(spark, folder)
    ticks = read_table(spark, folder, PRICE_TICKS)
    symbol = params.busiest_symbol(ticks)
    t_from, t_to = params.second_day(ticks, "event_timestamp")
    return lake.read_clustered_range(spark, path, symbol, t_from, t_to).select(
        "event_time", "event_timestamp", "symbol", "price"
    )


def add_price_summaries(ticks: DataFrame, store: str, load: int, staging: str) -> None:
    """Add ticks to the stored hourly price summaries, without reading earlier ticks.

    Loads are numbered upwards. Only the days that ``ticks`` reaches into are rewritten; a
    load that is run again with the same number and ticks changes nothing.
    """
    parts = sketches.hourly_price_summaries(ticks).withColumn("load", F.lit(load).cast("bigint")).withColumn(
        "part_day", F.date_format("hour", "yyyyMMdd").cast("bigint"))

    def merge(rows: DataFrame) -> DataFrame:
        summary = F.kll_merge_agg_double("summary", F.lit(sketches.SUMMARY_SIZE))
        return rows.groupBy("symbol", "hour").agg(
            F.sum("ticks").alias("ticks"), summary.alias("summary"), F.max("load").alias("load"), F.max("part_day").alias("part_day"))

    keyed.accumulate(parts, store, ["symbol", "hour"], merge, "load", "part_day", staging)


def price_percentiles(spark: SparkSession, store: str, t_from: datetime | None = None, t_to: datetime | None = None) -> DataFrame:
    """Price percentiles per symbol for whole UTC hours from ``t_from`` up to ``t_to``, from the summaries alone."""
    summaries = spark.read.parquet(store)
    if t_from:
        summaries = summaries.filter((F.col("hour") >= F.lit(t_from)) & (F.col("part_day") >= int(f"{t_from:%Y%m%d}")))
    if t_to:
        summaries = summaries.filter((F.col("hour") < F.lit(t_to)) & (F.col("part_day") <= int(f"{t_to:%Y%m%d}")))
    return sketches.summary_percentiles(summaries)


def price_percentile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly summaries of the serving ticks and answer percentiles over all hours from them."""
    root = new_work_dir(spark, "price-summaries")
    add_price_summaries(read_table(spark, folder, PRICE_TICKS), f"{root}/summaries", 1, f"{root}/_staging")
    return price_percentiles(spark, f"{root}/summaries")


def forecast_hourly_closes(spark: SparkSession, final: DataFrame, path: str, start: datetime | None = None) -> DataFrame:
    """Learn price cycles from the candles before ``start``, save them at ``path``, and forecast from there on.

    ``start`` is a UTC midnight, by default that of the newest candle's day. ``final`` has one
    candle per symbol and minute. See ``forecasts.forecast_closes`` for the result.
    """
    closes = lake.staged(forecasts.hourly_closes(final), "hourly-closes")
    newest, midnight = closes.agg(F.max("hour"), F.date_trunc("day", F.max("hour"))).first()
    start = start or midnight
    forecasts.learn_cycles(closes.filter(F.col("hour") < F.lit(start).cast("timestamp"))).write.mode("errorifexists").parquet(path)
    end = None if newest is None else newest + timedelta(hours=1)
    return forecasts.forecast_closes(closes, spark.read.parquet(path), start, end)


def hourly_close_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every symbol's hourly closes on the newest day from a model of the days before."""
    final = candles.final_candles(read_table(spark, folder, CANDLE_LOG))
    return forecast_hourly_closes(spark, final, new_work_dir(spark, "price-cycles"))
