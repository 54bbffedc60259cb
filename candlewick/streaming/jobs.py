"""Structured Streaming jobs over the tick topic and the quote landing folder.

Every query has its own checkpoint, so it restarts where it stopped. Stateful
queries keep their state in the session's state store (RocksDB under
``build_session``); lake sinks commit files together with source offsets; keyed
tables are upserted per micro-batch through :mod:`candlewick.sources.keyed`,
which is idempotent, so a retried batch cannot double rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.operators import analysis, audits, candles, cleaning, quotes
from candlewick.sources import jdbc, keyed
from candlewick.sources.lake import lake_stream, raw_values
from candlewick.sources.topic import FolderTopic, KafkaTopic

CANDLE_KEY = ["symbol", "window_start"]


def triggered(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """The writer with its trigger; without one, a micro-batch starts when the last has ended."""
    return writer.trigger(**trigger) if trigger else writer


def raw_archive(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message value as text to the raw lake."""
    return triggered(lake_stream(raw_values(messages), path, checkpoint), trigger).start()


def clean_lake(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append clean ticks, late ones included (no watermark), to the clean lake."""
    ticks = cleaning.clean_ticks(messages)
    return triggered(lake_stream(ticks, path, checkpoint), trigger).start()


def dedup_clean_lake(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean lake that ignores redelivered copies of a (topic, partition, offset).

    The seen keys live in the state store, so copies are dropped however far
    apart they arrive; producer resends under new offsets are kept.
    """
    ticks = cleaning.clean_ticks(messages, keep=audits.MESSAGE_KEY)  # first, so that no message bytes are shuffled
    return triggered(lake_stream(ticks.dropDuplicates(audits.MESSAGE_KEY), path, checkpoint), trigger).start()


def candle_stream(messages: DataFrame, size: str = "1 minute", watermark: str = "2 minutes") -> DataFrame:
    """Running candles of the topic's clean ticks under an event-time watermark."""
    return candles.ohlc(cleaning.clean_ticks(messages), size, watermark=watermark)


def upsert_each_batch(
    updates: DataFrame,
    table: str,
    key: Sequence[str],
    checkpoint: str,
    staging_root: str,
    output_mode: str = "update",
    partition: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of a streaming aggregation into a keyed table.

    The staging folder is named by batch id, so a retried batch rewrites the same
    staging data and the upsert lands the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = partition(batch) if partition else batch
        keyed.upsert(rows, table, key, partition_by, staging=f"{staging_root}/batch={batch_id}")

    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return triggered(writer.foreachBatch(write), trigger).start()


def candle_upsert(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    staging_root: str,
    trigger: dict | None = None,
    size: str = "1 minute",
    watermark: str = "2 minutes",
) -> StreamingQuery:
    """Maintain one-minute candles in a keyed table, upserted per micro-batch."""
    stream = candle_stream(messages, size, watermark).select(*candles.CANDLE_COLUMNS)
    return upsert_each_batch(
        stream, table, CANDLE_KEY, checkpoint, staging_root,
        partition=keyed.hour_partition, partition_by="part_hour", trigger=trigger,
    )


def candle_jdbc(
    messages: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    staging_table: str | None = None,
    properties: dict[str, str] | None = None,
    trigger: dict | None = None,
    size: str = "1 minute",
    watermark: str = "2 minutes",
) -> StreamingQuery:
    """Deliver each micro-batch of candles to a relational table over JDBC.

    With ``staging_table`` every batch is merged on (symbol, window_start), so a
    window revised by several batches, or a retried batch, ends as one row.
    Without it every revision is appended, which keeps the full revision log.
    """
    stream = candle_stream(messages, size, watermark).select(*candles.CANDLE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        if staging_table:
            jdbc.upsert(batch, url, table, CANDLE_KEY, staging_table, properties)
        else:
            jdbc.append(batch, url, table, properties)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return triggered(writer.foreachBatch(write), trigger).start()


def candle_revisions(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    size: str = "1 minute",
    watermark: str = "2 minutes",
) -> StreamingQuery:
    """Append every emitted candle row, with its micro-batch id, to a log table.

    In ``update`` mode each trigger emits the cumulative candle of every window it
    changed (the revision log an appending sink receives); in ``append`` mode a
    window is emitted once, after the watermark passes its end.
    """
    stream = candle_stream(messages, size, watermark).select(*candles.CANDLE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Overwriting the batch's own folder keeps a retried batch from doubling rows.
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return triggered(writer.foreachBatch(write), trigger).start()


def minute_avg_upsert(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    staging_root: str,
    trigger: dict | None = None,
    watermark: str = "2 minutes",
) -> StreamingQuery:
    """Per-minute average price per symbol, upserted on (symbol, minute_bucket)."""
    ticks = cleaning.clean_ticks(messages).withWatermark("event_timestamp", watermark)
    avg = ticks.groupBy(F.window("event_timestamp", "1 minute").alias("w"), "symbol").agg(
        F.avg("price").alias("avg_price")
    ).select("symbol", F.col("w.start").alias("minute_bucket"), "avg_price")
    return upsert_each_batch(
        avg, table, ["symbol", "minute_bucket"], checkpoint, staging_root,
        partition=lambda df: keyed.hour_partition(df, "minute_bucket"),
        partition_by="part_hour", trigger=trigger,
    )


def board_snapshot(board: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a small running board (one row per key) as a table rewritten each trigger.

    Complete output mode hands every trigger the whole board, whose size is the
    key count (symbols, or partitions times outcomes), so one overwrite per
    trigger is cheaper than a keyed merge and just as idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = board.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return triggered(writer.foreachBatch(write), trigger).start()


def latest_price_board(messages: DataFrame) -> DataFrame:
    """Running latest price per symbol (state: one row per symbol)."""
    return analysis.latest_per_symbol(cleaning.clean_ticks(messages))


def symbol_count_board(messages: DataFrame) -> DataFrame:
    """Running clean-tick count and last event time per symbol."""
    return analysis.symbol_counts(cleaning.clean_ticks(messages))


def quality_board(messages: DataFrame) -> DataFrame:
    """Running message counts per partition and outcome."""
    return audits.quality_totals(messages)


def quote_publish(
    responses: DataFrame,
    messages_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode landed quote responses per micro-batch: publish good ones as keyed
    messages, write bad ones with their error code to a reject table.

    Both outputs of a batch go to folders named by batch id, overwritten on a
    retry, so a restart neither loses nor repeats messages.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ticks, rejects = quotes.split_quotes(batch)
        quotes.encode_messages(ticks, as_bytes=True).write.mode("overwrite").parquet(
            f"{messages_path}/batch_id={batch_id}"
        )
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")

    writer = responses.writeStream.option("checkpointLocation", checkpoint)
    return triggered(writer.foreachBatch(write), trigger).start()


def quote_reject_stream(responses: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append bad quote responses with their error code to a reject table."""
    return triggered(lake_stream(quotes.quote_rejects(responses), path, checkpoint), trigger).start()


def publish_quotes(
    responses: DataFrame,
    topic: FolderTopic | KafkaTopic,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish good quote responses to a topic as messages keyed by their symbol."""
    messages = quotes.encode_messages(quotes.decode_quotes(responses), as_bytes=True)
    return triggered(topic.publish(messages, checkpoint), trigger).start()


def lost_quote_alerts(
    responses: DataFrame,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    wait_minutes: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append good quotes to an alert table if the topic stays silent for their symbol.

    See :func:`candlewick.operators.quotes.unanswered`. Both inputs must arrive about in
    order of their time.
    """
    ticks = cleaning.clean_ticks(messages, keep=["timestamp"]).select("symbol", "timestamp")
    alerts = quotes.unanswered(quotes.received_quotes(responses), ticks, wait_minutes)
    return triggered(lake_stream(alerts, path, checkpoint), trigger).start()
