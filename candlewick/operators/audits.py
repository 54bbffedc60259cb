"""Completeness and timing audits of the topic and the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.cleaning import classify_messages, clean_ticks

MESSAGE_KEY = ["topic", "partition", "offset"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies collapse to one.

    Copies are whole-row equal apart from broker time; ``dropDuplicates`` keeps
    the first seen per key and runs as a partial aggregate before the shuffle.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def duplicate_report(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, redelivered copies and resends.

    A resend is a message whose (key, value) equals that of an earlier offset in
    the same partition; NULL keys equal each other, as do NULL values. Counted as
    distinct messages per (partition, key, value) minus one per group, which
    needs no ordering and no per-group collection.
    """
    per_partition = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("messages"),
    )
    distinct_msgs = messages.select("topic", "partition", "offset", "key", "value").dropDuplicates(
        MESSAGE_KEY
    )
    # Group by a hash of the payload plus the payload itself; NULLs group together.
    groups = distinct_msgs.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    resent = groups.groupBy("topic", "partition").agg(F.sum(F.col("_n") - 1).alias("resent"))
    return (
        per_partition.join(resent, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "rows",
            "messages",
            (F.col("rows") - F.col("messages")).alias("redelivered"),
            F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
        )
    )


def offset_gaps(messages: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Missing offset ranges between neighbouring landed offsets, per (topic, partition).

    Offsets are cut into buckets of ``2**bucket_bits``: neighbours inside a bucket
    come from a window per (topic, partition, bucket), and the pair that spans two
    buckets comes from a per-bucket min/max summary, so no task ever holds a whole
    topic partition.
    """
    part = ["topic", "partition"]
    offsets = messages.select(*part, "offset").distinct().withColumn(
        "_bucket", F.shiftright("offset", bucket_bits)
    )
    w = Window.partitionBy(*part, "_bucket").orderBy("offset")
    inside = offsets.withColumn("_next", F.lead("offset").over(w)).select(*part, "offset", "_next")
    ranges = offsets.groupBy(*part, "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    wb = Window.partitionBy(*part).orderBy("_bucket")
    across = ranges.withColumn("_next", F.lead("_lo").over(wb)).select(
        *part, F.col("_hi").alias("offset"), "_next"
    )
    pairs = inside.unionByName(across)
    return pairs.filter(F.col("_next") - F.col("offset") > 1).select(
        *part,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def future_ticks(messages: DataFrame, limit_ms: int = 5 * 60_000) -> DataFrame:
    """Clean ticks stamped more than ``limit_ms`` after the broker took them."""
    ticks = clean_ticks(messages, keep=["partition", "offset", "timestamp"])
    ahead = F.col("event_time") - F.unix_millis("timestamp")
    return ticks.filter(
        F.unix_micros("event_timestamp") - F.unix_micros("timestamp") > F.lit(limit_ms * 1000)
    ).select("partition", "offset", "symbol", "event_timestamp", "timestamp", ahead.alias("ahead_ms"))


def ingest_delays(messages: DataFrame) -> DataFrame:
    """Clean ticks with ``delay_ms``: broker time minus event time, in milliseconds."""
    ticks = clean_ticks(messages, keep=["timestamp"])
    return ticks.select(
        "timestamp",
        (F.unix_millis("timestamp") - F.col("event_time")).alias("delay_ms"),
    )


def key_mismatch(messages: DataFrame) -> DataFrame:
    """Clean messages whose key (UTF-8 text) is NULL or differs from the symbol inside."""
    ticks = clean_ticks(messages, keep=["partition", "offset", "key"])
    key_text = F.col("key").cast("string")
    return ticks.filter(key_text.isNull() | (key_text != F.col("symbol"))).select(
        "partition", "offset", key_text.alias("key_text"), "symbol"
    )


def quality_hourly(messages: DataFrame) -> DataFrame:
    """Messages per partition, UTC hour of broker time and outcome (kept or reason)."""
    classified = classify_messages(messages, keep=["partition", "timestamp"])
    return classified.groupBy(
        "partition", F.date_trunc("hour", "timestamp").alias("hour"), "outcome"
    ).agg(F.count(F.lit(1)).alias("messages"))


def quality_totals(messages: DataFrame) -> DataFrame:
    """Messages per partition and outcome."""
    classified = classify_messages(messages, keep=["partition"])
    return classified.groupBy("partition", "outcome").agg(F.count(F.lit(1)).alias("messages"))


# Rows of a file whose running maximum one task computes.
SPLIT_ROWS = 1_000_000


def in_arrival_order(messages: DataFrame) -> DataFrame:
    """Clean ticks with ``_row``, their place in their file, and ``_split``, a stretch of a file.

    ``messages`` must come straight from Parquet files. Files are taken in the order of
    their names; how Spark cuts or orders them for reading doesn't matter.
    """
    rows = messages.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ticks = clean_ticks(rows, keep=["partition", "offset", "_file", "_row"])
    return ticks.withColumn("_split", F.struct("_file", F.floor(F.col("_row") / SPLIT_ROWS).alias("part"))).drop("_file")


def late_ticks_in_order(ticks: DataFrame, delay_ms: int = 2 * 60_000, window_ms: int = 60_000) -> DataFrame:
    """:func:`late_ticks` over ticks that already carry ``_row`` and ``_split``."""
    w_in = Window.partitionBy("_split").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    ticks = ticks.withColumn("_max_in", F.max("event_time").over(w_in))
    splits = ticks.groupBy("_split").agg(F.max("event_time").alias("_split_max"))
    w_splits = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # One row per million messages.
    splits = splits.withColumn("_max_before", F.max("_split_max").over(w_splits)).drop("_split_max")
    joined = ticks.join(splits, "_split")
    bound_ms = F.greatest("_max_in", "_max_before") - F.lit(delay_ms)
    window_end_ms = F.col("event_time") - F.pmod("event_time", F.lit(window_ms)) + F.lit(window_ms)
    return joined.filter(window_end_ms <= bound_ms).select(
        "partition",
        "offset",
        "symbol",
        "event_timestamp",
        F.timestamp_millis(bound_ms).alias("bound"),
    )


def late_ticks(messages: DataFrame, delay_ms: int = 2 * 60_000, window_ms: int = 60_000) -> DataFrame:
    """Clean ticks a shared watermark may drop, judged in arrival (file) order.

    ``bound`` is the largest event time among all earlier clean rows minus the
    delay. A tick is listed when its window end is at or before the bound. The
    running maximum is exact and parallel: each input split computes its own
    running maximum, and a prefix maximum over per-split summaries (one row per
    split) carries the earlier splits in.
    """
    return late_ticks_in_order(in_arrival_order(messages), delay_ms, window_ms)


def time_mismatch(ticks: DataFrame) -> DataFrame:
    """Serving-table rows whose epoch milliseconds disagree with their timestamp."""
    diff = F.unix_millis("event_timestamp") - F.col("event_time")
    return ticks.filter(diff != 0).select(
        "event_time", "event_timestamp", "symbol", "price", diff.alias("diff_ms")
    )
