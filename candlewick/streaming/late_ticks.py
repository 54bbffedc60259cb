"""Candles that lose no tick: late ones get a table of their own, and correct the candles from there.

Each micro-batch is split at the watermark that Spark's own windows would use: it trails
the newest tick of all batches up to the one before the last. A tick whose minute the watermark has passed is late and goes to the late
table. The others are added to the stored candles. A correction, run as often as wanted,
adds late ticks to the candles they missed. A minute that has late ticks gets no others
any more, so stream and correction never meet in one.

Every step can be repeated. The late ticks of a batch replace what an earlier try of it
wrote, and a stored candle knows the last batch and the last late batch it includes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import candles, cleaning
from candlewick.sources import keyed
from candlewick.sources.tables import CLEAN_TICK_SCHEMA
from candlewick.streaming.jobs import CANDLE_KEY, triggered

MARKERS = ("batch", "late_batch")


def _merge(parts: DataFrame) -> DataFrame:
    return candles.merge_parts(parts, sums=["late_count"], largest=[*MARKERS, "part_hour"])


def _add(parts: DataFrame, table: str, marker: str, late_count, staging: str) -> None:
    """Add candle parts, numbered by their column ``marker``, to the stored candles."""
    missing = [F.lit(None).cast("bigint").alias(m) for m in MARKERS if m != marker]
    rows = keyed.hour_partition(parts.select("*", *missing, late_count.cast("bigint").alias("late_count")))
    keyed.accumulate(rows, table, CANDLE_KEY, _merge, marker, "part_hour", staging)


def candles_and_late_ticks(
    messages: DataFrame,
    table: str,
    late_table: str,
    checkpoint: str,
    staging: str,
    delay_minutes: int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain minute candles at ``table`` and write ticks that come too late to ``late_table``.

    A tick is on time if it is at most ``delay_minutes`` older than the newest one before
    it, or if its minute wasn't over by then.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{staging}/ticks")
        ticks = spark.read.schema(batch.schema).parquet(f"{staging}/ticks")
        # The newest tick of all batches so far, in one row for each of the last three
        # batches. A batch that is run again still finds those of the two before it.
        newest, passed = ticks.select(F.max("event_timestamp").alias("newest")), F.lit(None).cast("timestamp")
        before = [spark.read.schema("newest timestamp").parquet(f"{staging}/newest-{i % 3}") for i in range(max(0, batch_id - 2), batch_id)]
        if before:
            newest = newest.unionByName(before[-1]).select(F.max("newest").alias("newest"))
        if len(before) == 2:
            passed = F.lit(before[0].first()["newest"]) - F.make_interval(mins=F.lit(delay_minutes))
        over = F.date_trunc("minute", "event_timestamp") + F.expr("INTERVAL 1 MINUTE")
        late = F.coalesce(over <= passed, F.lit(False))
        ticks.filter(late).write.mode("overwrite").parquet(f"{late_table}/late_batch={batch_id}")
        parts = candles.candle_parts(ticks.filter(~late)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        _add(parts, table, "batch", F.lit(0), f"{staging}/stream")
        newest.write.mode("overwrite").parquet(f"{staging}/newest-{batch_id % 3}")

    ticks = cleaning.clean_ticks(messages)
    return triggered(ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def correct_candles(spark: SparkSession, table: str, late_table: str, staging: str, from_batch: int = 0) -> None:
    """Add the late ticks to the stored candles that lack them; run again, it changes nothing.

    ``from_batch`` skips late batches that are known to be in the candles already.
    """
    late = spark.read.schema(f"{CLEAN_TICK_SCHEMA}, late_batch bigint").parquet(late_table).filter(F.col("late_batch") >= from_batch)
    _add(candles.candle_parts(late, "late_batch"), table, "late_batch", F.col("trade_count"), f"{staging}/correction")


def read_candles(spark: SparkSession, table: str) -> DataFrame:
    """The stored candles, with ``late_count``: how many of their ticks came late."""
    return candles.candles_of_parts(spark.read.parquet(table), "late_count")
