"""Hourly and daily candles kept current as revisions of minute candles arrive.

Each micro-batch of revisions is merged into a table of final minute candles. What it
changed is first written to a change log: one row per symbol and hour. Only these hours
are then rolled up again, and only the days that they belong to. A batch that is run
again takes its changes from the log, so none is forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import candles
from candlewick.sources import files, keyed
from candlewick.streaming.jobs import CANDLE_KEY, triggered


@dataclass(frozen=True)
class RollupPaths:
    """Final minute candles, the log of changed hours, both levels of rollups, and working files."""

    minutes: str
    changes: str
    hours: str
    days: str
    staging: str

    @classmethod
    def under(cls, root: str) -> "RollupPaths":
        return cls(*(f"{root}/{name}" for name in ("minutes", "changes", "hours", "days", "_staging")))


def _number(time: str, form: str):
    return F.date_format(time, form).cast("bigint")


def _merge_revisions(spark: SparkSession, revisions: DataFrame, paths: RollupPaths, changes: str) -> None:
    """Merge revisions into the minute candles, and log the hours in which a candle changed."""
    staging = f"{paths.staging}/minutes"
    keyed.finish_replacement(spark, paths.minutes, "part_hour", staging)
    merged = new = keyed.hour_partition(candles.final_candles(revisions))
    changed = new
    if files.has_table(spark, paths.minutes):
        stored = keyed.stored_rows(spark, paths.minutes, new.select("part_hour").distinct(), "part_hour", new.schema)
        of_key = stored.join(new.select(*CANDLE_KEY), CANDLE_KEY, "left_semi").select(*new.columns)
        merged = keyed.hour_partition(candles.final_candles(of_key.unionByName(new)))
        changed = merged.subtract(of_key)
    if not files.is_finished(spark, changes):
        hour = F.date_trunc("hour", "window_start").alias("hour")
        changed.select("symbol", hour).distinct().write.mode("overwrite").parquet(changes)
    keyed.upsert(merged, paths.minutes, CANDLE_KEY, "part_hour", staging)


def _roll_up(finer: DataFrame, touched: DataFrame, size: str, partition: str, form: str) -> DataFrame:
    """The touched windows (``symbol, window_start``) made anew; one that lost all its candles has no minutes."""
    rolled = candles.rollup(finer, size)
    return touched.join(rolled, CANDLE_KEY, "left").withColumn("minutes", F.coalesce("minutes", F.lit(0))).withColumn(
        partition, _number("window_start", form))


def refresh_rollups(spark: SparkSession, changes: DataFrame, paths: RollupPaths) -> None:
    """Roll up the hours in ``changes`` (``symbol, hour``) again, and their days."""
    minutes = keyed.stored_rows(
        spark, paths.minutes, changes.select(_number("hour", "yyyyMMddHH").alias("part_hour")).distinct(), "part_hour")
    of_hour = F.date_trunc("hour", "window_start")
    minutes = minutes.filter(candles.is_minute_candle(minutes)).withColumn("hour", of_hour).join(changes, ["symbol", "hour"], "left_semi")
    hours = _roll_up(minutes.drop("hour"), changes.withColumnRenamed("hour", "window_start"), "1 hour", "part_day", "yyyyMMdd")
    keyed.upsert(hours, paths.hours, CANDLE_KEY, "part_day", f"{paths.staging}/hours")

    days = changes.select("symbol", F.date_trunc("day", "hour").alias("window_start")).distinct()
    stored = keyed.stored_rows(
        spark, paths.hours, days.select(_number("window_start", "yyyyMMdd").alias("part_day")).distinct(), "part_day")
    day = _roll_up(stored.filter("minutes > 0").drop("part_day"), days, "1 day", "part_month", "yyyyMM")
    keyed.upsert(day, paths.days, CANDLE_KEY, "part_month", f"{paths.staging}/days")


def keep_rollups(revisions: DataFrame, paths: RollupPaths, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep hourly and daily candles current from a stream of minute-candle revisions."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, changes = batch.sparkSession, f"{paths.changes}/batch={batch_id}"
        _merge_revisions(spark, batch, paths, changes)
        refresh_rollups(spark, spark.read.schema("symbol string, hour timestamp").parquet(changes), paths)

    return triggered(revisions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def read_rollups(spark: SparkSession, paths: RollupPaths) -> DataFrame:
    """Both levels as one table, with the ``level`` hour or day."""
    levels = [spark.read.parquet(path).filter("minutes > 0").select(
        F.lit(level).alias("level"), "symbol", "window_start", "window_end", *candles.PRICE_COLUMNS, "trade_count", "minutes")
        for level, path in (("hour", paths.hours), ("day", paths.days))]
    return levels[0].unionByName(levels[1])
