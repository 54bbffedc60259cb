"""The main streaming job: raw archive, clean lake and keyed candle table from one topic.

Three independent queries read the same source: each has its own checkpoint
and trigger, so one can be restarted or backfilled without the others, and a
restart resumes from the checkpointed offsets without loss or duplicates. The
candle query upserts on (symbol, window_start) per micro-batch, so a window
revised by several batches ends as one row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.sources.topic import FolderTopic, KafkaTopic
from candlewick.streaming import jobs

LAKE_TRIGGER = {"processingTime": "10 seconds"}
CANDLE_TRIGGER = {"processingTime": "1 minute"}


@dataclass(frozen=True)
class PipelinePaths:
    """Where the pipeline writes: its outputs and a checkpoint root."""

    raw: str
    clean: str
    candles: str
    checkpoints: str
    rejects: str = ""

    @classmethod
    def under(cls, root: str) -> "PipelinePaths":
        return cls(f"{root}/raw", f"{root}/clean", f"{root}/candles", f"{root}/_checkpoints", f"{root}/rejects")


@dataclass(frozen=True)
class JdbcCandles:
    """A relational table for the candles; with a staging table they are merged on their key."""

    url: str
    table: str
    staging_table: str | None = None
    properties: dict[str, str] | None = None


def start_pipeline(
    source: Callable[[], DataFrame],
    paths: PipelinePaths,
    lake_trigger: dict | None = None,
    candle_trigger: dict | None = None,
    watermark: str = "2 minutes",
    jdbc_candles: JdbcCandles | None = None,
) -> list[StreamingQuery]:
    """Start the three queries; ``source`` builds one streaming read of the topic.

    Candles go to the keyed table at ``paths.candles``, or to ``jdbc_candles`` if given.
    If a query fails to start, the ones already started are stopped.
    """
    lake_trigger = lake_trigger or LAKE_TRIGGER
    candle_trigger = candle_trigger or CANDLE_TRIGGER
    started: list[StreamingQuery] = []
    try:
        started.append(jobs.raw_archive(source(), paths.raw, f"{paths.checkpoints}/raw", lake_trigger))
        started.append(jobs.clean_lake(source(), paths.clean, f"{paths.checkpoints}/clean", lake_trigger))
        if jdbc_candles:
            started.append(
                jobs.candle_jdbc(
                    source(), jdbc_candles.url, jdbc_candles.table, f"{paths.checkpoints}/candles_jdbc",
                    jdbc_candles.staging_table, jdbc_candles.properties, candle_trigger, watermark=watermark,
                )
            )
        else:
            started.append(
                jobs.candle_upsert(
                    source(), paths.candles, f"{paths.checkpoints}/candles",
                    f"{paths.checkpoints}/candles_staging", candle_trigger, watermark=watermark,
                )
            )
    except Exception:
        stop_all(started)
        raise
    return started


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        try:
            q.stop()
        except Exception:
            pass


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until every query ends; when any fails, stop all and re-raise."""
    try:
        running = list(queries)
        while running:
            # A query that failed raises here, whichever it is.
            running = [q for q in running if not q.awaitTermination(1)]
    finally:
        stop_all(queries)


def run_pipeline(
    spark: SparkSession,
    source: Callable[[], DataFrame],
    paths: PipelinePaths,
    lake_trigger: dict | None = None,
    candle_trigger: dict | None = None,
    watermark: str = "2 minutes",
    jdbc_candles: JdbcCandles | None = None,
) -> list[StreamingQuery]:
    """Start the pipeline and wait for it; with ``availableNow`` triggers this
    drains everything landed so far and returns (a backfill or a catch-up run)."""
    queries = start_pipeline(source, paths, lake_trigger, candle_trigger, watermark, jdbc_candles)
    await_all(spark, queries)
    return queries


def run_feed(
    spark: SparkSession,
    responses: Callable[[], DataFrame],
    topic: FolderTopic | KafkaTopic,
    paths: PipelinePaths,
    publish_trigger: dict | None = None,
    lake_trigger: dict | None = None,
    candle_trigger: dict | None = None,
    watermark: str = "2 minutes",
    jdbc_candles: JdbcCandles | None = None,
) -> None:
    """The whole feed: publish polled quotes to ``topic``, and run the pipeline on what it delivers.

    ``responses`` builds a streaming read of the quote responses, which should arrive
    about in order of ``fetched_at``. Rejected ones go to ``paths.rejects`` with their error
    code. All queries have their own checkpoint, so the job can be stopped anywhere and
    started again. If one fails, all stop. With an ``availableNow`` trigger for publishing,
    everything there is gets published before the pipeline starts.
    """
    publish_trigger = publish_trigger or LAKE_TRIGGER
    started: list[StreamingQuery] = []
    try:
        started.append(jobs.publish_quotes(responses(), topic, f"{paths.checkpoints}/publish", publish_trigger))
        started.append(jobs.quote_reject_stream(responses(), paths.rejects, f"{paths.checkpoints}/rejects", publish_trigger))
        if "availableNow" in publish_trigger:
            await_all(spark, started)
        started += start_pipeline(
            lambda: topic.read(spark), paths, lake_trigger, candle_trigger, watermark, jdbc_candles)
        await_all(spark, started)
    finally:
        stop_all(started)
