"""Run the streaming job: raw archive, clean lake and minute candles from one topic.

    python -m candlewick.streaming /lake/ticks --topic ticks --brokers broker:9092
    python -m candlewick.streaming /lake/ticks --landed /data/messages --drain
    python -m candlewick.streaming /lake/ticks --quotes /data/quotes --topic ticks --brokers broker:9092

With ``--quotes`` the job also fills the topic: it publishes the good quote responses that
land in that folder, and lists the others with their error.

Candles go to a keyed Parquet table below the output folder, or to a relational table
with ``--jdbc-url``. Started again with the same folder, the job goes on where it stopped.
"""

from __future__ import annotations

import argparse
import json
import sys

from candlewick.session import build_session
from candlewick.sources.tables import QUOTE_SCHEMA
from candlewick.sources.topic import FolderTopic, KafkaTopic, read_landed
from candlewick.streaming.pipeline import JdbcCandles, PipelinePaths, run_feed, run_pipeline


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("output", help="folder for the lakes, the candles and the checkpoints")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="Kafka topic to subscribe to (with --brokers)")
    source.add_argument("--landed", help="folder where Parquet files of messages land")
    parser.add_argument("--quotes", help="folder where quote responses land; publish them to the topic first")
    parser.add_argument("--publish-trigger", default="10 seconds", help="time between micro-batches of published quotes")
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--lake-trigger", default="10 seconds", help="time between micro-batches of the lakes")
    parser.add_argument("--candle-trigger", default="1 minute", help="time between micro-batches of the candles")
    parser.add_argument("--watermark", default="2 minutes", help="how late a tick may reach its candle")
    parser.add_argument("--drain", action="store_true", help="process what is there, then end")
    parser.add_argument("--jdbc-url", help="write candles to this database instead of Parquet")
    parser.add_argument("--jdbc-table", default="candles")
    parser.add_argument("--jdbc-staging", help="staging table: merge candles on their key instead of appending each revision")
    parser.add_argument("--jdbc-properties", help="JSON file of connection properties, such as user and password")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.topic and not args.brokers:
        parser.error("--topic needs --brokers")
    candles = None
    if args.jdbc_url:
        properties = None
        if args.jdbc_properties:
            with open(args.jdbc_properties, encoding="utf-8") as file:
                properties = json.load(file)
        candles = JdbcCandles(args.jdbc_url, args.jdbc_table, args.jdbc_staging, properties)
    spark = build_session("candlewick-streaming", master=args.master)

    topic = KafkaTopic(args.brokers, args.topic) if args.topic else FolderTopic(args.landed.rstrip("/"))
    paths = PipelinePaths.under(args.output.rstrip("/"))
    publish, lake, candle = ({"availableNow": True} if args.drain else {"processingTime": every}
                             for every in (args.publish_trigger, args.lake_trigger, args.candle_trigger))
    if args.quotes:
        run_feed(spark, lambda: read_landed(spark, args.quotes, QUOTE_SCHEMA), topic, paths, publish, lake, candle, args.watermark, candles)
    else:
        run_pipeline(spark, lambda: topic.read(spark), paths, lake, candle, args.watermark, candles)
    return 0


if __name__ == "__main__":
    sys.exit(main())
