"""The tick topic as a stream: from Kafka, or from landed files with the same columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from candlewick.session import configure
from candlewick.sources.files import make_folder
from candlewick.sources.lake import lake_stream
from candlewick.sources.tables import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; the stream has ``key, value, topic, partition,
    offset, timestamp, timestampType``.

    ``starting_offsets`` only applies to a query's first start: after that the
    checkpoint decides, so a restart resumes where it stopped. ``min_partitions``
    splits large topic partitions over more tasks; ``max_offsets_per_trigger``
    bounds a micro-batch after an outage.
    """
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_range(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a bounded offset range of a Kafka topic as a batch DataFrame, for backfills.

    Offsets take Kafka's JSON form (``{"topic":{"0":42}}``) or ``earliest``/``latest``;
    the columns are those of the stream, so every cleaning and candle job applies.
    """
    configure(spark)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_landed(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files landed in a folder, one or more files per micro-batch.

    Files are taken in modification-time order; the checkpoint remembers which
    were read, so files added later are picked up once by a restart.
    """
    configure(spark)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of ``key, value`` messages to a Kafka topic."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def topic_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """A streaming Kafka sink for ``key, value`` messages, with its own checkpoint."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a broker that one job both publishes to and reads.

    Kafka's sink may send a micro-batch again after a crash, so messages can repeat.
    """

    brokers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.brokers, self.name)

    def publish(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        return topic_stream(messages, self.brokers, self.name, checkpoint)


@dataclass(frozen=True)
class FolderTopic:
    """A folder in the place of a topic: published files are committed, and so read, exactly once.

    A reader takes whole published batches. Ticks thus reach it in the order of publishing,
    however many files a batch has.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self.path)
        return read_landed(spark, self.path)

    def publish(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        return lake_stream(messages.select("key", "value"), self.path, checkpoint)
