"""Parquet lake writers: raw and clean archives, compaction, clustered and interleaved layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlewick.operators.cleaning import value_text
from candlewick.session import new_work_dir


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    Use it where one intermediate result feeds several branches of a plan: each
    branch then scans the written columns instead of recomputing the result
    (a JSON parse, say) once per branch, and the lineage is cut at a copy that
    survives the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def raw_values(messages: DataFrame) -> DataFrame:
    """Every message value as UTF-8 text (invalid bytes become U+FFFD), NULL kept."""
    return messages.select(value_text(messages).alias("value"))


def lake_stream(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """An appending Parquet file sink with its own checkpoint.

    The file sink commits each micro-batch through ``_spark_metadata`` together
    with the checkpointed source offsets, so a restart neither loses nor repeats
    rows. Readers must read ``path`` itself, which honours that log.
    """
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def compact(spark: SparkSession, source: str, target: str, target_file_bytes: int = 512 * 1024 * 1024) -> DataFrame:
    """Rewrite the Parquet files under ``source`` as fewer, larger files at ``target``.

    ``target`` must be a new path; compacting in place would break readers that
    follow a streaming sink's metadata. The file count is derived from the
    files' bytes and never exceeds their number, and ``coalesce`` merges splits without a shuffle, keeping every row
    and byte of text unchanged.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new path")
    df = spark.read.parquet(source)
    sizes = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    found = sizes.agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).first()
    files = max(1, min(found["files"], -(-(found["bytes"] or 0) // target_file_bytes)))
    df.coalesce(files).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_clustered(ticks: DataFrame, path: str, time_col: str = "event_timestamp") -> None:
    """Write ticks partitioned by UTC ``day`` and sorted by symbol and time in each file.

    Range partitioning on (day, symbol, time) gives each task a contiguous slice,
    so files hold few symbols each and their Parquet min/max statistics let a
    reader skip row groups; a hot symbol is split across tasks by its time range.
    """
    n = ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    with_day = ticks.withColumn("day", F.to_date(time_col))
    (
        with_day.repartitionByRange(int(n), "day", "symbol", time_col)
        .sortWithinPartitions("day", "symbol", time_col)
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(path)
    )


# Steps that the interleaved layout cuts symbols and hours into, as a power of two.
LAYOUT_BITS = 10


def _places(ticks: DataFrame, value: Column, name: str) -> DataFrame:
    """``name, name_place`` for every distinct value: its place in sort order, in steps that hold equally many rows."""
    counts = ticks.groupBy(value.alias(name)).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy(name))  # one row per symbol or hour
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(name, F.floor((upto - F.col("n") / 2) / total * 2**LAYOUT_BITS).cast("bigint").alias(f"{name}_place"))


def write_interleaved(ticks: DataFrame, path: str, time_col: str = "event_timestamp", files: int | None = None) -> None:
    """Write ticks so that the rows of one symbol and those of one hour both lie in few row groups.

    Rows are sorted along a Z-order curve, which takes the bits of the symbol's and the
    hour's place in turn. Readers need nothing but a filter on either column. Use
    :func:`write_clustered` instead if nearly all reads name a symbol and a day.
    """
    n = files or int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hour = F.date_trunc("hour", time_col)
    placed = ticks.withColumn("_hour", hour).join(_places(ticks, F.col("symbol"), "symbol"), "symbol").join(
        _places(ticks, hour, "_hour"), "_hour")
    curve = F.lit(0).cast("bigint")
    for bit in range(LAYOUT_BITS):
        for side, name in enumerate(("_hour_place", "symbol_place")):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(name, bit).bitwiseAND(F.lit(1)), 2 * bit + side))
    order = ["_curve", "symbol", time_col]
    placed.withColumn("_curve", curve).repartitionByRange(n, *order).sortWithinPartitions(*order).select(
        *ticks.columns).write.mode("errorifexists").parquet(path)


def read_clustered_range(spark: SparkSession, path: str, symbol: str, t_from, t_to,
                         time_col: str = "event_timestamp") -> DataFrame:
    """One symbol's rows with ``t_from <= time < t_to`` from a clustered copy.

    The ``day`` predicate prunes partitions to the days in range; the symbol and
    time predicates are pushed into the Parquet scan.
    """
    lo = F.lit(t_from).cast("timestamp")
    hi = F.lit(t_to).cast("timestamp")
    df = spark.read.parquet(path)
    return (
        df.filter(
            (F.col("day") >= F.to_date(lo))
            & (F.col("day") <= F.to_date(hi - F.expr("INTERVAL 1 MICROSECOND")))
            & (F.col("symbol") == F.lit(symbol))
            & (F.col(time_col) >= lo)
            & (F.col(time_col) < hi)
        )
        .drop("day")
        .orderBy(time_col)
    )
