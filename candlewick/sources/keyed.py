"""Keyed Parquet serving tables: upsert by key, replacing only the touched partitions.

A keyed table is a Parquet folder partitioned by a coarse column (such as the
hour of ``window_start``). An upsert

1. writes the updates to a staging table under the shared working folder,
2. reads back only the target partitions the updates touch (static partition pruning),
3. keeps the stored rows whose key is not updated and adds the updates, writes
   that to a second staging table, and
4. replaces just those partitions in the target with Spark's dynamic partition
   overwrite.

The final write reads only the staged merge, so no job both reads and
overwrites the same target files. Re-running an upsert with the same updates
gives the same table, which makes it safe under ``foreachBatch`` retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.session import adaptive_execution, new_work_dir
from candlewick.sources import files

# Up to so many touched partitions are named to the scan one by one.
PRUNED_PARTITIONS = 10_000


def _partitioned_writer(df: DataFrame, partition_by: str | None):
    """An overwriting writer that replaces only the partitions present in ``df``.

    Rows are first gathered by partition value, so that a partition is a few large
    files; adaptive execution splits a partition that is too much for one task.
    """
    if not partition_by:
        return df.write.mode("overwrite")
    return (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
    )


def _write_partitions(df: DataFrame, path: str, partition_by: str | None) -> None:
    """Write a staged table; without adaptive execution Spark would ignore that rows are to be gathered."""
    with adaptive_execution(df.sparkSession):
        _partitioned_writer(df, partition_by).parquet(path)


def upsert(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: str | None = None,
    staging: str | None = None,
) -> None:
    """Upsert ``updates`` into the keyed table at ``path`` (created if absent).

    ``updates`` must hold one row per key. Without ``partition_by`` the whole
    table is rewritten, which suits tables bounded by their key count (one row
    per symbol, say). ``staging`` is a folder for the staging tables; by default
    a fresh one under ``spark.checkpoint.dir``.
    """
    spark = updates.sparkSession
    staging = staging or new_work_dir(spark, "upsert")
    cols = updates.columns
    finish_replacement(spark, path, partition_by, staging)
    updates.write.mode("overwrite").parquet(f"{staging}/updates")
    staged = spark.read.schema(updates.schema).parquet(f"{staging}/updates")
    if not files.has_table(spark, path):
        _write_partitions(staged, path, partition_by)
        files.remove(spark, f"{staging}/updates")
        return
    current = spark.read.schema(updates.schema).parquet(path) if not partition_by else stored_rows(
        spark, path, staged.select(partition_by).distinct(), partition_by, updates.schema)
    kept = current.select(*cols).join(staged.select(*key), list(key), "left_anti").select(*cols)
    replace_partitions(kept.unionByName(staged), path, partition_by, staging)
    files.remove(spark, f"{staging}/updates")  # written by this call and no longer read


def accumulate(
    parts: DataFrame,
    path: str,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    marker: str,
    partition_by: str | None = None,
    staging: str | None = None,
) -> None:
    """Add partial aggregates to the keyed table at ``path``, each of them once.

    ``merge`` turns any number of stored and new rows into one row per key, with the
    columns of ``parts``. The column ``marker`` numbers the batches that the parts come
    from, and ``merge`` keeps its largest value. A part is left out if the stored row of
    its key has seen its batch, so a batch that is run again adds nothing.
    """
    spark = parts.sparkSession
    staging = staging or new_work_dir(spark, "accumulate")
    finish_replacement(spark, path, partition_by, staging)
    parts.write.mode("overwrite").parquet(f"{staging}/updates")
    new = spark.read.schema(parts.schema).parquet(f"{staging}/updates")
    if files.has_table(spark, path):
        stored = spark.read.schema(parts.schema).parquet(path) if not partition_by else stored_rows(
            spark, path, new.select(partition_by).distinct(), partition_by, parts.schema)
        stored = stored.select(*parts.columns)
        seen = stored.select(*key, F.col(marker).alias("_seen"))
        new = new.join(seen, list(key), "left").filter(F.col("_seen").isNull() | (F.col(marker) > F.col("_seen"))).drop("_seen")
        new = stored.unionByName(new)
    replace_partitions(merge(new).select(*parts.columns), path, partition_by, staging)
    files.remove(spark, f"{staging}/updates")  # written by this call and no longer read


def stored_rows(
    spark: SparkSession, path: str, touched: DataFrame, partition_by: str, schema: StructType | None = None
) -> DataFrame:
    """The rows of the table at ``path`` in the partitions listed in ``touched``.

    A micro-batch touches some hours. Only their folders are listed and read, however many
    the table has. A rebuild may touch more than can be named; then the list stays on the cluster.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    few = [r[0] for r in touched.limit(PRUNED_PARTITIONS + 1).collect()]
    if len(few) > PRUNED_PARTITIONS:
        return reader.parquet(path).join(touched, partition_by, "left_semi")
    if any(type(value) is not int for value in few):  # the names of their folders may be written in other ways
        return reader.parquet(path).filter(F.col(partition_by).isin(few))
    folders = files.existing(spark, path, [f"{partition_by}={value}" for value in few])
    if not folders:
        return spark.createDataFrame([], schema or reader.parquet(path).schema)
    return reader.option("basePath", path).parquet(*[f"{path}/{name}" for name in folders])


def replace_partitions(rows: DataFrame, path: str, partition_by: str | None, staging: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` has rows for.

    The rows may come from the table itself, as they are written to ``staging`` first.
    If a run dies while it replaces partitions, some may be missing: the next run calls
    :func:`finish_replacement` with the same ``staging`` before it reads the table.
    """
    with adaptive_execution(rows.sparkSession):
        rows.write.mode("overwrite").parquet(f"{staging}/merged")
    finish_replacement(rows.sparkSession, path, partition_by, staging)


def finish_replacement(spark: SparkSession, path: str, partition_by: str | None, staging: str) -> None:
    """Write the partitions that a run with this ``staging`` prepared; nothing if it left none."""
    prepared = f"{staging}/merged"
    if files.is_finished(spark, prepared):
        _write_partitions(spark.read.parquet(prepared), path, partition_by)
        files.remove(spark, prepared)  # written by ``replace_partitions`` and no longer read


def read_keyed(spark: SparkSession, path: str, partition_by: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a keyed table back, without its partition helper column.

    With ``schema``, a table that holds no rows yet can be read too.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.drop(partition_by) if partition_by else df


def hour_partition(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add the ``part_hour`` partition column: the UTC hour of ``time_col`` as yyyyMMddHH."""
    hour = F.date_format(F.date_trunc("hour", time_col), "yyyyMMddHH").cast("bigint")
    return df.withColumn("part_hour", hour)
