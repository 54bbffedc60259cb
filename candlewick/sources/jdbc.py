"""Relational serving tables over JDBC: append, partitioned reads and keyed upserts.

Writes go from the executors in parallel (``numPartitions`` connections, each
batching ``batchsize`` rows per round trip). A keyed upsert first writes the rows
to a staging table, then runs one ``MERGE`` from the driver, so a retried batch
updates rather than duplicates. The target database must support ``MERGE``
(PostgreSQL 15 and later do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, table: str, properties: dict[str, str] | None) -> dict[str, str]:
    return {"url": url, "dbtable": table, **(properties or {})}


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append rows to ``table``, matching columns by name."""
    writer = df.write.format("jdbc").options(**_options(url, table, properties)).option(
        "batchsize", str(batch_size)
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.mode("append").save()


def read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
         partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
         num_partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").options(**_options(url, table, properties))
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def execute(spark: SparkSession, url: str, statements: Sequence[str],
            properties: dict[str, str] | None = None) -> None:
    """Run DDL or DML statements over one driver-side connection, in one transaction."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def q(column: str) -> str:
    """A quoted column name."""
    return f'"{column}"'


def merge_statement(target: str, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """``MERGE`` of ``staging`` into ``target`` on ``key``, updating every other column."""
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in key)
    rest = [c for c in columns if c not in key]
    update = ", ".join(f"{q(c)} = s.{q(c)}" for c in rest)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def upsert(df: DataFrame, url: str, table: str, key: Sequence[str], staging: str,
           properties: dict[str, str] | None = None, create_table_column_types: str | None = None) -> None:
    """Write ``df`` (one row per key) to ``staging``, then merge it into ``table`` on ``key``.

    ``staging`` should be unique per writer (per streaming query, say). Column
    names are quoted, so they must match the target's exactly.
    """
    writer = df.write.format("jdbc").options(**_options(url, staging, properties)).option(
        "truncate", "true"
    )
    if create_table_column_types:
        writer = writer.option("createTableColumnTypes", create_table_column_types)
    writer.mode("overwrite").save()
    execute(spark=df.sparkSession, url=url, properties=properties,
            statements=[merge_statement(table, staging, df.columns, key)])
