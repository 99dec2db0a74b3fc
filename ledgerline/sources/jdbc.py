"""Warehouse database tables through Spark's JDBC source.

Reads split a query over a numeric column into ``num_partitions`` range
queries so executors read in parallel; writes replace or append.  The JDBC
driver of the target database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_table(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the result of ``query`` split into ranges of ``partition_column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_sql_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    num_connections: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table``, replacing (``overwrite``) or appending.

    ``num_connections`` caps concurrent writers so the database is not
    flooded by one connection per task; ``truncate`` keeps the table's DDL on
    overwrite.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    out = df.coalesce(num_connections) if num_connections else df
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
