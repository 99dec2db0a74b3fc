"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas

# Landed tables and their explicit schemas (no inference).
LANDED = {
    "book_snapshots": None,
    "lake_lines": None,
    "accounts": schemas.ACCOUNTS,
    "deposits": schemas.DEPOSITS,
    "withdrawals": schemas.WITHDRAWALS,
    "account_events": schemas.ACCOUNT_EVENTS,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<source_dir>/<name>.parquet``.

    Money and event extracts are projected to their declared columns, in
    declared order, so later unions bind by name on a fixed shape.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    schema = LANDED.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return df
