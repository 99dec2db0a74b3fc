"""Row layout before a partitioned write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    try:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return 200


def clustered_for_write(
    df: DataFrame, folders: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Range-partition rows by folder columns, then ``within`` columns.

    Each task receives a contiguous run of folders, so the number of files
    stays near (folders + tasks); a folder too large for one task is split by
    the ``within`` columns over several tasks, and task sizes stay balanced
    because the ranges come from a sample of the data.
    """
    return df.repartitionByRange(shuffle_partitions(df), *folders, *within)
