"""Equi-joins that lose no row and keep missing keys apart.

A key that holds a large share of the rows is left to adaptive execution, which
splits its partition while the join runs.  Rows without a key match nothing, so
they are spread over all tasks instead of meeting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that rows without a key are spread over.
NULL_KEY_GROUPS = 1_000


def join_unique_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join with a right side that is unique on ``key``."""
    spread = F.when(
        F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(NULL_KEY_GROUPS))
    ).otherwise(F.lit(-1))
    return (
        left.withColumn("_spread", spread)
        .join(right.withColumn("_spread", F.lit(-1).cast("bigint")), [key, "_spread"], "left")
        .drop("_spread")
    )
