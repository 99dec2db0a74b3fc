"""As-of joins: the last record of a group at or before each row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_before(
    rows: DataFrame,
    records: DataFrame,
    group: str,
    row_time: str,
    record_time: str,
    ties: Sequence[str],
    name: str = "last",
    bucket: str = "minute",
) -> DataFrame:
    """Add ``name``: a struct of the group's last record at or before ``row_time``.

    Both sides have a column ``group``.  Of records with equal times, the greatest
    by ``ties`` counts.  The struct is null where there is no such record, also
    for rows without a group or time; all rows stay.

    A group's rows never meet in one task.  Time is cut into buckets, the last
    record of each bucket is carried into the following ones (a table bounded by
    the length of time, not by the data), and only rows and records of the same
    bucket are put in order.
    """
    order = [record_time, *ties]
    record = F.struct(*order, *[c for c in records.columns if c not in order])
    kind = records.select(record.alias("r")).schema["r"].dataType
    given = rows.select(F.struct(*rows.columns).alias("r")).schema["r"].dataType
    both = rows.select(
        F.col(group).alias("_group"),
        F.col(row_time).alias("_at"),
        F.struct(*rows.columns).alias("_row"),
        F.lit(None).cast(kind).alias("_record"),
    ).unionByName(
        records.select(
            F.col(group).alias("_group"),
            F.col(record_time).alias("_at"),
            F.lit(None).cast(given).alias("_row"),
            record.alias("_record"),
        ).where("_group IS NOT NULL AND _at IS NOT NULL")
    ).withColumn("_bucket", F.date_trunc(bucket, "_at"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy("_group", "_bucket")
        .agg(F.max("_record").alias("_last"))
        .select(
            F.col("_group").alias("_g"), F.col("_bucket").alias("_b"), F.max("_last").over(earlier).alias("_carried")
        )
        .where("_carried IS NOT NULL AND _g IS NOT NULL AND _b IS NOT NULL")
    )
    # the frame takes in all records of the same instant
    so_far = Window.partitionBy("_group", "_bucket").orderBy("_at")
    found = (
        both.withColumn("_now", F.max("_record").over(so_far))
        .where("_row IS NOT NULL")
        .join(carried, (F.col("_group") == F.col("_g")) & (F.col("_bucket") == F.col("_b")), "left")
    )
    known = F.col("_group").isNotNull() & F.col("_at").isNotNull()
    return found.select("_row.*", F.when(known, F.coalesce("_now", "_carried")).alias(name))
