"""Consecutive row numbers over a total order, without one task per group.

``row_number()`` over a window with no (or a coarse) partition runs in a single
task, which breaks once a group holds a large share of all rows.  Here every
row also gets a *bucket*: one or more columns that never decrease along the
order (a prefix of the key, a time truncated to the minute).  Rows are counted
per bucket, the counts (a table bounded by the number of buckets, not by the
data) are turned into running offsets, and each row's number is its bucket's
offset plus its ``row_number()`` inside the bucket.  The result equals a plain
``row_number()`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.layout import shuffle_partitions


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "row_number",
    start: Column | None = None,
    ranges_by: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within ``group`` in ``order`` order.

    ``order`` must be a total order inside each group (ties broken by a unique
    column).  ``buckets`` must be non-null and non-decreasing along ``order``.
    ``start`` is an optional column added to every number, such as the largest
    key already given out.

    With ``ranges_by``, the index of a bucket, each task gets a range of that bucket's
    values, and the rows need no other shuffle before a write in this order.  The counts
    then go to every task, which suits buckets of time.  Buckets and offsets are added
    after that shuffle, so that it moves nothing but the rows.
    """
    group = list(group)
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    tags = [b.alias(n) for b, n in zip(buckets, bucket_names, strict=True)]
    tagged = df.select("*", *tags)
    keys = group + bucket_names
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    if ranges_by is None:
        placed = tagged.join(offsets, keys, "inner")
    else:
        ranged = df.repartitionByRange(shuffle_partitions(df), buckets[ranges_by])
        placed = ranged.select("*", *tags).join(F.broadcast(offsets), keys, "inner")
    numbered = placed.withColumn(
        name, F.col("_offset") + F.row_number().over(inside)
    )
    if start is not None:
        numbered = numbered.withColumn(name, F.col(name) + start)
    return numbered.drop(*bucket_names, "_offset")


def minute_of(ts: Column) -> Column:
    """Bucket for orders that start with a timestamp."""
    return F.date_trunc("minute", ts)


def prefix_of(text: Column, length: int = 3) -> Column:
    """Bucket for orders that start with a string (byte order keeps prefixes)."""
    return F.coalesce(F.substring(text, 1, length), F.lit(""))
