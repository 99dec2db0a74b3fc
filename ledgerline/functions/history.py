"""Running totals of a group's earlier rows, without putting a whole group in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group's rows of one minute are put in order together.
BUCKET_MICROS = 60_000_000


def totals_before(
    rows: DataFrame, group: Sequence[str], at: str, sums: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Replace columns by their totals over the group's rows strictly before each row.

    ``at`` is a time in microseconds; rows of equal times don't count for each other.
    ``sums`` become sums and ``latest`` become maxima, null where nothing came
    before.  Null is a group like any other.

    The totals of each minute are carried into the group's next minutes as one more
    row, so that one task holds a group's minutes or the rows of one minute, never all
    rows of a busy group.
    """
    measures = {c: F.sum for c in sums} | {c: F.max for c in latest}
    timed = rows.withColumn("_bucket", F.floor(F.col(at) / F.lit(BUCKET_MICROS))).withColumn("_real", F.lit(True))
    by_minute = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    minutes = timed.groupBy(*group, "_bucket").agg(*[f(c).alias(c) for c, f in measures.items()])
    carried = minutes.select(
        *group,
        "_bucket",
        (F.col("_bucket") * BUCKET_MICROS - 1).alias(at),
        *[f(c).over(by_minute).alias(c) for c, f in measures.items()],
    )
    before = (
        Window.partitionBy(*group, "_bucket").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    )
    both = timed.unionByName(carried, allowMissingColumns=True)
    totals = [f(c).over(before).alias(c) if (f := measures.get(c)) else F.col(c) for c in rows.columns]
    return both.select(*totals, "_real").where("_real").drop("_real")
