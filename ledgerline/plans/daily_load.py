"""Daily batch loading of the star schema.

Every ``extract_date`` is one delivery.  ``load_daily_batches`` loads all
deliveries in one pass with results equal to loading them one after another
in date order (see ``operators.warehouse``); ``load_day`` loads a single
delivery on top of an existing star.  Both are safe to rerun: members and ids
already loaded are skipped and earlier keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import warehouse_jobs
from ledgerline.plans.star import EXTRACTS, STAR_TABLES, load_extracts, read_extracts
from ledgerline.session import use_utc, work_dir


def _report(extracts: dict[str, DataFrame], added: DataFrame) -> DataFrame:
    """One row per star table and delivery day, zero-filled."""
    days = None
    for name in EXTRACTS:
        part = extracts[name].select("extract_date")
        days = part if days is None else days.unionByName(part)
    grid = days.distinct().select(
        F.explode(F.array(*[F.lit(t) for t in STAR_TABLES])).alias("table_name"),
        "extract_date",
    )
    return grid.join(added, ["table_name", "extract_date"], "left").select(
        "table_name",
        "extract_date",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def load_day(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    star_dir: str,
    day: str,
    on_invalid: str = "reject",
) -> DataFrame:
    """Load one delivery day into the star; a day without rows adds nothing."""
    use_utc(spark)
    the_day = F.to_date(F.lit(day))
    todays = {k: v.where(F.col("extract_date") == the_day) for k, v in extracts.items()}
    return load_extracts(spark, todays, star_dir, daily=True, on_invalid=on_invalid)


def load_daily_batches(
    spark: SparkSession, source_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Load every delivery day in date order; report rows added and rejected."""
    use_utc(spark)
    star_dir = star_dir or work_dir(spark, "daily-star")
    extracts = read_extracts(spark, source_dir)
    added = load_extracts(spark, extracts, star_dir, daily=True)
    return _report(extracts, added)


def next_day(
    spark: SparkSession, source_dir: str, day: str = "2024-05-15", star_dir: str | None = None
) -> DataFrame:
    """Load all deliveries before ``day``, then that day; report what the day changed."""
    use_utc(spark)
    star_dir = star_dir or work_dir(spark, "daily-star")
    extracts = read_extracts(spark, source_dir)
    earlier = F.col("extract_date") < F.to_date(F.lit(day))
    load_extracts(spark, {k: v.where(earlier) for k, v in extracts.items()}, star_dir, daily=True)
    counts = warehouse_jobs.table_row_counts(spark, star_dir).collect()  # one row per star table
    before = spark.createDataFrame(counts, "table_name string, rows_before long")
    added = load_day(spark, extracts, star_dir, day)
    return before.join(added, "table_name", "left").select(
        "table_name",
        "rows_before",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def questions_after_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery day, then answer the business questions from that star."""
    star_dir = work_dir(spark, "daily-star")
    load_daily_batches(spark, source_dir, star_dir)
    return warehouse_jobs.answer_questions(spark, star_dir)
