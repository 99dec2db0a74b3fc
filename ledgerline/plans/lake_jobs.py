"""Jobs over the older CSV spread lake (the ``lake_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import use_utc, work_dir
from ledgerline.sources import legacy_lake, spread_lake
from ledgerline.sources.tables import read_table


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "lake_lines")


def read_spread_lake(
    spark: SparkSession,
    source_dir: str,
    book: str | None = None,
    day: str | None = None,
    hour: str | None = None,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Data lines of the CSV lake, by any mix of book, day and hour.

    Lines of these folders that don't parse are set aside in ``rejects_dir``.
    """
    landed = lines(spark, source_dir)
    bad = legacy_lake.unparsed_lines(landed, book, day, hour)
    spread_lake.write_rejects(bad, rejects_dir or work_dir(spark, "lake-rejects"))
    return legacy_lake.read_spread_lake(landed, book, day, hour)


def lake_part_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lake folder: highest part number, file count, data line count."""
    return legacy_lake.lake_part_manifest(lines(spark, source_dir))


def migrate_legacy_lake(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Move the CSV lake into the typed lake; unparsable lines go to rejects.

    Date and hour folders come from each line's own UTC time, so lines filed
    under another hour land where they belong.
    """
    lake_dir = lake_dir or work_dir(spark, "migrated-lake")
    rejects_dir = rejects_dir or work_dir(spark, "migrated-rejects")
    parsed = legacy_lake.parse_lines(lines(spark, source_dir))
    good = parsed.where(F.col("reject_reason").isNull()).select(
        "orderbook_timestamp",
        F.col("line_book").alias("book"),
        "bid",
        "ask",
        "spread",
    )
    bad = legacy_lake.unparsed_lines(lines(spark, source_dir))
    spread_lake.write_spread_lake(good, lake_dir, max_rows_per_file=1_000_000)
    spread_lake.write_rejects(bad, rejects_dir)
    return spread_lake.read_lake(spark, lake_dir).drop("sequence")
