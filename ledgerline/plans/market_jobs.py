"""Market jobs over the landed ``book_snapshots`` table of a data folder.

Each job takes ``(spark, source_dir, ...)`` and returns a DataFrame; jobs that
write take an optional target folder and otherwise use a fresh folder under
the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.market import ALERT_THRESHOLDS
from ledgerline.operators import depth
from ledgerline.operators import market as ops
from ledgerline.session import use_utc, work_dir
from ledgerline.sources import order_books, spread_lake
from ledgerline.sources.tables import read_table


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "book_snapshots")


def observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.spread_observations(snapshots(spark, source_dir))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write narrow rows that a job reads more than once, so bodies are decoded once."""
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_order_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded snapshots, one per snapshot_id, with a reject reason."""
    return order_books.read_order_books(snapshots(spark, source_dir))


def flatten_order_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per price level of every valid snapshot."""
    return ops.flatten_order_levels(snapshots(spark, source_dir))


def best_bid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest bid per valid snapshot."""
    return ops.best_bid(snapshots(spark, source_dir))


def best_ask(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest ask per valid snapshot."""
    return ops.best_ask(snapshots(spark, source_dir))


def spread_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best bid, best ask and percentage spread per two-sided snapshot."""
    return observations(spark, source_dir)


def spread_alerts(
    spark: SparkSession, source_dir: str, thresholds: Sequence[float] = ALERT_THRESHOLDS
) -> DataFrame:
    """One row per observation and alert threshold it exceeds."""
    return ops.spread_alerts(observations(spark, source_dir), thresholds)


def effective_spreads(
    spark: SparkSession, source_dir: str, sizes: Sequence[float] = depth.ORDER_SIZES
) -> DataFrame:
    """Prices and spread that orders of each size really pay, per observation."""
    return depth.effective_spreads(snapshots(spark, source_dir), sizes)


def sort_order_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable price rank of every level, highest first on both sides."""
    return ops.sort_order_levels(snapshots(spark, source_dir))


def observation_batches(spark: SparkSession, source_dir: str, n: int = 600) -> DataFrame:
    """Per book and day, observations numbered into batches of ``n``."""
    return ops.observation_batches(_stored(observations(spark, source_dir), "observations"), n)


def pooled_spread(spark: SparkSession, source_dir: str, n: int = 600) -> DataFrame:
    """One pooled spread per ``n`` consecutive snapshots of a book and day."""
    return ops.pooled_spread(_stored(ops.best_quotes(snapshots(spark, source_dir)), "quotes"), n)


def ten_minute_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations grouped into aligned 10-minute windows per book."""
    return ops.ten_minute_batches(observations(spark, source_dir))


def one_observation_per_second(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest-sequence observation per book and second."""
    return ops.one_observation_per_second(observations(spark, source_dir))


def fill_missing_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per book and second; holes carry the last observation on."""
    return ops.fill_missing_seconds(_stored(one_observation_per_second(spark, source_dir), "seconds"))


def rolling_spread_mean(spark: SparkSession, source_dir: str, seconds: int = 60) -> DataFrame:
    """Trailing mean spread of the book over ``seconds`` for each observation."""
    return ops.rolling_spread_mean(observations(spark, source_dir), seconds)


def alert_episodes(
    spark: SparkSession, source_dir: str, thresholds: Sequence[float] = ALERT_THRESHOLDS
) -> DataFrame:
    """Runs of consecutive observations above each alert threshold."""
    return ops.alert_episodes(_stored(observations(spark, source_dir), "observations"), thresholds)


def late_snapshots(
    spark: SparkSession, source_dir: str, delay_seconds: float = 600.0
) -> DataFrame:
    """Valid snapshots that landed more than ``delay_seconds`` after their time."""
    return ops.late_snapshots(snapshots(spark, source_dir), delay_seconds)


def hourly_spread_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per book and UTC hour: spread statistics and alert counts."""
    return ops.hourly_spread_stats(observations(spark, source_dir))


def hour_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per book and hour of day across all days: spread profile."""
    return ops.hour_of_day_profile(observations(spark, source_dir))


def approx_spread_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 spread per book and UTC day."""
    return ops.approx_spread_quantiles(observations(spark, source_dir))


def capture_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How close capture came to one observation per second, per book and hour."""
    return ops.capture_coverage(observations(spark, source_dir))


def capture_spread_lake(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    rejects_dir: str | None = None,
    max_rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write every observation to the lake and every other snapshot to rejects.

    Returns the lake as read back.  Rejects carry the snapshot id, book,
    landing time and the reason (a decode failure, an empty side or a zero
    ask).
    """
    raw = snapshots(spark, source_dir)
    lake_dir = lake_dir or work_dir(spark, "spread-lake")
    rejects_dir = rejects_dir or work_dir(spark, "spread-rejects")
    candidates = _stored(
        ops.observation_candidates(raw, "received_at").dropDuplicates(["snapshot_id"]), "candidates"
    )
    reason = ops.unobservable_reason(F.col("bid"), F.col("ask"))
    rejects = candidates.select(
        "snapshot_id", "book", "received_at", reason.alias("reject_reason")
    ).where(F.col("reject_reason").isNotNull())
    spread_lake.write_spread_lake(ops.keep_observable(candidates), lake_dir, max_rows_per_file)
    spread_lake.write_rejects(rejects, rejects_dir)
    return spread_lake.read_lake(spark, lake_dir)


def lake_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed snapshots that give no observation, per book, landing day and reason."""
    decoded = order_books.decode_snapshots(snapshots(spark, source_dir))
    return (
        decoded.select(
            "snapshot_id",
            F.lower(F.trim("book")).alias("book"),
            F.to_date("received_at").alias("date"),
            F.regexp_replace(ops.unobservable_reason(), "^empty_.*", "empty_side").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["snapshot_id"])
        .groupBy("book", "date", "reason")
        .agg(F.count("*").alias("snapshots"))
    )


def write_spread_lake(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    max_rows_per_file: int = 600,
) -> DataFrame:
    """Append the observations to a lake with at most ``max_rows_per_file`` per file."""
    lake_dir = lake_dir or work_dir(spark, "spread-lake")
    spread_lake.write_spread_lake(observations(spark, source_dir), lake_dir, max_rows_per_file)
    return spread_lake.read_lake(spark, lake_dir)


def write_spread_lake_by_minute(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all observations by minute, then rewrite the busiest minute.

    Rewriting replaces exactly that minute's folder, so the lake read back
    still holds every observation once.
    """
    lake_dir = lake_dir or work_dir(spark, "spread-lake-minute")
    obs = _stored(observations(spark, source_dir), "observations")
    spread_lake.write_spread_lake_by_minute(obs, lake_dir)
    minute = F.date_trunc("minute", "orderbook_timestamp")
    busiest = (
        obs.groupBy(minute.alias("m"))
        .count()
        .orderBy(F.desc("count"), "m")
        .limit(1)
    )
    again = obs.join(busiest.select("m"), minute == F.col("m"), "left_semi")
    spread_lake.write_spread_lake_by_minute(again, lake_dir)
    return spread_lake.read_lake(spark, lake_dir, minute=True)


def compact_spread_lake(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store all observations in ten-minute files, then merge those of each folder.

    Returns each folder's observations and its numbers of files before and after.
    """
    lake_dir = lake_dir or work_dir(spark, "spread-lake")
    spread_lake.write_ten_minute_files(observations(spark, source_dir), lake_dir)
    before = _stored(spread_lake.lake_files(spark, lake_dir), "lake-files").drop("rows")
    spread_lake.compact_lake(spark, lake_dir)
    after = spread_lake.lake_files(spark, lake_dir).withColumnRenamed("files", "files_after")
    folders = list(spread_lake.LAKE_PARTITIONS)
    return before.withColumnRenamed("files", "files_before").join(after, folders).select(
        *folders, "rows", "files_before", "files_after"
    )
