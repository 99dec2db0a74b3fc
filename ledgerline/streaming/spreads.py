"""Streaming spread capture, alerts, per-second and 10-minute windows.

Snapshots arrive as Parquet files of landed rows in a landing folder.  Each
job is one streaming query with its own checkpoint, writing to a file sink,
so a stop and restart resumes from saved offsets and state without losing or
repeating rows.

Redelivered copies of a snapshot repeat the whole landed row, including
``received_at``.  Capture, alerts and sessions drop them by :func:`first_deliveries`
and lose no row for being late, however old a file is when it lands.  Jobs that group by
the snapshot's own time use a watermark on ``orderbook_timestamp`` and may
drop observations that arrive more than the allowed lateness behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.market import ALERT_THRESHOLDS, spread_percent
from ledgerline.operators import market as ops
from ledgerline.session import use_utc
from ledgerline.sources import order_books, spread_lake

LANDED_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("book", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
# How long after a snapshot's arrival its copies are known as such, by the clock
# of the cluster and not by the times in the data.
REMEMBER_DAYS = 30


def snapshot_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed snapshot rows as a stream, oldest files first."""
    use_utc(spark)
    reader = spark.readStream.schema(LANDED_SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Rows of a stream whose ``snapshot_id`` arrives for the first time.

    Copies share their book and ``received_at``, so that the ids seen are kept per book
    and landing hour: a small list each, dropped when nothing has arrived for that
    hour in ``REMEMBER_DAYS``.  There is no watermark, and so no row is too late.
    """
    schema = rows.schema
    # as text, since pandas turns whole numbers beside nulls into floats
    text = rows.select(
        *[F.col(c).cast("string") for c in schema.names],
        F.date_trunc("hour", "received_at").cast("string").alias("_hour"),
    )
    kept = T.StructType([T.StructField(c, T.StringType()) for c in schema.names])

    def keep_new(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen = set(state.get[0]) if state.exists else set()
        for part in parts:
            new = part[~part["snapshot_id"].isin(seen)].drop_duplicates("snapshot_id")
            seen.update(new["snapshot_id"])
            yield new[schema.names]
        state.update((sorted(seen),))
        state.setTimeoutDuration(REMEMBER_DAYS * 24 * 3600 * 1000)

    new = text.groupBy("book", "_hour").applyInPandasWithState(
        keep_new, kept, "ids array<string>", "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    return new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _unique_observations(raw: DataFrame) -> DataFrame:
    """Observations with redelivered copies dropped before the validity filter."""
    return ops.keep_observable(first_deliveries(ops.observation_candidates(raw, "received_at")))


def _unobservable(raw: DataFrame) -> DataFrame:
    """Snapshots that give no observation, with the reason.

    Each gives an array of one reason or none.  A filter on the reason would be moved below the
    decoding and repeat its steps, the parsing of the body among them, for each place that uses them.
    """
    reason = ops.unobservable_reason()
    return order_books.decode_snapshots(raw).select(
        "snapshot_id", "book", "received_at",
        F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reject_reason"),
    )


def _observations(raw: DataFrame, *extra: str, above: float | None = None) -> DataFrame:
    """Observations of a stream, redelivered copies among them; with ``above``, those with a larger spread.

    Other snapshots have no spread to explode, which takes no filter, for the reason given
    at :func:`_unobservable`.
    """
    bid, ask = F.col("bid"), F.col("ask")
    wanted = ops.unobservable_reason(bid, ask).isNull()
    spread = spread_percent(bid, ask)
    if above is not None:
        wanted = wanted & (spread > above)
    return ops.observation_candidates(raw, *extra).select(
        *extra,
        *ops.OBSERVATION_COLUMNS[:-1],
        F.explode(F.when(wanted, F.array(spread))).alias("spread"),
    )


def _by_event_time(raw: DataFrame, lateness: str) -> DataFrame:
    """Observations under an event-time watermark, redelivered copies among them.

    Copies share their time and so their window, whose aggregate takes equal rows as one.
    No list of the ids seen is needed.
    """
    return _observations(raw).withWatermark("orderbook_timestamp", lateness)


IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _start_first_deliveries(df: DataFrame, *args) -> StreamingQuery:
    """Start a query on :func:`first_deliveries` that runs no batches without data.

    State that times out by the clock asks for another batch after every one, so that
    a query on what is available now would never end.  A query keeps the settings of its start.
    """
    conf = df.sparkSession.conf
    before = conf.get(IDLE_BATCHES)
    conf.set(IDLE_BATCHES, "false")
    try:
        return _start(df, *args)
    finally:
        conf.set(IDLE_BATCHES, before)


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str,
           partition_by: Sequence[str] = (), mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start(path)


def stream_spreads(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Observations to the book/date/hour lake; other snapshots to rejects."""
    raw = snapshot_stream(spark, landing_dir, max_files_per_trigger)
    lake_rows = spread_lake.with_folders(_unique_observations(raw))
    rejects = first_deliveries(_unobservable(raw))
    return [
        _start_first_deliveries(lake_rows, lake_dir, os.path.join(checkpoint_dir, "lake"),
                                available_now, interval, spread_lake.LAKE_PARTITIONS),
        _start_first_deliveries(rejects, rejects_dir, os.path.join(checkpoint_dir, "rejects"),
                                available_now, interval, ("reject_reason",)),
    ]


def stream_spread_alerts(
    spark: SparkSession,
    landing_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    thresholds: Sequence[float] = ALERT_THRESHOLDS,
    available_now: bool = False,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One alert row per arriving observation and threshold it exceeds."""
    raw = snapshot_stream(spark, landing_dir, max_files_per_trigger)
    # only what raises an alert needs its copies found
    high = _observations(raw, "received_at", above=float(min(thresholds)))
    alerts = ops.spread_alerts(first_deliveries(high), thresholds)
    return _start_first_deliveries(alerts, alerts_dir, checkpoint_dir, available_now, interval)


def stream_ten_minute_batches(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "10 minutes",
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Closed 10-minute windows per book, emitted once the watermark passes."""
    raw = snapshot_stream(spark, landing_dir, max_files_per_trigger)
    obs = _by_event_time(raw, lateness)
    grouped = obs.groupBy(
        "book", F.window("orderbook_timestamp", "10 minutes").alias("w")
    ).agg(
        F.collect_set(
            F.struct("orderbook_timestamp", "sequence", "snapshot_id", "bid", "ask", "spread")
        ).alias("_items"),
    )
    out = grouped.select(
        "book",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.size("_items").cast("long").alias("observations"),
        ops.window_items().alias("items"),
    )
    return _start(out, out_dir, checkpoint_dir, available_now, interval)


def stream_one_observation_per_second(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "10 minutes",
    available_now: bool = False,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per book and second, the highest-sequence observation, once closed."""
    raw = snapshot_stream(spark, landing_dir, max_files_per_trigger)
    obs = _by_event_time(raw, lateness)
    best = obs.groupBy("book", F.window("orderbook_timestamp", "1 second").alias("w")).agg(
        F.max(
            F.struct("sequence", "snapshot_id", "orderbook_timestamp", "bid", "ask", "spread")
        ).alias("_b")
    )
    out = best.select(
        F.col("_b.snapshot_id").alias("snapshot_id"),
        "book",
        F.col("_b.orderbook_timestamp").alias("orderbook_timestamp"),
        F.col("_b.sequence").alias("sequence"),
        F.col("_b.bid").alias("bid"),
        F.col("_b.ask").alias("ask"),
        F.col("_b.spread").alias("spread"),
        F.col("w.start").alias("second"),
    )
    return _start(out, out_dir, checkpoint_dir, available_now, interval)


def read_sink(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a file sink's committed output (its metadata log skips partial files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
