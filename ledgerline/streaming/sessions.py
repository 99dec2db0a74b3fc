"""Spread alerts of a book joined into sessions, as they arrive.

The stream keeps pieces of sessions: runs of alerts within one hour.  An alert
changes its own hour only, however late it comes, so that the state of an hour is small
and no row is dropped.  Each change appends the hour's pieces with a higher
version.  :func:`read_sessions` takes the last version of every hour and joins
the pieces that lie close enough, also across hours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.session import use_utc

GAP_SECONDS = 600.0
ALERTS = "book string, threshold double, orderbook_timestamp timestamp, spread double"
#: Times in microseconds.
PIECES = (
    "book string, threshold double, hour long, version long, "
    "first long, last long, alerts long, max_spread double"
)
_STATE = "version long, first array<long>, last array<long>, alerts array<long>, max_spread array<double>"

Piece = tuple[int, int, int, float]


def join_pieces(pieces: Iterable[Piece], gap: int) -> list[Piece]:
    """Pieces (first, last, alerts, max_spread) with less than ``gap`` between them become one."""
    joined: list[Piece] = []
    for first, last, alerts, peak in sorted(pieces):
        if joined and first - joined[-1][1] < gap:
            start, end, before, highest = joined.pop()
            first, last, alerts, peak = start, max(end, last), before + alerts, max(highest, peak)
        joined.append((first, last, alerts, peak))
    return joined


def stream_alert_sessions(
    spark: SparkSession,
    alerts_dir: str,
    sessions_dir: str,
    checkpoint_dir: str,
    gap_seconds: float = GAP_SECONDS,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the output folder of ``stream_spread_alerts``; write changed pieces.

    A restart goes on from the checkpoint, with the same ``gap_seconds``.
    """
    use_utc(spark)
    gap = round(gap_seconds * 1_000_000)
    reader = spark.readStream.schema(ALERTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = reader.parquet(alerts_dir).select(
        "book",
        "threshold",
        F.unix_micros(F.date_trunc("hour", "orderbook_timestamp")).alias("hour"),
        F.unix_micros("orderbook_timestamp").alias("at"),
        "spread",
    )

    def extend(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, *known = state.get if state.exists else (0, [], [], [], [])
        pieces = list(zip(*known))
        for part in parts:
            new = [(at, at, 1, spread) for at, spread in zip(part["at"].tolist(), part["spread"].tolist())]
            pieces = join_pieces(pieces + new, gap)
        columns = [list(column) for column in zip(*pieces)]
        state.update((version + 1, *columns))
        head = dict(zip(("book", "threshold", "hour"), key), version=version + 1)
        yield pd.DataFrame(head | dict(zip(("first", "last", "alerts", "max_spread"), columns)))

    changed = alerts.groupBy("book", "threshold", "hour").applyInPandasWithState(
        extend, PIECES, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = changed.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start(sessions_dir)


def read_sessions(
    spark: SparkSession, sessions_dir: str, gap_seconds: float = GAP_SECONDS
) -> DataFrame:
    """All sessions so far, also those that may still go on.

    The windows hold a book's pieces, whose number is bounded by time: within an hour
    they lie at least a gap apart.
    """
    hour: Sequence[str] = ("book", "threshold", "hour")
    newest = F.max("version").over(Window.partitionBy(*hour))
    pieces = spark.read.schema(PIECES).parquet(sessions_dir).withColumn("_newest", newest)
    in_order = Window.partitionBy("book", "threshold").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = F.coalesce(pause >= round(gap_seconds * 1_000_000), F.lit(True)).cast("int")
    numbered = (
        pieces.where("version = _newest")
        .withColumn("_starts", starts)
        .withColumn("_session", F.sum("_starts").over(in_order))
    )
    return numbered.groupBy("book", "threshold", "_session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("alerts").alias("alerts"),
        F.max("max_spread").alias("max_spread"),
    ).drop("_session")
