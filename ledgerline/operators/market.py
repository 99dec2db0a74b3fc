"""Spread observations and the analyses built on them.

Inputs are landed snapshot rows (``snapshot_id, book, received_at, body``) or
observations as returned by :func:`spread_observations`.  Everything is
expressed with built-in functions so it stays in whole-stage code generation;
operators that need an order inside a book use bucketed numbering or
time-bucketed windows, so a hot book never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import market as M
from ledgerline.functions.numbering import minute_of, number_rows
from ledgerline.sources.order_books import decode_snapshots, distinct_valid

OBSERVATION_COLUMNS = [
    "snapshot_id",
    "book",
    "orderbook_timestamp",
    "sequence",
    "bid",
    "ask",
    "spread",
]
# Total order of a book's observations.
OBSERVATION_ORDER = ("orderbook_timestamp", "sequence", "snapshot_id")


def _order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c) for c in OBSERVATION_ORDER]


def observation_candidates(raw: DataFrame, *extra: str) -> DataFrame:
    """Per landed row: time, sequence, best bid, best ask and reject reason."""
    decoded = decode_snapshots(raw)
    return decoded.select(
        *extra,
        "snapshot_id",
        "book",
        F.col("updated_at").alias("orderbook_timestamp"),
        "sequence",
        M.best_bid(F.col("bids")).alias("bid"),
        M.best_ask(F.col("asks")).alias("ask"),
        "reject_reason",
    )


def keep_observable(df: DataFrame, *extra: str) -> DataFrame:
    """Candidates that give an observation, with their spread."""
    keep = (
        F.col("reject_reason").isNull()
        & F.col("bid").isNotNull()
        & F.col("ask").isNotNull()
        & (F.col("ask") != 0)
    )
    return df.where(keep).select(
        *extra,
        *OBSERVATION_COLUMNS[:-1],
        M.spread_percent(F.col("bid"), F.col("ask")).alias("spread"),
    )


def observation_rows(raw: DataFrame, *extra: str) -> DataFrame:
    """Per landed row, the observation it gives (redelivered copies repeat).

    Usable on streams; ``extra`` names landed columns to carry along.
    """
    return keep_observable(observation_candidates(raw, *extra), *extra)


def spread_observations(raw: DataFrame) -> DataFrame:
    """One observation per valid snapshot with two non-empty sides and ask != 0.

    ``bid`` is the highest bid, ``ask`` the lowest ask (compared as numbers),
    ``spread = (ask - bid) * 100 / ask``.  Crossed books keep their negative
    spread.  Each landed row is reduced to these narrow columns before the one
    shuffle that removes redelivered copies; the validity filter runs after
    it.
    """
    narrow = observation_candidates(raw).dropDuplicates(["snapshot_id"])
    return keep_observable(narrow)


def unobservable_reason(bid: Column | None = None, ask: Column | None = None) -> Column:
    """Why a decoded snapshot gives no observation; null when it gives one.

    ``bid`` and ``ask`` are the best prices where they are already known.
    """
    bid = M.best_bid(F.col("bids")) if bid is None else bid
    ask = M.best_ask(F.col("asks")) if ask is None else ask
    return (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(bid.isNull(), F.lit("empty_bids"))
        .when(ask.isNull(), F.lit("empty_asks"))
        .when(ask == 0, F.lit("zero_ask"))
    )


def _distinct_valid(raw: DataFrame, *columns: Column | str) -> DataFrame:
    return distinct_valid(raw, *columns)


def best_bid(raw: DataFrame) -> DataFrame:
    """Highest bid price of each valid snapshot; null for an empty bid side."""
    return _distinct_valid(
        raw,
        "book",
        F.col("updated_at").alias("orderbook_timestamp"),
        M.best_bid(F.col("bids")).alias("best_bid"),
    )


def best_ask(raw: DataFrame) -> DataFrame:
    """Lowest ask price of each valid snapshot; null for an empty ask side."""
    return _distinct_valid(
        raw,
        "book",
        F.col("updated_at").alias("orderbook_timestamp"),
        M.best_ask(F.col("asks")).alias("best_ask"),
    )


def _sides(snapshots: DataFrame) -> DataFrame:
    """Stack bid and ask arrays into (side, levels) rows."""
    return snapshots.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
                F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")),
            )
        ).alias("_s"),
    ).select("*", F.col("_s.side").alias("side"), F.col("_s.levels").alias("levels"))


def flatten_order_levels(raw: DataFrame) -> DataFrame:
    """One row per price level: side, 0-based position in the body, numbers."""
    snaps = _distinct_valid(
        raw, "book", F.col("updated_at").alias("orderbook_timestamp"), "bids", "asks"
    )
    return _sides(snaps).select(
        "snapshot_id",
        "book",
        "orderbook_timestamp",
        "side",
        F.posexplode("levels").alias("position", "_level"),
    ).select(
        "snapshot_id",
        "book",
        "orderbook_timestamp",
        "side",
        F.col("position").cast("int").alias("position"),
        F.col("_level.price").alias("price"),
        F.col("_level.amount").alias("amount"),
    )


def sort_order_levels(raw: DataFrame) -> DataFrame:
    """Rank each side's levels by price, highest first, for bids and asks alike.

    The sort is stable: equal prices keep body order.  It sorts inside each
    row's arrays, so it needs no window or shuffle beyond deduplication.
    """
    snaps = _distinct_valid(raw, "bids", "asks")
    keyed = _sides(snaps).select(
        "snapshot_id",
        "side",
        F.array_sort(
            F.transform(
                "levels",
                lambda x, i: F.struct(
                    (-x["price"]).alias("k"), i.alias("position"), x["price"].alias("price")
                ),
            )
        ).alias("_sorted"),
    )
    return keyed.select(
        "snapshot_id", "side", F.posexplode("_sorted").alias("_rank", "_l")
    ).select(
        "snapshot_id",
        "side",
        F.col("_l.position").cast("int").alias("position"),
        F.col("_l.price").alias("price"),
        (F.col("_rank") + 1).cast("int").alias("rank"),
    )


def spread_alerts(
    observations: DataFrame, thresholds: Sequence[float] = M.ALERT_THRESHOLDS
) -> DataFrame:
    """One row per (observation, threshold) with spread strictly above it."""
    limits = F.array(*[F.lit(float(t)) for t in thresholds])
    return observations.select(
        *OBSERVATION_COLUMNS,
        F.explode(F.filter(limits, lambda t: F.col("spread") > t)).alias("threshold"),
    )


def observation_batches(observations: DataFrame, n: int = 600) -> DataFrame:
    """Number each book's observations per UTC day; ``batch = (n - 1) div N``."""
    dated = observations.withColumn("date", F.to_date("orderbook_timestamp"))
    numbered = number_rows(
        dated,
        order=_order(),
        buckets=[minute_of(F.col("orderbook_timestamp"))],
        group=["book", "date"],
    )
    return numbered.select(
        "snapshot_id",
        "book",
        "date",
        F.col("row_number").cast("bigint").alias("row_number"),
        F.floor((F.col("row_number") - 1) / F.lit(n)).cast("bigint").alias("batch"),
    )


def best_quotes(raw: DataFrame) -> DataFrame:
    """Time, sequence, best bid and best ask of each valid snapshot, one-sided ones too."""
    return _distinct_valid(
        raw,
        "book",
        "updated_at",
        "sequence",
        M.best_bid(F.col("bids")).alias("bid"),
        M.best_ask(F.col("asks")).alias("ask"),
    )


def pooled_spread(quotes: DataFrame, n: int = 600) -> DataFrame:
    """Pool the levels of N consecutive valid snapshots of a book and day.

    ``quotes`` are those of :func:`best_quotes`.  The pooled bid is the
    highest bid and the pooled ask the lowest ask over the batch; the spread
    may be negative and is null when a side is missing or the ask is 0.
    """
    numbered = number_rows(
        quotes.withColumn("date", F.to_date("updated_at")),
        order=[F.col("updated_at"), F.col("sequence"), F.col("snapshot_id")],
        buckets=[minute_of(F.col("updated_at"))],
        group=["book", "date"],
        name="_n",
    ).withColumn("batch", F.floor((F.col("_n") - 1) / F.lit(n)).cast("bigint"))
    pooled = numbered.groupBy("book", "date", "batch").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("updated_at").alias("orderbook_timestamp"),
        F.max("bid").alias("bid"),
        F.min("ask").alias("ask"),
    )
    return pooled.withColumn("spread", M.spread_percent(F.col("bid"), F.col("ask")))


ITEM_FIELDS = ["orderbook_timestamp", "sequence", "bid", "ask", "spread"]


def window_items(observations_in_group: str = "_items") -> Column:
    """Time-ordered items of a window, ties broken by sequence then snapshot."""
    return F.transform(
        F.array_sort(F.col(observations_in_group)),
        lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS]),
    )


def _item_struct() -> Column:
    return F.struct(
        "orderbook_timestamp", "sequence", "snapshot_id", "bid", "ask", "spread"
    )


def ten_minute_batches(observations: DataFrame) -> DataFrame:
    """Per book and aligned 10-minute UTC window: count and ordered items."""
    grouped = observations.groupBy(
        "book", F.window("orderbook_timestamp", "10 minutes").alias("w")
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.collect_list(_item_struct()).alias("_items"),
    )
    return grouped.select(
        "book",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "observations",
        window_items().alias("items"),
    )


def one_observation_per_second(observations: DataFrame) -> DataFrame:
    """Per book and UTC second, the observation with the highest sequence.

    Ties on sequence go to the larger snapshot_id.  A partial aggregate runs
    before the shuffle, so a hot book costs no more than its distinct seconds.
    """
    keyed = observations.withColumn(
        "second", F.date_trunc("second", "orderbook_timestamp")
    )
    best = keyed.groupBy("book", "second").agg(
        F.max(
            F.struct(
                "sequence",
                "snapshot_id",
                "orderbook_timestamp",
                "bid",
                "ask",
                "spread",
            )
        ).alias("_b")
    )
    return best.select(
        F.col("_b.snapshot_id").alias("snapshot_id"),
        "book",
        F.col("_b.orderbook_timestamp").alias("orderbook_timestamp"),
        F.col("_b.sequence").alias("sequence"),
        F.col("_b.bid").alias("bid"),
        F.col("_b.ask").alias("ask"),
        F.col("_b.spread").alias("spread"),
        "second",
    )


def fill_missing_seconds(per_second: DataFrame) -> DataFrame:
    """One row for every second of a book, from :func:`one_observation_per_second` rows.

    Seconds without an observation repeat the book's last one and have ``filled``
    set, however long the hole.  Each observation learns when the next one comes,
    from its own hour or, for the last of an hour, from the next hour that has any.
    It then gives its rows hour by hour, so that neither a busy book nor a long
    hole ends up in one array or one ordered group.
    """
    second = F.col("second")
    rows = per_second.withColumn("_hour", F.date_trunc("hour", second))
    by_hour = Window.partitionBy("book").orderBy("_hour")
    hours = rows.groupBy("book", "_hour").agg(F.min("second").alias("_first"))
    following = hours.select("book", "_hour", F.lead("_first").over(by_hour).alias("_following"))
    inside = Window.partitionBy("book", "_hour").orderBy("second")
    one_second, one_hour = F.expr("INTERVAL 1 SECOND"), F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.lead("second").over(inside), "_following") - one_second
    until = rows.join(following, ["book", "_hour"]).withColumn("_last", F.coalesce(last, second))
    by_part = until.withColumn(
        "_part", F.explode(F.sequence("_hour", F.date_trunc("hour", "_last"), one_hour))
    )
    start = F.greatest(second, "_part")
    end = F.least("_last", F.col("_part") + one_hour - one_second)
    return by_part.withColumn("_second", F.explode(F.sequence(start, end, one_second))).select(
        "book",
        F.col("_second").alias("second"),
        "snapshot_id",
        "orderbook_timestamp",
        "bid",
        "ask",
        "spread",
        (F.col("_second") != second).alias("filled"),
    )


def rolling_spread_mean(
    observations: DataFrame, seconds: int = 60, bucket_seconds: int = 600
) -> DataFrame:
    """Mean spread of the book over (t - seconds, t] for every observation.

    Rows are split into time buckets of ``bucket_seconds`` per book; the last
    ``seconds`` of each bucket are copied into the next one as context, so each
    bucket computes its range window alone and no book needs a single task.
    """
    micros = F.unix_micros("orderbook_timestamp")
    span = bucket_seconds * 1_000_000
    reach = seconds * 1_000_000
    base = observations.select(
        "snapshot_id",
        "book",
        "orderbook_timestamp",
        "spread",
        micros.alias("_t"),
        F.floor(micros / F.lit(span)).alias("_b"),
    )
    near_end = (F.col("_t") - F.col("_b") * F.lit(span)) >= F.lit(span - reach)
    spread_out = base.select(
        "*",
        F.explode(
            F.when(near_end, F.array(F.col("_b"), F.col("_b") + 1)).otherwise(
                F.array(F.col("_b"))
            )
        ).alias("_home"),
    )
    frame = (
        Window.partitionBy("book", "_home")
        .orderBy("_t")
        .rangeBetween(-(reach - 1), 0)
    )
    windowed = spread_out.select(
        "*",
        F.count(F.lit(1)).over(frame).alias("window_observations"),
        F.avg("spread").over(frame).alias("mean_spread_60s"),
    )
    return windowed.where(F.col("_home") == F.col("_b")).select(
        "snapshot_id",
        "book",
        "orderbook_timestamp",
        "spread",
        "window_observations",
        "mean_spread_60s",
    )


def alert_episodes(
    observations: DataFrame, thresholds: Sequence[float] = M.ALERT_THRESHOLDS
) -> DataFrame:
    """Maximal runs of a book's consecutive observations above each threshold.

    Gaps-and-islands: a run keeps ``(number among all observations) - (number
    among those above the threshold)`` constant.  Both numberings are bucketed,
    and the final grouping is a partial aggregate, so long runs and hot books
    stay distributed.
    """
    minute = [minute_of(F.col("orderbook_timestamp"))]
    numbered = number_rows(
        observations, order=_order(), buckets=minute, group=["book"], name="_all"
    )
    limits = F.array(*[F.lit(float(t)) for t in thresholds])
    above = numbered.select(
        "*", F.explode(F.filter(limits, lambda t: F.col("spread") > t)).alias("threshold")
    )
    ranked = number_rows(
        above, order=_order(), buckets=minute, group=["book", "threshold"], name="_up"
    )
    episodes = ranked.groupBy(
        "book", "threshold", (F.col("_all") - F.col("_up")).alias("_island")
    ).agg(
        F.min_by("snapshot_id", "_all").alias("first_snapshot_id"),
        F.min("orderbook_timestamp").alias("start_time"),
        F.max("orderbook_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("observations"),
        F.max("spread").alias("max_spread"),
    )
    return episodes.drop("_island")


def late_snapshots(raw: DataFrame, delay_seconds: float = 600.0) -> DataFrame:
    """Valid snapshots that landed more than ``delay_seconds`` after their time."""
    lateness = (
        F.unix_micros("received_at") - F.unix_micros("updated_at")
    ) / F.lit(1_000_000.0)
    snaps = _distinct_valid(
        raw,
        "book",
        F.col("updated_at").alias("orderbook_timestamp"),
        "received_at",
        lateness.alias("lateness_seconds"),
    )
    return snaps.where(F.col("lateness_seconds") > F.lit(float(delay_seconds)))


def hourly_spread_stats(observations: DataFrame) -> DataFrame:
    """Per book, UTC day (yyyyMMdd) and hour (HH): count, min/max/mean, alerts."""
    ts = F.col("orderbook_timestamp")

    def above(t: float) -> Column:
        return F.count(F.when(F.col("spread") > F.lit(t), 1))

    return observations.groupBy(
        "book", M.day_folder(ts).alias("date"), M.hour_folder(ts).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.avg("spread").alias("avg_spread"),
        above(0.1).alias("above_0_1"),
        above(0.5).alias("above_0_5"),
        above(1.0).alias("above_1_0"),
    )


def hour_of_day_profile(observations: DataFrame) -> DataFrame:
    """Per book and UTC hour of day across all days."""
    ts = F.col("orderbook_timestamp")
    return observations.groupBy("book", F.hour(ts).alias("hour")).agg(
        F.count_distinct(F.to_date(ts)).alias("days"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("spread").alias("avg_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
    )


def approx_spread_quantiles(
    observations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 spread per book and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so its memory does not grow with the group; its rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    grouped = observations.groupBy(
        "book", F.to_date("orderbook_timestamp").alias("date")
    ).agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
    return grouped.select(
        "book",
        "date",
        "observations",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def capture_coverage(observations: DataFrame) -> DataFrame:
    """Per book and UTC hour: observations, distinct seconds, seconds / 3600."""
    ts = F.col("orderbook_timestamp")
    per_second = observations.groupBy(
        "book",
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.date_trunc("second", ts).alias("_s"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    hourly = per_second.groupBy("book", "date", "hour").agg(
        F.sum("_n").alias("observations"), F.count(F.lit(1)).alias("seconds")
    )
    return hourly.withColumn("coverage", F.col("seconds") / F.lit(3600.0))
