"""What orders of a given size pay, from all levels of an order book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.market import spread_percent
from ledgerline.operators.market import keep_observable, observation_candidates

ORDER_SIZES = (1.0, 10.0, 100.0)
#: Amounts are taken off a size exactly, so that levels that just suffice do so.
_AMOUNT = "decimal(30,18)"


def price_for(levels: Column, size: float, highest_first: bool) -> Column:
    """Average price of exactly ``size`` units; null if the levels offer less.

    Levels without a positive amount offer nothing.  The price is the first level's
    plus what later levels add to it, so that one level alone gives its own price.
    """
    sign = -1.0 if highest_first else 1.0
    offers = F.array_sort(
        F.transform(
            F.filter(levels, lambda x: x["amount"] > 0),
            lambda x: F.struct(
                (x["price"] * sign).alias("price"),
                F.least(x["amount"], F.lit(size)).cast(_AMOUNT).alias("amount"),
            ),
        )
    )
    best = F.try_element_at(offers, F.lit(1))["price"]

    def fill(order: Column, offer: Column) -> Column:
        taken = F.least(order["left"], offer["amount"])
        extra = (offer["price"] - order["best"]) * taken.cast("double")
        return F.struct(
            (order["left"] - taken).cast(_AMOUNT).alias("left"),
            (order["extra"] + extra).alias("extra"),
            order["best"].alias("best"),
        )

    start = F.struct(F.lit(size).cast(_AMOUNT).alias("left"), F.lit(0.0).alias("extra"), best.alias("best"))
    return F.aggregate(
        offers,
        start,
        fill,
        lambda order: F.when(order["left"] == 0, (order["best"] + order["extra"] / size) * sign),
    )


def effective_spreads(raw: DataFrame, sizes: Sequence[float] = ORDER_SIZES) -> DataFrame:
    """For each spread observation and order size, the prices and spread really paid.

    ``buy_price`` fills the order from the lowest asks up, ``sell_price`` from the
    highest bids down; each is null where its side offers too little.  Prices are
    worked out before the shuffle that drops redelivered copies, so levels aren't
    shuffled.
    """
    sizes = sorted({float(s) for s in sizes})
    if not sizes or sizes[0] <= 0:
        raise ValueError("sizes must be positive")
    prices = F.array(
        *[
            F.struct(
                F.lit(size).alias("size"),
                price_for(F.col("asks"), size, highest_first=False).alias("buy_price"),
                price_for(F.col("bids"), size, highest_first=True).alias("sell_price"),
            )
            for size in sizes
        ]
    )
    unique = observation_candidates(raw, prices.alias("prices")).dropDuplicates(["snapshot_id"])
    return (
        keep_observable(unique, "prices")
        .select("snapshot_id", "book", "orderbook_timestamp", F.inline("prices"))
        .withColumn("effective_spread", spread_percent(F.col("sell_price"), F.col("buy_price")))
    )
