"""Column expressions for order-book snapshots and spread observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in exchange replies and lake files: optional sign,
# digits with an optional fraction, optional exponent ("17.2", "4.37e-06").
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer sequence number, as text or as a JSON number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ISO-8601 instant with an explicit offset: 2024-05-06T00:04:12.123-06:00.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"([+-][0-9]{2}:[0-9]{2}|Z)$"
)
# Lake time field: space or T separator, optional fraction, offset required.
LAKE_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"([+-][0-9]{2}:?[0-9]{2}|Z)$"
)

# Default alert thresholds, in percent of the ask.
ALERT_THRESHOLDS = (1.0, 0.5, 0.1)


def number(text: Column) -> Column:
    """Text to double, null unless the whole text is a plain decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def integer(text: Column) -> Column:
    """Text to bigint, null unless it is an integer that fits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with offset to a UTC instant; null for anything else."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def numeric_levels(raw_levels: Column) -> Column:
    """array<struct<price,amount: string>> to the same shape in doubles."""
    return F.transform(
        raw_levels,
        lambda x: F.struct(
            number(x["price"]).alias("price"), number(x["amount"]).alias("amount")
        ),
    )


def levels_complete(levels: Column) -> Column:
    """True when every level has a numeric price and amount."""
    return F.forall(
        levels, lambda x: x["price"].isNotNull() & x["amount"].isNotNull()
    )


def best_bid(bids: Column) -> Column:
    """Highest bid price as a number; null for an empty side."""
    return F.array_max(F.transform(bids, lambda x: x["price"]))


def best_ask(asks: Column) -> Column:
    """Lowest ask price as a number; null for an empty side."""
    return F.array_min(F.transform(asks, lambda x: x["price"]))


def spread_percent(bid: Column, ask: Column) -> Column:
    """(ask - bid) * 100 / ask, unrounded; null when ask is 0 or missing.

    The operand order matters for the last digits and is kept on purpose.
    """
    return F.try_divide((ask - bid) * F.lit(100.0), ask)


def day_folder(ts: Column) -> Column:
    """UTC day of an instant as yyyyMMdd (the session runs in UTC)."""
    return F.date_format(ts, "yyyyMMdd")


def hour_folder(ts: Column) -> Column:
    """UTC hour of an instant as two digits."""
    return F.date_format(ts, "HH")


def minute_folder(ts: Column) -> Column:
    """UTC minute of an instant as two digits."""
    return F.date_format(ts, "mm")
