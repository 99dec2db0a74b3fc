"""Values of transactions in one currency, by captured order books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.asof import join_last_before


def value_transactions(transactions: DataFrame, observations: DataFrame, currency: str = "mxn") -> DataFrame:
    """Add ``rate``, ``rate_time`` and ``amount_<currency>`` to transactions.

    A transaction's book is its currency, an underscore and ``currency``, whatever
    the case.  Its rate is the bid of that book's last observation at or before
    the transaction, however old; of equal times the highest sequence counts, then
    the highest snapshot id.  Amounts already in ``currency`` have the rate 1.
    Without an observation the three columns are null, and the row stays.
    """
    bids = observations.select("book", "orderbook_timestamp", "sequence", "snapshot_id", "bid")
    booked = transactions.withColumn("book", F.concat(F.lower("currency"), F.lit(f"_{currency}")))
    valued = join_last_before(
        booked, bids, "book", "event_timestamp", "orderbook_timestamp", ["sequence", "snapshot_id"], "quote"
    )
    own = F.coalesce(F.lower("currency") == currency, F.lit(False))
    rate = F.when(own, F.lit(1.0)).otherwise(F.col("quote.bid"))
    return valued.select(
        *transactions.columns,
        rate.alias("rate"),
        F.when(~own, F.col("quote.orderbook_timestamp")).alias("rate_time"),
        (F.col("amount").cast("double") * rate).alias(f"amount_{currency}"),
    )
