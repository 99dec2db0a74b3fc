"""Explicit schemas: landed tables, decoded snapshots, lakes and star tables."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(36, 18)

# Exchange reply as landed: every scalar is read as text, which also accepts
# JSON numbers (their literal text is kept).
_RAW_LEVEL = T.StructType(
    [T.StructField("price", T.StringType()), T.StructField("amount", T.StringType())]
)
SNAPSHOT_BODY = T.StructType(
    [
        T.StructField("success", T.BooleanType()),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("updated_at", T.StringType()),
                    T.StructField("sequence", T.StringType()),
                    T.StructField("bids", T.ArrayType(_RAW_LEVEL)),
                    T.StructField("asks", T.ArrayType(_RAW_LEVEL)),
                ]
            ),
        ),
    ]
)

LEVEL = T.StructType(
    [T.StructField("price", T.DoubleType()), T.StructField("amount", T.DoubleType())]
)
LEVELS = T.ArrayType(LEVEL)

# One observation row of the spread lake; date and hour are folder values.
SPREAD_LAKE = T.StructType(
    [
        T.StructField("orderbook_timestamp", T.TimestampType()),
        T.StructField("book", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)
SPREAD_LAKE_BY_MINUTE = T.StructType(
    SPREAD_LAKE.fields + [T.StructField("minute", T.StringType())]
)
LEGACY_LAKE = T.StructType(
    [f for f in SPREAD_LAKE.fields if f.name != "sequence"]
)

# Extract tables as delivered.
ACCOUNTS = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("extract_date", T.DateType())]
)
DEPOSITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
        T.StructField("extract_date", T.DateType()),
    ]
)
WITHDRAWALS = T.StructType(
    DEPOSITS.fields[:4]
    + [T.StructField("interface", T.StringType())]
    + DEPOSITS.fields[4:]
)
ACCOUNT_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
    ]
)


def _keyed(key: str, name: str) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.LongType()), T.StructField(name, T.StringType())]
    )


DIM_INTERFACES = _keyed("interface_sk", "interface_name")
DIM_STATUSES = _keyed("status_sk", "status_name")
DIM_EVENTS = _keyed("event_sk", "event_name")
DIM_CURRENCIES = _keyed("currency_sk", "currency_name")
DIM_USERS = _keyed("user_sk", "user_id")

FACT_DEPOSITS = T.StructType(
    [
        T.StructField("deposit_sk", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_sk", T.LongType()),
        T.StructField("amount", AMOUNT),
        T.StructField("currency", T.StringType()),
        T.StructField("currency_sk", T.LongType()),
        T.StructField("tx_status", T.StringType()),
        T.StructField("status_sk", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
FACT_WITHDRAWALS = T.StructType(
    [
        T.StructField("withdrawal_sk", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_sk", T.LongType()),
        T.StructField("amount", AMOUNT),
        T.StructField("interface", T.StringType()),
        T.StructField("interface_sk", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("currency_sk", T.LongType()),
        T.StructField("tx_status", T.StringType()),
        T.StructField("status_sk", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
FACT_EVENTS = T.StructType(
    [
        T.StructField("event_sk", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_sk", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_dim_sk", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Rows set aside by a fact load, with the rules they failed.
REJECTS = T.StructType(
    [
        T.StructField("fact", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("batch", T.DateType()),
        T.StructField("failed", T.ArrayType(T.StringType())),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("interface", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)
