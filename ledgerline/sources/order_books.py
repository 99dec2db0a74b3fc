"""Decode landed order-book snapshots.

A landed row is ``(snapshot_id, book, received_at, body)`` where ``body`` is the
exchange's JSON reply.  Decoding is a narrow, per-row step (``from_json`` plus
array expressions), so it runs inside the scan stage on every executor.
Redelivered snapshots repeat the whole row; callers that need one row per
snapshot deduplicate *after* reducing the row to the columns they need, so the
wide JSON text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import market as M

DECODED_COLUMNS = [
    "snapshot_id",
    "book",
    "received_at",
    "updated_at",
    "sequence",
    "bids",
    "asks",
    "reject_reason",
]


def _staged(raw: DataFrame) -> DataFrame:
    """Parse each body once: flags, time, sequence and numeric levels.

    Each expensive step (``from_json``, the per-level number parsing) is its
    own projection referenced several times downstream, so the optimizer keeps
    it computed once per row instead of inlining it into every consumer.
    """
    body = F.from_json(F.col("body"), schemas.SNAPSHOT_BODY)
    parsed = raw.select(
        "snapshot_id",
        F.lower(F.trim("book")).alias("book"),
        "received_at",
        body.alias("_j"),
    )
    payload = F.col("_j.payload")
    levels = parsed.select(
        "snapshot_id",
        "book",
        "received_at",
        (
            F.col("_j.success").eqNullSafe(F.lit(True))
            & payload.isNotNull()
            & payload["bids"].isNotNull()
            & payload["asks"].isNotNull()
        ).alias("_ok"),
        M.iso_instant(payload["updated_at"]).alias("_updated_at"),
        M.integer(payload["sequence"]).alias("_sequence"),
        M.numeric_levels(payload["bids"]).alias("_bids"),
        M.numeric_levels(payload["asks"]).alias("_asks"),
    )
    reason = (
        F.when(~F.col("_ok"), F.lit("malformed"))
        .when(F.col("_updated_at").isNull(), F.lit("bad_time"))
        .when(F.col("_sequence").isNull(), F.lit("bad_sequence"))
        .when(
            ~(M.levels_complete(F.col("_bids")) & M.levels_complete(F.col("_asks"))),
            F.lit("bad_level"),
        )
    )
    return levels.select("*", reason.alias("reject_reason"))


def decode_snapshots(raw: DataFrame) -> DataFrame:
    """Per-row decode; repeats are kept.  See ``read_order_books``."""
    staged = _staged(raw)
    valid = F.col("reject_reason").isNull()
    return staged.select(
        "snapshot_id",
        "book",
        "received_at",
        F.when(valid, F.col("_updated_at")).alias("updated_at"),
        F.when(valid, F.col("_sequence")).alias("sequence"),
        F.when(valid, F.col("_bids")).cast(schemas.LEVELS).alias("bids"),
        F.when(valid, F.col("_asks")).cast(schemas.LEVELS).alias("asks"),
        "reject_reason",
    )


def read_order_books(raw: DataFrame) -> DataFrame:
    """One decoded row per distinct snapshot_id.

    ``book`` is trimmed and lower-cased.  ``reject_reason`` is null for a valid
    snapshot, else the first of ``malformed`` (not JSON, ``success`` not true,
    no payload or a side missing), ``bad_time`` (``updated_at`` not ISO-8601
    with offset), ``bad_sequence`` (not an integer) and ``bad_level`` (a price
    or amount that is not a number).  Valid rows carry ``updated_at`` as a UTC
    instant, ``sequence`` and the levels as doubles in body order; an empty
    side stays an empty array.
    """
    return decode_snapshots(raw).dropDuplicates(["snapshot_id"])


def distinct_valid(raw: DataFrame, *columns) -> DataFrame:
    """Valid snapshots, one per snapshot_id, reduced to ``columns``.

    Deduplication runs before the validity filter: copies are identical, so
    the result is the same, and the aggregate keeps the optimizer from pushing
    the filter into the per-level parsing and evaluating it twice.
    """
    decoded = decode_snapshots(raw)
    narrow = decoded.select("snapshot_id", "reject_reason", *columns)
    return (
        narrow.dropDuplicates(["snapshot_id"])
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )
