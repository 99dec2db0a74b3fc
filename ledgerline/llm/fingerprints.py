"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint keeps the ``SIZE`` smallest distinct hashes of all shingles
(``SHINGLE`` characters each, the first ones padded in front).  Two fingerprints
estimate resemblance, containment and the number of distinct shingles, and the
fingerprint of a whole is made from those of its parts.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields

SIZE = 128
SHINGLE = 9
#: Hashes have 48 bits, which are 8 characters of a fingerprint.
BITS = 48

_BASE = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h >> np.uint64(64 - BITS)


def sketch(text: str) -> np.ndarray:
    """The smallest hashes of the text, ascending; all of them if there are few."""
    if not text:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    h = np.concatenate([np.zeros(SHINGLE - 1, np.uint64), codes.astype(np.uint64) + np.uint64(1)])
    # the hash of 2^n characters is made from those of its halves
    for length, power in ((1, _BASE), (2, pow(_BASE, 2, 2**64)), (4, pow(_BASE, 4, 2**64))):
        h = h[:-length] * np.uint64(power) + h[length:]
    last = codes.astype(np.uint64) + np.uint64(1)
    h = _mixed(h[: len(codes)] * np.uint64(_BASE) + last)
    if len(h) > 8 * SIZE:
        few = np.unique(np.partition(h, 4 * SIZE)[: 4 * SIZE])
        if len(few) > SIZE:
            return few[:SIZE]
    return np.unique(h)[:SIZE]


def packed(hashes: np.ndarray) -> str:
    raw = np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8]
    return base64.b64encode(raw.tobytes()).decode()


def unpacked(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, BITS // 8)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, : BITS // 8] = raw
    return out.view("<u8").reshape(-1)


def distinct_shingles(a: np.ndarray) -> float:
    """Exact below ``SIZE`` shingles, else from the largest hash that is kept."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**BITS / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of all shingles of both texts; 1 for two empty texts."""
    both = np.union1d(a, b)
    if len(a) == SIZE or len(b) == SIZE:
        both = both[:SIZE]
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Part of the shingles of ``a`` that ``b`` has; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    r = resemblance(a, b)
    shared = r / (1 + r) * (distinct_shingles(a) + distinct_shingles(b))
    return min(1.0, shared / distinct_shingles(a))


def fingerprint_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``; null texts count as empty and have an empty one."""
    make = column_function(
        "struct<fingerprint:string>",
        lambda: lambda value: {"fingerprint": packed(sketch(value or ""))},
    )
    return with_fields(df, make(F.col(text)), ["fingerprint"])


def compare_fingerprints(a: Column, b: Column) -> Column:
    """Struct of resemblance, containment of ``a`` in ``b``, and distinct shingles of ``a``."""

    def compare(x: str | None, y: str | None) -> dict:
        p, q = unpacked(x), unpacked(y)
        return {
            "resemblance": resemblance(p, q),
            "containment": containment(p, q),
            "shingles": distinct_shingles(p),
        }

    kind = "struct<resemblance:double,containment:double,shingles:double>"
    return column_function(kind, lambda: compare)(a, b)


def merge_fingerprints(df: DataFrame, key: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint for each key, as if made from all its texts at once.

    Rows of a null key are merged too.  A key of any number of rows is fine:
    each task passes on at most ``SIZE`` hashes of a key.
    """
    chars = BITS // 6
    hashes = df.select(
        key,
        F.explode_outer(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.greatest(F.length(fingerprint), F.lit(1)) - 1, F.lit(chars)),
                         lambda at: at < F.length(fingerprint)),
                lambda at: F.substr(F.col(fingerprint), at + 1, F.lit(chars)),
            )
        ).alias("piece"),
    )
    # little-endian pieces compare as numbers once their bytes are reversed
    number = F.conv(F.reverse(F.regexp_replace(F.hex(F.unbase64("piece")), "(.)(.)", "$2$1")), 16, 10)
    ranked = hashes.distinct().withColumn("number", number.cast("long"))
    first = W.partitionBy(key).orderBy("number")
    return (
        ranked.withColumn("at", F.row_number().over(first))
        .where(F.col("at") <= SIZE)
        .groupBy(key)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "piece"))),
                                      lambda h: h["piece"]), "").alias("fingerprint"))
    )


def compare_neighbours(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each text with an edited copy and with the next text.

    Texts follow each other by descending ``key``, the first after the last.
    The edited copy has the last third of its characters replaced by the first
    ones of the next text.  Rows of one key are ordered by their text, those
    without a key come last.

    The texts are dealt to the tasks in ranges of keys, once.  The first text of
    a range is also sent to the range before it, where the last text needs it.
    """
    spark = df.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    keyed = df.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"), order.alias("order"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(keyed.approxQuantile("order", [i / ranges for i in range(1, ranges)], 0.3 / ranges)))
    bounds = [int(c) for c in cuts]

    def number(value: int) -> int:
        return len(bounds) - bisect.bisect_left(bounds, value)

    slot = column_function("int", lambda: number)
    firsts = {
        r[0]: r[1]
        for r in keyed.select("order").groupBy(slot(F.col("order")).alias("slot")).agg(F.max("order")).collect()
    }
    slots = sorted(firsts)
    before = {firsts[s]: slots[i - 1] for i, s in enumerate(slots)}

    def places(value: int) -> list[dict]:
        own = [{"slot": number(value), "extra": False}]
        return own + ([{"slot": before[value], "extra": True}] if value in before else [])

    place = column_function("array<struct<slot:int,extra:boolean>>", lambda: places)
    dealt = (
        keyed.select("*", F.explode(place(F.col("order"))).alias("place"))
        .select("id", "text", "order", "place.slot", "place.extra")
        .repartition(ranges, "slot")
        .sortWithinPartitions("slot", "extra", F.desc("order"), "text")
        .select("id", "text", "slot", "extra")
    )
    return dealt.mapInArrow(
        _compared,
        f"{key} long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    ) if slots else spark.createDataFrame([], f"{key} long, n_chars long, edited_sha256 string, "
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    names: list[str] = []
    for batch in batches:
        out = []
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            for key, text, slot, extra in zip(*(c.to_pylist() for c in part.columns)):
                own = sketch(text)
                if last and last[2] == slot and not last[3]:
                    out.append(_pair(last[0], last[1], last[4], text, own))
                last = (key, text, slot, extra, own)
        columns = list(zip(*out)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        names = names or [str(i) for i in range(7)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _pair(key: int | None, text: str, own: np.ndarray, after: str, next_own: np.ndarray) -> tuple:
    third = len(text) // 3
    edited = text[: len(text) - third] + after[:third]
    changed = sketch(edited)
    return (
        key,
        len(text),
        hashlib.sha256(edited.encode()).hexdigest(),
        packed(own),
        packed(changed),
        resemblance(own, changed),
        resemblance(own, next_own),
    )
