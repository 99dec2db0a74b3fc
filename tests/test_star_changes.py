"""Laws of changes to a loaded star and lake, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.asof import join_last_before
from ledgerline.functions.history import totals_before
from ledgerline.plans import corrections, daily_load, user_jobs
from ledgerline.plans.star import Star, changes_since, load_extracts
from ledgerline.sources import replacing
from tests.test_warehouse_loads import D1, D2, D3, TS, U1, U2, extracts

LATE = "d" * 32


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.fixture()
def stop_half_way(monkeypatch):
    """Makes the next replacement end after it has written one of its folders."""
    whole = replacing._apply

    def half(spark, folder, path, schema, keys, within, single_files):
        rows = spark.read.schema(schema).parquet(os.path.join(folder, "rows"))
        first = rows.select(*keys).orderBy(*keys).first()
        for key in keys:
            rows = rows.where(F.col(key) == first[key])
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
        monkeypatch.setattr(replacing, "_apply", whole)
        raise Stopped

    monkeypatch.setattr(replacing, "_apply", half)


def corrected(spark):
    """Later versions: new values, another day, a failing one, and one for an unknown id."""
    moved = TS + dt.timedelta(days=3)
    data = extracts(spark)
    deposits = [
        (1, moved, U2, Decimal("11"), "usd", "failed", D3),
        (2, TS, U2, Decimal("6"), None, "complete", D3),
        (3, TS, U1, None, "MXN", "failed", D3),
        (99, None, U1, Decimal("1"), "mxn", "complete", D3),
    ]
    withdrawals = [(10, TS, U1, Decimal("3"), "web", "mxn", "complete", D2)]
    data["deposits"] = data["deposits"].unionByName(spark.createDataFrame(deposits, schemas.DEPOSITS))
    data["withdrawals"] = data["withdrawals"].unionByName(spark.createDataFrame(withdrawals, schemas.WITHDRAWALS))
    return data


def facts(star, fact):
    return {r["id"]: r for r in star.fact_table(fact, with_time=True).collect()}


def test_corrections_replace_rows_once(spark, scratch_dir, stop_half_way):
    path = os.path.join(scratch_dir, "star")
    data = corrected(spark)
    load_extracts(spark, data, path)
    star = Star(spark, path)
    before = facts(star, "deposits")
    with pytest.raises(Stopped):
        corrections.apply_corrections(spark, data, path)
    # every row is there once, with its new values, though only one folder was written
    rows = star.fact_table("deposits").collect()
    assert sorted(r["id"] for r in rows) == sorted(before)
    assert {r["event_date"] for r in rows} == {D1, D1 + dt.timedelta(days=3)}
    report = corrections.apply_corrections(spark, data, path).collect()
    assert [(r.fact, r.id, r.old_amount, r.new_amount) for r in report] == [("withdrawals", 10, 3, 3)]
    after = facts(star, "deposits")
    row, old = after[1], before[1]
    assert (row["amount"], row["currency"], row["tx_status"], row["user_id"]) == (11, "usd", "failed", U2)
    assert row["deposit_sk"] == old["deposit_sk"] and row["create_at"] == old["create_at"]
    assert row["user_sk"] != old["user_sk"] and row["currency_sk"] != old["currency_sk"]
    assert after[2] == before[2] and after[3] == before[3] and 99 not in after
    changed = facts(star, "withdrawals")[10]
    assert changed["interface"] == "web" and changed["interface_sk"]
    failing = [(r["id"], list(r["failed"])) for r in star.rejects().where(F.col("batch") == D3).collect()]
    assert failing == [(2, ["currency_invalid"])]
    assert corrections.apply_corrections(spark, data, path).count() == 0
    assert star.rejects().where(F.col("batch") == D3).count() == 1


def test_a_folder_that_loses_all_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, k string")
    rows.write.partitionBy("k").parquet(path)
    new = spark.createDataFrame([(1, "b"), (2, "b")], "n int, k string")
    replacing.replace_partitions(new, path, ["k"], spark.createDataFrame([("a",), ("b",)], "k string"))
    read = replacing.read_partitions(spark, path, rows.schema, ["k"])
    assert sorted(map(tuple, read.collect())) == [(1, "b"), (2, "b")]
    assert replacing.unfinished(spark, path) == []


def test_rows_of_late_users_load_once(spark, scratch_dir):
    """Their users are listed after the delivery; rows that fail otherwise stay aside."""
    data = extracts(spark)
    deposits = [
        (50, TS, LATE, None, "mxn", "complete", D1),
        (50, TS, LATE, Decimal("2"), "mxn", "complete", D2),
        (51, TS, LATE, Decimal("2"), None, "complete", D1),
    ]
    data["deposits"] = data["deposits"].unionByName(spark.createDataFrame(deposits, schemas.DEPOSITS))
    data["accounts"] = data["accounts"].unionByName(spark.createDataFrame([(LATE, D3)], schemas.ACCOUNTS))
    path = os.path.join(scratch_dir, "star")
    load_extracts(spark, data, path, daily=True)
    star = Star(spark, path)
    before = facts(star, "deposits")
    assert 50 not in before
    loaded = corrections.reload_rejects(spark, path).collect()
    assert [tuple(r) for r in loaded] == [("deposits", 50, D1, LATE, TS.date())]
    after = facts(star, "deposits")
    assert after.pop(50)["deposit_sk"] == max(r["deposit_sk"] for r in before.values()) + 1
    assert after == before
    aside = {(r["fact"], r["id"]) for r in star.rejects().collect()}
    assert ("deposits", 51) in aside and ("withdrawals", 11) in aside and ("deposits", 50) not in aside
    assert corrections.reload_rejects(spark, path).count() == 0


def test_repeated_exports_give_every_row_once(spark, scratch_dir):
    """Also when an earlier day is delivered again after later ones."""
    path = os.path.join(scratch_dir, "star")
    data, seen, since = extracts(spark), [], None
    late = spark.createDataFrame([(60, TS, U1, Decimal("1"), "mxn", "complete", D1)], schemas.DEPOSITS)
    for day in ("2024-05-01", "2024-05-03", "2024-05-02", "2024-05-01"):
        if len(seen):
            data["deposits"] = data["deposits"].unionByName(late).distinct()
        daily_load.load_day(spark, data, path, day)
        new = changes_since(Star(spark, path), since).withColumn("at", F.unix_micros("create_at")).collect()
        seen += [(r.table_name, r.row_sk, r.source_value, r["at"]) for r in new]
        if new:
            since = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=max(r["at"] for r in new))
    everything = changes_since(Star(spark, path)).withColumn("create_at", F.unix_micros("create_at")).collect()
    assert sorted(seen) == sorted(map(tuple, everything))
    assert ("fact_deposits", "60") in {(t, value) for t, _, value, _ in seen}


def observations(spark):
    start = dt.datetime(2024, 5, 1, 10, 0)
    rows = [("usd_mxn", start + dt.timedelta(minutes=m), m) for m in (0, 3, 3, 12, 59, 61, 200)]
    rows += [("btc_mxn", start, 1)]
    return spark.createDataFrame(rows, "book string, orderbook_timestamp timestamp, sequence long").withColumns(
        {"snapshot_id": F.monotonically_increasing_id(), "bid": F.col("sequence") + 0.5, "ask": F.lit(9.0), "spread": F.lit(1.0)}
    )


def test_last_record_before(spark):
    """Across buckets, at the very instant, with ties, and for rows without a group or time."""
    start = dt.datetime(2024, 5, 1, 10, 0)
    at = [start + dt.timedelta(seconds=s) for s in (0, 5, 65, 600)]
    records = [("a", at[1], 1, "low"), ("a", at[1], 2, "high"), ("a", at[1], None, "none"), ("b", at[0], 1, "b"), (None, at[0], 1, "x")]
    rows = [(i, g, t) for i, (g, t) in enumerate([("a", at[0]), ("a", at[1]), ("a", at[2]), ("a", at[3]), ("b", at[3]), ("c", at[3]), (None, at[3]), ("a", None), ("a", at[3])])]
    found = join_last_before(
        spark.createDataFrame(rows, "id int, g string, t timestamp"),
        spark.createDataFrame(records, "g string, seen timestamp, n int, label string"),
        "g", "t", "seen", ["n"],
    )
    labels = {r.id: r.last and r.last.label for r in found.collect()}
    assert labels == {0: None, 1: "high", 2: "high", 3: "high", 4: "b", 5: None, 6: None, 7: None, 8: "high"}


def test_totals_of_earlier_rows(spark):
    """Within and across minutes, before 1970 too; equal times don't count, and null is a group."""
    times = [-90_000_000, -1, 0, 0, 5, 59_999_999, 60_000_000, 60_000_000, 60_000_001, 7_200_000_000]
    rows = [(g, at, n + 1) for g in ("a", None) for n, at in enumerate(times)]
    given = spark.createDataFrame(rows, "g string, at long, n long").withColumns({"id": F.col("n"), "top": F.col("n")})
    found = totals_before(given, ["g"], "at", ["n"], ["top"])
    assert found.columns == given.columns
    expected = set()
    for g, at, n in rows:
        earlier = [m for h, t, m in rows if h == g and t < at]
        expected.add((g, at, sum(earlier) or None, n, max(earlier, default=None)))
    assert {tuple(r) for r in found.collect()} == expected


def test_late_transactions_reach_their_day(spark, scratch_dir):
    """Summaries take in new loads only, and answer spans without any activity."""
    star_dir, folder = os.path.join(scratch_dir, "star"), os.path.join(scratch_dir, "days")
    data = extracts(spark)
    day = TS.date()
    spans = [(day, day), (D3, D3), (D3, D1)]

    def ask():
        rows = user_jobs.active_users_between(spark, star_dir, spans, folder).collect()
        return {(r.first_day, r.last_day): tuple(r)[2:] for r in rows}

    daily_load.load_day(spark, data, star_dir, "2024-05-01")
    assert ask() == {(day, day): (1, 1, 0), (D3, D3): (0, 0, 0), (D3, D1): (0, 0, 0)}
    daily_load.load_day(spark, data, star_dir, "2024-05-02")
    daily_load.load_day(spark, data, star_dir, "2024-05-03")
    assert ask()[(day, day)] == (3, 3, 2)  # U2 and U3 deposited on that day, but were delivered later
    assert spark.read.parquet(folder).where(F.col("event_date") == day).count() == 2
