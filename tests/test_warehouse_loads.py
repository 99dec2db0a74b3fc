"""Loading laws of the star schema on small made-up extracts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.numbering import minute_of, number_rows
from ledgerline.operators import warehouse as W
from ledgerline.plans import corrections, daily_load, warehouse_jobs
from ledgerline.plans.star import STAR_TABLES, InvalidRows, Star, load_extracts, star_for
from ledgerline.session import checkpoint_root

D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
U1, U2, U3 = "a" * 32, "b" * 32, "c" * 32
TS = dt.datetime(2024, 5, 1, 10, 0, 0)


def extracts(spark):
    """Made-up extracts: repeats, a late user, a rejected then fixed row, nulls."""
    accounts = [(U1, D1), (U1, D1), (None, D1), (U2, D2), ("x" * 64, D2), (U3, D3)]
    deposits = [
        (1, TS, U1, Decimal("10"), "mxn", "complete", D1),
        (1, TS, U1, Decimal("10"), "mxn", "complete", D1),
        (2, TS, U2, Decimal("5"), "usd", "complete", D1),
        (2, TS, U2, Decimal("6"), "usd", "complete", D2),
        (3, TS, U1, None, "MXN", "failed", D2),
        (4, None, U1, Decimal("1"), "mxn", "pending", D3),
        (5, TS, U3, Decimal("0.123456789012345678"), "btc", "complete", D3),
    ]
    withdrawals = [
        (10, TS, U1, Decimal("3"), "app", "mxn", "complete", D1),
        (11, TS, U1, None, "web", "mxn", "complete", D2),
        (12, TS, U2, Decimal("1"), "mobile_app_beta_channel_v2", "usd", "complete", D2),
    ]
    events = [
        (20, TS, U1, "login", D1),
        (21, TS, U2, "login_api", D2),
        (22, TS, U1, None, D3),
        (22, TS, U1, "logout", D3),
    ]
    return {
        "accounts": spark.createDataFrame(accounts, schemas.ACCOUNTS),
        "deposits": spark.createDataFrame(deposits, schemas.DEPOSITS),
        "withdrawals": spark.createDataFrame(withdrawals, schemas.WITHDRAWALS),
        "account_events": spark.createDataFrame(events, schemas.ACCOUNT_EVENTS),
    }


def snapshot(star: Star) -> dict[str, list[tuple]]:
    return {t: sorted(tuple(r) for r in star.table(t).collect()) for t in STAR_TABLES}


def test_full_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "star")
    load_extracts(spark, extracts(spark), path)
    star = Star(spark, path)
    users = {r["user_id"]: r["user_sk"] for r in star.table("dim_users").collect()}
    assert users == {U1: 1, U2: 2, U3: 3}
    currencies = [r["currency_name"] for r in star.table("dim_currencies").orderBy("currency_sk").collect()]
    assert currencies == ["MXN", "btc", "mxn", "usd"]
    deposits = {r["id"]: r for r in star.table("fact_deposits").collect()}
    # id 2: the first delivered version wins; id 3: null deposit amount becomes 0.
    assert deposits[2]["amount"] == Decimal("5")
    assert deposits[3]["amount"] == 0
    assert deposits[5]["amount"] == Decimal("0.123456789012345678")
    assert 4 not in deposits
    assert sorted(r["deposit_sk"] for r in deposits.values()) == [1, 2, 3, 4]
    rejects = {(r["fact"], r["id"]): list(r["failed"]) for r in star.rejects().collect()}
    assert rejects[("deposits", 4)] == ["time_null"]
    assert rejects[("withdrawals", 11)] == ["amount_null"]
    assert rejects[("withdrawals", 12)] == ["interface_invalid"]
    # Nulls order lowest, so the named version of event 22 wins and loads.
    assert ("events", 22) not in rejects
    events = {r["id"]: r["event_name"] for r in star.table("fact_events").collect()}
    assert events[22] == "logout"


def test_rerun_adds_nothing_and_keeps_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "star")
    load_extracts(spark, extracts(spark), path)
    before = snapshot(Star(spark, path))
    aside = sorted((r["fact"], r["id"]) for r in Star(spark, path).rejects().collect())
    assert aside
    report = load_extracts(spark, extracts(spark), path)
    assert sorted((r["fact"], r["id"]) for r in Star(spark, path).rejects().collect()) == aside
    assert report.agg(F.sum("rows_added")).first()[0] in (None, 0)
    assert snapshot(Star(spark, path)) == before


def test_daily_backfill_equals_day_by_day(spark, scratch_dir):
    data = extracts(spark)
    one_pass = os.path.join(scratch_dir, "one")
    load_extracts(spark, data, one_pass, daily=True)
    stepwise = os.path.join(scratch_dir, "steps")
    for day in ("2024-05-01", "2024-05-02", "2024-05-03", "2024-05-03"):
        daily_load.load_day(spark, data, stepwise, day)
    assert snapshot(Star(spark, one_pass)) == snapshot(Star(spark, stepwise))
    deposits = {r["id"]: r for r in Star(spark, one_pass).table("fact_deposits").collect()}
    # Loaded day by day, user U2 is unknown on day 1, so the day-2 version loads.
    assert deposits[2]["amount"] == Decimal("6")


def test_dimension_keys_continue_whatever_the_start(spark, scratch_dir):
    data = extracts(spark)
    for first_days in ([], ["2024-05-01"], ["2024-05-01", "2024-05-02"]):
        path = os.path.join(scratch_dir, f"dims{len(first_days)}")
        for day in first_days:
            daily_load.load_day(spark, data, path, day)
        load_extracts(spark, data, path, daily=True)
        names = [r["currency_name"] for r in Star(spark, path).table("dim_currencies").collect()]
        assert sorted(names) == ["MXN", "btc", "mxn", "usd"]
        keys = sorted(r["currency_sk"] for r in Star(spark, path).table("dim_currencies").collect())
        assert keys == [1, 2, 3, 4]


def test_raise_mode_writes_no_fact(spark, scratch_dir):
    path = os.path.join(scratch_dir, "star")
    with pytest.raises(InvalidRows):
        load_extracts(spark, extracts(spark), path, on_invalid="raise")
    star = Star(spark, path)
    assert star.fact_table("deposits") is None


def test_questions_follow_an_existing_star(spark, scratch_dir):
    """Answers worked out by hand, before and after a further day is loaded."""
    star_dir = os.path.join(scratch_dir, "asked")

    def ask():
        return {
            "deposited": warehouse_jobs.total_deposited(spark, star_dir, "mxn", "2024-05-01").first()[0],
            "active": warehouse_jobs.active_users(spark, star_dir, "2024-05-01").first()[0],
            "idle": {r.user_id for r in warehouse_jobs.users_without_deposits(spark, star_dir).collect()},
        }

    daily_load.load_day(spark, extracts(spark), star_dir, "2024-05-01")
    assert ask() == {"deposited": Decimal(10), "active": 1, "idle": set()}
    daily_load.load_day(spark, extracts(spark), star_dir, "2024-05-02")
    later = ask()
    assert (later["deposited"], later["active"]) == (Decimal(10), 2)
    answers = {r.question: r for r in warehouse_jobs.answer_questions(spark, star_dir).collect()}
    assert answers["active_users"].number == 0 and answers["total_deposited"].amount is None


def test_stored_versions_split_without_a_shuffle(spark, scratch_dir):
    """Every later step of a load reads them, so that a shuffle here would come several times."""
    users = spark.createDataFrame([(U1, 1, D1), (U2, 2, D2)], "user_id string, user_sk long, first_batch date")
    rows = W.fact_extract(extracts(spark), "deposits")
    path = os.path.join(scratch_dir, "checked")
    W.checked_rows(rows, W.FACTS["deposits"], users, F.col("extract_date")).write.parquet(path)
    loaded, rejected = W.split_loaded(spark.read.parquet(path))
    for part in (loaded, rejected):
        assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.batch) for r in loaded.collect()} == {(1, D1), (2, D2), (3, D2)}
    assert {(r.id, r.batch) for r in rejected.collect()} == {(2, D1), (4, D3), (5, D3)}


def write_extracts(spark, folder):
    for name, rows in extracts(spark).items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_tables_load_when_asked_for(spark, scratch_dir):
    write_extracts(spark, scratch_dir)
    assert warehouse_jobs.total_deposited(spark, scratch_dir, "mxn", "2024-05-01").first()[0] == Decimal(10)
    star = star_for(spark, scratch_dir, tables=["fact_deposits"])
    assert star.exists("fact_deposits") and not star.exists("fact_events")
    whole = os.path.join(scratch_dir, "whole")
    load_extracts(spark, extracts(spark), whole)
    assert snapshot(star_for(spark, scratch_dir)) == snapshot(Star(spark, whole))


def test_corrections_load_transactions_only(spark, scratch_dir):
    write_extracts(spark, scratch_dir)
    stars = os.path.join(checkpoint_root(spark).removeprefix("file:"), "ledgerline")
    before = set(os.listdir(stars)) if os.path.exists(stars) else set()
    report = corrections.apply_transaction_corrections(spark, scratch_dir).collect()
    assert [(r.fact, r.id, r.old_amount, r.new_amount) for r in report] == [("deposits", 2, 5, 6)]
    made = [name for name in set(os.listdir(stars)) - before if "star" in name]
    assert len(made) == 1
    assert not os.path.exists(os.path.join(stars, made[0], "fact_events"))


def test_numbering_shuffles_only_the_rows(spark, capsys):
    """Rows move once, by time, before they get their buckets and offsets."""
    rows = spark.createDataFrame([(n, TS + dt.timedelta(seconds=40 * n)) for n in range(9)], "id long, at timestamp")
    numbered = number_rows(rows, [F.col("at")], [F.lit(0), minute_of(F.col("at"))], ranges_by=1)
    capsys.readouterr()
    numbered.explain()
    after, shuffle, before = capsys.readouterr().out.partition("Exchange rangepartitioning")
    assert shuffle and "Join" in after and "Join" not in before
    assert "Exchange" not in after
    assert sorted((r.id, r.row_number) for r in numbered.collect()) == [(n, n + 1) for n in range(9)]


def test_fact_files_are_small(spark, scratch_dir):
    """A fact's random user ids need a codec that shortens them."""
    path = os.path.join(scratch_dir, "star")
    load_extracts(spark, extracts(spark), path)
    for table in ("fact_deposits", "fact_withdrawals", "fact_events"):
        files = spark.read.parquet(os.path.join(path, table)).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)
