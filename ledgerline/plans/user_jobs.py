"""Jobs about users over time, and about the value of what they moved.

They read the star at the data folder, or one loaded from the extracts there.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import users as U
from ledgerline.operators.valuation import value_transactions
from ledgerline.plans import market_jobs
from ledgerline.plans.star import Star, changes_since, instant, star_for
from ledgerline.session import work_dir
from ledgerline.sources.replacing import exists
from ledgerline.sources.tables import read_table

MONEY_TABLES = ("fact_deposits", "fact_withdrawals")
SINCE = dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)


def star_changes_since(
    spark: SparkSession, source_dir: str, since: dt.datetime | None = SINCE
) -> DataFrame:
    """What a star loaded day by day gained after ``since``."""
    return changes_since(star_for(spark, source_dir, daily=True), since)


def value_transactions_in_mxn(
    spark: SparkSession, source_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Every loaded deposit and withdrawal with its value in mxn when it happened.

    Order books come from ``snapshot_dir``, by default from the data folder too.
    """
    star = star_for(spark, source_dir, tables=MONEY_TABLES)
    columns = ["fact", "id", "currency", "amount", "event_timestamp"]
    deposits, withdrawals = (
        star.fact_table(fact).withColumn("fact", F.lit(fact)).select(columns) for fact in ("deposits", "withdrawals")
    )
    # stored narrow, so that order books are decoded once
    observations = work_dir(spark, "observations")
    market_jobs.observations(spark, snapshot_dir or source_dir).write.parquet(observations)
    valued = value_transactions(deposits.unionByName(withdrawals), spark.read.parquet(observations))
    return valued.drop("event_timestamp")


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of each starting week who are active in later weeks."""
    star = star_for(spark, source_dir, tables=MONEY_TABLES)
    return U.weekly_retention(star.table("fact_deposits"), star.table("fact_withdrawals"))


def user_activity_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, currencies, active dates and logins of every user."""
    star = star_for(spark, source_dir)
    return U.user_activity_profiles(
        *[star.table(t) for t in ("dim_users", "fact_deposits", "fact_withdrawals", "fact_events")]
    )


def onboarding_funnel(
    spark: SparkSession, source_dir: str, accounts_dir: str | None = None
) -> DataFrame:
    """New users of each week, and how many went on to log in, deposit and withdraw.

    The star doesn't keep when a user was first listed, so ``accounts`` are read from
    ``accounts_dir``, by default from the data folder too.
    """
    star = star_for(spark, source_dir)
    tables = [star.table(t) for t in ("dim_users", "fact_deposits", "fact_withdrawals", "fact_events")]
    return U.onboarding_funnel(read_table(spark, accounts_dir or source_dir, "accounts"), *tables)


def withdrawal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded withdrawal with what was known of its user just before it."""
    star = star_for(spark, source_dir)
    return U.withdrawal_features(*[star.table(t) for t in ("fact_deposits", "fact_withdrawals", "fact_events")])


def summarise_days(star: Star, folder: str) -> DataFrame:
    """Bring the stored sketches of each day's active users up to the star's latest load.

    Only facts that were loaded since the last call are read.  Those of earlier
    days add a further sketch to their day.  ``loaded_until`` says up to which load
    a row counts.  A stopped call can be done again: users that are in two
    sketches of a day count once.
    """
    spark = star.spark
    facts = [star.fact_table(fact, with_time=True) for fact in ("deposits", "withdrawals")]
    if exists(spark, os.path.join(folder, "_SUCCESS")):
        done = spark.read.parquet(folder).agg(F.unix_micros(F.max("loaded_until"))).first()[0]
        facts = [rows.where(F.col("create_at") > F.timestamp_micros(F.lit(done))) for rows in facts]
    until = instant(star.latest_load()).alias("loaded_until")
    U.daily_user_sketches(*facts).select("*", until).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def active_users_between(
    spark: SparkSession,
    source_dir: str,
    spans: Sequence[tuple[dt.date, dt.date]] | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Estimated active users in spans of days, first and last day included.

    The default spans are the 30 days up to each day that has active users.
    Answers come from the daily summaries in ``summary_dir`` alone, which are first
    brought up to date.
    """
    star = star_for(spark, source_dir, tables=MONEY_TABLES)
    days = summarise_days(star, summary_dir or work_dir(spark, "daily-users"))
    if spans is None:
        last = F.col("event_date")
        asked = days.select(F.date_sub(last, 29).alias("first_day"), last.alias("last_day"))
    else:
        asked = spark.createDataFrame(list(spans), "first_day date, last_day date")
    return U.active_users_between(days, asked)
