"""What users do over time: retention, profiles and sketches of active users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.history import totals_before
from ledgerline.operators.analytics import SUM_TYPE, complete, logins, positive

#: 2^14 entries: a standard error of 0.8 %, and 128 KB at most for each day.
SKETCH_SIZE = 14


def counting(money: DataFrame) -> DataFrame:
    """Transactions that make a user active: complete and positive ones."""
    return money.where(complete() & positive())


def weekly_retention(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Users of each starting week who are active again in later weeks.

    Weeks start on Monday.  A user's active weeks are gathered in one aggregate,
    bounded by the number of weeks, and give the starting week too, so that users
    aren't joined with themselves.
    """
    days = counting(deposits).select("user_sk", "event_date").unionByName(
        counting(withdrawals).select("user_sk", "event_date")
    )
    weeks = days.groupBy("user_sk").agg(
        F.collect_set(F.date_trunc("week", "event_date").cast("date")).alias("weeks")
    )
    first = F.array_min("weeks")
    active = weeks.select(first.alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return counts.withColumn("cohort_users", cohort)


def user_activity_profiles(
    users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, events: DataFrame
) -> DataFrame:
    """One row for each user with transactions, currencies, active dates and logins.

    Users and all three facts meet in one aggregation by user.  Sets of days and
    currencies are bounded by the calendar and the currency dimension, and are
    merged before the shuffle, so a very busy user costs no more than others.
    """
    none = {"user_id": "string", "kind": "string", "currency_sk": "bigint", "event_date": "date"}

    def rows(df: DataFrame, **given: Column) -> DataFrame:
        return df.select(
            "user_sk", *[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in none.items()]
        )

    def money(df: DataFrame, kind: str) -> DataFrame:
        return rows(
            counting(df), kind=F.lit(kind), currency_sk=F.col("currency_sk"), event_date=F.col("event_date")
        )

    parts = [
        rows(users, user_id=F.col("user_id")),
        money(deposits, "deposit"),
        money(withdrawals, "withdrawal"),
        rows(logins(events), kind=F.lit("login"), event_date=F.col("event_date")),
    ]
    paid = F.when(F.col("kind") != "login", F.col("event_date"))
    merged = reduce(DataFrame.unionByName, parts).groupBy("user_sk").agg(
        F.max("user_id").alias("user_id"),
        F.count_if(F.col("kind") == "deposit").alias("deposits"),
        F.count_if(F.col("kind") == "withdrawal").alias("withdrawals"),
        F.size(F.collect_set("currency_sk")).cast("bigint").alias("currencies"),
        F.min(paid).alias("first_active"),
        F.max(paid).alias("last_active"),
        F.size(F.collect_set(paid)).cast("bigint").alias("active_days"),
        F.count_if(F.col("kind") == "login").alias("logins"),
        F.max(F.when(F.col("kind") == "login", F.col("event_date"))).alias("last_login"),
    )
    return merged.where("user_id IS NOT NULL")


def daily_user_sketches(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Theta sketches of each day's users with a deposit and with a withdrawal.

    Rows for a day can be added at any time: sketches merge, and users that are
    in several of them count once.
    """
    rows = counting(deposits).select("event_date", F.col("user_sk").alias("depositor"), F.lit(None).cast("bigint").alias("withdrawer"))
    rows = rows.unionByName(
        counting(withdrawals).select("event_date", F.lit(None).cast("bigint").alias("depositor"), F.col("user_sk").alias("withdrawer"))
    )
    return rows.groupBy("event_date").agg(
        F.theta_sketch_agg("depositor", SKETCH_SIZE).alias("depositors"),
        F.theta_sketch_agg("withdrawer", SKETCH_SIZE).alias("withdrawers"),
    )


def active_users_between(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated users in spans of days (``first_day``, ``last_day``), from sketches alone.

    ``active_users`` have a transaction in the span, ``depositors`` a deposit, and
    ``only_deposited`` a deposit but no withdrawal.  A span without any gives 0.
    """
    asked = spans.select("first_day", "last_day").distinct()
    days = asked.where("first_day <= last_day").withColumn(
        "event_date", F.explode(F.sequence("first_day", "last_day"))
    )
    merged = days.join(sketches, "event_date").groupBy("first_day", "last_day").agg(
        F.theta_union_agg("depositors", SKETCH_SIZE).alias("d"),
        F.theta_union_agg("withdrawers", SKETCH_SIZE).alias("w"),
    )
    counted = merged.select(
        "first_day",
        "last_day",
        F.theta_sketch_estimate(F.theta_union("d", "w", SKETCH_SIZE)).alias("active_users"),
        F.theta_sketch_estimate("d").alias("depositors"),
        F.theta_sketch_estimate(F.theta_difference("d", "w")).alias("only_deposited"),
    )
    counts = ("active_users", "depositors", "only_deposited")
    return asked.join(counted, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def onboarding_funnel(
    accounts: DataFrame, users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, events: DataFrame
) -> DataFrame:
    """New users of each week, and how many then log in, deposit and withdraw, in that order.

    A user is new on the first day that ``accounts`` lists them; weeks start on Monday.
    Deposits count from the first login on, and withdrawals from the first such
    deposit on.  Only deposits are joined row by row; of all else, users have one
    row each.
    """
    time = F.col("event_timestamp")
    listed = accounts.groupBy("user_id").agg(
        F.date_trunc("week", F.min("extract_date")).cast("date").alias("new_week")
    )
    login = logins(events).groupBy("user_sk").agg(F.min(time).alias("login"))
    deposit = (
        counting(deposits)
        .join(login, "user_sk")
        .where(time >= F.col("login"))
        .groupBy("user_sk")
        .agg(F.min(time).alias("deposit"))
    )
    withdrawal = counting(withdrawals).groupBy("user_sk").agg(F.max(time).alias("withdrawal"))
    steps = users.join(listed, "user_id", "left")
    for reached in (login, deposit, withdrawal):
        steps = steps.join(reached, "user_sk", "left")
    return steps.groupBy("new_week").agg(
        F.count("*").alias("users"),
        F.count("login").alias("logged_in"),
        F.count("deposit").alias("deposited"),
        F.count_if(F.col("withdrawal") >= F.col("deposit")).alias("withdrew"),
    )


WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
_HISTORY = {
    "currency_sk": "bigint",
    "at": "bigint",
    "deposits": "bigint",
    "withdrawals": "bigint",
    "logins": "bigint",
    "balance": SUM_TYPE,
    "last_deposit": "bigint",
    "asked": "string",
    "withdrawal": None,
}


def withdrawal_features(deposits: DataFrame, withdrawals: DataFrame, events: DataFrame) -> DataFrame:
    """Every withdrawal with its user's history strictly before it.

    Only complete and positive transactions make history.  Each withdrawal asks three
    times for running totals: for its user now, for its user seven days ago, and for
    its user and currency.  All of them are answered in one pass, and a busy user's
    rows are spread over many tasks.
    """
    copied = ["id", "user_sk", "event_timestamp", "amount", "currency", "tx_status"]
    kind = withdrawals.select(F.struct(*copied).alias("w")).schema["w"].dataType
    time = F.unix_micros("event_timestamp")
    counts = complete() & positive()

    def entry(**given: Column) -> Column:
        return F.struct(
            *[given.get(c, F.lit(None)).cast(t or kind).alias(c) for c, t in _HISTORY.items()]
        )

    def history(rows: DataFrame, *entries: Column) -> DataFrame:
        return rows.select("user_sk", F.inline(F.array(*entries)))

    currency, one, own = F.col("currency_sk"), F.lit(1), F.struct(*copied)
    rows = [
        history(
            counting(deposits),
            entry(at=time, deposits=one, last_deposit=time),
            entry(at=time, currency_sk=currency, balance=F.col("amount")),
        ),
        history(
            withdrawals,
            entry(at=time, withdrawals=F.when(counts, one), asked=F.lit("now"), withdrawal=own),
            entry(at=time - WEEK_MICROS, asked=F.lit("week"), withdrawal=own),
            entry(
                at=time,
                currency_sk=currency,
                balance=F.when(counts, -F.col("amount")),
                asked=F.lit("currency"),
                withdrawal=own,
            ),
        ),
        history(logins(events), entry(at=time, logins=one)),
    ]
    totals = totals_before(
        reduce(DataFrame.unionByName, rows),
        ["user_sk", "currency_sk"],
        "at",
        ["deposits", "withdrawals", "logins", "balance"],
        ["last_deposit"],
    ).where("asked IS NOT NULL")

    def answer(name: str, asked: str) -> Column:
        return F.max(F.when(F.col("asked") == asked, F.col(name)))

    def number(name: str, asked: str = "now") -> Column:
        return F.coalesce(answer(name, asked), F.lit(0))

    since_deposit = (answer("at", "now") - answer("last_deposit", "now")) / F.lit(1_000_000.0)
    return totals.groupBy("withdrawal").agg(
        number("deposits").alias("deposits_before"),
        number("withdrawals").alias("withdrawals_before"),
        number("balance", "currency").cast(SUM_TYPE).alias("balance_before"),
        since_deposit.alias("seconds_since_deposit"),
        (number("logins") - number("logins", "week")).alias("logins_7d"),
    ).select("withdrawal.*", *FEATURES)


FEATURES = ["deposits_before", "withdrawals_before", "balance_before", "seconds_since_deposit", "logins_7d"]
