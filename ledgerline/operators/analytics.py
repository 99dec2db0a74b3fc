"""Business questions over the loaded star.

Inputs are the star's fact and dimension DataFrames.  Every filter on a day
uses ``event_date``, the facts' partition column, so day questions read only
that day's folder.  Per-user questions aggregate before any join, which keeps
hot users from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.warehouse import LOGIN_EVENTS

SUM_TYPE = "decimal(38,18)"


def _day(day: str) -> Column:
    return F.to_date(F.lit(day))


def complete() -> Column:
    return F.col("tx_status") == F.lit("complete")


def positive() -> Column:
    return F.col("amount") > F.lit(0)


def filter_transactions(
    deposits: DataFrame,
    withdrawals: DataFrame,
    day: str,
    currency: str | None = None,
    up_to: bool = False,
) -> DataFrame:
    """Complete, positive money rows on ``day`` (or up to it), optionally one currency."""
    on_day = (F.col("event_date") <= _day(day)) if up_to else (F.col("event_date") == _day(day))
    out = None
    for fact, df in (("deposits", deposits), ("withdrawals", withdrawals)):
        cond = complete() & positive() & on_day
        if currency is not None:
            cond = cond & (F.col("currency") == F.lit(currency))
        part = df.where(cond).select(
            F.lit(fact).alias("fact"), "id", "user_sk", "amount", "currency", "event_date"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _active_rows(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    cols = ["user_sk", "event_date"]
    return (
        deposits.where(complete() & positive())
        .select(*cols)
        .unionByName(withdrawals.where(complete() & positive()).select(*cols))
    )


def active_users(deposits: DataFrame, withdrawals: DataFrame, day: str) -> DataFrame:
    """Distinct users with a complete, positive deposit or withdrawal on ``day``."""
    rows = _active_rows(deposits, withdrawals).where(F.col("event_date") == _day(day))
    return rows.agg(F.count_distinct("user_sk").alias("active_users"))


def daily_active_users(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Active users for every day that has any.

    Distinct (day, user) pairs are formed first (a partial aggregate), then
    counted per day.
    """
    pairs = _active_rows(deposits, withdrawals).distinct()
    return pairs.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"))


def approx_daily_active_users(
    deposits: DataFrame, withdrawals: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of active users per day (relative std. dev. ``rsd``)."""
    return (
        _active_rows(deposits, withdrawals)
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_sk", rsd).alias("approx_active_users"))
    )


def deposit_withdrawal_pairs(
    deposits: DataFrame, withdrawals: DataFrame, day: str
) -> DataFrame:
    """Count same-user (deposit, withdrawal) pairs where either falls on ``day``.

    Both are complete and positive.  Per user with d deposits (d_day on the
    day) and w withdrawals (w_day on the day) the pairs touching the day are
    ``d*w - (d - d_day)*(w - w_day)``; the pairs themselves are never built.
    """
    on_day = F.col("event_date") == _day(day)

    def per_user(df: DataFrame, n: str, n_day: str) -> DataFrame:
        return (
            df.where(complete() & positive())
            .groupBy("user_sk")
            .agg(
                F.count(F.lit(1)).alias(n),
                F.count(F.when(on_day, 1)).alias(n_day),
            )
        )

    d = per_user(deposits, "d", "d_day")
    w = per_user(withdrawals, "w", "w_day")
    pairs = d.join(w, "user_sk").select(
        (
            F.col("d") * F.col("w")
            - (F.col("d") - F.col("d_day")) * (F.col("w") - F.col("w_day"))
        ).alias("n")
    )
    return pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pairs"))


def users_without_deposits(
    users: DataFrame, deposits: DataFrame, completed_only: bool = False
) -> DataFrame:
    """Users of the user dimension with no loaded deposit (or no complete one)."""
    dep = deposits.where(complete()) if completed_only else deposits
    return users.join(dep.select("user_sk").distinct(), "user_sk", "left_anti").select(
        "user_sk", "user_id"
    )


def frequent_depositors(deposits: DataFrame, day: str, min_deposits: int = 5) -> DataFrame:
    """Users with at least ``min_deposits`` complete, positive deposits up to ``day``."""
    counted = (
        deposits.where(complete() & positive() & (F.col("event_date") <= _day(day)))
        .groupBy("user_sk")
        .agg(F.count(F.lit(1)).alias("historical_deposits"))
    )
    return counted.where(F.col("historical_deposits") >= min_deposits).orderBy(
        "historical_deposits", "user_sk"
    )


def logins(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name").isin(*LOGIN_EVENTS))


def filter_logins(
    events: DataFrame,
    user_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Login events, optionally of one user and inside ``[start, end]``."""
    out = logins(events)
    if user_id is not None:
        out = out.where(F.col("user_id") == F.lit(user_id))
    if start is not None:
        out = out.where(F.col("event_date") >= _day(start))
    if end is not None:
        out = out.where(F.col("event_date") <= _day(end))
    return out.select("id", "user_sk", "user_id", "event_name", "event_date")


def last_login(events: DataFrame, user_id: str) -> DataFrame:
    """Latest login date of one user; no row without logins."""
    return (
        filter_logins(events, user_id)
        .groupBy("user_sk", "user_id")
        .agg(F.max("event_date").alias("last_login"))
    )


def login_count(events: DataFrame, user_id: str, start: str, end: str) -> DataFrame:
    """Logins of one user in ``[start, end]``; no row when there are none."""
    return (
        filter_logins(events, user_id, start, end)
        .groupBy("user_sk")
        .agg(F.count(F.lit(1)).alias("login_count"))
    )


def login_counts_by_user(events: DataFrame, start: str, end: str) -> DataFrame:
    """Logins in ``[start, end]`` for every user that has some."""
    return (
        filter_logins(events, None, start, end)
        .groupBy("user_sk")
        .agg(F.count(F.lit(1)).alias("login_count"))
    )


def user_login_summary(events: DataFrame) -> DataFrame:
    """First and last login date and login counts by kind, per user."""
    return (
        logins(events)
        .groupBy("user_sk", "user_id")
        .agg(
            F.min("event_date").alias("first_login"),
            F.max("event_date").alias("last_login"),
            F.count(F.lit(1)).alias("logins"),
            F.count(F.when(F.col("event_name") == "login_api", 1)).alias("api_logins"),
        )
    )


def _distinct_currencies(df: DataFrame, day: str, name: str) -> DataFrame:
    return df.where(complete() & (F.col("event_date") == _day(day))).agg(
        F.count_distinct("currency_sk").alias(name)
    )


def currencies_deposited(deposits: DataFrame, day: str) -> DataFrame:
    """Distinct currencies among the day's complete deposits; 0 if none."""
    return _distinct_currencies(deposits, day, "total_unique_currencies_deposited")


def currencies_withdrawn(withdrawals: DataFrame, day: str) -> DataFrame:
    """Distinct currencies among the day's complete withdrawals; 0 if none."""
    return _distinct_currencies(withdrawals, day, "total_unique_currencies_withdrew")


def total_deposited(
    deposits: DataFrame, currencies: DataFrame, currency: str, day: str
) -> DataFrame:
    """Exact sum of the day's complete deposits in one currency; null if none."""
    wanted = currencies.where(F.col("currency_name") == F.lit(currency)).select(
        "currency_sk"
    )
    rows = deposits.where(complete() & (F.col("event_date") == _day(day))).join(
        wanted, "currency_sk", "left_semi"
    )
    return rows.agg(F.sum("amount").cast(SUM_TYPE).alias("total_amount_deposited"))


def daily_currency_totals(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per day and currency: complete deposit and withdrawal counts and sums."""
    cols = ["event_date", "currency", "amount"]
    rows = (
        deposits.where(complete())
        .select(*cols, F.lit(True).alias("_in"))
        .unionByName(withdrawals.where(complete()).select(*cols, F.lit(False).alias("_in")))
    )
    is_in = F.col("_in")
    return rows.groupBy("event_date", "currency").agg(
        F.count(F.when(is_in, 1)).alias("deposits"),
        F.count(F.when(~is_in, 1)).alias("withdrawals"),
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias("deposited"),
        F.coalesce(F.sum(F.when(~is_in, F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias("withdrawn"),
        F.sum(F.when(is_in, F.col("amount")).otherwise(-F.col("amount")))
        .cast(SUM_TYPE)
        .alias("net"),
    )


def daily_currency_counts(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per day: distinct currencies of complete deposits and of withdrawals."""
    cols = ["event_date", "currency_sk"]
    rows = (
        deposits.where(complete())
        .select(*cols, F.lit(True).alias("_in"))
        .unionByName(withdrawals.where(complete()).select(*cols, F.lit(False).alias("_in")))
        .distinct()
    )
    return rows.groupBy("event_date").agg(
        F.count(F.when(F.col("_in"), 1)).alias("currencies_deposited"),
        F.count(F.when(~F.col("_in"), 1)).alias("currencies_withdrawn"),
    )


def daily_withdrawals_by_interface(withdrawals: DataFrame) -> DataFrame:
    """Per day, interface and currency: withdrawals, complete ones, their sum."""
    return withdrawals.groupBy("event_date", "interface", "currency").agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.count(F.when(complete(), 1)).alias("completed"),
        F.coalesce(F.sum(F.when(complete(), F.col("amount"))), F.lit(0))
        .cast(SUM_TYPE)
        .alias("completed_amount"),
    )


def star_join(
    deposits: DataFrame, users: DataFrame, currencies: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Deposits joined to user, currency and status members on their keys."""
    return (
        deposits.select("id", "deposit_sk", "user_sk", "currency_sk", "status_sk", "amount", "event_date")
        .join(users.select("user_sk", "user_id"), "user_sk")
        .join(currencies, "currency_sk")
        .join(statuses, "status_sk")
        .select(
            "id", "deposit_sk", "user_id", "currency_name", "status_name", "amount", "event_date"
        )
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected fact rows per fact and failed rule, with the fact's total."""
    per_rule = (
        rejects.select("fact", F.explode("failed").alias("rule"))
        .groupBy("fact", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    totals = rejects.groupBy("fact").agg(F.count(F.lit(1)).alias("rejected_total"))
    return per_rule.join(totals, "fact")
