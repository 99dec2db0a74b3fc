"""Warehouse jobs: star loading and the business questions over it.

Questions read the star loaded from the data folder's extracts
(:func:`ledgerline.plans.star.star_for`: one full load per application, written
under the checkpoint root), exactly as a team would query its loaded
warehouse.  Extract-level jobs read the extracts directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analytics as A
from ledgerline.operators import warehouse as W
from ledgerline.plans.star import STAR_TABLES, Star, read_extracts, star_for
from ledgerline.session import use_utc

DAY = "2024-05-15"
USER = "c43fe18b48c8e29647032711251cb016"
START = "2024-04-15"
END = "2024-05-15"


def _star(spark: SparkSession, source_dir: str, *tables: str) -> Star:
    """The star with at least ``tables``, by default with all."""
    return star_for(spark, source_dir, tables=tables or STAR_TABLES)


def _extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_extracts(spark, source_dir)


def _money(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = ("fact_deposits", "fact_withdrawals")
    star = _star(spark, source_dir, *tables)
    return star.table(tables[0]), star.table(tables[1])


# ------------------------------------------------------------- star tables


def _dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    table = W.DIMENSIONS[name].table
    return _star(spark, source_dir, table).table(table)


def build_dim_interfaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interface dimension built from all withdrawals."""
    return _dimension(spark, source_dir, "interfaces")


def build_dim_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension built from deposits and withdrawals together."""
    return _dimension(spark, source_dir, "statuses")


def build_dim_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-name dimension built from account events."""
    return _dimension(spark, source_dir, "events")


def build_dim_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension built from deposits and withdrawals together."""
    return _dimension(spark, source_dir, "currencies")


def build_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension built from the users extract only."""
    return _dimension(spark, source_dir, "users")


def load_fact_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, checked deposits with their dimension keys."""
    return _star(spark, source_dir, "fact_deposits").table("fact_deposits")


def load_fact_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, checked withdrawals with their dimension keys."""
    return _star(spark, source_dir, "fact_withdrawals").table("fact_withdrawals")


def load_fact_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, checked account events with their dimension keys."""
    return _star(spark, source_dir, "fact_events").table("fact_events")


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated fact rows that fail a rule, with every failed rule."""
    return _star(spark, source_dir).rejects().select("fact", "id", "failed")


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per fact and rule."""
    return A.reject_summary(_star(spark, source_dir).rejects())


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each star table after the full load."""
    star = _star(spark, source_dir)
    out = None
    for name in STAR_TABLES:
        part = star.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits with their user, currency and status values."""
    star = _star(spark, source_dir, "fact_deposits")
    return A.star_join(
        star.table("fact_deposits"),
        star.table("dim_users"),
        star.table("dim_currencies"),
        star.table("dim_statuses"),
    )


# ----------------------------------------------------------- extract level


def dedupe_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One version per fact and source id: first delivered, then greatest."""
    return W.dedupe_facts(_extracts(spark, source_dir))


def conform_fact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every money row with UTC event date and decimal amount."""
    return W.conform_fact_columns(_extracts(spark, source_dir))


def distinct_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct status, interface, currency and event values per extract."""
    return W.distinct_dimension_values(_extracts(spark, source_dir))


def shared_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses and currencies over deposits and withdrawals together."""
    return W.shared_dimension_values(_extracts(spark, source_dir))


def new_dimension_members(spark: SparkSession, source_dir: str, day: str = DAY) -> DataFrame:
    """Values of the day's extracts that each dimension does not hold yet."""
    return W.new_dimension_members(_extracts(spark, source_dir), day)


def match_dimension_candidates(
    spark: SparkSession, source_dir: str, day: str = DAY
) -> DataFrame:
    """The day's money rows looked up in the currency dimension so far."""
    return W.match_dimension_candidates(_extracts(spark, source_dir), day)


def assign_surrogate_keys(spark: SparkSession, source_dir: str, cut: str = "2024-04-15") -> DataFrame:
    """User keys of a load before ``cut`` continued by a load of the rest."""
    return W.assign_surrogate_keys(_extracts(spark, source_dir)["accounts"], cut)


# --------------------------------------------------------------- questions


def active_users(spark: SparkSession, source_dir: str, day: str = DAY) -> DataFrame:
    """Users with a complete, positive deposit or withdrawal on ``day``."""
    return A.active_users(*_money(spark, source_dir), day)


def deposit_withdrawal_pairs(spark: SparkSession, source_dir: str, day: str = DAY) -> DataFrame:
    """Same-user deposit and withdrawal pairs touching ``day``."""
    return A.deposit_withdrawal_pairs(*_money(spark, source_dir), day)


def users_without_deposits(
    spark: SparkSession, source_dir: str, completed_only: bool = False
) -> DataFrame:
    """Users with no loaded deposit."""
    star = _star(spark, source_dir, "fact_deposits")
    return A.users_without_deposits(
        star.table("dim_users"), star.table("fact_deposits"), completed_only
    )


def frequent_depositors(
    spark: SparkSession, source_dir: str, day: str = DAY, min_deposits: int = 5
) -> DataFrame:
    """Users with at least ``min_deposits`` complete positive deposits up to ``day``."""
    return A.frequent_depositors(_star(spark, source_dir, "fact_deposits").table("fact_deposits"), day, min_deposits)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "fact_events").table("fact_events")


def last_login(spark: SparkSession, source_dir: str, user_id: str = USER) -> DataFrame:
    """A user's latest login date."""
    return A.last_login(_events(spark, source_dir), user_id)


def login_count(
    spark: SparkSession, source_dir: str, user_id: str = USER, start: str = START, end: str = END
) -> DataFrame:
    """A user's logins between two dates, inclusive."""
    return A.login_count(_events(spark, source_dir), user_id, start, end)


def login_counts_by_user(
    spark: SparkSession, source_dir: str, start: str = START, end: str = END
) -> DataFrame:
    """Logins between two dates for every user that has some."""
    return A.login_counts_by_user(_events(spark, source_dir), start, end)


def user_login_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last login and login counts per user."""
    return A.user_login_summary(_events(spark, source_dir))


def filter_logins(
    spark: SparkSession,
    source_dir: str,
    user_id: str | None = None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Login events, optionally of one user, between two dates."""
    return A.filter_logins(_events(spark, source_dir), user_id, start, end)


def filter_transactions(
    spark: SparkSession, source_dir: str, day: str = DAY, currency: str | None = None
) -> DataFrame:
    """Complete, positive money rows of a day."""
    return A.filter_transactions(*_money(spark, source_dir), day, currency)


def currencies_deposited(spark: SparkSession, source_dir: str, day: str = DAY) -> DataFrame:
    """Distinct currencies of the day's complete deposits."""
    return A.currencies_deposited(_star(spark, source_dir, "fact_deposits").table("fact_deposits"), day)


def currencies_withdrawn(spark: SparkSession, source_dir: str, day: str = DAY) -> DataFrame:
    """Distinct currencies of the day's complete withdrawals."""
    return A.currencies_withdrawn(_star(spark, source_dir, "fact_withdrawals").table("fact_withdrawals"), day)


def total_deposited(
    spark: SparkSession, source_dir: str, currency: str = "mxn", day: str = DAY
) -> DataFrame:
    """Sum of the day's complete deposits in one currency."""
    star = _star(spark, source_dir, "fact_deposits")
    return A.total_deposited(
        star.table("fact_deposits"), star.table("dim_currencies"), currency, day
    )


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users for every day."""
    return A.daily_active_users(*_money(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated active users for every day."""
    return A.approx_daily_active_users(*_money(spark, source_dir))


def daily_currency_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and currency: complete deposit and withdrawal flows."""
    return A.daily_currency_totals(*_money(spark, source_dir))


def daily_currency_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: distinct currencies deposited and withdrawn."""
    return A.daily_currency_counts(*_money(spark, source_dir))


def daily_withdrawals_by_interface(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, interface and currency: withdrawal counts and complete sums."""
    return A.daily_withdrawals_by_interface(_star(spark, source_dir, "fact_withdrawals").table("fact_withdrawals"))


def answer_questions(spark: SparkSession, star_dir: str) -> DataFrame:
    """The eight business questions with their defaults, answered from the star at ``star_dir``.

    One row per row of each answer: ``number`` has counts, ``amount`` the total
    and ``last_login`` the date; what an answer doesn't give is null.
    """
    users = _star(spark, star_dir).table("dim_users").select("user_sk", "user_id")
    depositors = frequent_depositors(spark, star_dir).join(users, "user_sk", "left")
    logins = login_count(spark, star_dir).join(users, "user_sk", "left")
    answers = [
        ("active_users", active_users(spark, star_dir), {"number": "active_users"}),
        ("users_without_deposits", users_without_deposits(spark, star_dir), {"user_id": "user_id"}),
        ("frequent_depositors", depositors, {"user_id": "user_id", "number": "historical_deposits"}),
        ("last_login", last_login(spark, star_dir), {"user_id": "user_id", "last_login": "last_login"}),
        ("login_count", logins, {"user_id": "user_id", "number": "login_count"}),
        ("currencies_deposited", currencies_deposited(spark, star_dir),
         {"number": "total_unique_currencies_deposited"}),
        ("currencies_withdrawn", currencies_withdrawn(spark, star_dir),
         {"number": "total_unique_currencies_withdrew"}),
        ("total_deposited", total_deposited(spark, star_dir), {"amount": "total_amount_deposited"}),
    ]
    kinds = {"user_id": "string", "number": "bigint", "amount": "decimal(38,18)", "last_login": "date"}
    parts = [
        answer.select(
            F.lit(question).alias("question"),
            *[
                (F.col(given[name]) if name in given else F.lit(None)).cast(kind).alias(name)
                for name, kind in kinds.items()
            ],
        )
        for question, answer, given in answers
    ]
    return reduce(DataFrame.unionByName, parts)
