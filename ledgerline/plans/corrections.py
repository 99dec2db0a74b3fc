"""Changes to fact rows after their load: corrected versions and late users.

Both jobs work on a star that loads have written.  They replace whole folders by
way of ``sources.replacing``, so that one that is stopped leaves every row once,
and doing them again changes nothing more.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.layout import clustered_for_write
from ledgerline.functions.skew import join_unique_right
from ledgerline.operators import warehouse as W
from ledgerline.plans.star import (
    FACT_ORDER,
    STAR_TABLES,
    Star,
    load_extracts,
    load_times,
    max_key,
    read_extracts,
    with_dimensions,
)
from ledgerline.session import use_utc, work_dir
from ledgerline.sources.replacing import replace_partitions

MONEY_FACTS = ("deposits", "withdrawals")
CORRECTED = ("event_timestamp", "user_id", "amount", "interface", "currency", "tx_status")


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows that a job reads more than once, some of them after it changed their source."""
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _checked(rows: DataFrame, fact: W.Fact, star: Star) -> DataFrame:
    """Rows with ``user_sk`` and failed rules, against all users that the star has now."""
    users = star.dimension_table("users").withColumn("user_first_batch", F.lit(None).cast("date"))
    return join_unique_right(rows, users, "user_id").withColumn("failed", W.failed_rules(fact))


def _open(spark: SparkSession, star_dir: str) -> Star:
    use_utc(spark)
    star = Star(spark, star_dir)
    star.finish_changes()
    return star


def _set_aside(star: Star, rows: DataFrame) -> None:
    """Add failing rows to the quarantine, none twice."""
    known = star.rejects().select("fact", "id", "batch")
    new = rows.join(known, ["fact", "id", "batch"], "left_anti")
    W.reject_rows(new).write.mode("append").partitionBy("fact").parquet(os.path.join(star.path, "rejects"))


def apply_corrections(spark: SparkSession, extracts: dict[str, DataFrame], star_dir: str) -> DataFrame:
    """Bring loaded deposits and withdrawals up to their latest delivered version.

    The latest version of an id is the one with the greatest ``extract_date``, and
    the greatest by ``VERSION_ORDER`` of that day.  Where it differs from the
    loaded row and passes the checks, its values, dimension keys and
    ``event_date`` replace the loaded ones; the row keeps its key and
    ``create_at``.  Failing versions go to the quarantine with their reasons.  Ids
    that aren't loaded stay out.  A version with a currency, status or interface
    that the star doesn't have waits until a load has added it.

    Returns one row for each replaced row, with what it held before and after.
    Only the folders that lose or get a row are written again.
    """
    star = _open(spark, star_dir)
    reports = []
    for name in MONEY_FACTS:
        fact = W.FACTS[name]
        loaded = star.fact_table(name, with_time=True)
        columns = [c for c in CORRECTED if c in loaded.columns]
        latest = W.dedupe(W.fact_extract(extracts, name), latest=True)
        if name == "deposits":
            latest = latest.withColumn("amount", F.coalesce("amount", F.lit(0).cast(schemas.AMOUNT)))
        before = loaded.select(
            "id", fact.key, "create_at", *[F.col(c).alias(f"old_{c}") for c in [*columns, "event_date"]]
        )
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in columns])
        differing = latest.join(before, "id").where(~same).withColumn("batch", F.col("extract_date"))
        found = W.attach_lookups(_checked(differing, fact, star), fact, star.dims())
        found = _stored(found.withColumn("event_date", F.to_date("event_timestamp")), "corrections")
        _set_aside(star, found.where(F.size("failed") > 0))
        keys = [W.LOOKUP_KEY[(name, dim)] for _, dim in fact.lookups]
        passing = found.where(F.size("failed") == 0).dropna(subset=keys)
        moved = passing.select(F.explode(F.array("old_event_date", "event_date")).alias("event_date")).distinct()
        days = [row[0] for row in moved.collect()]  # bounded by the calendar
        if days:
            others = loaded.where(F.col("event_date").isin(days)).join(passing.select("id"), "id", "left_anti")
            new = W.fact_table(passing, fact, F.col("create_at"))
            replace_partitions(
                others.select(new.columns).unionByName(new),
                os.path.join(star_dir, fact.table),
                ["event_date"],
                moved,
                within=["event_timestamp"],
            )
        reports.append(
            passing.select(
                "fact",
                "id",
                F.col(fact.key).alias("fact_sk"),
                *[
                    F.col(source).alias(target)
                    for c in ("amount", "currency", "tx_status")
                    for source, target in ((f"old_{c}", f"old_{c}"), (c, f"new_{c}"))
                ],
            )
        )
    return reduce(DataFrame.unionByName, reports)


def reload_rejects(spark: SparkSession, star_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load quarantined fact rows that pass now that their user is known.

    Of several passing rows of an id the one delivered first loads, with keys that
    go on after the largest one.  Ids that the fact has stay out.  Rows that pass
    leave the quarantine, all others stay there.

    Returns one row for each row loaded.
    """
    star = _open(spark, star_dir)
    create_at = load_times(star, {}, False, load_time).alias("create_at")
    reports = []
    for name in FACT_ORDER:
        fact = W.FACTS[name]
        waiting = star.rejects().where(F.col("fact") == name).drop("failed")
        waiting = waiting.withColumn("extract_date", F.col("batch"))
        again = _stored(_checked(waiting, fact, star), "quarantine")
        passing = again.where(F.size("failed") == 0)
        held = star.fact_table(name).select("id")
        first = W.dedupe(passing.join(held, "id", "left_anti").drop("batch", "failed"))
        first = first.withColumn("batch", F.col("extract_date"))
        numbered = W.number_fact(W.conform(first, fact), fact, max_key(star.fact_table(name), fact.key))
        rows = _stored(W.attach_lookups(numbered, fact, star.dims()), "reloaded")
        (
            clustered_for_write(W.fact_table(rows, fact, create_at), ["event_date"], ["event_timestamp"])
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(os.path.join(star_dir, fact.table))
        )
        if not passing.isEmpty():
            replace_partitions(
                W.reject_rows(again.where(F.size("failed") > 0)),
                os.path.join(star_dir, "rejects"),
                ["fact"],
                spark.range(1).select(F.lit(name).alias("fact")),
            )
        reports.append(rows.select("fact", "id", "extract_date", "user_id", "event_date"))
    return reduce(DataFrame.unionByName, reports)


def _own_star(
    spark: SparkSession, source_dir: str, daily: bool, tables: Collection[str] = STAR_TABLES
) -> str:
    """The star folder given, or a new one loaded from the extracts there, to be changed."""
    if Star(spark, source_dir).exists(STAR_TABLES[0]):
        return source_dir
    path = work_dir(spark, "changed-star")
    load_extracts(
        spark, read_extracts(spark, source_dir), path, daily=daily, tables=with_dimensions(tables)
    )
    return path


def apply_transaction_corrections(
    spark: SparkSession, source_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Update the star at ``star_dir``, by default one loaded for this, from the extracts."""
    star_dir = star_dir or _own_star(
        spark, source_dir, daily=False, tables=[W.FACTS[f].table for f in MONEY_FACTS]
    )
    return apply_corrections(spark, read_extracts(spark, source_dir), star_dir)


def reload_rejected_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what daily loads set aside and what passes now; in the star given, or in a new one."""
    return reload_rejects(spark, _own_star(spark, source_dir, daily=True))
