"""Loading the star schema from the four extracts.

The star folder holds one Parquet table per star table (``dim_*``, ``fact_*``)
and ``rejects`` with fact rows that failed their checks.  Dimensions are
written first and read back, then facts, so each fact load looks up members
that are already on disk and the planner sees their real size.

``load_extracts`` is safe to repeat: members and fact ids already in the star
are never added again and earlier keys never change.  With ``daily=True`` every
``extract_date`` is one delivery, processed as if the days were loaded one
after another in date order.

Every member and fact row keeps in ``create_at`` when the load that added it ran.
Later loads have later times, so that :func:`changes_since` gives every row once to
whoever asks each time for what came after the latest time seen.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators import warehouse as W
from ledgerline.session import use_utc, work_dir
from ledgerline.sources.replacing import exists, finish_replacements, read_partitions
from ledgerline.sources.tables import read_table, table_path

EXTRACTS = ("accounts", "deposits", "withdrawals", "account_events")
DIMENSION_ORDER = ("interfaces", "statuses", "events", "currencies", "users")
FACT_ORDER = ("withdrawals", "events", "deposits")
STAR_TABLES = tuple(W.DIMENSIONS[d].table for d in DIMENSION_ORDER) + tuple(
    W.FACTS[f].table for f in FACT_ORDER
)
DIM_SCHEMAS = {
    "interfaces": schemas.DIM_INTERFACES,
    "statuses": schemas.DIM_STATUSES,
    "events": schemas.DIM_EVENTS,
    "currencies": schemas.DIM_CURRENCIES,
    "users": schemas.DIM_USERS,
}
BATCH_FIELD = T.StructField("loaded_batch", T.DateType())
LOAD_TIME = T.StructField("create_at", T.TimestampType())
LOADS = "_loads"
#: For fact rows; their user ids hardly shrink with the default.
COMPRESSION = "zstd"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


class InvalidRows(ValueError):
    """Raised before any fact is written when checks fail and rejects are not allowed."""


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in EXTRACTS}


@dataclass
class Star:
    """Handle on a star folder."""

    spark: SparkSession
    path: str

    def _path(self, table: str) -> str:
        return os.path.join(self.path, table)

    def exists(self, table: str) -> bool:
        return exists(self.spark, self._path(table))

    def dimension_table(
        self, dimension: str, with_batch: bool = False, with_time: bool = False
    ) -> DataFrame | None:
        dim = W.DIMENSIONS[dimension]
        if not self.exists(dim.table):
            return None
        extra = [BATCH_FIELD] * with_batch + [LOAD_TIME] * with_time
        schema = T.StructType(DIM_SCHEMAS[dimension].fields + extra)
        return self.spark.read.schema(schema).parquet(self._path(dim.table))

    def fact_table(self, fact: str, with_time: bool = False) -> DataFrame | None:
        f = W.FACTS[fact]
        if not self.exists(f.table):
            return None
        schema = T.StructType(f.schema.fields + [LOAD_TIME] * with_time)
        return read_partitions(self.spark, self._path(f.table), schema, ["event_date"])

    def rejects(self) -> DataFrame:
        schema = T.StructType(
            [fld for fld in schemas.REJECTS.fields if fld.name != "fact"]
            + [T.StructField("fact", T.StringType())]
        )
        if not self.exists("rejects"):
            return self.spark.createDataFrame([], schemas.REJECTS)
        rows = read_partitions(self.spark, self._path("rejects"), schema, ["fact"])
        return rows.select(*schemas.REJECTS.fieldNames())

    def table(self, name: str) -> DataFrame:
        for d in DIMENSION_ORDER:
            if W.DIMENSIONS[d].table == name:
                df = self.dimension_table(d)
                return df if df is not None else self.spark.createDataFrame([], DIM_SCHEMAS[d])
        for f in FACT_ORDER:
            if W.FACTS[f].table == name:
                df = self.fact_table(f)
                return df if df is not None else self.spark.createDataFrame([], W.FACTS[f].schema)
        raise KeyError(name)

    def finish_changes(self) -> None:
        """End what a stopped job left half written; every job that writes starts with this."""
        for fact in W.FACTS.values():
            schema = T.StructType([*fact.schema.fields, LOAD_TIME])
            finish_replacements(self.spark, self._path(fact.table), schema, ["event_date"], ["event_timestamp"])
        finish_replacements(self.spark, self._path("rejects"), schemas.REJECTS, ["fact"])

    def latest_load(self) -> dt.datetime | None:
        """Time of the latest load, also of one that didn't end."""
        if not self.exists(LOADS):
            return None
        loads = self.spark.read.schema(T.StructType([LOAD_TIME])).parquet(self._path(LOADS))
        # as a number, since Python would turn a timestamp into local time
        micros = loads.agg(F.unix_micros(F.max("create_at"))).first()[0]
        return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)

    def start_load(self, latest: dt.datetime) -> None:
        self.spark.range(1).select(instant(latest).alias("create_at")).write.mode("append").parquet(
            self._path(LOADS)
        )

    def dims(self) -> dict[str, DataFrame]:
        return {d: self.table(W.DIMENSIONS[d].table) for d in DIMENSION_ORDER}


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(time: dt.datetime) -> Column:
    """A point in time as a literal; times without a zone are UTC."""
    if time.tzinfo is None:
        time = time.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((time - EPOCH) // dt.timedelta(microseconds=1)))


def load_times(
    star: Star, extracts: dict[str, DataFrame], daily: bool, load_time: dt.datetime | None
) -> Column:
    """``create_at`` for rows of a load, from their ``batch``; later than all loads before.

    A daily load runs at the start of its delivery day unless ``load_time`` says
    otherwise, other loads run now.
    """
    before = star.latest_load()
    floor = None if before is None else before + dt.timedelta(microseconds=1)
    if daily and load_time is None:
        days = [df.agg(F.max("extract_date").alias("d")) for df in extracts.values()]
        newest = reduce(DataFrame.unionByName, days).agg(F.max("d")).first()[0]
        latest = dt.datetime.combine(newest or EPOCH.date(), dt.time(), dt.timezone.utc)
        times = F.col("batch").cast("timestamp")
    else:
        latest = load_time or dt.datetime.now(dt.timezone.utc)
        latest = latest if latest.tzinfo else latest.replace(tzinfo=dt.timezone.utc)
        times = instant(latest)
    star.start_load(latest if floor is None else max(latest, floor))
    return times if floor is None else F.greatest(times, instant(floor))


def max_key(df: DataFrame | None, key: str) -> int:
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def load_extracts(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    star_dir: str,
    daily: bool = False,
    on_invalid: str = "reject",
    load_time: dt.datetime | None = None,
    tables: Collection[str] = STAR_TABLES,
) -> DataFrame:
    """Load extracts into the star at ``star_dir``; return what was added.

    Only the star tables in ``tables`` are loaded.  The dimensions of a fact must be among
    them or in the star already.

    ``on_invalid='reject'`` writes failing fact rows to ``rejects`` with their
    failed rules; ``'raise'`` stops before writing any fact.  Returns one row
    per (table, batch) with ``rows_added`` and ``rows_rejected``.
    """
    if on_invalid not in ("reject", "raise"):
        raise ValueError("on_invalid must be 'reject' or 'raise'")
    use_utc(spark)
    star = Star(spark, star_dir)
    star.finish_changes()
    batch = W.extract_batch(daily)
    create_at = load_times(star, extracts, daily, load_time).alias("create_at")
    reports: list[DataFrame] = []

    facts = [name for name in FACT_ORDER if W.FACTS[name].table in tables]
    for name in DIMENSION_ORDER:
        dim = W.DIMENSIONS[name]
        if dim.table not in tables:
            continue
        existing = star.dimension_table(name)
        start = max_key(existing, dim.key)
        members = W.new_members(
            W.dimension_values(extracts, name), dim, batch, existing=existing, start=start
        ).withColumnRenamed("first_batch", "batch").select("*", create_at)
        members = members.withColumnRenamed("batch", "loaded_batch")
        members.write.mode("append").parquet(star._path(dim.table))
        written = star.dimension_table(name, with_batch=True)
        reports.append(
            written.where(F.col(dim.key) > F.lit(start))
            .groupBy(F.col("loaded_batch").alias("extract_date"))
            .agg(F.count(F.lit(1)).alias("rows_added"))
            .select(
                F.lit(dim.table).alias("table_name"),
                "extract_date",
                "rows_added",
                F.lit(0).cast("bigint").alias("rows_rejected"),
            )
        )

    dims = star.dims()
    staging = work_dir(spark, "load-staging")
    staged: dict[str, tuple[DataFrame, DataFrame]] = {}
    for fact_name in facts:
        fact = W.FACTS[fact_name]
        users = star.dimension_table("users", with_batch=True).select(
            "user_id", "user_sk", F.col("loaded_batch").alias("first_batch")
        )
        existing = star.fact_table(fact_name)
        loaded_ids = existing.select("id") if existing is not None else None
        checked = W.checked_rows(
            W.fact_extract(extracts, fact_name), fact, users, batch, loaded_ids
        )
        # A written table cuts the lineage: checks run once, and a lost
        # executor re-reads files instead of recomputing the joins.
        checked.write.option("compression", COMPRESSION).parquet(os.path.join(staging, fact_name))
        checked = spark.read.schema(checked.schema).parquet(os.path.join(staging, fact_name))
        loaded, rejected = W.split_loaded(checked)
        if star.exists("rejects"):
            # a repeated load sets nothing aside twice
            known = star.rejects().select("fact", "id", "batch").alias("known")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("fact", "id", "batch")]
            rejected = rejected.alias("new").join(known, same, "left_anti")
        staged[fact_name] = (loaded, rejected)

    if on_invalid == "raise":
        bad = {f: r.count() for f, (_, r) in staged.items()}
        if any(bad.values()):
            raise InvalidRows(f"fact rows failed their checks: {bad}")

    for fact_name in facts:
        fact = W.FACTS[fact_name]
        loaded, rejected = staged[fact_name]
        existing = star.fact_table(fact_name)
        numbered = W.number_fact(loaded, fact, max_key(existing, fact.key))
        rows = W.attach_lookups(W.conform(numbered, fact), fact, dims)
        (
            W.fact_table(rows, fact, create_at)
            .write.mode("append")
            .option("compression", COMPRESSION)
            .partitionBy("event_date")
            .parquet(star._path(fact.table))
        )
        W.reject_rows(rejected).write.mode("append").partitionBy("fact").parquet(
            star._path("rejects")
        )
        added = loaded.groupBy(F.col("batch").alias("extract_date")).agg(
            F.count(F.lit(1)).alias("rows_added")
        )
        dropped = rejected.groupBy(F.col("batch").alias("extract_date")).agg(
            F.count(F.lit(1)).alias("rows_rejected")
        )
        reports.append(
            added.join(dropped, "extract_date", "full")
            .select(
                F.lit(fact.table).alias("table_name"),
                "extract_date",
                F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            )
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report_path = os.path.join(star_dir, "_load_reports", os.path.basename(staging))
    report.write.parquet(report_path)
    _remove(spark, staging)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this load created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def changes_since(star: Star, since: dt.datetime | None = None) -> DataFrame:
    """Members and facts that loads after ``since`` added, by table, key and source value.

    Without ``since``, all of them.  Parquet's statistics let the scan skip what
    earlier loads wrote.
    """
    parts = []
    for names, specs, read in (
        (DIMENSION_ORDER, W.DIMENSIONS, star.dimension_table),
        (FACT_ORDER, W.FACTS, star.fact_table),
    ):
        for name in names:
            rows = read(name, with_time=True)
            if rows is None:
                continue
            spec = specs[name]
            value = getattr(spec, "name") if specs is W.DIMENSIONS else "id"
            if since is not None:
                rows = rows.where(F.col("create_at") > instant(since))
            parts.append(
                rows.select(
                    F.lit(spec.table).alias("table_name"),
                    F.col(spec.key).alias("row_sk"),
                    F.col(value).cast("string").alias("source_value"),
                    "create_at",
                )
            )
    return reduce(DataFrame.unionByName, parts)


#: Folder and tables of the stars that this application has loaded.
_LOADED: dict[tuple, tuple[str, set[str]]] = {}


def with_dimensions(tables: Collection[str]) -> set[str]:
    """``tables`` and the dimensions that their facts look up."""
    found = set(tables)
    for fact in W.FACTS.values():
        if fact.table in tables:
            found |= {W.DIMENSIONS[d].table for d in ("users", *[d for _, d in fact.lookups])}
    return found


def _state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and time of the last change of a file or folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def star_for(
    spark: SparkSession, source_dir: str, daily: bool = False, tables: Collection[str] = STAR_TABLES
) -> Star:
    """The star at ``source_dir``, or one loaded in one pass from the extracts there.

    A folder that loads have written a star to is used as it is.  Otherwise
    queries share one star per Spark application until an extract changes; its
    tables live in a fresh folder under the session's checkpoint root, and each is
    loaded when a query first names it in ``tables``.  With ``daily``, one load
    processes the deliveries of all tables day by day.
    """
    use_utc(spark)
    given = Star(spark, source_dir)
    if given.exists(STAR_TABLES[0]):
        return given
    extracts = tuple(_state(spark, table_path(source_dir, name)) for name in EXTRACTS)
    key = (spark.sparkContext.applicationId, source_dir, extracts, daily)
    path, loaded = _LOADED.get(key) or (work_dir(spark, "star"), set())
    missing = with_dimensions(STAR_TABLES if daily else tables) - loaded
    if missing:
        load_extracts(spark, read_extracts(spark, source_dir), path, daily=daily, tables=missing)
        _LOADED[key] = path, loaded | missing
    return Star(spark, path)
