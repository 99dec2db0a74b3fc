"""Star-schema loading: dimensions, deduplication, checks and fact rows.

All three extracts are first brought to one *fact row* shape (``fact, id,
extract_date, event_timestamp, user_id, amount, interface, currency,
tx_status, event_name``; columns a fact lacks are null).

Loads are computed per *batch*.  A full load treats every extract as one batch;
a daily load uses ``extract_date`` as the batch.  One pass over many daily
batches gives exactly what loading them one after another would give:

* a dimension value gets its key in the first batch in which it is valid, keys
  numbered by (batch, value) after the largest key already given;
* a fact id is deduplicated inside each batch, checked against the users listed
  up to that batch, and loaded from the first batch in which it passes; ids
  already in the fact are skipped; new keys are numbered by (batch,
  event_timestamp, id) after the largest existing key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.numbering import minute_of, number_rows, prefix_of
from ledgerline.functions.skew import join_unique_right

FACT_ROW_COLUMNS = [
    "fact",
    "id",
    "extract_date",
    "event_timestamp",
    "user_id",
    "amount",
    "interface",
    "currency",
    "tx_status",
    "event_name",
]
# Tie-break order of a fact's versions inside one delivery, greatest wins.
VERSION_ORDER = [
    "event_timestamp",
    "amount",
    "tx_status",
    "currency",
    "user_id",
    "interface",
    "event_name",
]
FULL_LOAD_BATCH = "1970-01-01"
LOGIN_EVENTS = ("login", "login_api")


@dataclass(frozen=True)
class Dimension:
    """A dimension: table name, key and value columns, longest value kept."""

    table: str
    key: str
    name: str
    max_length: int
    prefix: int = 1


DIMENSIONS = {
    "interfaces": Dimension("dim_interfaces", "interface_sk", "interface_name", 16),
    "statuses": Dimension("dim_statuses", "status_sk", "status_name", 16),
    "events": Dimension("dim_events", "event_sk", "event_name", 50),
    "currencies": Dimension("dim_currencies", "currency_sk", "currency_name", 16),
    "users": Dimension("dim_users", "user_sk", "user_id", 50, prefix=3),
}


@dataclass(frozen=True)
class Fact:
    """A fact table: its extract, row key, lookups and check limits."""

    name: str
    table: str
    key: str
    schema: object
    lookups: tuple[tuple[str, str], ...]
    user_id_limit: int | None
    currency_limit: int | None


FACTS = {
    "deposits": Fact(
        "deposits",
        "fact_deposits",
        "deposit_sk",
        schemas.FACT_DEPOSITS,
        (("currency", "currencies"), ("tx_status", "statuses")),
        None,
        5,
    ),
    "withdrawals": Fact(
        "withdrawals",
        "fact_withdrawals",
        "withdrawal_sk",
        schemas.FACT_WITHDRAWALS,
        (("interface", "interfaces"), ("currency", "currencies"), ("tx_status", "statuses")),
        None,
        8,
    ),
    "events": Fact(
        "events",
        "fact_events",
        "event_sk",
        schemas.FACT_EVENTS,
        (("event_name", "events"),),
        40,
        None,
    ),
}
# Key column a fact carries for each dimension lookup.
LOOKUP_KEY = {
    ("deposits", "currencies"): "currency_sk",
    ("deposits", "statuses"): "status_sk",
    ("withdrawals", "interfaces"): "interface_sk",
    ("withdrawals", "currencies"): "currency_sk",
    ("withdrawals", "statuses"): "status_sk",
    ("events", "events"): "event_dim_sk",
}


def fact_rows(df: DataFrame, fact: str) -> DataFrame:
    """Bring one extract to the common fact row shape."""
    cols = []
    for c in FACT_ROW_COLUMNS:
        if c == "fact":
            cols.append(F.lit(fact).alias("fact"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            dtype = schemas.AMOUNT if c == "amount" else "string"
            cols.append(F.lit(None).cast(dtype).alias(c))
    return df.select(*cols)


def full_load_batch() -> Column:
    return F.to_date(F.lit(FULL_LOAD_BATCH))


# ---------------------------------------------------------------- dimensions


def dimension_values(extracts: dict[str, DataFrame], dimension: str) -> DataFrame:
    """``(value, extract_date)`` rows feeding a dimension, repeats kept."""
    picks = {
        "interfaces": [("withdrawals", "interface")],
        "statuses": [("deposits", "tx_status"), ("withdrawals", "tx_status")],
        "currencies": [("deposits", "currency"), ("withdrawals", "currency")],
        "events": [("account_events", "event_name")],
        "users": [("accounts", "user_id")],
    }[dimension]
    parts = [
        extracts[t].select(F.col(c).alias("value"), "extract_date") for t, c in picks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_value(value: Column, max_length: int) -> Column:
    return value.isNotNull() & (F.length(value) <= max_length)


def new_members(
    values: DataFrame,
    dim: Dimension,
    batch: Column,
    existing: DataFrame | None = None,
    start: int = 0,
) -> DataFrame:
    """Members to append: ``key, name, first_batch``.

    ``values`` has a ``value`` column; ``batch`` is evaluated on it.  Values
    that are null or longer than the dimension allows never become members.
    Existing members keep their keys and are not repeated; new ones are
    numbered from ``start + 1`` by (first batch, value) in character-code order.
    """
    first = (
        values.where(valid_value(F.col("value"), dim.max_length))
        .groupBy("value")
        .agg(F.min(batch).alias("first_batch"))
    )
    if existing is not None:
        first = first.join(
            existing.select(F.col(dim.name).alias("value")), "value", "left_anti"
        )
    numbered = number_rows(
        first,
        order=[F.col("first_batch"), F.col("value")],
        buckets=[F.col("first_batch"), prefix_of(F.col("value"), dim.prefix)],
        name=dim.key,
        start=F.lit(start),
    )
    return numbered.select(
        F.col(dim.key).cast("bigint").alias(dim.key),
        F.col("value").alias(dim.name),
        "first_batch",
    )


# -------------------------------------------------------------- deduplication


def dedupe(
    rows: DataFrame, per_batch: Column | None = None, latest: bool = False
) -> DataFrame:
    """Keep one version per (fact, id[, batch]).

    The earliest ``extract_date`` wins, or with ``latest`` the latest; among its
    rows the greatest by ``VERSION_ORDER`` with nulls lowest.  It is one ``max`` over a struct, a
    partial aggregate, so repeated ids shrink before the shuffle.
    """
    keys = ["fact", "id"]
    staged = rows
    if per_batch is not None:
        staged = rows.withColumn("batch", per_batch)
        keys.append("batch")
    extra = [c for c in staged.columns if c not in FACT_ROW_COLUMNS and c != "batch"]
    day = F.unix_date("extract_date")
    best = staged.groupBy(*keys).agg(
        F.max(
            F.struct(
                (day if latest else -day).alias("_first"),
                *VERSION_ORDER,
                "extract_date",
                *extra,
            )
        ).alias("_v")
    )
    carried = [c for c in FACT_ROW_COLUMNS if c not in ("fact", "id")] + extra
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in carried])


def dedupe_facts(extracts: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact, id) across every extract; see :func:`dedupe`."""
    out = None
    for fact, table in (
        ("deposits", "deposits"),
        ("withdrawals", "withdrawals"),
        ("events", "account_events"),
    ):
        part = dedupe(fact_rows(extracts[table], fact)).select(*FACT_ROW_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------------- checks

RULES = (
    "time_null",
    "user_unknown",
    "amount_null",
    "currency_invalid",
    "status_invalid",
    "interface_invalid",
    "event_name_invalid",
)


def _too_long(column: str, limit: int) -> Column:
    return F.length(F.col(column)) > limit


def failed_rules(fact: Fact) -> Column:
    """Array of failed rule names, in rule order; empty when the row is valid.

    Expects ``user_sk`` (null when the user is unknown), ``user_first_batch``
    and ``batch``, as added by :func:`checked_rows`.
    """
    unknown = F.col("user_sk").isNull() | (F.col("user_first_batch") > F.col("batch"))
    if fact.user_id_limit is not None:
        unknown = unknown | _too_long("user_id", fact.user_id_limit)
    money = fact.currency_limit is not None
    conditions: list[tuple[str, Column | None]] = [
        ("time_null", F.col("event_timestamp").isNull()),
        ("user_unknown", unknown),
        ("amount_null", F.col("amount").isNull() if fact.name == "withdrawals" else None),
        (
            "currency_invalid",
            (F.col("currency").isNull() | _too_long("currency", fact.currency_limit))
            if money
            else None,
        ),
        (
            "status_invalid",
            (F.col("tx_status").isNull() | _too_long("tx_status", 16)) if money else None,
        ),
        (
            "interface_invalid",
            (F.col("interface").isNull() | _too_long("interface", 16))
            if fact.name == "withdrawals"
            else None,
        ),
        (
            "event_name_invalid",
            (F.col("event_name").isNull() | _too_long("event_name", 50))
            if fact.name == "events"
            else None,
        ),
    ]
    flags = [
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
        for name, cond in conditions
        if cond is not None
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def checked_rows(
    rows: DataFrame,
    fact: Fact,
    users: DataFrame,
    batch: Column,
    loaded_ids: DataFrame | None = None,
) -> DataFrame:
    """Look up users, deduplicate per batch, list failed rules and find the loading batch.

    ``users`` holds ``user_id, user_sk, first_batch``.  ``load_batch`` is the first
    batch whose version of the id passes.  Rows meet by id once, for the versions
    of a batch as well as for those of all batches.
    """
    with_batch = rows.withColumn("batch", batch)
    if loaded_ids is not None:
        with_batch = with_batch.join(loaded_ids, "id", "left_anti")
    known = join_unique_right(
        with_batch,
        users.select(
            "user_id", "user_sk", F.col("first_batch").alias("user_first_batch")
        ),
        "user_id",
    )
    best = dedupe(known.repartition("id"), per_batch=F.col("batch"))
    load_batch = F.min(F.when(F.size("failed") == 0, F.col("batch"))).over(
        Window.partitionBy("fact", "id")
    )
    return best.withColumn("failed", failed_rules(fact)).withColumn("load_batch", load_batch)


def split_loaded(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) from checked per-batch versions.

    An id loads from the first batch whose version passes; a failing version
    is a reject of its batch unless the id loaded in an earlier batch.
    """
    passing = F.size("failed") == 0
    loaded = checked.where(passing & (F.col("batch") == F.col("load_batch")))
    rejected = checked.where(
        ~passing
        & (F.col("load_batch").isNull() | (F.col("load_batch") > F.col("batch")))
    )
    return loaded.drop("load_batch"), rejected.drop("load_batch")


def conform(loaded: DataFrame, fact: Fact) -> DataFrame:
    """Fact-specific value rules applied to loaded rows."""
    out = loaded.withColumn("event_date", F.to_date("event_timestamp"))
    if fact.name == "deposits":
        out = out.withColumn("amount", F.coalesce("amount", F.lit(0).cast(schemas.AMOUNT)))
    return out


def number_fact(loaded: DataFrame, fact: Fact, start: int = 0) -> DataFrame:
    """Row keys by (batch, event_timestamp, id), after ``start``.

    Tasks get consecutive spans of time, so that the rows can be written by day as they are.
    """
    return number_rows(
        loaded,
        order=[F.col("batch"), F.col("event_timestamp"), F.col("id")],
        buckets=[F.col("batch"), minute_of(F.col("event_timestamp"))],
        name=fact.key,
        start=F.lit(start),
        ranges_by=1,
    ).withColumn(fact.key, F.col(fact.key).cast("bigint"))


def attach_lookups(
    loaded: DataFrame, fact: Fact, dims: dict[str, DataFrame]
) -> DataFrame:
    """Add the dimension keys of a fact's descriptive columns.

    Checked rows always find their members, since every valid value is a
    member; the small dimensions are broadcast by the planner from their size.
    """
    out = loaded
    for column, dim_name in fact.lookups:
        dim = DIMENSIONS[dim_name]
        key = LOOKUP_KEY[(fact.name, dim_name)]
        table = dims[dim_name].select(
            F.col(dim.name).alias(column), F.col(dim.key).alias(key)
        )
        out = out.join(table, column, "left")
    return out


def fact_table(loaded: DataFrame, fact: Fact, *extra: Column) -> DataFrame:
    """Project to the fact's table schema and ``extra`` columns."""
    return loaded.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fact.schema.fields], *extra
    )


def reject_rows(rejected: DataFrame) -> DataFrame:
    return rejected.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REJECTS.fields]
    )


# ------------------------------------------------------------ surrogate keys


def assign_surrogate_keys(accounts: DataFrame, cut: str) -> DataFrame:
    """User keys after two loads: rows before ``cut``, then the rest.

    Users of the first load hold 1..k by user_id; the others continue from
    k + 1, again by user_id.  ``is_new`` marks the second group.
    """
    dim = DIMENSIONS["users"]
    batch = F.when(F.col("extract_date") < F.to_date(F.lit(cut)), F.lit(0)).otherwise(
        F.lit(1)
    )
    members = new_members(
        accounts.select(F.col("user_id").alias("value"), "extract_date"), dim, batch
    )
    return members.select(
        "user_id", "user_sk", (F.col("first_batch") == 1).alias("is_new")
    )


def distinct_dimension_values(extracts: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values per source table and column, length unchecked."""
    picks = [
        ("deposits", "tx_status"),
        ("deposits", "currency"),
        ("withdrawals", "tx_status"),
        ("withdrawals", "interface"),
        ("withdrawals", "currency"),
        ("account_events", "event_name"),
    ]
    out = None
    for table, column in picks:
        part = (
            extracts[table]
            .select(
                F.lit(table).alias("source"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
            .where(F.col("value").isNotNull())
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def shared_dimension_values(extracts: dict[str, DataFrame]) -> DataFrame:
    """Distinct statuses and currencies over deposits and withdrawals together."""
    out = None
    for dimension in ("statuses", "currencies"):
        part = (
            dimension_values(extracts, dimension)
            .where(F.col("value").isNotNull())
            .select(F.lit(dimension).alias("dimension"), "value")
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def new_dimension_members(extracts: dict[str, DataFrame], day: str) -> DataFrame:
    """Valid values of the day's extracts that no earlier extract supplied."""
    the_day = F.to_date(F.lit(day))
    out = None
    for name, dim in DIMENSIONS.items():
        values = dimension_values(extracts, name).where(
            valid_value(F.col("value"), dim.max_length)
        )
        current = values.where(F.col("extract_date") < the_day).select("value").distinct()
        staged = values.where(F.col("extract_date") == the_day).select("value")
        part = (
            staged.join(current, "value", "left_anti")
            .distinct()
            .select(F.lit(name).alias("dimension"), "value")
        )
        out = part if out is None else out.unionByName(part)
    return out


def match_dimension_candidates(extracts: dict[str, DataFrame], day: str) -> DataFrame:
    """The day's staged money rows looked up in the currency dimension so far."""
    the_day = F.to_date(F.lit(day))
    dim = DIMENSIONS["currencies"]
    earlier = {
        t: extracts[t].where(F.col("extract_date") < the_day)
        for t in ("deposits", "withdrawals")
    }
    current = new_members(
        dimension_values(earlier, "currencies"), dim, full_load_batch()
    ).select(F.col(dim.name).alias("currency"), dim.key)
    staged = None
    for table in ("deposits", "withdrawals"):
        part = (
            extracts[table]
            .where(F.col("extract_date") == the_day)
            .select(F.lit(table).alias("fact"), "id", "currency")
        )
        staged = part if staged is None else staged.unionByName(part)
    matched = staged.join(current, "currency", "left")
    is_new = valid_value(F.col("currency"), dim.max_length) & F.col(dim.key).isNull()
    return matched.select("fact", "id", "currency", dim.key, is_new.alias("is_new"))


def conform_fact_columns(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every money row with its UTC event date and a decimal amount.

    A null deposit amount becomes 0; a null withdrawal amount stays null.
    """
    out = None
    for table in ("deposits", "withdrawals"):
        amount = F.col("amount").cast(schemas.AMOUNT)
        if table == "deposits":
            amount = F.coalesce(amount, F.lit(0).cast(schemas.AMOUNT))
        part = extracts[table].select(
            F.lit(table).alias("fact"),
            "id",
            "extract_date",
            "event_timestamp",
            F.to_date("event_timestamp").alias("event_date"),
            amount.alias("amount"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def extract_batch(daily: bool) -> Column:
    return F.col("extract_date") if daily else full_load_batch()


def fact_extract(extracts: dict[str, DataFrame], fact: str) -> DataFrame:
    table = "account_events" if fact == "events" else fact
    return fact_rows(extracts[table], fact)
