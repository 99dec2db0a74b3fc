"""Reference SQL for DuckDB, used to test the Spark queries.

Each ``sql/<query>.sql`` file states a query's result over the landed tables
(registered as views under their table names).  Warehouse questions share
``sql/star.sql``, a chain of common table expressions that restates the full
star load, and market questions share ``sql/snapshots.sql``, which restates
snapshot decoding.  ``sql/daily_loads.sql`` restates loads day by day.  Files that
name such a base hold only what follows it, which may start with further tables.
"""

from __future__ import annotations

from importlib import resources

BASES = ("star.sql", "snapshots.sql", "daily_loads.sql")
_SQL = resources.files("ledgerline.plans") / "sql"


def _read(name: str) -> str:
    return (_SQL / name).read_text()


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL."""
    out: dict[str, str] = {}
    star, snapshots = _read("star.sql").rstrip(), _read("snapshots.sql").rstrip()
    bases = {
        "-- over star and snapshots": star + ",\n" + snapshots.split("WITH\n", 1)[1],
        "-- over star": star,
        "-- over snapshots": snapshots,
        "-- over daily loads": _read("daily_loads.sql").rstrip(),
    }
    for entry in sorted(_SQL.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name in BASES:
            continue
        text = entry.read_text()
        name = entry.name[: -len(".sql")]
        base = bases.get(text.split("\n", 1)[0].strip())
        if base is not None:
            text = base + "\n" + text
        out[name] = text
    return out
