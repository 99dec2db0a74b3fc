"""Each query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from ledgerline.plans import corrections, file_jobs, lake_jobs, market_jobs, user_jobs, warehouse_jobs
from ledgerline.plans.reference_sql import reference_sql
from tests.conftest import canonical_rows, duck_rows, sf_dir

TABLES = ["book_snapshots", "lake_lines", "accounts", "deposits", "withdrawals", "account_events"]
MODULES = (warehouse_jobs, market_jobs, lake_jobs, file_jobs, user_jobs, corrections)
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, scale):
    source = sf_dir(scale)
    df = job(name)(spark, source)
    cols, expected = duck_rows(source, SQL[name], TABLES)
    assert df.columns == cols
    assert canonical_rows(df.collect()) == canonical_rows(expected)
