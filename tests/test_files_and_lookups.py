"""Nothing gets lost: user lookups, CSV files and what loads set aside."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.functions.skew import join_unique_right
from ledgerline.operators import market as ops
from ledgerline.plans import file_jobs, lake_jobs, market_jobs
from ledgerline.sources import csv_files
from ledgerline.sources.tables import read_table
from tests.conftest import sf_dir


def test_lookup_loses_no_row(spark):
    """One hot user, 300 others and rows without a user, in many placements."""
    n = F.col("id")
    user = F.when(n % 3 == 0, "hot").when(n % 50 == 1, None).otherwise(F.concat(F.lit("u"), n % 300))
    left = spark.range(30_000).select("id", user.alias("user_id"))
    right = left.select("user_id").where("user_id is not null").distinct().withColumn("sk", F.xxhash64("user_id"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for parts in (7, 40):
            out = join_unique_right(left.repartition(parts), right, "user_id")
            wrong = F.coalesce(F.col("sk") != F.xxhash64("user_id"), F.col("sk").isNull() != F.col("user_id").isNull())
            found = out.agg(F.count("*"), F.countDistinct("id"), F.sum(wrong.cast("int"))).first()
            assert tuple(found) == (30_000, 30_000, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_csv_keeps_blanks_quotes_and_empty_rows(spark, scratch_dir):
    values = [" pad ", None, 'say "x", y', "plain"]
    path = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([(v,) for v in values], "name string").coalesce(1)
    csv_files.write_formatted_csv(df, path)
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert lines == ["name", " pad ", "", '"say \\"x\\", y"', "plain"]
    back = spark.read.option("header", True).csv(path)
    assert {r["name"] for r in back.collect()} == {v for v in values if v}


def test_csv_reads_back_as_written(spark, scratch_dir):
    """Backslashes at the end, before a quote or doubled, with and without quoting."""
    values = ["a\\", "a,b\\", "\\", '\\"', 'a\\",b', "x\\\\,", '",', "line\nbreak\\", "plain"]
    path = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([(v, "z") for v in values], "v string, z string")
    csv_files.write_formatted_csv(df, path)
    back = spark.read.option("header", True).option("multiLine", True).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted((v, "z") for v in values)


def test_a_day_without_rows_still_has_headers(spark, scratch_dir):
    staged = file_jobs.stage_raw_extracts(spark, sf_dir("sf0.001"), "1999-01-01", scratch_dir)
    assert {r["file"]: r["rows"] for r in staged.collect()} == dict.fromkeys(csv_files.STAGE_COLUMNS, 0)
    for name, columns in csv_files.STAGE_COLUMNS.items():
        lines = spark.read.text(os.path.join(scratch_dir, f"{name}.csv")).collect()
        assert [r["value"] for r in lines] == [",".join(columns)]


def test_each_csv_file_is_read_by_its_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    os.makedirs(folder)
    files = {"a": "id,user_id\n1,u1\n", "b": "user_id,extra,id\nu2,x,2\n", "c": "currency\nmxn\n", "d": "id,user_id\n3,\n"}
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    rows = csv_files.read_typed_csv(spark, folder).select("id", "user_id", "currency").collect()
    found = sorted(map(tuple, rows), key=str)
    assert found == [(1, "u1", None), (2, "u2", None), (3, None, None), (None, None, "mxn")]


def test_seconds_without_an_observation(spark):
    """Made-up seconds with holes within an hour, over several hours, and a single row."""
    start = dt.datetime(2024, 5, 1, 10, 59, 50)
    at = {"a": [0, 1, 4, 9, 10, 7300, 7301], "b": [5]}
    rows = [(b, start + dt.timedelta(seconds=s), s) for b, seconds in at.items() for s in seconds]
    given = spark.createDataFrame(rows, "book string, second timestamp, snapshot_id long").select(
        "*", F.col("second").alias("orderbook_timestamp"), *[F.lit(1.0).alias(c) for c in ("bid", "ask", "spread")]
    )
    found = ops.fill_missing_seconds(given).select("book", "second", "snapshot_id", "filled").collect()
    expected = [
        (book, start + dt.timedelta(seconds=s), max(x for x in seconds if x <= s), s not in seconds)
        for book, seconds in at.items()
        for s in range(seconds[0], seconds[-1] + 1)
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_staged_users_include_those_without_id(spark, scratch_dir):
    source = sf_dir("sf0.01")
    day = "2024-03-02"
    staged = file_jobs.stage_raw_extracts(spark, source, day, scratch_dir)
    listed = read_table(spark, source, "accounts").where(F.col("extract_date") == day)
    assert listed.where("user_id is null").count() > 0
    assert staged.where("file = 'users'").first()["rows"] == listed.count()


def test_unparsed_lake_lines_are_set_aside(spark, scratch_dir):
    """One of these made-up lines is cut short."""
    name = "markets/btc_mxn/bid_ask_spread/20240407/22/bid_ask_spread-btc_mxn-20240407-22-part-1.csv"
    whole = '"2024-04-07T22:23:53+00:00","btc_mxn",10.0,11.0,9.09'
    rows = [(name, 1, "timestamp,book,bid,ask,spread"), (name, 2, whole), (name, 3, whole[:30])]
    source = os.path.join(scratch_dir, "landed")
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    lines.write.parquet(os.path.join(source, "lake_lines.parquet"))
    aside = os.path.join(scratch_dir, "rejects")
    kept = lake_jobs.read_spread_lake(spark, source, rejects_dir=aside)
    assert [r["line_no"] for r in kept.collect()] == [2]
    assert [(r["file_path"], r["line_no"]) for r in spark.read.parquet(aside).collect()] == [(name, 3)]


def test_every_snapshot_is_observed_or_set_aside(spark):
    source = sf_dir("odd")
    aside = market_jobs.lake_rejects_summary(spark, source).collect()
    landed = read_table(spark, source, "book_snapshots").select("snapshot_id").distinct().count()
    assert sum(r["snapshots"] for r in aside) + market_jobs.spread_observations(spark, source).count() == landed
    assert {r["reason"] for r in aside} <= {
        "malformed", "bad_time", "bad_sequence", "bad_level", "empty_side", "zero_ask"
    }
