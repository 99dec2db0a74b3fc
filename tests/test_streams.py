"""Streams over made-up snapshots that arrive late, again and between restarts."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline import schemas
from ledgerline.streaming import sessions, spreads
from tests.test_market_edges import RAW, body

DAY = dt.datetime(2024, 5, 6)


def snapshot(number, minute, bid="98", book="usd_mxn", sequence=None):
    """Received ten seconds after its own time; a bid of 98 for an ask of 100 raises three alerts."""
    at = DAY + dt.timedelta(minutes=minute)
    sequence = str(2**60 + number) if sequence is None else sequence
    reply = body([bid], ["100"], updated_at=at.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00"), sequence=sequence)
    return number, book, at + dt.timedelta(seconds=10), reply


# 90 days before the newest row, and the one that joins two sessions, come last
DELIVERIES = [
    [snapshot(1, 0), snapshot(2, 55), snapshot(3, 62.5), snapshot(4, 80), snapshot(4, 80)],
    [snapshot(5, 90), snapshot(6, 5, bid="100"), snapshot(7, 200, book="BTC_MXN"), snapshot(8, 1, sequence="x")],
    [snapshot(9, 90 * 1440), snapshot(2, 55), snapshot(7, 200, book="BTC_MXN")],
    [snapshot(10, 71.25), snapshot(11, -90 * 1440, bid="99.3"), snapshot(8, 1, sequence="x")],
]


def test_late_and_repeated_snapshots(spark, scratch_dir):
    """Nothing is lost or repeated, though each delivery is a stop and a restart."""
    folder = {n: os.path.join(scratch_dir, n) for n in ("landing", "lake", "rejects", "alerts", "sessions", "cp")}
    for rows in DELIVERIES:
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(folder["landing"])
        started = spreads.stream_spreads(
            spark, folder["landing"], folder["lake"], folder["rejects"], folder["cp"], available_now=True
        )
        for query in started:
            query.awaitTermination()
        spreads.stream_spread_alerts(
            spark, folder["landing"], folder["alerts"], os.path.join(folder["cp"], "alerts"), available_now=True
        ).awaitTermination()
        sessions.stream_alert_sessions(
            spark, folder["alerts"], folder["sessions"], os.path.join(folder["cp"], "sessions"), available_now=True
        ).awaitTermination()

    lake = spreads.read_sink(spark, folder["lake"], schemas.SPREAD_LAKE).collect()
    assert sorted(r.sequence - 2**60 for r in lake) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11]
    rejects = spreads.read_sink(spark, folder["rejects"]).collect()
    assert [(r.snapshot_id, r.reject_reason) for r in rejects] == [(8, "bad_sequence")]

    minutes = {"usd_mxn": [(0, 0, 1), (55, 80, 4), (90, 90, 1), (90 * 1440, 90 * 1440, 1)], "btc_mxn": [(200, 200, 1)]}
    expected = {
        (book, limit, DAY + dt.timedelta(minutes=start), DAY + dt.timedelta(minutes=end), alerts, 2.0)
        for book, found in minutes.items()
        for start, end, alerts in found
        for limit in (0.1, 0.5, 1.0)
    }
    old = DAY - dt.timedelta(days=90)
    found = {tuple(r) for r in sessions.read_sessions(spark, folder["sessions"]).collect()}
    slight = {row for row in found if row[2] == old}
    assert {row[1:5] for row in slight} == {(0.1, old, old, 1), (0.5, old, old, 1)}
    assert found - slight == expected


def test_pieces_join_in_any_order():
    pieces = [(30, 30, 1, 1.0), (0, 9, 2, 3.0), (20, 20, 1, 2.0), (20, 20, 1, 5.0)]
    assert sessions.join_pieces(pieces, 11) == [(0, 9, 2, 3.0), (20, 30, 3, 5.0)]
    assert sessions.join_pieces(pieces, 12) == [(0, 30, 5, 5.0)]
    assert sessions.join_pieces([], 12) == []


def test_capture_parses_each_body_once(spark, scratch_dir, capsys):
    """The lake and the rejects each have one step that parses the JSON text."""
    folder = {n: os.path.join(scratch_dir, n) for n in ("landing", "lake", "rejects", "cp")}
    rows = [snapshot(1, 0), snapshot(2, 1, sequence="x"), snapshot(3, 2, bid="none")]
    spark.createDataFrame(rows, RAW).write.parquet(folder["landing"])
    for query in spreads.stream_spreads(
        spark, folder["landing"], folder["lake"], folder["rejects"], folder["cp"], available_now=True
    ):
        query.awaitTermination()
        capsys.readouterr()
        query.explain()
        assert capsys.readouterr().out.count("from_json(") == 1
    rejects = spreads.read_sink(spark, folder["rejects"]).collect()
    assert {(r.snapshot_id, r.reject_reason) for r in rejects} == {(2, "bad_sequence"), (3, "bad_level")}


def test_windows_keep_no_ids(spark, scratch_dir, capsys):
    """Copies count once, in one delivery or two, by the state of their window alone."""
    landing = os.path.join(scratch_dir, "landing")
    rows = [snapshot(1, 0), snapshot(2, 1), snapshot(2, 1), snapshot(3, 1), snapshot(4, 2, sequence="x")]
    found = {}
    for delivery in (rows, [snapshot(2, 1), snapshot(5, 9)], [snapshot(6, 90)]):
        spark.createDataFrame(delivery, RAW).coalesce(1).write.mode("append").parquet(landing)
        for start in (spreads.stream_ten_minute_batches, spreads.stream_one_observation_per_second):
            out = os.path.join(scratch_dir, start.__name__)
            query = start(spark, landing, out, out + "-checkpoint", available_now=True)
            query.awaitTermination()
            capsys.readouterr()
            query.explain()
            assert "Deduplicate" not in capsys.readouterr().out
            found[start] = spreads.read_sink(spark, out).collect()
    [window] = found[spreads.stream_ten_minute_batches]
    assert window.observations == 4
    assert [i.sequence - 2**60 for i in window["items"]] == [1, 2, 3, 5]
    seconds = found[spreads.stream_one_observation_per_second]
    assert sorted(r.snapshot_id for r in seconds) == [1, 3, 5]


def test_alerts_remember_only_what_raises_them(spark, scratch_dir):
    """Of two hours, the one without an alert leaves no state."""
    landing, alerts = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "alerts")
    rows = [snapshot(1, 0, bid="100"), snapshot(2, 65), snapshot(2, 65), snapshot(3, 66, bid="99.3")]
    spark.createDataFrame(rows, RAW).write.parquet(landing)
    query = spreads.stream_spread_alerts(spark, landing, alerts, alerts + "-checkpoint", available_now=True)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    found = sorted((r.snapshot_id, r.threshold) for r in spreads.read_sink(spark, alerts).collect())
    assert found == [(2, 0.1), (2, 0.5), (2, 1.0), (3, 0.1), (3, 0.5)]
