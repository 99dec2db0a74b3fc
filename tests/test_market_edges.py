"""Hand-built snapshot rows covering the decoder's and spread rules' edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from ledgerline.operators import market as M
from ledgerline.operators.depth import effective_spreads
from ledgerline.sources.order_books import read_order_books

RAW = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("book", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def levels(side):
    return [{"book": "usd_mxn", "price": p, "amount": "1.0"} for p in side]


def body(bids, asks, updated_at="2024-05-06T12:00:00+00:00", sequence="100", success=True):
    """A made-up exchange reply for the test."""
    return json.dumps(
        {
            "success": success,
            "payload": {
                "updated_at": updated_at,
                "sequence": sequence,
                "bids": levels(bids),
                "asks": levels(asks),
            },
        }
    )


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, book, T0 + dt.timedelta(seconds=i), b) for i, book, b in rows], RAW
    )


def test_reject_reasons_and_decoding(spark):
    rows = [
        (1, " USD_MXN ", body(["9.5", "17.2"], ["17.21"])),
        (2, "usd_mxn", body(["17.2"], ["17.21"], updated_at="2024-05-06 12:00:00")),
        (3, "usd_mxn", body(["17.2"], ["17.21"], sequence="12.5")),
        (4, "usd_mxn", body(["n/a"], ["17.21"])),
        (5, "usd_mxn", '{"success":true,"payload":{"updated_at":"2024-05-06T1'),
        (6, "usd_mxn", '{"success":false,"error":{"code":"0201"}}'),
        (7, "usd_mxn", body([], ["17.21"], updated_at="2024-05-06T06:00:00.250-06:00")),
        (8, "usd_mxn", body(["1.72e1"], ["1721e-2"], sequence="7")),
    ]
    df = read_order_books(frame(spark, rows + [rows[0]]))
    got = {r["snapshot_id"]: r for r in df.collect()}
    assert len(got) == 8
    assert got[1]["book"] == "usd_mxn" and got[1]["reject_reason"] is None
    assert [lv["price"] for lv in got[1]["bids"]] == [9.5, 17.2]
    assert got[2]["reject_reason"] == "bad_time"
    assert got[3]["reject_reason"] == "bad_sequence"
    assert got[4]["reject_reason"] == "bad_level"
    assert got[5]["reject_reason"] == "malformed"
    assert got[6]["reject_reason"] == "malformed"
    assert got[7]["reject_reason"] is None and got[7]["bids"] == []
    assert got[7]["updated_at"] == dt.datetime(2024, 5, 6, 12, 0, 0, 250000)
    assert got[8]["sequence"] == 7 and got[8]["bids"][0]["price"] == 17.2
    assert got[5]["updated_at"] is None and got[5]["bids"] is None


def test_sequence_as_json_number(spark):
    raw = body(["17.2"], ["17.21"]).replace('"sequence": "100"', '"sequence": 100')
    got = read_order_books(frame(spark, [(1, "usd_mxn", raw)])).first()
    assert got["reject_reason"] is None and got["sequence"] == 100


def test_spread_rules(spark):
    rows = [
        (1, "usd_mxn", body(["9.5", "17.2"], ["17.3", "17.21"])),
        (2, "btc_mxn", body(["790333.41"], ["790961.89"])),
        (3, "usd_mxn", body(["17.3"], ["17.2"])),
        (4, "usd_mxn", body(["17.2"], ["0"])),
        (5, "usd_mxn", body([], ["17.2"])),
        (6, "usd_mxn", body(["17.2"], [])),
    ]
    obs = {r["snapshot_id"]: r for r in M.spread_observations(frame(spark, rows)).collect()}
    assert set(obs) == {1, 2, 3}
    assert obs[1]["bid"] == 17.2 and obs[1]["ask"] == 17.21
    assert obs[1]["spread"] == pytest.approx(0.05810575246950356, abs=0)
    assert round(obs[2]["spread"], 3) == 0.079
    assert obs[3]["spread"] < 0


def test_alerts_are_strict_and_per_threshold(spark):
    # ask 100, bid 99.5 gives exactly 0.5: equal does not alert.
    rows = [
        (1, "usd_mxn", body(["99.5"], ["100"])),
        (2, "usd_mxn", body(["98"], ["100"])),
        (3, "usd_mxn", body(["99.95"], ["100"])),
    ]
    alerts = M.spread_alerts(M.spread_observations(frame(spark, rows)))
    got = sorted((r["snapshot_id"], r["threshold"]) for r in alerts.collect())
    assert got == [(1, 0.1), (2, 0.1), (2, 0.5), (2, 1.0)]


def test_sort_levels_is_stable_descending_on_both_sides(spark):
    rows = [(1, "usd_mxn", body(["9.5", "17.2", "9.5"], ["17.3", "17.21", "17.3"]))]
    ranked = M.sort_order_levels(frame(spark, rows)).collect()
    by_side = {}
    for r in ranked:
        by_side.setdefault(r["side"], {})[r["position"]] = r["rank"]
    assert by_side["bid"] == {1: 1, 0: 2, 2: 3}
    assert by_side["ask"] == {0: 1, 2: 2, 1: 3}


def test_batches_episodes_and_rolling_mean_against_brute_force(spark):
    rows = []
    spreads = []
    for i in range(1, 40):
        bid = "99.95" if (i // 5) % 2 == 0 else "98"
        seconds = i * 7 if i != 20 else 19 * 7
        ts = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        rows.append((i, "usd_mxn", body([bid], ["100"], updated_at=ts, sequence=str(i))))
        spreads.append(((T0 + dt.timedelta(seconds=seconds)), i, (100 - float(bid)) * 100 / 100))
    obs = M.spread_observations(frame(spark, rows))
    batches = {r["snapshot_id"]: (r["row_number"], r["batch"]) for r in M.observation_batches(obs, 10).collect()}
    order = sorted(spreads)
    for n, (_, sid, _) in enumerate(order, start=1):
        assert batches[sid] == (n, (n - 1) // 10)
    rolling = {r["snapshot_id"]: r for r in M.rolling_spread_mean(obs, 60, bucket_seconds=120).collect()}
    for ts, sid, _ in order:
        window = [s for t, _, s in order if ts - dt.timedelta(seconds=60) < t <= ts]
        assert rolling[sid]["window_observations"] == len(window)
        assert rolling[sid]["mean_spread_60s"] == pytest.approx(sum(window) / len(window))
    episodes = M.alert_episodes(obs, [1.0]).collect()
    runs, current = [], []
    for _, sid, s in order:
        if s > 1.0:
            current.append(sid)
        elif current:
            runs.append(current)
            current = []
    if current:
        runs.append(current)
    assert sorted((r["first_snapshot_id"], r["observations"]) for r in episodes) == sorted(
        (run[0], len(run)) for run in runs
    )


def test_prices_of_order_sizes(spark):
    """Amounts that just suffice do so, levels without any offer nothing, and order doesn't matter."""
    reply = json.loads(body(["9", "10", "8"], ["13", "11", "12", "1"]))
    for side, amounts in (("bids", ["0.2", "0.1", "0.7"]), ("asks", ["1e3", "0.5", "0.5", "0"])):
        for level, amount in zip(reply["payload"][side], amounts):
            level["amount"] = amount
    found = effective_spreads(frame(spark, [(1, "usd_mxn", json.dumps(reply))] * 2), [2, 1, 1.0, 0.1])
    prices = {r["size"]: (r["buy_price"], r["sell_price"], r["effective_spread"]) for r in found.collect()}
    assert found.count() == 3
    assert prices[0.1] == (11.0, 10.0, 100 / 11)
    assert prices[1.0] == pytest.approx((11.5, 8.4, 310 / 11.5))
    assert prices[2.0] == (12.25, None, None)
