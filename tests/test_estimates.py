"""Estimates against brute-force exact answers."""

import pytest
from pyspark.sql import functions as F
from playlake.operators import sketches
from playlake.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def spins(request, spark, data_root):
    return tables.spins(spark, f"{data_root}/{request.param}")


def _exact_reach(spins, keys):
    valid = spins.where((F.col("elapsed_seconds") > 30) & F.col("listener_id").isNotNull())
    return {tuple(r[:-1]): r[-1] for r in
            valid.groupBy(*keys).agg(F.count_distinct("listener_id")).collect()}


def test_artist_reach_within_five_percent(spins):
    exact = _exact_reach(spins, ["artist_id"])
    got = {(r["artist_id"],): r["listeners"] for r in sketches.approx_artist_reach(spins).collect()}
    assert set(got) == {(r["artist_id"],) for r in spins.select("artist_id").distinct().collect()}
    for key, est in got.items():
        true = exact.get(key, 0)
        if true < 20:
            assert est == true
        else:
            assert abs(est - true) <= 0.05 * true


def test_daily_listeners_within_two_percent(spins):
    exact = _exact_reach(spins, ["batch_day"])
    plays = {r[0]: r[1] for r in spins.groupBy("batch_day")
             .agg(F.count_if(F.col("elapsed_seconds") > 30)).collect()}
    for r in sketches.approx_daily_listeners(spins).collect():
        true = exact.get((r["batch_day"],), 0)
        assert abs(r["listeners"] - true) <= 0.02 * true
        assert r["plays"] == plays[r["batch_day"]]


def test_heavy_tracks(spins):
    valid = spins.where(F.col("elapsed_seconds") > 30)
    total = valid.count()
    counts = {r[0]: r[1] for r in valid.groupBy("track_id").count().collect()}
    got = {r["track_id"]: r["plays"] for r in sketches.heavy_tracks(spins).collect()}
    assert {t for t, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[t] >= 0.0009 * total and abs(c - counts[t]) <= 0.0001 * total for t, c in got.items())
