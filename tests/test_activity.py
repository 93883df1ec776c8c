"""Sessions, rankings and windows over plays."""

import datetime as dt

from pyspark.sql import functions as F

from playlake.operators import activity
from playlake.operators.ranking import top_n_per_group
from tests.helpers import D, spin, spins_df, ts


def test_session_gap_boundaries(spark):
    rows = [spin(listener=1, t=ts(10, 0, 0)), spin(listener=1, t=ts(10, 30, 0), track=2),  # exactly 1800 s
            spin(listener=1, t=ts(11, 0, 1), track=3),                                   # 1801 s: new session
            spin(listener=1, t=ts(11, 0, 1), track=4, secs=None),                        # same instant
            spin(listener=1, t=ts(11, 0, 1), track=4, secs=None),                        # exact repeat
            spin(listener=None, t=ts(11, 0, 0))]
    out = sorted(tuple(r) for r in activity.listening_sessions(spins_df(spark, rows)).collect())
    assert [(r[1].hour, r[1].minute, r[2].hour, r[2].minute, r[3], r[4], r[5]) for r in out] == [
        (10, 0, 10, 30, 2, 2, 200), (11, 0, 11, 0, 2, 2, 100)]


def test_long_session_spans_many_buckets(spark):
    # One play every 20 minutes for 10 hours is one session.
    rows = [spin(listener=5, t=ts(0) + dt.timedelta(minutes=20 * i), track=i) for i in range(31)]
    rows.append(spin(listener=5, t=ts(20)))
    out = activity.listening_sessions(spins_df(spark, rows).repartition(7)).orderBy("session_start").collect()
    assert [(r["plays"], r["tracks"]) for r in out] == [(31, 31), (1, 1)]


def test_top_n_ties_and_spread(spark):
    df = spark.createDataFrame([(1, t, c) for t, c in [(5, 3), (4, 3), (9, 1), (2, 7), (3, 1)]]
                               + [(2, 1, 1)], "g int, item int, n int")
    out = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], 3, "item", buckets=4)
    got = sorted((r["g"], r["rank"], r["item"]) for r in out.collect())
    assert got == [(1, 1, 2), (1, 2, 4), (1, 3, 5), (2, 1, 1)]


def test_weekly_window_counts_distinct_rows(spark):
    rows = [spin(listener=1, day=D), spin(listener=1, day=D), spin(listener=2, day=D - dt.timedelta(days=6)),
            spin(listener=3, day=D - dt.timedelta(days=7)), spin(listener=4, day=D, secs=30)]
    out = activity.weekly_active_listeners(spins_df(spark, rows), D, D).collect()
    assert [(r["day"], r["active"], r["plays"]) for r in out] == [(D, 2, 2)]


def test_hot_listener_threshold_is_inclusive(spark):
    rows = [spin(listener=1, track=0)] + [spin(listener=None, track=i) for i in range(1, 100)]
    out = activity.hot_listeners(spins_df(spark, rows)).collect()
    assert [(r["listener_id"], r["plays"], r["share"]) for r in out] == [(1, 1, 0.01)]
