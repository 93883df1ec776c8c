"""Snapshot analyses on small made-up snapshots."""

import datetime as dt

from playlake.operators import snapshots as ops
from playlake.operators.core import dedupe_rows, valid_plays
from tests.helpers import listener, listeners_df, spin, spins_df

S1, S2, S3 = dt.date(2019, 2, 1), dt.date(2019, 2, 5), dt.date(2019, 2, 9)


def _lis(spark):
    return listeners_df(spark, [
        listener(1, day=S1), listener(1, day=S2), listener(1, day=S3),             # unchanged
        listener(2, day=S1), listener(2, zipcode=2, sub="Family", day=S2),         # changes, then leaves
        listener(3, day=S1), listener(3, day=S3),                                  # gap in S2
        listener(4, day=S2), listener(4, day=S2), listener(4, zipcode=9, day=S2),  # repeat + conflict
        listener(5, sub=None, day=S1), listener(5, sub="Premium", day=S2),
    ])


def test_changes(spark):
    got = {(r["listener_id"], r["snapshot_day"]): (r["change"], r["prev_day"], r["columns"])
           for r in ops.listener_changes(_lis(spark)).collect()}
    assert got == {
        (2, S2): ("changed", S1, ["subscription_type", "zipcode"]),
        (2, S3): ("left", S2, []),
        (3, S2): ("left", S1, []),
        (3, S3): ("joined", S2, []),
        (4, S2): ("joined", S1, []),
        (4, S3): ("left", S2, []),
        (5, S2): ("changed", S1, ["subscription_type"]),
        (5, S3): ("left", S2, []),
    }


def test_history_runs(spark):
    hist = ops.listener_history(_lis(spark))
    runs = sorted((r["listener_id"], r["zipcode"], r["valid_from"], r["valid_to"], r["is_current"])
                  for r in hist.collect() if r["listener_id"] in (1, 3, 4))
    assert runs == [(1, 10001, S1, None, True),
                    (3, 10001, S1, S2, False), (3, 10001, S3, None, True),
                    (4, 9, S2, S3, False), (4, 10001, S2, S3, False)]


def test_growth(spark):
    got = {r["snapshot_day"]: (r["rows"], r["listeners"], r["new"], r["returning"], r["gone"])
           for r in ops.snapshot_growth(_lis(spark)).collect()}
    assert got == {S1: (4, 4, 4, 0, 0), S2: (6, 4, 1, 0, 1), S3: (2, 2, 0, 1, 3)}


def test_transitions_need_one_clean_type(spark):
    got = sorted(tuple(r) for r in ops.subscription_transitions(_lis(spark)).collect())
    # Listener 5 starts with a null type and is left out.
    assert got == [(S1, S2, "Plus", "Family", 1)]


def test_snapshot_in_force_and_merge(spark):
    lis = _lis(spark)
    spins = spins_df(spark, [spin(listener=1, day=dt.date(2019, 1, 31)), spin(listener=1, day=S2),
                             spin(listener=2, day=dt.date(2019, 2, 7))])
    force = {r["batch_day"]: r["snapshot_day"] for r in ops.snapshot_in_force(spins, lis).collect()}
    assert force == {S2: S2, dt.date(2019, 2, 7): S2}
    current = spark.createDataFrame([], "listener_id bigint, age string, gender string, "
                                        "subscription_type string, country string, zipcode int, last_seen date")
    for day in (S1, S2, S3, S3):
        current = ops.merge_snapshot(current, lis.where(lis.snapshot_day == day))
    latest = {(r["listener_id"], r["zipcode"], r["last_seen"]) for r in current.collect()}
    assert latest == {(1, 10001, S3), (2, 2, S2), (3, 10001, S3), (4, 10001, S2), (4, 9, S2), (5, 10001, S2)}
    assert current.count() == 6
    assert valid_plays(spins).count() == dedupe_rows(spins).count()


def test_upsert_store_resumes_and_is_idempotent(spark, scratch):
    from playlake.plans import snapshots as jobs
    root = f"{scratch}/in"
    _lis(spark).where("snapshot_day < '2019-02-09'").write.parquet(f"{root}/listeners.parquet")
    first = jobs.upsert_listeners(spark, root, store=f"{scratch}/store")
    assert first.count() == 6
    again = jobs.upsert_listeners(spark, root, store=f"{scratch}/store")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    _lis(spark).where("snapshot_day = '2019-02-09'").write.mode("append").parquet(f"{root}/listeners.parquet")
    later = jobs.upsert_listeners(spark, root, store=f"{scratch}/store")
    assert {(r["listener_id"], r["last_seen"]) for r in later.collect()} == {
        (1, S3), (2, S2), (3, S3), (4, S2), (5, S2)}
    assert spark.read.parquet(f"{scratch}/store/applied").count() == 3
