"""Day ingest, snapshot refresh, delivery runs and their reruns."""

import datetime as dt
import os
import re

import pytest

from playlake.operators import quality
from playlake.operators.quality import FailedValidationError
from playlake.plans import delivery, snapshots
from playlake.sources.tables import scan_days
from tests.helpers import D, listener, listeners_df, spin, spins_df, ts

D9 = dt.date(2019, 2, 9)


def test_ingest_reload_replaces_only_its_day(spark, scratch):
    df = spins_df(spark, [spin(listener=1), spin(listener=1), spin(listener=2, day=D9),
                          spin(listener=3, day=D9, t=ts(1, day=dt.date(2019, 1, 1)))])
    target = f"{scratch}/landed"
    for day in (D, D9, D, dt.date(2019, 2, 10)):
        delivery.ingest_day(df, target, day)
    landed = delivery.read_landed(spark, target)
    counts = {r["batch_day"]: r["count"] for r in landed.groupBy("batch_day").count().collect()}
    assert counts == {D: 2, D9: 2}


def test_scan_days_prunes_and_tolerates_gaps(spark, scratch):
    df = spins_df(spark, [spin(day=dt.date(2019, 2, d)) for d in (6, 7, 9, 12)])
    df.write.partitionBy("batch_day").parquet(f"{scratch}/t")
    out = scan_days(spark, f"{scratch}/t", "2019-02-07", "2019-02-11")
    assert sorted(str(r["batch_day"]) for r in out.collect()) == ["2019-02-07", "2019-02-09"]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_day#\d+ >= 2019-02-07", plan)


def test_day_coverage_reports_missing_days(spark):
    from playlake.operators.activity import calendar
    df = spins_df(spark, [spin(day=D), spin(day=D, t=ts(23, day=dt.date(2019, 2, 7)))])
    out = {r["day"]: (r["n_rows"], r["available"], r["late_rows"])
           for r in quality.day_coverage(df, calendar(spark, "2019-02-07", "2019-02-09")).collect()}
    assert out == {dt.date(2019, 2, 7): (0, False, 0), D: (2, True, 1), D9: (0, False, 0)}


def test_refresh_ignores_repeat_and_redoes_partial(spark, scratch):
    lis = listeners_df(spark, [listener(1, day=dt.date(2019, 2, 1)), listener(2, day=dt.date(2019, 2, 5)),
                               listener(3, day=dt.date(2019, 2, 5))])
    store = f"{scratch}/store"
    # A leftover, uncommitted folder for the second day must be rewritten.
    os.makedirs(f"{store}/snapshots/snapshot_day=2019-02-05")
    applied = set()
    assert snapshots.refresh_dimension(lis, store, "2019-02-01", applied)
    assert snapshots.refresh_dimension(lis, store, "2019-02-05", applied)
    assert not snapshots.refresh_dimension(lis, store, "2019-02-01", applied)
    cur = snapshots.current_listeners(spark, store)
    assert sorted(r["listener_id"] for r in cur.collect()) == [2, 3]
    assert not snapshots.refresh_dimension(lis, store, "2019-02-05")


def test_undelivered_needs_both_outputs(spark):
    facts = spins_df(spark, [spin(day=D), spin(day=D9), spin(day=dt.date(2019, 2, 10))])
    log = spark.createDataFrame(
        [(D, "dataset", 1, dt.datetime(2019, 2, 9)), (D, "counts_by_zip_sub", 1, dt.datetime(2019, 2, 9)),
         (D, "dataset", 1, dt.datetime(2019, 2, 9)), (D9, "dataset", 1, dt.datetime(2019, 2, 10))],
        "day date, output string, n_rows long, written_at timestamp")
    left = quality.undelivered_rows(facts, log)
    assert sorted(str(r["batch_day"]) for r in left.collect()) == ["2019-02-09", "2019-02-10"]
    days = {r["day"]: r["logged"] for r in quality.undelivered_days(facts, log).collect()}
    assert days == {D9: ["dataset"], dt.date(2019, 2, 10): []}


def _tables(spark, scratch, n_rows):
    root = f"{scratch}/in"
    spins_df(spark, [spin(listener=1, t=ts(1, i % 60, 0), track=i) for i in range(n_rows)]) \
        .write.parquet(f"{root}/spins.parquet")
    listeners_df(spark, [listener(1)]).write.parquet(f"{root}/listeners.parquet")
    spark.createDataFrame([], "day date, output string, n_rows long, written_at timestamp") \
        .write.parquet(f"{root}/deliveries.parquet")
    return root


def test_daily_delivery_gate_writes_nothing(spark, scratch):
    root = _tables(spark, scratch, 5)
    out = f"{scratch}/out"
    with pytest.raises(FailedValidationError):
        delivery.daily_delivery(spark, root, D, min_rows=6, out_root=out)
    assert not os.path.exists(f"{out}/2019/02/08")
    report = delivery.daily_delivery(spark, root, D, min_rows=5, out_root=out)
    assert [tuple(r) for r in report.collect()] == [(10001, "Plus", 5)]
    assert os.path.exists(f"{out}/2019/02/08/dataset") and os.path.exists(f"{out}/2019/02/08/counts_by_zip_sub")
    log = spark.read.parquet(f"{out}/_delivery_log").collect()
    assert sorted((r["output"], r["n_rows"]) for r in log) == [("counts_by_zip_sub", 1), ("dataset", 5)]
    # A rerun skips the delivered day and logs nothing more.
    delivery.daily_delivery(spark, root, D, min_rows=5, out_root=out)
    assert spark.read.parquet(f"{out}/_delivery_log").count() == 2


def test_retry_after_half_delivery_completes(spark, scratch):
    root = _tables(spark, scratch, 5)
    out = f"{scratch}/out"
    # Simulate a stop after the dataset file: the folder exists, nothing is logged.
    os.makedirs(f"{out}/2019/02/08/dataset")
    res = delivery.delivery_backfill(spark, root, "2019-02-07", "2019-02-08", min_rows=1, out_root=out)
    got = {r["day"]: (r["status"], r["dataset_rows"], r["report_rows"]) for r in res.collect()}
    assert got == {dt.date(2019, 2, 7): ("missing", None, None), D: ("delivered", 5, 1)}
    again = delivery.delivery_backfill(spark, root, "2019-02-07", "2019-02-08", min_rows=1, out_root=out)
    assert {r["day"]: r["status"] for r in again.collect()}[D] == "skipped"


def test_backfill_resumes_after_a_failed_day(spark, scratch, monkeypatch):
    root = f"{scratch}/in"
    rows = [spin(listener=1, t=ts(1, i % 60, 0, day=d), track=i, day=d)
            for d in (D, D9, dt.date(2019, 2, 10)) for i in range(3)]
    spins_df(spark, rows).write.parquet(f"{root}/spins.parquet")
    listeners_df(spark, [listener(1)]).write.parquet(f"{root}/listeners.parquet")
    spark.createDataFrame([], "day date, output string, n_rows long, written_at timestamp") \
        .write.parquet(f"{root}/deliveries.parquet")
    out = f"{scratch}/out"
    real = delivery.deliver_one

    def stop_on_ninth(day_rows, out_root, day):
        if day == D9:
            raise OSError("stopped")
        return real(day_rows, out_root, day)

    monkeypatch.setattr(delivery, "deliver_one", stop_on_ninth)
    with pytest.raises(RuntimeError):
        delivery.delivery_backfill(spark, root, "2019-02-08", "2019-02-10", min_rows=1, out_root=out)
    logged = {(r["day"], r["output"]) for r in spark.read.parquet(f"{out}/_delivery_log").collect()}
    assert {d for d, _ in logged} == {D, dt.date(2019, 2, 10)}
    monkeypatch.setattr(delivery, "deliver_one", real)
    res = delivery.delivery_backfill(spark, root, "2019-02-08", "2019-02-10", min_rows=1, out_root=out)
    assert {r["day"]: r["status"] for r in res.collect()} == {
        D: "skipped", D9: "delivered", dt.date(2019, 2, 10): "skipped"}
    log = spark.read.parquet(f"{out}/_delivery_log").collect()
    assert len(log) == 6 and len({(r["day"], r["output"]) for r in log}) == 6


def test_quarantine_split_is_a_partition_of_the_input(spark, scratch):
    from playlake.plans import quality as jobs
    root = f"{scratch}/in"
    rows = [spin(listener=None, secs=None), spin(listener=1, secs=None), spin(listener=1, secs=-1),
            spin(listener=1, secs=0), spin(listener=1, secs=40), spin(listener=1, secs=40)]
    spins_df(spark, rows).write.parquet(f"{root}/spins.parquet")
    kept = jobs.quarantine_spins(spark, root, quarantine_path=f"{scratch}/q")
    quarantined = spark.read.parquet(f"{scratch}/q")
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["negative_duration", "null_duration", "null_listener"]
    cols = kept.columns
    both = kept.unionByName(quarantined.select(*cols))
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, spins_df(spark, rows).collect()), key=repr)


def test_converters_set_rejected_lines_apart(spark, scratch):
    from playlake.plans import landing
    root = f"{scratch}/in"
    # Made-up landed lines: a header, one good line, one with a stray tab.
    spark.createDataFrame([
        ("landing/spins-2019-02-08.tsv", 1, "h1\th2\th3\th4\th5\th6\th7\th8"),
        ("landing/spins-2019-02-08.tsv", 2, "1\tA\t2\tT\t2019-02-08 1:2:3\t40\tAlbum\t5"),
        ("landing/spins-2019-02-08.tsv", 3, "1\tA\t2\tT\tx\t2019-02-08 1:2:3\t40\tAlbum\t5"),
    ], "file string, line_no long, line string").write.parquet(f"{root}/tsv_lines.parquet")
    stored = landing.tsv_to_parquet_spins(spark, root, out=f"{scratch}/out")
    assert [r["line_no"] for r in stored.collect()] == [2]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert [(r["line_no"], r["text"].count("\t")) for r in rejected] == [(3, 8)]


def test_read_delivered_reports_over_a_range(spark, scratch):
    root = f"{scratch}/in"
    rows = [spin(listener=1, t=ts(1, i, 0, day=d), track=i, day=d) for d in (D, dt.date(2019, 2, 10))
            for i in range(2)] + [spin(listener=2, t=ts(2, day=D), day=D)]
    spins_df(spark, rows).write.parquet(f"{root}/spins.parquet")
    listeners_df(spark, [listener(1), listener(2, zipcode=None, sub=" Family")]) \
        .write.parquet(f"{root}/listeners.parquet")
    spark.createDataFrame([], "day date, output string, n_rows long, written_at timestamp") \
        .write.parquet(f"{root}/deliveries.parquet")
    out = f"{scratch}/out"
    delivery.delivery_backfill(spark, root, "2019-02-08", "2019-02-10", min_rows=1, out_root=out)
    got = sorted(map(tuple, delivery.read_delivered_reports(spark, out, "2019-02-07", "2019-02-11").collect()),
                 key=repr)
    assert got == sorted([(D, None, " Family", 1), (D, 10001, "Plus", 2), (dt.date(2019, 2, 10), 10001, "Plus", 2)],
                         key=repr)
    lines = delivery.read_delivered(spark, out, "2019-02-08", "2019-02-08", delivery.DATASET_OUTPUT)
    assert lines.count() == 3 and all(r["line"].count("\t") == 12 for r in lines.collect())
