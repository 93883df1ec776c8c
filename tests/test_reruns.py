"""Jobs that run again on kept output: withdrawn, empty, missing and late days."""

import datetime as dt
import os
import shutil
import re

import pytest

from playlake.operators import activity
from playlake.operators.quality import FailedValidationError
from playlake.plans import delivery, landing, partners, privacy, quality, snapshots
from playlake.sources import tables
from tests.helpers import D, as_set, listener, listeners_df, spin, spins_df, ts

D9, D10 = dt.date(2019, 2, 9), dt.date(2019, 2, 10)


def save(spark, root, spins, listeners=None, deliveries=()):
    spins_df(spark, spins).write.mode("overwrite").parquet(f"{root}/spins.parquet")
    listeners_df(spark, [listener()] if listeners is None else listeners).write.mode("overwrite").parquet(f"{root}/listeners.parquet")
    spark.createDataFrame(list(deliveries), delivery.LOG_SCHEMA).write.mode("overwrite").parquet(f"{root}/deliveries.parquet")


def test_withdrawn_batch_is_not_delivered(spark, scratch):
    out = f"{scratch}/out"
    save(spark, scratch, [spin(track=i) for i in range(5)] + [spin(day=D9)])
    with pytest.raises(FailedValidationError):
        delivery.daily_delivery(spark, scratch, D, min_rows=6, out_root=out)
    assert not os.path.exists(out)
    save(spark, scratch, [spin(day=D9)])
    rows = delivery.delivery_backfill(spark, scratch, D, D, min_rows=1, out_root=out).collect()
    assert [r["status"] for r in rows] == ["missing"] and not os.path.exists(out)
    with pytest.raises(FailedValidationError):
        delivery.daily_delivery(spark, scratch, D, min_rows=1, out_root=out)


def test_reloaded_day_may_be_empty(spark, scratch):
    target = f"{scratch}/landed"
    delivery.ingest_day(spins_df(spark, [spin(), spin(day=D9)]), target, D)
    delivery.ingest_day(spins_df(spark, [spin(day=D9)]), target, D)
    assert delivery.read_landed(spark, target).count() == 0
    delivery.ingest_day(spins_df(spark, []), f"{scratch}/new", D10)
    assert delivery.read_landed(spark, f"{scratch}/new").count() == 0


def test_late_snapshot_reaches_a_kept_store(spark, scratch):
    store, later = f"{scratch}/store", [listener(1, 2, day=D10), listener(2, 2, day=D10)]
    save(spark, scratch, [spin()], later)
    snapshots.upsert_listeners(spark, scratch, store)
    save(spark, scratch, [spin()], later + [listener(1, 1, day=D9), listener(3, 1, day=D9)])
    got = {r["listener_id"]: (r["zipcode"], r["last_seen"]) for r in snapshots.upsert_listeners(spark, scratch, store).collect()}
    assert got == {1: (2, D10), 2: (2, D10), 3: (1, D9)}


@pytest.mark.parametrize("job", [
    lambda spins: activity.weekly_active_listeners(spins, D9, D10),
    lambda spins: quality.ops.day_coverage(tables.between_days(spins, D9, D10), spins.limit(1).select(spins.batch_day.alias("day")))])
def test_only_wanted_days_are_scanned(spark, small, job):
    plan = job(tables.spins(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"DataFilters: \[[^\]]*batch_day#\d+ >= 2019-02-0\d", plan)


def test_day_range_lands_only_its_days(spark, small, monkeypatch, scratch):
    monkeypatch.setattr(delivery, "work_dir", lambda *_: f"{scratch}/t")
    delivery.scan_day_range(spark, small, D, D9).count()
    assert sorted(f for f in os.listdir(f"{scratch}/t") if "=" in f) == [f"batch_day={D}", f"batch_day={D9}"]


def test_erasure_is_complete_and_repeatable(spark, scratch):
    store = f"{scratch}/store"
    save(spark, scratch, [spin(1), spin(2), spin(None), spin(2, day=D9), spin(3, day=D10)],
         [listener(1, day=D9), listener(2, day=D), listener(3, day=D9)])
    for _ in range(2):
        left = privacy.erase_listeners(spark, scratch, store=store)
        assert as_set(left) == as_set(spins_df(spark, [spin(1), spin(None), spin(3, day=D10)]))
    for d, _, names in os.walk(store):
        for f in names:
            if f.endswith(".parquet"):
                assert spark.read.parquet(f"{d}/{f}").where("listener_id = 2").count() == 0


def test_stopped_erasure_goes_on(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    save(spark, scratch, [spin(1), spin(2), spin(None)], [listener(1, day=D9), listener(2, day=D)])
    write, calls = privacy.write_parquet, []

    def stop_in_replace(df, path, **options):
        calls.append(path)
        if calls.count(f"{store}/spins") == 2:
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(privacy, "write_parquet", stop_in_replace)
    with pytest.raises(RuntimeError):
        privacy.erase_listeners(spark, scratch, store=store)
    monkeypatch.setattr(privacy, "write_parquet", write)
    assert as_set(privacy.erase_listeners(spark, scratch, store=store)) == as_set(spins_df(spark, [spin(1), spin(None)]))


@pytest.mark.parametrize("emptied", [False, True])
def test_day_landed_again_after_a_stopped_erasure(spark, scratch, monkeypatch, emptied):
    """Also if the stopped run had already emptied the other day."""
    store = f"{scratch}/store"
    save(spark, scratch, [spin(1), spin(2), spin(1, day=D9), spin(2, day=D9)], [listener(1, day=D9), listener(2, day=D)])
    write, calls = privacy.write_parquet, []

    def stop_in_replace(df, path, **options):
        calls.append(path)
        if calls.count(f"{store}/spins") == 2:
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(privacy, "write_parquet", stop_in_replace)
    with pytest.raises(RuntimeError):
        privacy.erase_listeners(spark, scratch, store=store)
    monkeypatch.setattr(privacy, "write_parquet", write)
    if emptied:
        shutil.rmtree(f"{store}/spins/batch_day={D9}")
    again = [spin(1), spin(2), spin(4), spin(5)]
    write(spins_df(spark, again), f"{store}/spins", mode="overwrite", partition_by=("batch_day",))
    left = privacy.erase_listeners(spark, scratch, store=store)
    assert as_set(left) == as_set(spins_df(spark, [spin(1), spin(4), spin(5), spin(1, day=D9)]))


def test_folder_of_tsv_files(spark, scratch):
    """Made-up landed files with a short line, quotes and carriage returns."""
    os.makedirs(f"{scratch}/in/a")
    head = "fake_artist_id\tartist_name\tfake_track_id\ttrack_title\tdate_time\telapsed_seconds\tplay_source\tfake_listener_id"
    lines = [head, '1\t "Art"\t10\t\t2019-02-08 6:5:7\t100\tStation\t1\r', "too\tshort", '1\ta\t2\tb\tc\td\te\t3\tlong',
             "x\tartist\t10\tsong\tn/a\t\tStation \t"]
    with open(f"{scratch}/in/a/spins-2019-02-08.tsv", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{scratch}/in/listeners.tsv", "w") as f:
        f.write("id\tage\tgender\tsubscription_type\tcountry\tzip\n7\t18-25\tF\tPlus\tUS\t02134\n")
    got = landing.tsv_folder_to_parquet(spark, f"{scratch}/in", f"{scratch}/out")
    first = (D, 1, ' "Art"', 10, "", ts(6, 5, 7), 100, "Station", 1)
    assert as_set(got) == as_set(spins_df(spark, [first, (D, None, "artist", 10, "song", None, None, "Station ", None)]))
    assert spark.read.parquet(f"{scratch}/out/rejected/spins").count() == 2
    assert [r["zipcode"] for r in spark.read.parquet(f"{scratch}/out/listeners").collect()] == [2134]


def test_partners_get_their_own_plays_only(spark, scratch):
    """Made-up log lines: one partner, two partners, none."""
    save(spark, scratch, [spin(name=" Ann ", title="One"), spin(name="ann", title="one"), spin(title="Two"), spin(title="None")])
    log = [(1, "1", "ANN", "u", "1", "one ", "u", "i", "c", "p1"), (2, "1", "ann", "u", "1", "One", "u", "i", "c", None),
           (3, "1", "artist", "u", "2", "two", "u", "i", "c", "p1"), (4, "1", "artist", "u", "2", "two", "u", "i", "c", "p2")]
    names = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in tables.TRACK_LOG_COLUMNS)
    spark.createDataFrame(log, names).write.parquet(f"{scratch}/track_log.parquet")
    report = partners.partner_delivery(spark, scratch, f"{scratch}/out")
    assert sorted((r["partner_id"] or "", r["spins"]) for r in report.collect()) == [("", 2), ("p1", 2)]
    assert [f for f in os.listdir(f"{scratch}/out/dataset") if "=" in f] == ["partner_id=p1"]
    assert spark.read.parquet(f"{scratch}/out/without_partner/dataset").count() == 2
