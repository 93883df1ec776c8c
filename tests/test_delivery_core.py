"""Core delivery semantics: filter, join, de-duplication, gate, report order."""

import pytest

from playlake.operators import core
from playlake.operators.quality import FailedValidationError, check_join, require_min_rows
from tests.helpers import listener, listeners_df, rows, spin, spins_df, ts


def test_duration_boundaries(spark):
    df = spins_df(spark, [spin(secs=s) for s in (29, 30, 31, None, -1, 7200)])
    kept = sorted(r["elapsed_seconds"] for r in core.filter_min_duration(df).collect())
    assert kept == [31, 7200]


def test_gate_passes_and_fails():
    assert require_min_rows(11, 10) == 11
    assert require_min_rows(10, 10) == 10
    assert require_min_rows(0, 0) == 0
    with pytest.raises(FailedValidationError) as err:
        require_min_rows(1, 10)
    assert err.value.n_rows == 1 and err.value.minimum == 10
    assert "1 rows" in str(err.value)


def test_join_drops_unknown_and_null_listeners(spark):
    spins = spins_df(spark, [spin(listener=1), spin(listener=99), spin(listener=None)])
    lis = listeners_df(spark, [listener(1)])
    joined = core.enrich(spins, core.snapshot_rows(lis))
    assert [r["listener_id"] for r in joined.collect()] == [1]
    assert joined.columns[0] == "listener_id"
    check = check_join(spins, lis).first()
    assert (check["total"], check["matched"], check["orphaned"], check["null_key"]) == (3, 1, 2, 1)


def test_dataset_collapses_repeats_but_multiplies_conflicts(spark):
    spins = spins_df(spark, [spin(listener=1), spin(listener=1), spin(listener=2),
                             spin(listener=1, t=ts(13))])
    lis = listeners_df(spark, [listener(1), listener(1), listener(2, zipcode=1),
                               listener(2, zipcode=2)])
    out = core.enriched_dataset(spins, lis)
    per_listener = {r["listener_id"]: r["count"] for r in out.groupBy("listener_id").count().collect()}
    # listener 1: repeated play collapses, the play at another time stays;
    # listener 2: two differing snapshot rows give two rows for one play.
    assert per_listener == {1: 2, 2: 2}
    assert out.columns[:2] == ["batch_day", "listener_id"]
    assert out.distinct().count() == out.count()


def test_dataset_uses_latest_snapshot_only(spark):
    import datetime as dt
    spins = spins_df(spark, [spin(listener=1)])
    lis = listeners_df(spark, [listener(1, zipcode=111, day=dt.date(2019, 2, 1)),
                               listener(1, zipcode=222, day=dt.date(2019, 2, 9))])
    assert [r["zipcode"] for r in core.enriched_dataset(spins, lis).collect()] == [222]


def test_report_nulls_first_and_case_sensitive(spark):
    df = spark.createDataFrame([(None, "Plus"), (10001, "plus"), (10001, "Plus"), (10001, "Plus")],
                               "zipcode int, subscription_type string")
    out = core.sort_report(core.count_by(df, ["zipcode", "subscription_type"]),
                           ["zipcode", "subscription_type"])
    assert rows(out) == [(None, "Plus", 1), (10001, "Plus", 2), (10001, "plus", 1)]


def test_dedupe_is_idempotent_and_keeps_time_variants(spark):
    df = spins_df(spark, [spin(), spin(), spin(t=ts(1)), spin(listener=None), spin(listener=None)])
    once = core.dedupe_rows(df)
    assert once.count() == 3
    assert core.dedupe_rows(once).count() == 3


def test_preview_is_repeatable(spark):
    df = spins_df(spark, [spin(listener=i) for i in range(20)]).repartition(5)
    first = [r["listener_id"] for r in core.preview(df, 5, ["listener_id"]).collect()]
    assert first == [0, 1, 2, 3, 4]


def test_filter_reaches_parquet_scan(spark, scratch):
    spins_df(spark, [spin(secs=s) for s in (10, 40)]).write.parquet(f"{scratch}/spins")
    plan = core.filter_min_duration(spark.read.parquet(f"{scratch}/spins"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThan(elapsed_seconds,30)" in plan


def test_no_python_udf_in_dataset_plan(spark, small):
    from playlake.plans import reports
    plan = reports.zip_subscription_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_project_columns_orders_and_renames(spark):
    df = spins_df(spark, [spin(listener=3, track=9)])
    assert core.project_columns(df, ["track_id", "listener_id"]).columns == ["track_id", "listener_id"]
    renamed = core.project_columns(df, {"listener_id": "fake_listener_id", "track_id": "fake_track_id"})
    assert rows(renamed) == [(3, 9)] and renamed.columns == ["fake_listener_id", "fake_track_id"]


def test_count_rows_as_a_table(spark):
    from playlake.operators.quality import count_rows
    assert rows(count_rows(spins_df(spark, [spin(), spin()]))) == [(2,)]
    assert rows(count_rows(spins_df(spark, []))) == [(0,)]


def test_reports_from_a_materialized_dataset(spark, small, scratch):
    from playlake.plans import reports
    reports.materialize_enriched_dataset(spark, small, f"{scratch}/ds")
    for job in (reports.zip_subscription_counts, reports.daily_zip_subscription_counts,
                reports.zip_subscription_rollup, reports.plays_by_age_gender):
        direct = sorted(map(tuple, job(spark, small).collect()), key=repr)
        stored = sorted(map(tuple, job(spark, small, dataset_path=f"{scratch}/ds").collect()), key=repr)
        assert direct == stored
