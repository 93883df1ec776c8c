"""The command-line entry."""

import pytest

from playlake.__main__ import job_kwargs, jobs, main, parse_args


def test_every_job_is_reachable():
    names = jobs()
    assert {"daily_delivery", "delivery_backfill", "zip_subscription_counts", "enriched_dataset"} <= set(names)


def test_bad_arguments_stop_before_running():
    with pytest.raises(SystemExit):
        parse_args(["no_such_job", "--root", "/x"])
    with pytest.raises(SystemExit):
        parse_args(["daily_delivery"])
    with pytest.raises(SystemExit):
        parse_args(["daily_delivery", "--root", "/x", "--min-rows", "-1"])
    args = parse_args(["zip_subscription_counts", "--root", "/x", "--day", "2019-02-08"])
    with pytest.raises(SystemExit):
        job_kwargs(jobs()["zip_subscription_counts"], args)
    args = parse_args(["zip_subscription_counts", "--root", "/x", "--out", "/y"])
    with pytest.raises(SystemExit):
        job_kwargs(jobs()["zip_subscription_counts"], args)


def test_options_reach_the_job():
    args = parse_args(["daily_delivery", "--root", "/x", "--day", "2019-02-09", "--min-rows", "5",
                       "--out", "/y"])
    assert job_kwargs(jobs()["daily_delivery"], args) == {"day": "2019-02-09", "min_rows": 5, "out_root": "/y"}


def test_runs_a_job_and_saves_it(spark, small, scratch):
    assert main(["zip_subscription_counts", "--root", small, "--save", f"{scratch}/zip"]) == 0
    saved = spark.read.parquet(f"{scratch}/zip")
    assert saved.columns == ["zipcode", "subscription_type", "spins"] and saved.count() > 0


def test_dataset_and_path_options():
    args = parse_args(["plays_by_age_gender", "--root", "/x", "--dataset", "/d"])
    assert job_kwargs(jobs()["plays_by_age_gender"], args) == {"dataset_path": "/d"}
    args = parse_args(["materialize_enriched_dataset", "--root", "/x", "--out", "/d"])
    assert job_kwargs(jobs()["materialize_enriched_dataset"], args) == {"path": "/d"}
