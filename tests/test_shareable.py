"""Sampling, surrogate ids, first-seen names and synthetic plays."""

import math

import pytest
from pyspark.sql import functions as F
from playlake.operators import anonymize as ops
from playlake.plans import shareable
from playlake.sources import tables


def test_sample_size_and_partition_independence(spark, small):
    log = tables.track_log(spark, small)
    n = log.count()
    one = sorted(r["line_no"] for r in ops.sample_rows(log.repartition(1)).collect())
    seven = sorted(r["line_no"] for r in ops.sample_rows(log.repartition(7)).collect())
    assert one == seven and len(set(one)) == len(one)
    assert abs(len(one) - n / 21) <= 4 * math.sqrt(n * (1 / 21) * (20 / 21)) + 2


def test_surrogates_are_one_to_one(spark, small):
    out = shareable.pseudonymize_ids(spark, small)
    for src, fake in (("artist_id", "fake_artist_id"), ("track_id", "fake_track_id")):
        pairs = out.select(src, fake).distinct()
        assert pairs.count() == pairs.select(src).distinct().count() == pairs.select(fake).distinct().count()
        assert out.where((F.col(fake) < 1) | (F.col(fake) > 999_999) | F.col(fake).isNull()).count() == 0
    again = shareable.pseudonymize_ids(spark, small)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_surrogates_fill_the_pool_then_fail(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("k"))
    full = ops.surrogate_map(df, "k", pool=50)
    assert sorted(r["fake"] for r in full.collect()) == list(range(1, 51))
    with pytest.raises(ValueError):
        ops.surrogate_map(df, "k", pool=49)


def test_first_seen_names_follow_log_order(spark):
    # Made-up log lines with varying spellings of one artist and one track.
    log = spark.createDataFrame([(3, "a1", "Name B", "t1", "Title"), (1, "a1", "name a", "t1", ""),
                                 (2, "a2", "Other", "t1", "x")],
                                "line_no long, artist_id string, artist_name string, track_id string, track_title string")
    out = ops.first_seen_label(ops.first_seen_label(log, "artist_id", "artist_name"), "track_id", "track_title")
    got = {r["line_no"]: (r["artist_name"], r["track_title"]) for r in out.collect()}
    assert got == {1: ("name a", ""), 2: ("Other", ""), 3: ("name a", "")}


def test_synthetic_listeners(spark):
    lis = ops.synth_dimension(spark, 100)
    assert lis.count() == 100 and lis.select("listener_id").distinct().count() == 100
    assert lis.where(~F.col("zipcode").between(10000, 99999)).count() == 0


def test_shareable_tables_join(spark, small, scratch):
    joined = shareable.shareable_dataset(spark, small, out=f"{scratch}/share")
    sampled = ops.sample_rows(tables.track_log(spark, small)).count()
    assert joined.count() == sampled


def test_draws_do_not_depend_on_partitioning(spark, small):
    log = tables.track_log(spark, small).select("line_no", "artist_id", "track_id")

    def facts(df):
        return sorted(tuple(r) for r in ops.synth_facts(df).collect())

    def fakes(df):
        return sorted(tuple(r) for r in ops.pseudonymize(df, "artist_id", "fake").collect())

    assert facts(log.repartition(1)) == facts(log.repartition(7))
    assert fakes(log.repartition(1)) == fakes(log.repartition(7))
    one = sorted(map(tuple, ops.synth_dimension(spark, 50).repartition(1).collect()))
    seven = sorted(map(tuple, ops.synth_dimension(spark, 50).repartition(7).collect()))
    assert one == seven
