"""Hot keys: a listener with a large share of plays must not land in one task."""

import contextlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlake.operators.core import enriched_dataset, join_dealt
from playlake.plans.quality import enrich_spins
from tests.helpers import listener, listeners_df, spin, spins_df, ts


@contextlib.contextmanager
def conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_listener_join_splits_hot_partition_without_broadcast(spark, scratch):
    # Listener 1 holds a third of all plays; 600 others share the rest.
    plays = [spin(listener=1, track=i, t=ts(i % 24, i % 60)) for i in range(3000)]
    plays += [spin(listener=2 + i % 600, track=i, t=ts(i % 24, i % 60)) for i in range(6000)]
    spins_df(spark, plays).repartition(8).write.parquet(f"{scratch}/spins")
    listeners_df(spark, [listener(i) for i in range(1, 602)]).write.parquet(f"{scratch}/listeners")
    # Thresholds scaled down so the small tables behave like large ones: no
    # broadcast, and a partition well above the median counts as skewed.
    small_cluster = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                     "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                     "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
                     "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                     "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
                     "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with conf(spark, small_cluster):
        df = enriched_dataset(spark.read.parquet(f"{scratch}/spins"),
                              spark.read.parquet(f"{scratch}/listeners"))
        n = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert n == 9000
    assert "SortMergeJoin(skew=true)" in plan


def test_plays_of_one_listener_are_joined_in_several_tasks(spark, scratch):
    """Also where its plays are too few bytes for Spark to split them."""
    spins_df(spark, [spin(listener=1, track=i, t=ts(i % 24, i % 60)) for i in range(2000)]).write.parquet(f"{scratch}/spins.parquet")
    listeners_df(spark, [listener(1)]).write.parquet(f"{scratch}/listeners.parquet")
    with conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                      "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}):
        tasks = enrich_spins(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000 and max(r["count"] for r in tasks) < 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dealt_join_gives_the_rows_of_a_plain_one(spark, how):
    """Repeated and unmatched rows and null keys and values stay as they are."""
    fact = spark.createDataFrame([(i % 5 or None, "a", i % 3 or None) for i in range(200)], "k int, name string, v int")
    names = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (2, "a", None), (3, "b", "z"), (None, "a", "n")],
                                  "k int, name string, of string")
    dealt, plain = join_dealt(fact, names, ["k", "name"], how), fact.join(names, ["k", "name"], how)
    assert dealt.columns == plain.columns
    assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, plain.collect()))
