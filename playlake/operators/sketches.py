"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HLL sketches (``hll_sketch_agg``).  Sketches are
built per task and merged, so the shuffle carries one small sketch per group
per task instead of every (group, listener) pair; for small groups the
sketch stays in its exact list mode, so small counts come out exact.  Kept
sketches can be merged later (``hll_union_agg``) to widen a period without
rereading plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.labels import canonical_source

# log2 of the number of HLL buckets: 14 gives about 0.8% relative standard
# error, 16 about 0.4%.
REACH_LG_K = 14
DAILY_LG_K = 16


def approx_distinct(df: DataFrame, keys, value: str, lg_k: int, name: str,
                    where=None) -> DataFrame:
    """Estimated distinct non-null ``value`` per group; rows failing
    ``where`` feed nothing to the sketch but keep their group."""
    v = F.col(value) if where is None else F.when(where, F.col(value))
    return (df.groupBy(*keys).agg(F.hll_sketch_agg(v, lg_k).alias("sketch"))
            .select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias(name)))


def approx_artist_reach(spins: DataFrame, seconds: int = 30) -> DataFrame:
    return approx_distinct(spins, ["artist_id"], "listener_id", REACH_LG_K, "listeners",
                           where=F.col("elapsed_seconds") > seconds)


def approx_daily_listeners(spins: DataFrame, seconds: int = 30) -> DataFrame:
    valid = F.col("elapsed_seconds") > seconds
    return (spins.groupBy("batch_day")
            .agg(F.hll_sketch_agg(F.when(valid, F.col("listener_id")), DAILY_LG_K).alias("sketch"),
                 F.count_if(valid).alias("plays"))
            .select("batch_day", F.hll_sketch_estimate("sketch").cast("double").alias("listeners"),
                    "plays"))


def approx_duration_quantiles(spins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of seconds played per canonical play
    source; each is a value of the group whose rank is within 1/accuracy."""
    rows = (spins.where(F.col("elapsed_seconds") >= 0)
            .withColumn("src", canonical_source("play_source")).where(F.col("src").isNotNull()))
    q = F.percentile_approx("elapsed_seconds", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("src").alias("play_source"))
            .agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
            .select("play_source", "plays", *[F.col("q")[i].cast("int").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))]))


def heavy_tracks(spins: DataFrame, one_in: int = 1000, seconds: int = 30) -> DataFrame:
    """Tracks with at least one valid play in ``one_in``, with their counts.

    Counts are exact: partial aggregation already cuts the shuffle to one row
    per track per task, so a frequency sketch would save nothing.  The total
    is a scalar subquery summing those per-track counts; Spark reuses the
    per-track aggregation's shuffle for it instead of scanning plays again.
    """
    valid = spins.where(F.col("elapsed_seconds") > seconds)
    per_track = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    total = per_track.select(F.sum("plays")).scalar()
    return per_track.where(F.col("plays") * F.lit(one_in) >= total).select("track_id", "plays")
