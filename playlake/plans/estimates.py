"""Approximate counting jobs: reach, daily listeners, duration quantiles and
heavy tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import sketches as ops
from playlake.sources import tables


def approx_artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners with a play over 30 seconds, per artist."""
    return ops.approx_artist_reach(tables.spins(spark, root))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners and exact valid plays per batch day."""
    return ops.approx_daily_listeners(tables.spins(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds per play source."""
    return ops.approx_duration_quantiles(tables.spins(spark, root))


def approx_heavy_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks holding at least one valid play in a thousand."""
    return ops.heavy_tracks(tables.spins(spark, root))


# Heavy-track counts are exact, so DuckDB can state them.
APPROX_HEAVY_TRACKS_SQL = """
SELECT track_id, count(*) AS plays FROM spins WHERE elapsed_seconds > 30 GROUP BY track_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM spins WHERE elapsed_seconds > 30)
"""
