"""Building blocks of the daily delivery: filter, join, de-duplicate, count, sort.

All functions take and return DataFrames and add no action of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.sources.tables import LISTENER_ATTRIBUTES, SPIN_COLUMNS

DATASET_COLUMNS = ("batch_day", "listener_id", "artist_id", "artist_name", "track_id",
                   "track_title", "date_time", "elapsed_seconds", "play_source") + LISTENER_ATTRIBUTES


#: Over how many tasks a join may deal the rows of one key.
SHARES = 16


def filter_min_duration(df: DataFrame, column: str = "elapsed_seconds", seconds: int = 30) -> DataFrame:
    """Keep plays strictly longer than ``seconds``; null durations fail.

    A plain comparison on a stored column, so it reaches the Parquet scan as
    a pushed filter.
    """
    return df.where(F.col(column) > F.lit(seconds))


def project_columns(df: DataFrame, names: Sequence[str] | dict[str, str]) -> DataFrame:
    """Pick and order columns; a dict renames ``{source: output}``."""
    if isinstance(names, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in names.items()])
    return df.select(*names)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (nulls equal).

    Spark plans this as a partial aggregate before the shuffle, so exact
    repeats collapse map-side.  Map-typed columns cannot be compared and are
    rejected by Spark.
    """
    return df.distinct()


def latest_snapshot(listeners: DataFrame, day_column: str = "snapshot_day") -> DataFrame:
    """Rows of the newest snapshot, found by a scalar subquery that Spark
    evaluates once; with a partitioned listener table it prunes folders."""
    newest = listeners.select(F.max(day_column)).scalar()
    return listeners.where(F.col(day_column) == newest)


def snapshot_rows(listeners: DataFrame, snapshot_day=None) -> DataFrame:
    """Attributes of one snapshot (default: the latest), without its day."""
    if snapshot_day is None:
        snap = latest_snapshot(listeners)
    else:
        snap = listeners.where(F.col("snapshot_day") == F.lit(snapshot_day).cast("date"))
    return snap.select("listener_id", *LISTENER_ATTRIBUTES)


def join_dealt(fact: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner",
               shares: int = SHARES) -> DataFrame:
    """Join ``fact`` to a much smaller ``dimension``, with the facts of each key
    dealt over ``shares`` tasks.

    Spark splits a partition only once it is large in bytes; until then one
    task sorts all plays of a listener or track with a tenth of them.  Facts
    are dealt by a hash of their columns, and every share gets a copy of the
    dimension.
    """
    dealt = fact.withColumn("share", F.pmod(F.xxhash64(*fact.columns), F.lit(shares)).cast("int"))
    copies = dimension.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(copies, [*keys, "share"], how).drop("share")


def enrich(fact: DataFrame, dimension: DataFrame, key: str = "listener_id", shares: int = 1) -> DataFrame:
    """Inner equi-join; the key appears once, first.  Null keys never match.

    No join strategy is forced: adaptive execution broadcasts the dimension
    when its measured size is below the broadcast threshold and otherwise
    keeps a sort-merge join whose skewed partitions (a listener with a third
    of all plays) it splits across tasks.  With ``shares`` above 1 every
    listener's plays are dealt over so many tasks (see :func:`join_dealt`).
    """
    if shares > 1:
        return join_dealt(fact, dimension, [key], shares=shares)
    return fact.join(dimension, on=key, how="inner")


def valid_plays(spins: DataFrame, seconds: int = 30) -> DataFrame:
    """Distinct spins rows longer than ``seconds``: the unit most reports count."""
    return dedupe_rows(filter_min_duration(spins.select(*SPIN_COLUMNS), seconds=seconds))


def listener_plays(spins: DataFrame, seconds: int = 30) -> DataFrame:
    """Valid plays per batch day and listener, null listeners included."""
    return valid_plays(spins, seconds).groupBy("batch_day", "listener_id").agg(F.count(F.lit(1)).alias("plays"))


def count_enriched(spins: DataFrame, listeners: DataFrame, keys: Sequence[str], name: str = "spins") -> DataFrame:
    """Rows of the enriched dataset per ``keys`` (batch day or listener attributes).

    Plays are counted per day and listener before the join, so it moves one
    row for each instead of every play.
    """
    joined = enrich(listener_plays(spins), dedupe_rows(snapshot_rows(listeners)))
    return joined.groupBy(*keys).agg(F.sum("plays").alias(name))


def enriched_dataset(spins: DataFrame, listeners: DataFrame, seconds: int = 30,
                     snapshot: DataFrame | None = None, shares: int = 1) -> DataFrame:
    """The row-level deliverable: long plays joined to a listener snapshot,
    exact repeats removed.

    De-duplicating each side before the join gives the same rows as
    de-duplicating after it (all columns of both sides are kept), but shuffles
    the narrower nine-column spin rows instead of the fourteen-column result.
    """
    snap = snapshot if snapshot is not None else snapshot_rows(listeners)
    joined = enrich(valid_plays(spins, seconds), dedupe_rows(snap), shares=shares)
    return joined.select(*DATASET_COLUMNS)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "spins") -> DataFrame:
    """Rows per group; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort, nulls first, text in code-point order."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """``n`` rows; repeatable when ``order_by`` gives a total order.

    A sort followed by a limit is planned as a top-k (TakeOrderedAndProject),
    which keeps only ``n`` rows per task before the final merge.
    """
    if order_by:
        cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
        return df.orderBy(*cols).limit(n)
    return df.limit(n)
