"""Analyses of stacked listener snapshots.

Snapshot days are few (one per refresh), so the ordered list of distinct days
is a tiny table; each analysis joins per-listener facts to it rather than
ordering a listener's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.labels import canonical_subscription
from playlake.operators.core import dedupe_rows
from playlake.sources.tables import LISTENER_ATTRIBUTES


def snapshot_days(listeners: DataFrame) -> DataFrame:
    """Distinct snapshot days with their position ``k`` (0-based) and the
    previous and next snapshot day.  One row per snapshot."""
    days = listeners.select("snapshot_day").distinct()
    w = Window.orderBy("snapshot_day")
    return days.select("snapshot_day",
                       (F.row_number().over(w) - 1).alias("k"),
                       F.lag("snapshot_day").over(w).alias("prev_day"),
                       F.lead("snapshot_day").over(w).alias("next_day"))


def _attr_set(col: str):
    # Wrapping each value in a struct keeps nulls as members of the set.
    return F.array_sort(F.collect_set(F.struct(F.col(col).alias("v")))).alias(col)


def profiles(listeners: DataFrame) -> DataFrame:
    """Per (listener, snapshot): the sorted set of distinct attribute rows and
    the sorted set of distinct values of each attribute, nulls included."""
    return (listeners.groupBy("listener_id", "snapshot_day")
            .agg(F.array_sort(F.collect_set(F.struct(*LISTENER_ATTRIBUTES))).alias("profile"),
                 *[_attr_set(c) for c in LISTENER_ATTRIBUTES]))


def listener_changes(listeners: DataFrame) -> DataFrame:
    days = snapshot_days(listeners)
    prof = profiles(listeners)
    cur = (prof.join(days.select("snapshot_day", "prev_day"), "snapshot_day")
           .where(F.col("prev_day").isNotNull()))
    prev = (prof.join(days.select("snapshot_day", "next_day"), "snapshot_day")
            .where(F.col("next_day").isNotNull())
            .select("listener_id", F.col("next_day").alias("snapshot_day"),
                    F.col("snapshot_day").alias("prev_day"),
                    *[F.col(c).alias(f"p_{c}") for c in ("profile",) + LISTENER_ATTRIBUTES]))
    both = cur.join(prev, ["listener_id", "snapshot_day", "prev_day"], "full_outer")
    change = (F.when(F.col("p_profile").isNull(), F.lit("joined"))
              .when(F.col("profile").isNull(), F.lit("left"))
              .when(F.col("profile") != F.col("p_profile"), F.lit("changed")))
    changed_cols = F.filter(
        F.array(*[F.when(F.col(c) != F.col(f"p_{c}"), F.lit(c)) for c in LISTENER_ATTRIBUTES]),
        lambda x: x.isNotNull())
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("listener_id", "snapshot_day", "prev_day", "change",
                      F.when(F.col("change") == "changed", changed_cols)
                      .otherwise(F.array().cast("array<string>")).alias("columns"))


def listener_history(listeners: DataFrame) -> DataFrame:
    """Validity intervals of distinct attribute rows (gaps and islands over
    snapshot positions)."""
    days = snapshot_days(listeners)
    keys = ["listener_id", *LISTENER_ATTRIBUTES]
    rows = dedupe_rows(listeners.select(*keys, "snapshot_day")).join(
        days.select("snapshot_day", "k"), "snapshot_day")
    w = Window.partitionBy(*keys).orderBy("k")
    islands = rows.withColumn("island", F.col("k") - F.row_number().over(w))
    runs = islands.groupBy(*keys, "island").agg(F.min("snapshot_day").alias("valid_from"),
                                                F.max("k").alias("last_k"))
    ends = days.select((F.col("k") - 1).alias("last_k"), F.col("snapshot_day").alias("valid_to"))
    return (runs.join(ends, "last_k", "left")
            .select(*keys, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def snapshot_growth(listeners: DataFrame) -> DataFrame:
    days = snapshot_days(listeners)
    present = listeners.select("listener_id", "snapshot_day").distinct().join(
        days.select("snapshot_day", "k"), "snapshot_day")
    first_k = present.groupBy("listener_id").agg(F.min("k").alias("first_k"))
    prev = present.select("listener_id", (F.col("k") + 1).alias("k"), F.lit(True).alias("was_there"))
    flagged = present.join(first_k, "listener_id").join(prev, ["listener_id", "k"], "left")
    counts = flagged.groupBy("k").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("k") == F.col("first_k")).alias("new"),
        F.count_if((F.col("k") > F.col("first_k")) & F.col("was_there").isNull()).alias("returning"))
    gone = (prev.join(present.select("listener_id", "k"), ["listener_id", "k"], "left_anti")
            .groupBy("k").agg(F.count(F.lit(1)).alias("gone")))
    rows = listeners.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("rows"))
    zero = F.lit(0).cast("long")
    return (days.join(rows, "snapshot_day").join(counts, "k", "left").join(gone, "k", "left")
            .select("snapshot_day", "rows", F.coalesce("listeners", zero).alias("listeners"),
                    F.coalesce("new", zero).alias("new"),
                    F.coalesce("returning", zero).alias("returning"),
                    F.coalesce("gone", zero).alias("gone")))


def subscription_transitions(listeners: DataFrame) -> DataFrame:
    days = snapshot_days(listeners)
    typed = (listeners.withColumn("t", canonical_subscription("subscription_type"))
             .groupBy("listener_id", "snapshot_day")
             .agg(F.count_if(F.col("t").isNull()).alias("bad"),
                  F.count_distinct("t").alias("types"), F.min("t").alias("t"))
             .where((F.col("bad") == 0) & (F.col("types") == 1))
             .select("listener_id", "snapshot_day", "t"))
    cur = typed.join(days.select("snapshot_day", "prev_day"), "snapshot_day")
    prev = typed.select("listener_id", F.col("snapshot_day").alias("prev_day"),
                        F.col("t").alias("from_type"))
    moves = cur.join(prev, ["listener_id", "prev_day"]).where(F.col("from_type") != F.col("t"))
    return (moves.groupBy("prev_day", "snapshot_day", "from_type", F.col("t").alias("to_type"))
            .agg(F.count(F.lit(1)).alias("listeners")))


def snapshot_in_force(spins: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per batch day, the greatest snapshot day not after it (days before the
    first snapshot are left out).  Built over the distinct days only."""
    batch = spins.select(F.col("batch_day").alias("d")).distinct().withColumn("s", F.lit(None).cast("date"))
    snaps = listeners.select(F.col("snapshot_day").alias("d")).distinct().withColumn("s", F.col("d"))
    marks = batch.withColumn("is_batch", F.lit(True)).unionByName(snaps.withColumn("is_batch", F.lit(False)))
    w = Window.orderBy("d", F.col("is_batch").asc()).rowsBetween(Window.unboundedPreceding, 0)
    filled = marks.withColumn("snapshot_day", F.last("s", ignorenulls=True).over(w))
    return (filled.where(F.col("is_batch") & F.col("snapshot_day").isNotNull())
            .select(F.col("d").alias("batch_day"), "snapshot_day"))


def merge_snapshot(current: DataFrame, snapshot: DataFrame, day_column: str = "last_seen") -> DataFrame:
    """Upsert one snapshot into a current table keyed by listener_id: the
    snapshot's distinct rows replace all rows of the listeners it holds,
    unless those come from a later day; other listeners keep theirs."""
    incoming = dedupe_rows(snapshot.select("listener_id", *LISTENER_ATTRIBUTES,
                                           F.col("snapshot_day").alias(day_column)))
    both = current.unionByName(incoming)
    newest = both.groupBy("listener_id").agg(F.max(day_column).alias(day_column))
    return dedupe_rows(both).join(newest, ["listener_id", day_column]).select(current.columns)
