"""Validation and data-quality measures.

Lookups against listener ids use a left join to the *distinct* ids of a
snapshot, so a listener described twice is still counted once, and a null id
is kept as a non-match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.labels import (PLAY_SOURCES, SUBSCRIPTION_TYPES, canonical,
                                       is_exact_source)
from playlake.functions.times import utc_date
from playlake.operators.core import latest_snapshot
from playlake.sources.tables import LISTENER_ATTRIBUTES, SPIN_COLUMNS


class FailedValidationError(Exception):
    """Raised when a dataset has fewer rows than required."""

    def __init__(self, n_rows: int, minimum: int):
        super().__init__(f"dataset has {n_rows} rows, fewer than the minimum of {minimum}")
        self.n_rows = n_rows
        self.minimum = minimum


def count_rows(df: DataFrame) -> DataFrame:
    """All rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def require_min_rows(n_rows: int, minimum: int) -> int:
    """Return ``n_rows`` if it reaches ``minimum``; a count equal to it passes."""
    if n_rows < minimum:
        raise FailedValidationError(n_rows, minimum)
    return n_rows


def _known_ids(listeners: DataFrame, flag: str) -> DataFrame:
    return listeners.select("listener_id").distinct().withColumn(flag, F.lit(True))


def check_join(fact: DataFrame, dimension: DataFrame, key: str = "listener_id",
               by: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows that find a dimension row on ``key`` and those orphaned
    (null keys included), optionally per group ``by``.  Each fact row counts
    once, however many dimension rows share its key."""
    ids = dimension.select(key).distinct().withColumn("__known", F.lit(True))
    return (fact.join(ids, key, "left").groupBy(*by)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("__known")).alias("matched"),
                 F.count_if(F.col(key).isNull()).alias("null_key"))
            .withColumn("orphaned", F.col("total") - F.col("matched")))


def join_check(spins: DataFrame, listeners: DataFrame) -> DataFrame:
    checked = check_join(spins, latest_snapshot(listeners), "listener_id", ("batch_day",))
    return checked.select("batch_day", "total", "matched", "orphaned",
                          F.col("null_key").alias("null_listener"))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows of each named table.

    One grouped aggregate per table: rows are counted per distinct value
    (partially, before the shuffle), then the groups and their sizes summed.
    """
    parts = []
    for name, df in frames.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(groups.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
                                F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def min_rows_gate(spins: DataFrame, counts: DataFrame, minimum: int = 100) -> DataFrame:
    """Each batch day's dataset rows, from ``counts`` (``batch_day``, ``n``), and
    whether they reach ``minimum``."""
    days = spins.select("batch_day").distinct()
    return (days.join(counts, "batch_day", "left")
            .select("batch_day", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
            .withColumn("passes", F.col("n_rows") >= F.lit(minimum)))


def spins_quality_by_day(spins: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per batch day, counts of each kind of dirty row.

    Identical rows are grouped once with their number of copies (a partial
    aggregate), so one scan gives both the counts over all rows and the
    number of distinct rows; the listener lookup then runs on the grouped
    rows only.
    """
    grouped = spins.groupBy(*SPIN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = grouped.join(_known_ids(listeners, "known"), "listener_id", "left")
    secs = F.col("elapsed_seconds")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")

    counts = flagged.groupBy("batch_day").agg(
        F.sum("copies").cast("long").alias("rows"),
        rows_where(secs.isNull()).alias("null_duration"),
        rows_where(secs.between(0, 30)).alias("short"),
        rows_where(secs < 0).alias("negative"),
        rows_where(secs > 3600).alias("over_hour"),
        rows_where(F.col("play_source").isNull()).alias("null_source"),
        rows_where(~is_exact_source("play_source")).alias("unknown_source"),
        rows_where(F.col("listener_id").isNull()).alias("null_listener"),
        rows_where(F.col("listener_id").isNotNull() & F.col("known").isNull()).alias("orphan_listener"),
        rows_where(utc_date("date_time") != F.col("batch_day")).alias("late"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return (counts.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
            .drop("distinct_rows"))


QUARANTINE_REASONS = ("null_listener", "null_duration", "negative_duration")


def quarantine_reason(spins: DataFrame) -> DataFrame:
    """Add ``reason``: the first of the quarantine rules a row breaks, else null."""
    reason = (F.when(F.col("listener_id").isNull(), F.lit("null_listener"))
              .when(F.col("elapsed_seconds").isNull(), F.lit("null_duration"))
              .when(F.col("elapsed_seconds") < 0, F.lit("negative_duration")))
    return spins.withColumn("reason", reason)


def orphan_listeners(spins: DataFrame, listeners: DataFrame) -> DataFrame:
    per_listener = (spins.where(F.col("listener_id").isNotNull()).groupBy("listener_id")
                    .agg(F.count(F.lit(1)).alias("plays"),
                         F.min("batch_day").alias("first_day"),
                         F.max("batch_day").alias("last_day")))
    current = latest_snapshot(listeners).select("listener_id").distinct()
    last_seen = listeners.groupBy("listener_id").agg(F.max("snapshot_day").alias("last_snapshot"))
    orphans = per_listener.join(current, "listener_id", "left_anti")
    return (orphans.join(last_seen, "listener_id", "left")
            .select("listener_id",
                    F.when(F.col("last_snapshot").isNotNull(), F.lit("departed"))
                    .otherwise(F.lit("unknown")).alias("status"),
                    "plays", "first_day", "last_day", "last_snapshot"))


def listener_conflicts(listeners: DataFrame) -> DataFrame:
    return (listeners.groupBy("snapshot_day", "listener_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*LISTENER_ATTRIBUTES)).alias("variants"),
                 F.array_sort(F.collect_set("zipcode")).alias("zipcodes"))
            .where(F.col("variants") >= 2))


def label_variants(spins: DataFrame, listeners: DataFrame) -> DataFrame:
    """Raw spellings of subscription types and play sources, their canonical
    label and how often each occurs.  Raw values are counted first, so the
    label mapping runs once per spelling, not per row."""
    def spellings(df, column, labels):
        counted = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        return counted.select(F.lit(column).alias("column"), "raw",
                              canonical("raw", labels).alias("canonical"), "rows")
    both = (spellings(listeners, "subscription_type", SUBSCRIPTION_TYPES)
            .unionByName(spellings(spins, "play_source", PLAY_SOURCES)))
    return both.select("column", "raw", "canonical",
                       (F.col("raw") == F.col("canonical")).alias("exact"), "rows")


def report_reconciliation(spins: DataFrame, dataset: DataFrame, report: DataFrame) -> DataFrame:
    days = spins.select("batch_day").distinct()
    ds = dataset.groupBy("batch_day").agg(F.count(F.lit(1)).alias("dataset_rows"))
    rp = report.groupBy("batch_day").agg(F.count(F.lit(1)).alias("report_rows"),
                                         F.sum("spins").cast("long").alias("report_sum"))
    zero = F.lit(0).cast("long")
    out = days.join(ds, "batch_day", "left").join(rp, "batch_day", "left").select(
        "batch_day",
        F.coalesce("dataset_rows", zero).alias("dataset_rows"),
        F.coalesce("report_rows", zero).alias("report_rows"),
        F.coalesce("report_sum", zero).alias("report_sum"))
    return out.withColumn("balanced", F.col("dataset_rows") == F.col("report_sum"))


def day_coverage(spins: DataFrame, days: DataFrame) -> DataFrame:
    """Rows landed per calendar day; ``days`` holds the calendar in ``day``."""
    per_day = spins.groupBy(F.col("batch_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(utc_date("date_time") != F.col("batch_day")).alias("late"))
    zero = F.lit(0).cast("long")
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("n", zero).alias("n_rows"),
                    (F.coalesce("n", zero) > 0).alias("available"),
                    F.coalesce("late", zero).alias("late_rows")))


def delivered_days(deliveries: DataFrame, outputs=("dataset", "counts_by_zip_sub")) -> DataFrame:
    """Per logged day: the distinct outputs logged and whether all are."""
    logged = deliveries.groupBy("day").agg(F.array_sort(F.collect_set("output")).alias("logged"))
    done = F.lit(True)
    for out in outputs:
        done = done & F.array_contains("logged", out)
    return logged.withColumn("delivered", done)


def undelivered_rows(facts: DataFrame, deliveries: DataFrame, day_column: str = "batch_day") -> DataFrame:
    """Fact rows of days not fully delivered (a day with one output logged
    is still pending).  The delivered-day list is one row per day."""
    done = (delivered_days(deliveries).where("delivered")
            .select(F.col("day").alias(day_column)))
    return facts.join(done, day_column, "left_anti")


def undelivered_days(spins: DataFrame, deliveries: DataFrame) -> DataFrame:
    per_day = spins.groupBy(F.col("batch_day").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (per_day.join(delivered_days(deliveries), "day", "left")
            .where(~F.coalesce("delivered", F.lit(False)))
            .select("day", "n_rows",
                    F.coalesce("logged", F.array().cast("array<string>")).alias("logged")))
