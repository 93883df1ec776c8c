"""Keep the zip code and subscription report current, day after day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.core import dedupe_rows, snapshot_rows, valid_plays
from playlake.session import path_exists, remove_folder, saved, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet

GROUP = ("zipcode", "subscription_type")
TOTALS = "listener_id bigint, plays bigint"
REPORT = "zipcode int, subscription_type string, spins bigint"
CHANGES = "zipcode int, subscription_type string, old_spins bigint, new_spins bigint, change bigint"


def report_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The counts per zip code and subscription type that each day moved.

    Days are the batch and snapshot days, in order.  ``store`` holds the
    report and every listener's plays so far after the last day done.  A new
    day adds its own plays; earlier plays count again only for listeners whose
    rows a new snapshot changes, by their stored number.  A day is done once
    its changes are written: a rerun goes on after the last one, and later
    runs add the days that have come since.
    """
    store = store or work_dir(spark, "report-changes")
    spins, listeners = tables.spins(spark, root), tables.listeners(spark, root)
    snapshots = sorted(r[0] for r in listeners.select("snapshot_day").distinct().collect())
    days = sorted({r[0] for r in spins.select("batch_day").distinct().collect()} | set(snapshots))
    before, made = None, False
    for day in days:
        if not path_exists(spark, f"{store}/changes/day={day}/_SUCCESS"):
            _advance(spins, listeners, snapshots, store, before, day)
            if made:  # by this run, and no longer needed
                for state in ("totals", "report"):
                    remove_folder(spark, f"{store}/{state}/{before}")
            made = True
        before = day
    if not days:
        return spark.createDataFrame([], f"day date, {CHANGES}")
    changes = spark.read.schema(f"{CHANGES}, day date").parquet(f"{store}/changes")
    return changes.select("day", *GROUP, "old_spins", "new_spins", "change")


def _advance(spins: DataFrame, listeners: DataFrame, snapshots: list[dt.date], store: str, before: dt.date | None,
             day: dt.date) -> None:
    """Bring totals and report from the day ``before`` to ``day`` and write what changed."""
    spark = spins.sparkSession

    def stored(state: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{store}/{state}/{before}") if before else spark.createDataFrame([], schema)

    def people(until: dt.date | None) -> DataFrame:
        """How many differing rows of a group the snapshot in force has for a listener."""
        known = [s for s in snapshots if until and s <= until]
        rows = dedupe_rows(snapshot_rows(listeners, known[-1])) if known else listeners.limit(0)
        return rows.groupBy("listener_id", *GROUP).agg(F.count("*").alias("rows"))

    totals, report = stored("totals", TOTALS), stored("report", REPORT)
    today = saved(valid_plays(spins.where(F.col("batch_day") == day)).where("listener_id is not null")
                  .groupBy("listener_id").agg(F.count("*").alias("plays")))
    moved = today.join(people(day), "listener_id")
    if day in snapshots:
        gone = people(before).withColumn("rows", -F.col("rows"))
        changed = people(day).unionAll(gone).groupBy("listener_id", *GROUP).agg(F.sum("rows").alias("rows")).where("rows != 0")
        moved = moved.unionByName(totals.join(changed, "listener_id"))
    change = moved.select(*GROUP, F.lit(0).cast("bigint").alias("old_spins"), (F.col("plays") * F.col("rows")).alias("change"))
    both = saved(report.select(*GROUP, F.col("spins").alias("old_spins"), F.lit(0).cast("bigint").alias("change"))
                 .unionByName(change).groupBy(*GROUP).agg(F.sum("old_spins").alias("old_spins"), F.sum("change").alias("change")))
    both = both.withColumn("new_spins", F.col("old_spins") + F.col("change"))
    write_parquet(totals.unionByName(today).groupBy("listener_id").agg(F.sum("plays").alias("plays")),
                  f"{store}/totals/{day}", mode="overwrite")
    write_parquet(both.where("new_spins != 0").select(*GROUP, F.col("new_spins").alias("spins")),
                  f"{store}/report/{day}", mode="overwrite")
    write_parquet(both.where("change != 0").select(*GROUP, "old_spins", "new_spins", "change"),
                  f"{store}/changes/day={day}", mode="overwrite")


REPORT_CHANGES_SQL = """
WITH days AS (SELECT batch_day AS day FROM spins UNION SELECT snapshot_day FROM listeners),
seq AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days),
force AS (SELECT day, max(snapshot_day) AS snapshot_day FROM days JOIN listeners ON snapshot_day <= day GROUP BY day),
people AS (SELECT DISTINCT * FROM listeners),
plays AS (SELECT DISTINCT * FROM spins WHERE elapsed_seconds > 30),
reports AS (SELECT f.day, l.zipcode, l.subscription_type, count(*) AS spins
            FROM force f JOIN people l USING (snapshot_day) JOIN plays p ON p.listener_id = l.listener_id AND p.batch_day <= f.day
            GROUP BY ALL),
moves AS (SELECT day, zipcode, subscription_type, 0 AS old_spins, spins AS new_spins FROM reports
          UNION ALL SELECT seq.day, zipcode, subscription_type, spins, 0 FROM reports JOIN seq ON reports.day = seq.before)
SELECT day, zipcode, subscription_type, CAST(sum(old_spins) AS BIGINT) AS old_spins, CAST(sum(new_spins) AS BIGINT) AS new_spins,
       CAST(sum(new_spins) - sum(old_spins) AS BIGINT) AS change
FROM moves GROUP BY ALL HAVING sum(old_spins) <> sum(new_spins)
"""
