"""Erase listeners from the stored tables, as a privacy request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.core import latest_snapshot
from playlake.session import path_exists, saved, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet

STORED = {"spins": "batch_day", "listeners": "snapshot_day"}


def departed_listeners(listeners: DataFrame) -> DataFrame:
    """Listeners of some snapshot that the latest one lacks."""
    staying = latest_snapshot(listeners).select("listener_id")
    return listeners.select("listener_id").distinct().join(staying, "listener_id", "left_anti")


def erase_listeners(spark: SparkSession, root: str, ids: DataFrame | None = None,
                    store: str | None = None) -> DataFrame:
    """Remove every row of ``ids`` (default: listeners who have left) from the
    stored plays and listener snapshots and return the plays that remain.

    ``store`` holds the tables ``spins`` and ``listeners`` by day; a table it
    lacks is first copied there from ``root``.  Only days with rows to erase
    are rewritten.  A rerun after a stop completes the erasure.
    """
    ids = saved((departed_listeners(tables.listeners(spark, root)) if ids is None else ids)
                .select("listener_id").distinct())
    store = store or work_dir(spark, "stored-tables")
    for name, day in STORED.items():
        # Replacing days leaves no mark of success, but a stopped copy leaves its temporary files.
        if not path_exists(spark, f"{store}/{name}") or path_exists(spark, f"{store}/{name}/_temporary"):
            write_parquet(tables.read_table(spark, root, name), f"{store}/{name}", mode="overwrite", partition_by=(day,),
                          whole=True)
        schema = tables.read_table(spark, root, name).schema
        _erase(spark, f"{store}/{name}", f"{store}/_kept_{name}", schema, day, ids)
    return spark.read.schema(tables.SPIN_SCHEMA).parquet(f"{store}/spins").select(*tables.SPIN_COLUMNS)


def _erase(spark: SparkSession, path: str, kept_path: str, schema, day: str, ids: DataFrame) -> None:
    """Rewrite the days of one table that hold rows of ``ids``.

    The rows that stay are first written beside the table.  After a stop, what
    stays of a day is worked out from the table again, so a day landed anew in
    the meantime loses nothing; the copy serves only for days that the table
    lacks because the run stopped while it replaced them.
    """
    def without_ids(rows: DataFrame) -> DataFrame:
        return rows.join(ids, "listener_id", "left_anti").select(schema.names)

    def replace_days(days: list, rows: DataFrame) -> None:
        write_parquet(rows.where(F.col(day).isin(days)), path, mode="overwrite", partition_by=(day,))

    table = spark.read.schema(schema).parquet(path)
    if path_exists(spark, f"{kept_path}/_SUCCESS"):
        copy = spark.read.schema(schema).parquet(kept_path)
        there = {r[day] for r in table.select(day).distinct().collect()}
        lost = [r[day] for r in copy.select(day).distinct().collect() if r[day] not in there]
        if lost:
            replace_days(lost, without_ids(copy))
            table = spark.read.schema(schema).parquet(path)
    hit = [r[day] for r in table.join(ids, "listener_id", "left_semi").select(day).distinct().collect()]
    if not hit:
        if path_exists(spark, kept_path):
            write_parquet(spark.createDataFrame([], schema), kept_path, mode="overwrite")
        return
    write_parquet(without_ids(table.where(F.col(day).isin(hit))), kept_path, mode="overwrite")
    kept = spark.read.schema(schema).parquet(kept_path)
    replace_days(hit, kept)
    left = {r[day] for r in kept.select(day).distinct().collect()}
    for gone in sorted(set(hit) - left):
        write_parquet(table.drop(day).limit(0), f"{path}/{day}={gone.isoformat()}", mode="overwrite")
    # Nothing is left to replace.
    write_parquet(spark.createDataFrame([], schema), kept_path, mode="overwrite")


ERASE_LISTENERS_SQL = f"""
SELECT {', '.join(tables.SPIN_COLUMNS)} FROM spins WHERE listener_id IS NULL OR listener_id NOT IN (
  SELECT listener_id FROM listeners GROUP BY listener_id
  HAVING max(snapshot_day) < (SELECT max(snapshot_day) FROM listeners))
"""
