"""Readers for the job's input tables.

Every table is stored as Parquet under one root folder as ``<name>.parquet``.
Readers stay lazy: filters and column choices made later reach the Parquet
scan through Catalyst (pushed filters, pruned columns, pruned partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPIN_COLUMNS = ("batch_day", "artist_id", "artist_name", "track_id", "track_title",
                "date_time", "elapsed_seconds", "play_source", "listener_id")
SPIN_SCHEMA = ("batch_day date, artist_id bigint, artist_name string, track_id bigint, "
               "track_title string, date_time timestamp, elapsed_seconds int, "
               "play_source string, listener_id bigint")
LISTENER_ATTRIBUTES = ("age", "gender", "subscription_type", "country", "zipcode")
LISTENER_COLUMNS = ("listener_id",) + LISTENER_ATTRIBUTES + ("snapshot_day",)
TRACK_LOG_COLUMNS = ("line_no", "artist_id", "artist_name", "artist_uri", "track_id",
                     "track_title", "track_uri", "isrc", "upc", "partner_id")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its footers."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, name))


def spins(spark: SparkSession, root: str) -> DataFrame:
    """Plays as landed, one row per play, columns in their documented order."""
    return read_table(spark, root, "spins").select(*SPIN_COLUMNS)


def listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listener snapshots stacked by ``snapshot_day``."""
    return read_table(spark, root, "listeners").select(*LISTENER_COLUMNS)


def track_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_log").select(*TRACK_LOG_COLUMNS)


def tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tsv_lines").select("file", "line_no", "line")


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries").select("day", "output", "n_rows", "written_at")


def scan_days(spark: SparkSession, path: str, start, end, day_column: str = "batch_day") -> DataFrame:
    """Rows of a day-partitioned table whose day lies in ``start..end``.

    With a ``batch_day=`` folder layout the range becomes a partition filter,
    so folders outside it are never listed or read; a day without a folder
    simply contributes no rows.
    """
    return between_days(scan_parquet(spark, path), start, end, day_column)


def between_days(df: DataFrame, start, end, day_column: str = "batch_day") -> DataFrame:
    """Rows whose day lies in ``start..end``; the bounds reach the scan."""
    return df.where(F.col(day_column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
