"""Jobs converting landed TSV files into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import work_dir
from playlake.sources import tables, tsv
from playlake.sources.sinks import write_parquet

SPIN_OUT = ("file", "line_no", "batch_day") + tuple(n for n, _ in tsv.SPIN_FIELDS)
LISTENER_OUT = ("file", "line_no") + tuple(n for n, _ in tsv.LISTENER_FIELDS)


def tsv_to_parquet_spins(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse landed spin lines, store them as Parquet partitioned by batch
    day (rejected lines in ``rejected``) and return the stored rows."""
    out = out or work_dir(spark, "spins-parquet")
    accepted, rejected = tsv.parse_spin_lines(tables.tsv_lines(spark, root))
    write_parquet(rejected, f"{out}/rejected", mode="overwrite")
    write_parquet(accepted, f"{out}/spins", mode="overwrite", partition_by=("batch_day",))
    return spark.read.schema(accepted.schema).parquet(f"{out}/spins").select(*SPIN_OUT)


def tsv_to_parquet_listeners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse landed listener lines, store them as Parquet (rejected lines in
    ``rejected``) and return the stored rows."""
    out = out or work_dir(spark, "listeners-parquet")
    accepted, rejected = tsv.parse_listener_lines(tables.tsv_lines(spark, root))
    write_parquet(rejected, f"{out}/rejected", mode="overwrite")
    write_parquet(accepted, f"{out}/listeners", mode="overwrite")
    return spark.read.parquet(f"{out}/listeners").select(*LISTENER_OUT)


def tsv_folder_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Convert the landed ``spins-<day>.tsv`` and ``listeners.tsv`` files anywhere
    below the folder ``root`` to the Parquet tables ``spins`` and ``listeners``
    in ``out`` and return the plays.  Lines with a wrong number of fields go
    to ``rejected``."""
    out = out or work_dir(spark, "converted-folder")
    parts = {}
    for table, files, spec in (("spins", "*spins-*.tsv", tsv.SPIN_FIELDS), ("listeners", "*listeners.tsv", tsv.LISTENER_FIELDS)):
        schema = ", ".join([*(f"{name} string" for name, _ in spec), "rejected string"])
        lines = tsv.scan_tsv(spark, root, schema, files).withColumn("file", F.col("_metadata.file_path"))
        # An empty field is empty text, and the last one may end in a carriage return.
        fields = F.array(*[F.coalesce(name, F.lit("")) for name, _ in spec[:-1]],
                         F.regexp_replace(F.coalesce(spec[-1][0], F.lit("")), "\r\\z", ""))
        parts[table] = lines.withColumn("fields", fields)
        # Only a query that reads all fields sees which lines have too few or too many.
        write_parquet(lines.where("rejected is not null"), f"{out}/rejected/{table}", mode="overwrite")
    day = F.try_to_date(F.regexp_extract("file", tsv.SPIN_FILE, 1))
    good = {k: v.where("rejected is null") for k, v in parts.items()}
    plays = good["spins"].select(day.alias("batch_day"), *tsv.typed_fields(F.col("fields"), tsv.SPIN_FIELDS))
    write_parquet(plays, f"{out}/spins", mode="overwrite", partition_by=("batch_day",))
    write_parquet(good["listeners"].select(*tsv.typed_fields(F.col("fields"), tsv.LISTENER_FIELDS)), f"{out}/listeners",
                  mode="overwrite")
    return spark.read.schema(tables.SPIN_SCHEMA).parquet(f"{out}/spins").select(*tables.SPIN_COLUMNS)


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The raw play-time text of landed spin lines and its parsed instant."""
    return tsv.event_times(tables.tsv_lines(spark, root))


def tsv_line_issues(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines the converters cannot load cleanly, with the first problem."""
    return tsv.line_issues(tables.tsv_lines(spark, root))


# DuckDB reference SQL.  `b` is the body of the files: lines after the header,
# one trailing carriage return removed, split on tabs.
def _body(pattern: str) -> str:
    return f"""(SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS text,
        string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
      FROM tsv_lines WHERE regexp_matches(file, '{pattern}') AND line_no > 1)"""


_SPIN_FILE_SQL = r"spins-\d{4}-\d{2}-\d{2}\.tsv$"
_TIME_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _num(expr: str, to: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^-?[0-9]+$') THEN TRY_CAST({expr} AS {to}) END"


def _time(expr: str) -> str:
    parts = [f"CAST(regexp_extract({expr}, '{_TIME_RE}', {i}) AS INTEGER)" for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    return (f"CASE WHEN regexp_matches({expr}, '{_TIME_RE}') AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 "
            f"AND TRY_CAST(printf('%04d-%02d-%02d', {y}, {mo}, {d}) AS DATE) IS NOT NULL "
            f"THEN make_timestamptz({y}, {mo}, {d}, {h}, {mi}, {s}, 'UTC') END")


TSV_TO_PARQUET_SPINS_SQL = f"""
SELECT file, line_no, CAST(regexp_extract(file, 'spins-([0-9-]+)\\.tsv$', 1) AS DATE) AS batch_day,
       {_num('f[1]', 'BIGINT')} AS artist_id, f[2] AS artist_name, {_num('f[3]', 'BIGINT')} AS track_id,
       f[4] AS track_title, {_time('f[5]')} AS date_time, {_num('f[6]', 'INTEGER')} AS elapsed_seconds,
       f[7] AS play_source, {_num('f[8]', 'BIGINT')} AS listener_id
FROM {_body(_SPIN_FILE_SQL)} b WHERE text <> '' AND len(f) = 8
"""

TSV_TO_PARQUET_LISTENERS_SQL = f"""
SELECT file, line_no, {_num('f[1]', 'BIGINT')} AS listener_id, f[2] AS age, f[3] AS gender,
       f[4] AS subscription_type, f[5] AS country, {_num('f[6]', 'INTEGER')} AS zipcode
FROM {_body('listeners\\.tsv$')} b WHERE text <> '' AND len(f) = 6
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT file, line_no, f[5] AS raw, {_time('f[5]')} AS parsed
FROM {_body(_SPIN_FILE_SQL)} b WHERE len(f) >= 5
"""


def _bad(positions) -> str:
    return " OR ".join(f"NOT coalesce(regexp_matches(f[{p}], '^-?[0-9]+$'), false)" for p in positions)


TSV_LINE_ISSUES_SQL = f"""
SELECT file, line_no, CASE WHEN text = '' THEN 'empty' WHEN len(f) <> 8 THEN 'field_count'
       WHEN {_bad((1, 3, 6, 8))} THEN 'bad_number' WHEN {_time('f[5]')} IS NULL THEN 'bad_time' END AS issue
FROM {_body(_SPIN_FILE_SQL)} b WHERE issue IS NOT NULL
UNION ALL
SELECT file, line_no, CASE WHEN text = '' THEN 'empty' WHEN len(f) <> 6 THEN 'field_count'
       WHEN {_bad((1, 6))} THEN 'bad_number' END AS issue
FROM {_body('listeners\\.tsv$')} b WHERE issue IS NOT NULL
"""
