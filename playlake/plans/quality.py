"""Validation and data-quality jobs, plus the single-operator jobs
(filter, join, de-duplicate, preview, time formatting)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.labels import PLAY_SOURCES
from playlake.functions.times import format_event_time as fmt_time
from playlake.operators import core
from playlake.operators import quality as ops
from playlake.operators.activity import calendar
from playlake.plans.reports import ENRICHED_DATASET_SQL
from playlake.plans.sqltext import (LATEST_SNAPSHOT, canonical_source,
                                    canonical_subscription, in_list, utc_date)
from playlake.session import saved, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet
from playlake.sources.tables import SPIN_COLUMNS

COVERAGE_START, COVERAGE_END = "2019-01-30", "2019-02-16"
SPIN_LIST = ", ".join(SPIN_COLUMNS)
DATASET_LIST = ", ".join(core.DATASET_COLUMNS)


def filter_min_duration(spark: SparkSession, root: str) -> DataFrame:
    """Plays strictly longer than 30 seconds, unchanged, repeats kept."""
    return core.filter_min_duration(tables.spins(spark, root))


FILTER_MIN_DURATION_SQL = f"SELECT {SPIN_LIST} FROM spins WHERE elapsed_seconds > 30"


def enrich_spins(spark: SparkSession, root: str) -> DataFrame:
    """Every play joined to every row of the latest listener snapshot."""
    snap = core.latest_snapshot(tables.listeners(spark, root)).drop("snapshot_day")
    return core.enrich(tables.spins(spark, root), snap, shares=core.SHARES).select(
        "listener_id", *[c for c in SPIN_COLUMNS if c != "listener_id"],
        "age", "gender", "subscription_type", "country", "zipcode")


ENRICH_SPINS_SQL = f"""
SELECT s.listener_id, s.batch_day, s.artist_id, s.artist_name, s.track_id, s.track_title,
       s.date_time, s.elapsed_seconds, s.play_source,
       l.age, l.gender, l.subscription_type, l.country, l.zipcode
FROM spins s JOIN ({LATEST_SNAPSHOT}) l ON s.listener_id = l.listener_id
"""


def dedupe_spins(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct spins row."""
    return core.dedupe_rows(tables.spins(spark, root))


DEDUPE_SPINS_SQL = f"SELECT DISTINCT {SPIN_LIST} FROM spins"


def preview_join(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of the spins joined to the latest snapshot, under a total order."""
    snap = core.snapshot_rows(tables.listeners(spark, root))
    joined = core.enrich(tables.spins(spark, root), snap, shares=core.SHARES).select(*core.DATASET_COLUMNS)
    return core.preview(joined, 5, core.DATASET_COLUMNS)


PREVIEW_JOIN_SQL = f"""
SELECT s.batch_day, s.listener_id, s.artist_id, s.artist_name, s.track_id, s.track_title,
       s.date_time, s.elapsed_seconds, s.play_source,
       l.age, l.gender, l.subscription_type, l.country, l.zipcode
FROM spins s JOIN ({LATEST_SNAPSHOT}) l ON s.listener_id = l.listener_id
ORDER BY {', '.join(c + ' NULLS FIRST' for c in core.DATASET_COLUMNS)} LIMIT 5
"""


def format_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play times rendered as delivered (UTC, milliseconds, Z)."""
    times = tables.spins(spark, root).select("date_time").distinct()
    return times.select("date_time", fmt_time("date_time").alias("text"))


FORMAT_EVENT_TIME_SQL = """
SELECT DISTINCT date_time, strftime(timezone('UTC', date_time), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS text
FROM spins
"""


def join_check(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day: rows matching the latest snapshot and orphaned rows."""
    return ops.join_check(tables.spins(spark, root), tables.listeners(spark, root))


JOIN_CHECK_SQL = f"""
WITH ids AS (SELECT DISTINCT listener_id FROM ({LATEST_SNAPSHOT}) l)
SELECT s.batch_day, count(*) AS total, count(ids.listener_id) AS matched,
       count(*) - count(ids.listener_id) AS orphaned,
       count(*) FILTER (WHERE s.listener_id IS NULL) AS null_listener
FROM spins s LEFT JOIN ids ON s.listener_id = ids.listener_id GROUP BY s.batch_day
"""


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows of each input table."""
    names = ("spins", "listeners", "track_log", "tsv_lines", "deliveries")
    return ops.row_counts({n: tables.read_table(spark, root, n) for n in names})


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_distinct"
    for n in ("spins", "listeners", "track_log", "tsv_lines", "deliveries"))


def min_rows_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day: the delivery dataset's rows and whether it passes 100."""
    spins = tables.spins(spark, root)
    return ops.min_rows_gate(spins, core.count_enriched(spins, tables.listeners(spark, root), ["batch_day"], "n"), 100)


MIN_ROWS_GATE_SQL = f"""
WITH d AS (SELECT batch_day, count(*) AS n FROM ({ENRICHED_DATASET_SQL}) x GROUP BY batch_day)
SELECT s.batch_day, coalesce(d.n, 0) AS n_rows, coalesce(d.n, 0) >= 100 AS passes
FROM (SELECT DISTINCT batch_day FROM spins) s LEFT JOIN d ON s.batch_day = d.batch_day
"""


def spins_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day, counts of each kind of dirty play row."""
    return ops.spins_quality_by_day(tables.spins(spark, root), tables.listeners(spark, root))


SPINS_QUALITY_BY_DAY_SQL = f"""
WITH ids AS (SELECT DISTINCT listener_id FROM listeners WHERE listener_id IS NOT NULL),
dist AS (SELECT batch_day, count(*) AS n FROM (SELECT DISTINCT * FROM spins) d GROUP BY batch_day)
SELECT s.batch_day, count(*) AS rows,
  count(*) FILTER (WHERE elapsed_seconds IS NULL) AS null_duration,
  count(*) FILTER (WHERE elapsed_seconds BETWEEN 0 AND 30) AS short,
  count(*) FILTER (WHERE elapsed_seconds < 0) AS negative,
  count(*) FILTER (WHERE elapsed_seconds > 3600) AS over_hour,
  count(*) FILTER (WHERE play_source IS NULL) AS null_source,
  count(*) FILTER (WHERE play_source IS NOT NULL AND play_source NOT IN ({in_list(PLAY_SOURCES)})) AS unknown_source,
  count(*) FILTER (WHERE s.listener_id IS NULL) AS null_listener,
  count(*) FILTER (WHERE s.listener_id IS NOT NULL AND ids.listener_id IS NULL) AS orphan_listener,
  count(*) FILTER (WHERE {utc_date('date_time')} <> s.batch_day) AS late,
  count(*) - any_value(dist.n) AS repeated
FROM spins s LEFT JOIN ids ON s.listener_id = ids.listener_id
JOIN dist ON dist.batch_day = s.batch_day
GROUP BY s.batch_day
"""


def quarantine_spins(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Usable plays; quarantined ones are written aside with their reason.

    The quarantine table is partitioned by batch day under the shared work
    folder (or ``quarantine_path``); the usable rows are returned lazily.
    """
    tagged = ops.quarantine_reason(tables.spins(spark, root))
    path = quarantine_path or work_dir(spark, "quarantine")
    write_parquet(tagged.where(F.col("reason").isNotNull()), path,
                  partition_by=("batch_day",), mode="overwrite")
    return tagged.where(F.col("reason").isNull()).drop("reason")


QUARANTINE_SPINS_SQL = f"""
SELECT {SPIN_LIST} FROM spins
WHERE listener_id IS NOT NULL AND elapsed_seconds IS NOT NULL AND elapsed_seconds >= 0
"""


def orphan_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Playing listener ids missing from the latest snapshot."""
    return ops.orphan_listeners(tables.spins(spark, root), tables.listeners(spark, root))


ORPHAN_LISTENERS_SQL = f"""
WITH cur AS (SELECT DISTINCT listener_id FROM ({LATEST_SNAPSHOT}) l),
seen AS (SELECT listener_id, max(snapshot_day) AS last_snapshot FROM listeners GROUP BY listener_id),
p AS (SELECT listener_id, count(*) AS plays, min(batch_day) AS first_day, max(batch_day) AS last_day
      FROM spins WHERE listener_id IS NOT NULL GROUP BY listener_id)
SELECT p.listener_id, CASE WHEN seen.last_snapshot IS NOT NULL THEN 'departed' ELSE 'unknown' END AS status,
       p.plays, p.first_day, p.last_day, seen.last_snapshot
FROM p LEFT JOIN seen ON p.listener_id = seen.listener_id
WHERE p.listener_id NOT IN (SELECT listener_id FROM cur)
"""


def listener_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners a snapshot describes with more than one differing row."""
    return ops.listener_conflicts(tables.listeners(spark, root))


LISTENER_CONFLICTS_SQL = """
SELECT snapshot_day, listener_id, count(*) AS rows,
       count(DISTINCT (age, gender, subscription_type, country, zipcode)) AS variants,
       list_sort(list(DISTINCT zipcode) FILTER (WHERE zipcode IS NOT NULL)) AS zipcodes
FROM listeners GROUP BY snapshot_day, listener_id
HAVING count(DISTINCT (age, gender, subscription_type, country, zipcode)) >= 2
"""


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw label spellings, their canonical label and their frequency."""
    return ops.label_variants(tables.spins(spark, root), tables.listeners(spark, root))


LABEL_VARIANTS_SQL = f"""
WITH r AS (
  SELECT 'subscription_type' AS "column", subscription_type AS raw, {canonical_subscription()} AS canonical,
         count(*) AS rows FROM listeners GROUP BY ALL
  UNION ALL
  SELECT 'play_source', play_source, {canonical_source()}, count(*) FROM spins GROUP BY ALL)
SELECT "column", raw, canonical, raw = canonical AS exact, rows FROM r
"""


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day: do the report's counts add up to the dataset's rows?"""
    spins = tables.spins(spark, root)
    # Counted both ways from rows that are built once.
    dataset = saved(core.enriched_dataset(spins, tables.listeners(spark, root))
                    .select("batch_day", "zipcode", "subscription_type"))
    report = core.count_by(dataset, ("batch_day", "zipcode", "subscription_type"))
    return ops.report_reconciliation(spins, dataset, report)


REPORT_RECONCILIATION_SQL = f"""
WITH d AS (SELECT batch_day, count(*) AS n FROM ({ENRICHED_DATASET_SQL}) x GROUP BY batch_day),
r AS (SELECT batch_day, count(*) AS report_rows, CAST(sum(spins) AS BIGINT) AS report_sum FROM (
        SELECT batch_day, zipcode, subscription_type, count(*) AS spins
        FROM ({ENRICHED_DATASET_SQL}) y GROUP BY ALL) g GROUP BY batch_day)
SELECT s.batch_day, coalesce(d.n, 0) AS dataset_rows, coalesce(r.report_rows, 0) AS report_rows,
       coalesce(r.report_sum, 0) AS report_sum, coalesce(d.n, 0) = coalesce(r.report_sum, 0) AS balanced
FROM (SELECT DISTINCT batch_day FROM spins) s
LEFT JOIN d ON s.batch_day = d.batch_day LEFT JOIN r ON s.batch_day = r.batch_day
"""


def day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per calendar day of the range; missing days included."""
    days = calendar(spark, COVERAGE_START, COVERAGE_END)
    return ops.day_coverage(tables.between_days(tables.spins(spark, root), COVERAGE_START, COVERAGE_END), days)


DAY_COVERAGE_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS day
           FROM range(DATE '{COVERAGE_START}', DATE '{COVERAGE_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))
SELECT d.day, count(s.batch_day) AS n_rows, count(s.batch_day) > 0 AS available,
       count(*) FILTER (WHERE s.batch_day IS NOT NULL AND {utc_date('s.date_time')} <> s.batch_day) AS late_rows
FROM d LEFT JOIN spins s ON s.batch_day = d.day GROUP BY d.day
"""


def undelivered_days(spark: SparkSession, root: str) -> DataFrame:
    """Batch days not yet fully delivered, with outputs already logged."""
    return ops.undelivered_days(tables.spins(spark, root), tables.deliveries(spark, root))


UNDELIVERED_DAYS_SQL = """
WITH l AS (SELECT day, list_sort(list(DISTINCT output)) AS logged FROM deliveries GROUP BY day),
s AS (SELECT batch_day AS day, count(*) AS n_rows FROM spins GROUP BY batch_day)
SELECT s.day, s.n_rows, coalesce(l.logged, []::VARCHAR[]) AS logged
FROM s LEFT JOIN l ON s.day = l.day
WHERE NOT (coalesce(list_contains(l.logged, 'dataset'), false)
           AND coalesce(list_contains(l.logged, 'counts_by_zip_sub'), false))
"""


def undelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Spins rows of batch days not yet fully delivered: the input of the
    next backfill run."""
    return ops.undelivered_rows(tables.spins(spark, root), tables.deliveries(spark, root))


UNDELIVERED_ROWS_SQL = f"""
SELECT {SPIN_LIST} FROM spins WHERE batch_day NOT IN (
  SELECT day FROM deliveries GROUP BY day
  HAVING count(*) FILTER (WHERE output = 'dataset') > 0
     AND count(*) FILTER (WHERE output = 'counts_by_zip_sub') > 0)
"""
