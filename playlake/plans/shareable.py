"""Jobs that turn the raw track log into shareable test data, and catalog
and code-quality views of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import anonymize as ops
from playlake.operators.core import enrich, snapshot_rows
from playlake.operators.groups import publish_groups
from playlake.operators.quality import check_join
from playlake.session import work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet

SEED = 42
FACT_COLUMNS = ("fake_artist_id", "artist_name", "fake_track_id", "track_title", "date_time",
                "elapsed_seconds", "play_source", "listener_id")


def sample_track_log(spark: SparkSession, root: str) -> DataFrame:
    """About one line in 21, chosen repeatably per line number."""
    return ops.sample_rows(tables.track_log(spark, root), "line_no", 21, SEED)


def pseudonymize_ids(spark: SparkSession, root: str) -> DataFrame:
    """Collision-free surrogates for artist and track ids, separate pools."""
    log = tables.track_log(spark, root).select("line_no", "artist_id", "track_id")
    out = ops.pseudonymize(log, "artist_id", "fake_artist_id", SEED)
    out = ops.pseudonymize(out, "track_id", "fake_track_id", SEED)
    return out.select("line_no", "artist_id", "track_id", "fake_artist_id", "fake_track_id")


def _first_seen(log: DataFrame) -> DataFrame:
    named = ops.first_seen_label(log, "artist_id", "artist_name")
    return ops.first_seen_label(named, "track_id", "track_title")


def first_seen_names(spark: SparkSession, root: str) -> DataFrame:
    """Each line's artist name and track title as first seen for its ids."""
    log = tables.track_log(spark, root).select("line_no", "artist_id", "artist_name",
                                               "track_id", "track_title")
    return _first_seen(log)


FIRST_SEEN_NAMES_SQL = """
SELECT line_no, artist_id, arg_min(artist_name, line_no) OVER (PARTITION BY artist_id) AS artist_name,
       track_id, arg_min(track_title, line_no) OVER (PARTITION BY track_id) AS track_title
FROM track_log
"""


def synth_spins(spark: SparkSession, root: str) -> DataFrame:
    """Log lines turned into stand-in plays of 2019-02-08 by 100 listeners."""
    log = tables.track_log(spark, root).select("line_no", "artist_id", "artist_name",
                                               "track_id", "track_title")
    return ops.synth_facts(log, "line_no", 100, "2019-02-08", SEED).select(
        "line_no", "artist_id", "artist_name", "track_id", "track_title",
        "date_time", "elapsed_seconds", "play_source", "listener_id")


def track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """A track dimension built from the raw log."""
    return ops.track_catalog(tables.track_log(spark, root))


TRACK_CATALOG_SQL = """
SELECT track_id, arg_min(track_title, line_no) AS track_title, arg_min(artist_id, line_no) AS artist_id,
       arg_min(artist_name, line_no) AS artist_name, count(*) AS lines, count(DISTINCT artist_id) AS artists,
       min(line_no) AS first_line, max(line_no) AS last_line, count(DISTINCT track_title) AS title_variants
FROM track_log GROUP BY track_id
"""


def code_quality_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Per content partner: missing and malformed recording and product codes."""
    return ops.code_quality_by_partner(tables.track_log(spark, root))


CODE_QUALITY_BY_PARTNER_SQL = f"""
SELECT partner_id, count(*) AS lines, count(DISTINCT track_id) AS tracks,
       count(*) FILTER (WHERE isrc = '') AS empty_isrc,
       count(*) FILTER (WHERE isrc <> '' AND NOT regexp_matches(isrc, '{ops.ISRC_PATTERN}')) AS bad_isrc,
       count(*) FILTER (WHERE upc = '') AS empty_upc,
       count(*) FILTER (WHERE upc <> '' AND NOT regexp_matches(upc, '{ops.UPC_PATTERN}')) AS bad_upc
FROM track_log GROUP BY partner_id
"""


def build_shareable(log: DataFrame, out: str, day="2019-02-08", n_listeners: int = 100,
                    seed: int = SEED, one_in_n: int = 21) -> tuple[str, str]:
    """Sample the log, fix names to their first-seen spelling, replace ids by
    surrogates, add synthetic listeners and play details, and write the plays
    and the listener table as Parquet under ``out``.  Returns both paths."""
    sampled = ops.sample_rows(log, "line_no", one_in_n, seed)
    named = _first_seen(sampled.select("line_no", "artist_id", "artist_name", "track_id", "track_title"))
    faked = ops.pseudonymize(named, "artist_id", "fake_artist_id", seed)
    faked = ops.pseudonymize(faked, "track_id", "fake_track_id", seed)
    facts = ops.synth_facts(faked, "line_no", n_listeners, day, seed).select(*FACT_COLUMNS)
    listeners = ops.synth_dimension(log.sparkSession, n_listeners, seed)
    spins_path, listeners_path = f"{out}/spins", f"{out}/listeners"
    write_parquet(facts, spins_path, mode="overwrite")
    write_parquet(listeners, listeners_path, mode="overwrite")
    return spins_path, listeners_path


def shareable_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the shareable plays and listeners, check that every play finds
    its listener, and return the plays joined to their listeners."""
    out = out or work_dir(spark, "shareable")
    spins_path, listeners_path = build_shareable(tables.track_log(spark, root), out)
    spins = spark.read.parquet(spins_path)
    listeners = spark.read.parquet(listeners_path)
    check = check_join(spins, listeners, "listener_id").first()
    if check["orphaned"] != 0:
        raise ValueError(f"{check['orphaned']} shareable plays find no listener")
    return enrich(spins, listeners)


def listeners_in_groups(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Listeners of the latest snapshot, none of whom stands out by attributes.

    Everyone gets the values of a group of at least ``least`` listeners: the
    ages, genders, subscription types and countries in it and its first and
    last zip code.  A listener with differing rows counts with the first of them.
    """
    rows = snapshot_rows(tables.listeners(spark, root))
    first = rows.groupBy("listener_id").agg(F.min(F.struct(*tables.LISTENER_ATTRIBUTES)).alias("first"))
    return publish_groups(
        first.select("listener_id", "first.*"),
        {"age": "ages", "gender": "genders", "subscription_type": "subscription_types", "country": "countries"},
        {"zipcode": ("zip_from", "zip_to")}, "listener_id", least)
