"""Report jobs over the enriched dataset.

Each job takes ``(spark, root)``, reads the tables under ``root`` and returns a
lazy DataFrame.  Given ``dataset_path`` (see ``materialize_enriched_dataset``)
a report reads the stored enriched dataset instead of rebuilding it.  Grouped counts use Spark's partial (map-side) aggregation, so
a hot zip code or listener is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.labels import (PLAY_SOURCES, canonical_source,
                                       canonical_subscription)
from playlake.operators.core import DATASET_COLUMNS, count_by, count_enriched, enriched_dataset, sort_report
from playlake.operators.ranking import top_n_per_group
from playlake.plans.sqltext import canonical_source as sql_canonical_source
from playlake.plans.sqltext import canonical_subscription as sql_canonical_subscription
from playlake.sources import tables
from playlake.sources.sinks import write_parquet

REPORT_KEYS = ("zipcode", "subscription_type")

# DuckDB rendering of the enriched dataset, shared by the reference SQL below.
ENRICHED_DATASET_SQL = """
WITH snap AS (
  SELECT DISTINCT listener_id, age, gender, subscription_type, country, zipcode
  FROM listeners WHERE snapshot_day = (SELECT max(snapshot_day) FROM listeners)
), plays AS (
  SELECT DISTINCT * FROM spins WHERE elapsed_seconds > 30
)
SELECT p.batch_day, p.listener_id, p.artist_id, p.artist_name, p.track_id,
       p.track_title, p.date_time, p.elapsed_seconds, p.play_source,
       s.age, s.gender, s.subscription_type, s.country, s.zipcode
FROM plays p JOIN snap s ON p.listener_id = s.listener_id
"""

ZIP_SUBSCRIPTION_COUNTS_SQL = f"""
SELECT zipcode, subscription_type, count(*) AS spins
FROM ({ENRICHED_DATASET_SQL}) d
GROUP BY zipcode, subscription_type
ORDER BY zipcode NULLS FIRST, subscription_type NULLS FIRST
"""

DAILY_ZIP_SUBSCRIPTION_COUNTS_SQL = f"""
SELECT batch_day, zipcode, subscription_type, count(*) AS spins
FROM ({ENRICHED_DATASET_SQL}) d
GROUP BY batch_day, zipcode, subscription_type
ORDER BY batch_day, zipcode NULLS FIRST, subscription_type NULLS FIRST
"""


def _dataset(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    if dataset_path:
        return (spark.read.parquet(dataset_path)
                .withColumn("batch_day", F.col("batch_day").cast("date"))
                .select(*DATASET_COLUMNS))
    return enriched_dataset(tables.spins(spark, root), tables.listeners(spark, root))


def _counts(spark: SparkSession, root: str, keys: tuple[str, ...]) -> DataFrame:
    return count_enriched(tables.spins(spark, root), tables.listeners(spark, root), keys)


def materialize_enriched_dataset(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the enriched dataset once, partitioned by batch day, and return
    it read back.  Report jobs given ``dataset_path=path`` then read it
    instead of repeating the join and de-duplication, and day filters prune
    its folders."""
    write_parquet(_dataset(spark, root), path, mode="overwrite", partition_by=("batch_day",))
    return _dataset(spark, root, path)


def enriched_dataset_job(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Row-level deliverable for every batch day."""
    return _dataset(spark, root, dataset_path)


def zip_subscription_report(dataset: DataFrame) -> DataFrame:
    """Plays per zip code and subscription type, sorted for delivery."""
    return sort_report(count_by(dataset, REPORT_KEYS, "spins"), REPORT_KEYS)


def zip_subscription_counts(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Plays per zip code and subscription type over all batch days."""
    if dataset_path is None:
        return sort_report(_counts(spark, root, REPORT_KEYS), REPORT_KEYS)
    return zip_subscription_report(_dataset(spark, root, dataset_path))


def daily_zip_subscription_counts(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """The daily report for every batch day at once."""
    keys = ("batch_day",) + REPORT_KEYS
    if dataset_path is None:
        return sort_report(_counts(spark, root, keys), keys)
    return sort_report(count_by(_dataset(spark, root, dataset_path), keys, "spins"), keys)


def top_artists_per_zip(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """The three most played artists in each zip code of the enriched dataset."""
    per_artist = (_dataset(spark, root, dataset_path).where(F.col("zipcode").isNotNull())
                  .groupBy("zipcode", "artist_id").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_n_per_group(per_artist, ["zipcode"],
                             [F.col("plays").desc(), F.col("artist_id").asc()], 3, "artist_id")
    return ranked.select("zipcode", "rank", "artist_id", "plays")


TOP_ARTISTS_PER_ZIP_SQL = f"""
WITH a AS (SELECT zipcode, artist_id, count(*) AS plays FROM ({ENRICHED_DATASET_SQL}) d
           WHERE zipcode IS NOT NULL GROUP BY zipcode, artist_id),
r AS (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY plays DESC, artist_id) AS rk FROM a)
SELECT zipcode, CAST(rk AS INTEGER) AS rank, artist_id, plays FROM r WHERE rk <= 3
"""


def daily_plays_by_subscription(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Per batch day and canonical subscription type: plays, listeners, seconds."""
    ds = _dataset(spark, root, dataset_path).withColumn("t", canonical_subscription("subscription_type"))
    return (ds.groupBy("batch_day", F.col("t").alias("subscription_type"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners"),
                 F.sum("elapsed_seconds").cast("long").alias("seconds")))


DAILY_PLAYS_BY_SUBSCRIPTION_SQL = f"""
SELECT batch_day, {sql_canonical_subscription()} AS subscription_type, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners, CAST(sum(elapsed_seconds) AS BIGINT) AS seconds
FROM ({ENRICHED_DATASET_SQL}) d GROUP BY ALL
"""


def listening_time_by_zip(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Per batch day and zip code: seconds, plays and listeners."""
    return (_dataset(spark, root, dataset_path).groupBy("batch_day", "zipcode")
            .agg(F.sum("elapsed_seconds").cast("long").alias("seconds"),
                 F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners")))


LISTENING_TIME_BY_ZIP_SQL = f"""
SELECT batch_day, zipcode, CAST(sum(elapsed_seconds) AS BIGINT) AS seconds, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM ({ENRICHED_DATASET_SQL}) d GROUP BY ALL
"""


def plays_by_age_gender(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Plays, listeners and seconds per raw age bucket and gender."""
    return (_dataset(spark, root, dataset_path).groupBy("age", "gender")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners"),
                 F.sum("elapsed_seconds").cast("long").alias("seconds")))


PLAYS_BY_AGE_GENDER_SQL = f"""
SELECT age, gender, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       CAST(sum(elapsed_seconds) AS BIGINT) AS seconds
FROM ({ENRICHED_DATASET_SQL}) d GROUP BY ALL
"""


def _source_column(label: str) -> str:
    return label.lower().replace(" ", "_")


def source_mix_by_subscription(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """Plays pivoted: one row per canonical subscription type, one column per
    canonical play source, plus ``other``.  The pivot values are listed up
    front, so Spark needs no extra pass to discover them."""
    ds = (_dataset(spark, root, dataset_path)
          .withColumn("t", canonical_subscription("subscription_type"))
          .withColumn("src", F.coalesce(canonical_source("play_source"), F.lit("other"))))
    values = list(PLAY_SOURCES) + ["other"]
    pivoted = ds.groupBy("t").pivot("src", values).agg(F.count(F.lit(1)))
    return pivoted.select(
        F.col("t").alias("subscription_type"),
        *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(_source_column(v)) for v in values])


SOURCE_MIX_BY_SUBSCRIPTION_SQL = f"""
SELECT {sql_canonical_subscription()} AS subscription_type,
       {', '.join(f"count(*) FILTER (WHERE {sql_canonical_source()} = '{s}') AS {_source_column(s)}" for s in PLAY_SOURCES)},
       count(*) FILTER (WHERE {sql_canonical_source()} IS NULL) AS other
FROM ({ENRICHED_DATASET_SQL}) d GROUP BY 1
"""


def zip_subscription_rollup(spark: SparkSession, root: str, dataset_path: str | None = None) -> DataFrame:
    """The zip and subscription report with zip subtotals and a grand total.
    ``level`` tells subtotal rows (1, 0) from groups whose value is null (2)."""
    rolled = _dataset(spark, root, dataset_path).rollup("zipcode", "subscription_type").agg(
        F.count(F.lit(1)).alias("spins"), F.grouping_id().alias("gid"))
    return rolled.select((F.lit(2) - F.bit_count("gid")).cast("int").alias("level"),
                         "zipcode", "subscription_type", "spins")


ZIP_SUBSCRIPTION_ROLLUP_SQL = f"""
SELECT CAST(2 - (grouping(zipcode) + grouping(subscription_type)) AS INTEGER) AS level,
       zipcode, subscription_type, count(*) AS spins
FROM ({ENRICHED_DATASET_SQL}) d GROUP BY ROLLUP (zipcode, subscription_type)
"""
