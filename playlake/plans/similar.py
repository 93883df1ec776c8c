"""Jobs that find tracks with the same listeners and artists with the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import similar
from playlake.sources import tables


def track_similarity_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tracks whose listeners overlap by 0.3 or more."""
    return similar.similar_tracks(tables.spins(spark, root))


#: Every such pair; the job may miss some under 0.375.
ALL_SIMILAR_TRACKS = """
WITH heard AS (SELECT DISTINCT track_id, listener_id FROM spins WHERE elapsed_seconds > 30 AND listener_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS n FROM heard),
pairs AS (SELECT a.track_id, b.track_id AS other_track_id, count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS jaccard
          FROM sized a JOIN sized b ON a.listener_id = b.listener_id AND a.track_id < b.track_id
          WHERE a.n >= 10 AND b.n >= 10 GROUP BY a.track_id, b.track_id)
SELECT * FROM pairs WHERE jaccard >= 0.3
"""


def same_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose name is much like another id's, with the most similar one."""
    return similar.same_artists(similar.artist_names(tables.track_log(spark, root)))


SAME_ARTIST_IDS_SQL = """
WITH named AS (SELECT artist_id, lower(trim(artist_name)) AS artist_name, count(*) AS n FROM track_log GROUP BY ALL),
names AS (SELECT artist_id, artist_name FROM named WHERE artist_name <> ''
          QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name) = 1),
runs AS (SELECT DISTINCT artist_id, artist_name, substr('  ' || artist_name || ' ', i, 3) AS run
         FROM names, range(1, 1000) r(i) WHERE i <= length(artist_name) + 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS n FROM runs),
pairs AS (SELECT a.artist_id, a.artist_name, b.artist_id AS other_artist_id, b.artist_name AS other_name,
                 count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
          FROM sized a JOIN sized b ON a.run = b.run AND a.artist_id <> b.artist_id GROUP BY ALL)
SELECT * FROM pairs WHERE similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id) = 1
"""
