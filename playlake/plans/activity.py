"""Jobs measuring listening activity from spins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import activity as ops
from playlake.operators import concurrent
from playlake.plans.sqltext import VALID_PLAYS, canonical_source, utc_date, utc_hour
from playlake.sources import tables

WEEK_START, WEEK_END = "2019-02-07", "2019-02-14"


def top_tracks_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played tracks of each batch day."""
    return ops.top_tracks_per_day(tables.spins(spark, root))


TOP_TRACKS_PER_DAY_SQL = f"""
WITH v AS ({VALID_PLAYS}),
t AS (SELECT batch_day, track_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners
      FROM v GROUP BY batch_day, track_id),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_day ORDER BY plays DESC, track_id) AS rk FROM t)
SELECT batch_day, CAST(rk AS INTEGER) AS rank, track_id, plays, listeners FROM r WHERE rk <= 10
"""


def listener_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and batch day: plays, tracks, artists, seconds, first and last play."""
    return ops.listener_daily_activity(tables.spins(spark, root))


LISTENER_DAILY_ACTIVITY_SQL = f"""
SELECT listener_id, batch_day, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       count(DISTINCT artist_id) AS artists, CAST(sum(elapsed_seconds) AS BIGINT) AS seconds,
       min(date_time) AS first_play, max(date_time) AS last_play
FROM ({VALID_PLAYS}) v WHERE listener_id IS NOT NULL GROUP BY listener_id, batch_day
"""


def skip_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays skipped within 30 seconds per canonical play source."""
    return ops.skip_rate_by_source(tables.spins(spark, root))


SKIP_RATE_BY_SOURCE_SQL = f"""
WITH r AS (SELECT {canonical_source()} AS src, elapsed_seconds
           FROM (SELECT DISTINCT * FROM spins) s WHERE elapsed_seconds >= 0)
SELECT src AS play_source, count(*) AS plays,
       count(*) FILTER (WHERE elapsed_seconds <= 30) AS skips,
       CAST(count(*) FILTER (WHERE elapsed_seconds <= 30) AS DOUBLE) / count(*) AS skip_rate
FROM r WHERE src IS NOT NULL GROUP BY src
"""


def hourly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per batch day and UTC hour of the play."""
    return ops.hourly_plays(tables.spins(spark, root))


HOURLY_PLAYS_SQL = f"""
SELECT batch_day, {utc_hour('date_time')} AS hour, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM ({VALID_PLAYS}) v GROUP BY ALL
"""


def repeat_listens(spark: SparkSession, root: str) -> DataFrame:
    """Listener and track pairs played at least three times on one batch day."""
    return ops.repeat_listens(tables.spins(spark, root))


REPEAT_LISTENS_SQL = f"""
SELECT batch_day, listener_id, track_id, count(*) AS plays,
       min(date_time) AS first_play, max(date_time) AS last_play
FROM ({VALID_PLAYS}) v WHERE listener_id IS NOT NULL
GROUP BY batch_day, listener_id, track_id HAVING count(*) >= 3
"""


def artist_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners, plays and seconds per artist and batch day."""
    return ops.artist_daily_reach(tables.spins(spark, root))


ARTIST_DAILY_REACH_SQL = f"""
SELECT batch_day, artist_id, count(DISTINCT listener_id) AS listeners, count(*) AS plays,
       CAST(sum(elapsed_seconds) AS BIGINT) AS seconds
FROM ({VALID_PLAYS}) v GROUP BY batch_day, artist_id
"""


def weekly_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners with a valid play in the seven batch days ending each day."""
    return ops.weekly_active_listeners(tables.spins(spark, root), WEEK_START, WEEK_END)


WEEKLY_ACTIVE_LISTENERS_SQL = f"""
WITH v AS ({VALID_PLAYS} AND listener_id IS NOT NULL),
d AS (SELECT CAST(x AS DATE) AS day
      FROM range(DATE '{WEEK_START}', DATE '{WEEK_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))
SELECT d.day, count(DISTINCT v.listener_id) AS active, count(v.listener_id) AS plays
FROM d LEFT JOIN v ON v.batch_day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""


def hot_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listeners holding at least one percent of a batch day's plays."""
    return ops.hot_listeners(tables.spins(spark, root))


HOT_LISTENERS_SQL = f"""
WITH v AS ({VALID_PLAYS}),
t AS (SELECT batch_day, count(*) AS total FROM v GROUP BY batch_day),
p AS (SELECT batch_day, listener_id, count(*) AS plays FROM v
      WHERE listener_id IS NOT NULL GROUP BY batch_day, listener_id)
SELECT p.batch_day, p.listener_id, p.plays, CAST(p.plays AS DOUBLE) / t.total AS share
FROM p JOIN t ON p.batch_day = t.batch_day WHERE p.plays * 100 >= t.total
"""


def spins_by_event_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid plays restated by the UTC date they happened."""
    return ops.spins_by_event_day(tables.spins(spark, root))


SPINS_BY_EVENT_DAY_SQL = f"""
SELECT {utc_date('date_time')} AS event_day, batch_day, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM ({VALID_PLAYS}) v GROUP BY ALL
"""


def late_spins(spark: SparkSession, root: str) -> DataFrame:
    """Plays each batch carried from other dates, by days of lag."""
    return ops.late_spins(tables.spins(spark, root))


LATE_SPINS_SQL = f"""
SELECT batch_day, CAST(batch_day - {utc_date('date_time')} AS INTEGER) AS lag_days,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM spins WHERE batch_day <> {utc_date('date_time')} GROUP BY ALL
"""


def duplicate_spins(spark: SparkSession, root: str) -> DataFrame:
    """Play rows delivered more than once, with their number of copies."""
    return ops.duplicate_spins(tables.spins(spark, root))


DUPLICATE_SPINS_SQL = """
SELECT batch_day, artist_id, artist_name, track_id, track_title, date_time,
       elapsed_seconds, play_source, listener_id, count(*) AS copies
FROM spins GROUP BY ALL HAVING count(*) >= 2
"""


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose plays carry more than one spelling of the name."""
    return ops.artist_name_variants(tables.spins(spark, root))


ARTIST_NAME_VARIANTS_SQL = """
WITH n AS (SELECT artist_id, artist_name, count(*) AS n FROM spins GROUP BY artist_id, artist_name)
SELECT artist_id, list_sort(list(artist_name)) AS names,
       first(artist_name ORDER BY n DESC, artist_name) AS top_name,
       CAST(sum(n) AS BIGINT) AS rows
FROM n GROUP BY artist_id HAVING count(*) >= 2
"""


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions split by more than thirty minutes without a play start."""
    return ops.listening_sessions(tables.spins(spark, root))





LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM spins WHERE listener_id IS NOT NULL),
t AS (SELECT DISTINCT listener_id, date_time FROM p),
s AS (SELECT listener_id, date_time,
             CASE WHEN lag(date_time) OVER w IS NULL
                    OR epoch(date_time) - epoch(lag(date_time) OVER w) > 1800 THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY listener_id ORDER BY date_time)),
g AS (SELECT listener_id, date_time,
             sum(st) OVER (PARTITION BY listener_id ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT p.listener_id, min(p.date_time) AS session_start, max(p.date_time) AS session_end,
       count(*) AS plays, count(DISTINCT p.track_id) AS tracks,
       CAST(coalesce(sum(CASE WHEN p.elapsed_seconds >= 0 THEN p.elapsed_seconds END), 0) AS BIGINT) AS seconds
FROM p JOIN g ON p.listener_id = g.listener_id AND p.date_time = g.date_time
GROUP BY p.listener_id, g.sid
"""


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners active on a batch day who are active again on the next one."""
    return ops.listener_retention(tables.spins(spark, root))


LISTENER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT batch_day, listener_id FROM ({VALID_PLAYS}) v WHERE listener_id IS NOT NULL),
n AS (SELECT batch_day, lead(batch_day) OVER (ORDER BY batch_day) AS next_day
      FROM (SELECT DISTINCT batch_day FROM d) x)
SELECT d.batch_day, n.next_day, count(*) AS active,
       CASE WHEN n.next_day IS NOT NULL THEN count(a.listener_id) END AS retained,
       CASE WHEN n.next_day IS NOT NULL THEN count(a.listener_id) / count(*) END AS retention
FROM d JOIN n ON d.batch_day = n.batch_day
LEFT JOIN d a ON a.listener_id = d.listener_id AND a.batch_day = n.next_day
GROUP BY d.batch_day, n.next_day
"""


def session_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day of session start: sessions, listeners, plays and the longest session."""
    return ops.session_stats_by_day(ops.listening_sessions(tables.spins(spark, root)))


SESSION_STATS_BY_DAY_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL})
SELECT {utc_date('session_start')} AS day, count(*) AS sessions, count(DISTINCT listener_id) AS listeners,
       CAST(sum(plays) AS BIGINT) AS plays,
       CAST(max(epoch(session_end) - epoch(session_start)) AS BIGINT) AS longest_seconds,
       sum(plays) / count(*) AS plays_per_session
FROM s GROUP BY 1
"""


def next_tracks(spark: SparkSession, root: str) -> DataFrame:
    """For each track, the ten tracks that listeners most often play right after it."""
    return ops.next_tracks(tables.spins(spark, root))


NEXT_TRACKS_SQL = f"""
WITH v AS ({VALID_PLAYS} AND listener_id IS NOT NULL),
f AS (SELECT track_id, date_time, lead(track_id) OVER w AS next_track_id, lead(date_time) OVER w AS next_time
      FROM v WINDOW w AS (PARTITION BY listener_id ORDER BY date_time, track_id)),
p AS (SELECT track_id, next_track_id, count(*) AS times FROM f
      WHERE epoch(next_time) - epoch(date_time) <= 1800 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_track_id) AS rk,
             sum(times) OVER (PARTITION BY track_id) AS total FROM p)
SELECT track_id, CAST(rk AS INTEGER) AS rank, next_track_id, times, times / total AS share FROM r WHERE rk <= 10
"""


def peak_listening(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date, the most listeners who listened at the same moment, and when."""
    return concurrent.peak_listening(tables.spins(spark, root))


PEAK_LISTENING_SQL = """
WITH plays AS (SELECT DISTINCT listener_id, epoch_us(date_time) AS s, epoch_us(date_time) + elapsed_seconds * 1000000 AS e
               FROM spins WHERE listener_id IS NOT NULL AND elapsed_seconds BETWEEN 1 AND 3600),
moments AS (SELECT s AS t FROM plays UNION SELECT s - s % 86400000000 FROM plays),
counts AS (SELECT t, count(DISTINCT listener_id) AS n FROM moments JOIN plays ON s <= t AND e > t GROUP BY t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t // 86400000000 ORDER BY n DESC, t) AS rk FROM counts)
SELECT CAST(make_timestamp(t) AS DATE) AS day, n AS listeners, make_timestamp(t) AS peak_start FROM ranked WHERE rk = 1
"""
