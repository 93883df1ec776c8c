"""Play-activity measures computed from spins alone.

Most measures count *valid plays*: distinct spins rows (all columns) longer
than 30 seconds.  Every measure is a grouped aggregate, which Spark computes
partially in each task before shuffling, so a hot listener or track is
pre-summed where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.labels import canonical_source
from playlake.functions.times import utc_date, utc_hour
from playlake.operators.core import dedupe_rows, listener_plays, valid_plays
from playlake.operators.ranking import top_n_per_group
from playlake.session import saved
from playlake.sources.tables import SPIN_COLUMNS


def _seconds(col: str = "elapsed_seconds"):
    return F.sum(F.col(col)).cast("long")


def top_tracks_per_day(spins: DataFrame, n: int = 10) -> DataFrame:
    per_track = (valid_plays(spins).groupBy("batch_day", "track_id")
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.count_distinct("listener_id").alias("listeners")))
    ranked = top_n_per_group(per_track, ["batch_day"],
                             [F.col("plays").desc(), F.col("track_id").asc()], n, "track_id")
    return ranked.select("batch_day", "rank", "track_id", "plays", "listeners")


def listener_daily_activity(spins: DataFrame) -> DataFrame:
    plays = valid_plays(spins).where(F.col("listener_id").isNotNull())
    return (plays.groupBy("listener_id", "batch_day")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("track_id").alias("tracks"),
                 F.count_distinct("artist_id").alias("artists"),
                 _seconds().alias("seconds"),
                 F.min("date_time").alias("first_play"),
                 F.max("date_time").alias("last_play")))


def skip_rate_by_source(spins: DataFrame, seconds: int = 30) -> DataFrame:
    rows = (dedupe_rows(spins.select(*SPIN_COLUMNS))
            .where(F.col("elapsed_seconds") >= 0)
            .withColumn("source", canonical_source("play_source"))
            .where(F.col("source").isNotNull()))
    return (rows.groupBy(F.col("source").alias("play_source"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("elapsed_seconds") <= seconds).alias("skips"))
            .withColumn("skip_rate", F.col("skips") / F.col("plays")))


def hourly_plays(spins: DataFrame) -> DataFrame:
    return (valid_plays(spins).withColumn("hour", utc_hour("date_time"))
            .groupBy("batch_day", "hour")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners")))


def repeat_listens(spins: DataFrame, min_plays: int = 3) -> DataFrame:
    plays = valid_plays(spins).where(F.col("listener_id").isNotNull())
    return (plays.groupBy("batch_day", "listener_id", "track_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.min("date_time").alias("first_play"),
                 F.max("date_time").alias("last_play"))
            .where(F.col("plays") >= min_plays))


def artist_daily_reach(spins: DataFrame) -> DataFrame:
    return (valid_plays(spins).groupBy("batch_day", "artist_id")
            .agg(F.count_distinct("listener_id").alias("listeners"),
                 F.count(F.lit(1)).alias("plays"),
                 _seconds().alias("seconds")))


def calendar(spark, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day of ``start..end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def weekly_active_listeners(spins: DataFrame, start, end, window_days: int = 7) -> DataFrame:
    """Distinct active listeners and plays in the trailing ``window_days``.

    Plays are first summed per (batch_day, listener); only those much smaller
    rows are copied into the ``window_days`` windows they belong to.
    """
    first = F.date_sub(F.lit(start).cast("date"), window_days - 1)
    needed = spins.where(F.col("batch_day").between(first, F.lit(end).cast("date")))
    daily = listener_plays(needed).where(F.col("listener_id").isNotNull())
    spread = (daily.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
              .withColumn("day", F.date_add("batch_day", F.col("k")))
              .where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    per_day = spread.groupBy("day").agg(F.count_distinct("listener_id").alias("active"),
                                        F.sum("plays").cast("long").alias("plays"))
    days = calendar(spins.sparkSession, start, end)
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    F.coalesce("plays", F.lit(0)).cast("long").alias("plays")))


def hot_listeners(spins: DataFrame, one_in: int = 100) -> DataFrame:
    """Listeners with at least one play in ``one_in`` of their batch day,
    compared in integers so a share exactly at the threshold passes."""
    # One small row per day and listener; the totals are sums of the same rows.
    daily = saved(listener_plays(spins))
    totals = daily.groupBy("batch_day").agg(F.sum("plays").alias("total"))
    return (daily.where(F.col("listener_id").isNotNull()).join(totals, "batch_day")
            .where(F.col("plays") * F.lit(one_in) >= F.col("total"))
            .select("batch_day", "listener_id", "plays",
                    (F.col("plays") / F.col("total")).alias("share")))


def spins_by_event_day(spins: DataFrame) -> DataFrame:
    return (valid_plays(spins).withColumn("event_day", utc_date("date_time"))
            .groupBy("event_day", "batch_day")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners")))


def late_spins(spins: DataFrame) -> DataFrame:
    lagged = spins.withColumn(
        "lag_days", F.datediff("batch_day", utc_date("date_time")).cast("int"))
    return (lagged.where(F.col("lag_days") != 0).groupBy("batch_day", "lag_days")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("listener_id").alias("listeners")))


def duplicate_spins(spins: DataFrame) -> DataFrame:
    return (spins.groupBy(*SPIN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def artist_name_variants(spins: DataFrame) -> DataFrame:
    """Artists spelled more than one way.  Names are first counted per
    (artist, name), so each artist's list holds its few spellings only."""
    per_name = spins.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("artist_id")
            .agg(F.array_sort(F.collect_list("artist_name")).alias("names"),
                 F.min_by("artist_name", F.struct(-F.col("n"), F.col("artist_name"))).alias("top_name"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("names") >= 2))


def session_starts(points: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Mark each distinct (listener_id, date_time) point that starts a session.

    A point starts a session when no earlier point of its listener lies
    within ``gap_seconds`` before it.  Points are cut into buckets of
    ``gap_seconds``; the previous point is either in the same bucket (an
    ordered window over one bucket, so at most ``gap_seconds`` distinct
    seconds) or is the last point of the bucket just before.
    """
    secs = F.unix_seconds("date_time")
    pts = points.withColumn("bucket", F.floor(secs / gap_seconds))
    in_bucket = Window.partitionBy("listener_id", "bucket").orderBy("date_time")
    pts = pts.withColumn("prev", F.lag("date_time").over(in_bucket))
    last_of_bucket = (pts.groupBy("listener_id", "bucket").agg(F.max("date_time").alias("prev_bucket_last"))
                      .withColumn("bucket", F.col("bucket") + 1))
    pts = pts.join(last_of_bucket, ["listener_id", "bucket"], "left")
    prev = F.coalesce("prev", "prev_bucket_last")
    return pts.withColumn("is_start", prev.isNull() | (secs - F.unix_seconds(prev) > gap_seconds)) \
              .drop("prev", "prev_bucket_last")


def assign_sessions(starts: DataFrame) -> DataFrame:
    """Give each point the start of its session: the latest start at or
    before it.  Within a bucket that is a running maximum over the bucket;
    otherwise it is carried from earlier buckets through a running maximum
    over one summary row per active bucket of the listener."""
    start_time = F.when(F.col("is_start"), F.col("date_time"))
    in_bucket = (Window.partitionBy("listener_id", "bucket").orderBy("date_time")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = starts.withColumn("start_so_far", F.max(start_time).over(in_bucket))
    per_bucket = starts.groupBy("listener_id", "bucket").agg(F.max(start_time).alias("bucket_start"))
    earlier = (Window.partitionBy("listener_id").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.withColumn("carried", F.max("bucket_start").over(earlier)).drop("bucket_start")
    return (pts.join(carry, ["listener_id", "bucket"])
            .select("listener_id", "date_time",
                    F.coalesce("start_so_far", "carried").alias("session_start")))


def listening_sessions(spins: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each listener's distinct plays, split by gaps of more than
    ``gap_seconds`` between play starts.

    Plays are reduced to distinct (listener, start second) points, sessions
    are found on those points with bucket-bounded windows (see
    ``session_starts`` and ``assign_sessions``), and plays are then summed
    per session with partial aggregation, so even one endless session of a
    hot listener is spread over many tasks.
    """
    # Both are needed several times; spins are read and de-duplicated once.
    plays = saved(dedupe_rows(spins.select(*SPIN_COLUMNS)).where(F.col("listener_id").isNotNull()))
    starts = saved(session_starts(plays.select("listener_id", "date_time").distinct(), gap_seconds))
    sessions = assign_sessions(starts)
    tagged = plays.join(sessions, ["listener_id", "date_time"])
    return (tagged.groupBy("listener_id", "session_start")
            .agg(F.max("date_time").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("track_id").alias("tracks"),
                 F.coalesce(F.sum(F.when(F.col("elapsed_seconds") >= 0, F.col("elapsed_seconds"))),
                            F.lit(0)).cast("long").alias("seconds"))
            .select("listener_id", "session_start", "session_end", "plays", "tracks", "seconds"))


def listener_retention(spins: DataFrame) -> DataFrame:
    """Per batch day: listeners with a valid play, how many of them play again
    on the next batch day present (missing batches are skipped), and that
    share.  The day-to-next-day map holds one row per batch day."""
    daily = (valid_plays(spins).where(F.col("listener_id").isNotNull())
             .select("batch_day", "listener_id").distinct())
    days = daily.select("batch_day").distinct()
    nxt = days.withColumn("next_day", F.lead("batch_day").over(Window.orderBy("batch_day")))
    again = daily.select("listener_id", F.col("batch_day").alias("next_day"), F.lit(True).alias("back"))
    joined = daily.join(nxt, "batch_day").join(again, ["listener_id", "next_day"], "left")
    return (joined.groupBy("batch_day", "next_day")
            .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("back")).alias("retained"))
            .select("batch_day", "next_day", "active",
                    F.when(F.col("next_day").isNotNull(), F.col("retained")).alias("retained"),
                    F.when(F.col("next_day").isNotNull(), F.col("retained") / F.col("active"))
                    .alias("retention")))


def session_stats_by_day(sessions: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, listeners, plays, plays per
    session and the longest session in seconds."""
    return (sessions.withColumn("day", utc_date("session_start"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("listener_id").alias("listeners"),
                 F.sum("plays").cast("long").alias("plays"),
                 F.max(F.unix_seconds("session_end") - F.unix_seconds("session_start"))
                 .cast("long").alias("longest_seconds"))
            .withColumn("plays_per_session", F.col("plays") / F.col("sessions")))


def next_tracks(spins: DataFrame, n: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """For each track the ``n`` tracks most often played right after it.

    A listener's next play counts if it starts within ``gap_seconds``.  It is
    then in the same stretch of ``gap_seconds`` or the first of the next one,
    so no task orders a listener's whole history; plays of one track in one
    second are one row with a count.
    """
    bucket = F.floor(F.unix_seconds("date_time") / gap_seconds)
    plays = (valid_plays(spins).where(F.col("listener_id").isNotNull())
             .groupBy("listener_id", bucket.alias("bucket"), "date_time", "track_id")
             .agg(F.count(F.lit(1)).alias("copies")))
    first = (plays.groupBy("listener_id", (F.col("bucket") - 1).alias("bucket"))
             .agg(F.min(F.struct("date_time", "track_id")).alias("first")))
    order = Window.partitionBy("listener_id", "bucket").orderBy("date_time", "track_id")
    following = (plays.withColumn("after", F.lead(F.struct("date_time", "track_id")).over(order))
                 .join(first, ["listener_id", "bucket"], "left")
                 .withColumn("after", F.coalesce("after", "first")))
    near = F.unix_seconds("after.date_time") - F.unix_seconds("date_time") <= gap_seconds
    links = (following.where(near).select("track_id", F.col("after.track_id").alias("next_track_id"), F.lit(1).alias("n"))
             .unionAll(plays.where("copies > 1").select("track_id", "track_id", F.col("copies") - 1)))
    pairs = links.groupBy("track_id", "next_track_id").agg(F.sum("n").alias("times"))
    totals = pairs.groupBy("track_id").agg(F.sum("times").alias("all"))
    top = top_n_per_group(pairs, ["track_id"], [F.col("times").desc(), F.col("next_track_id")], n, "next_track_id")
    return top.join(totals, "track_id").select("track_id", "rank", "next_track_id", "times",
                                               (F.col("times") / F.col("all")).alias("share"))
