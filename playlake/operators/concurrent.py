"""Who listens at the same moment.

Plays last an hour at most, so every play lies in one or two hours of the
clock.  Each hour is worked out by itself; no step orders all plays of a
listener or a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest play in seconds; longer ones are faulty.
LONGEST = 3600


def playing(spins: DataFrame, least_seconds: int) -> DataFrame:
    """Plays with a listener and a sound duration, with ``start`` and ``end`` in microseconds."""
    start = F.unix_micros("date_time").alias("start")
    return spins.where(F.col("listener_id").isNotNull() & F.col("elapsed_seconds").between(least_seconds, LONGEST)).select(
        "*", start, (start + F.col("elapsed_seconds").cast("bigint") * 1_000_000).alias("end"))


def hours_touched(start: Column, end: Column) -> Column:
    """The clock hours, counted from 1970, in which a play runs."""
    hour = F.lit(LONGEST * 1_000_000)
    whole = lambda x: ((x - F.pmod(x, hour)) / hour).cast("bigint")
    return F.sequence(whole(start), whole(end - 1))


def peak_listening(spins: DataFrame) -> DataFrame:
    """Per UTC date with a play: ``day``, the greatest number of ``listeners``
    at one moment, and ``peak_start``, the first such moment.

    A listener counts once however many of their plays overlap, from a play's
    start until just before its end."""
    hour = LONGEST * 1_000_000
    # Plays with one start are as long as the longest, so an hour of the
    # busiest listener has a row for each of its seconds at most.
    plays = playing(spins, 1).groupBy("listener_id", "start").agg(F.max("end").alias("end"))
    parts = plays.withColumn("hour", F.explode(hours_touched(F.col("start"), F.col("end")))).select(
        "listener_id", "hour", F.greatest("start", F.col("hour") * hour).alias("from"),
        F.least("end", (F.col("hour") + 1) * hour).alias("to"), (F.col("start") >= F.col("hour") * hour).alias("begins"))
    # A play adds to what earlier ones cover from where they all have ended.
    earlier = Window.partitionBy("listener_id", "hour").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.least(F.greatest("from", F.max("to").over(earlier)), "to")
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    changes = (parts.withColumn("begin", begin)
               .select("hour", "begins", F.explode(F.array(step(F.col("begin"), 1), step(F.col("to"), -1))).alias("step"))
               .groupBy("hour", "step.at").agg(F.sum("step.change").alias("change"), F.max("begins").alias("begins")))
    now = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The end of an hour belongs to the next one.
    moment = F.when(F.col("at") < (F.col("hour") + 1) * hour, F.struct("listeners", (-F.col("at")).alias("at")))
    return (changes.withColumn("listeners", now).groupBy(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
            .agg(F.max(moment).alias("peak"), F.max("begins").alias("begins")).where("begins")
            .select("day", F.col("peak.listeners").alias("listeners"), F.timestamp_micros(-F.col("peak.at")).alias("peak_start")))


def conflicting(plays: DataFrame) -> DataFrame:
    """Plays that run for more than 30 seconds at the same time as another of
    their listener, from ``plays`` with ``start``, ``end`` and one of their
    ``hour``s; only plays of one hour are held against each other."""
    order = Window.partitionBy("listener_id", "hour").orderBy("start", "end", "track_id")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    overlap = F.greatest(before - F.col("start"), F.col("end") - F.lead("start").over(order))
    return plays.withColumn("overlap", overlap).where(F.col("overlap") > 30_000_000).drop("overlap")
