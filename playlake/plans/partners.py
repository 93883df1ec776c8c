"""Deliver each content partner its own plays and their report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.core import SHARES, count_by, enriched_dataset, join_dealt
from playlake.plans.reports import ENRICHED_DATASET_SQL
from playlake.session import saved, work_dir
from playlake.sources import tables
from playlake.sources.sinks import write_parquet

REPORT_GROUPS = ("partner_id", "artist_id", "track_id", "zipcode", "subscription_type")


def _name(column: str) -> Column:
    return F.lower(F.trim(column))


def track_partners(log: DataFrame) -> DataFrame:
    """The partner of each artist name and track title, outer spaces and case
    aside, where the log names exactly one."""
    named = log.groupBy(_name("artist_name").alias("artist"), _name("track_title").alias("title")).agg(
        F.min("partner_id").alias("partner_id"), F.max("partner_id").alias("other"))
    return named.where(F.col("partner_id") == F.col("other")).drop("other")


def partner_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each partner's dataset rows and play counts to folders of its own
    and return all partners' counts.

    ``out/dataset`` and ``out/report`` hold one ``partner_id=`` folder each per
    partner.  Plays that no partner or several could claim are in
    ``out/without_partner`` and counted under a null partner.
    """
    out = out or work_dir(spark, "partner-delivery")
    plays = enriched_dataset(tables.spins(spark, root), tables.listeners(spark, root), shares=SHARES)
    partners = track_partners(tables.track_log(spark, root))
    named = plays.withColumns({"artist": _name("artist_name"), "title": _name("track_title")})
    credited = saved(join_dealt(named, partners, ["artist", "title"], "left").drop("artist", "title"))
    report = saved(count_by(credited, REPORT_GROUPS))
    for name, rows in (("dataset", credited), ("report", report)):
        # Large partners are written by several tasks, small ones by one.
        owned = rows.where("partner_id is not null").hint("rebalance", "partner_id")
        write_parquet(owned, f"{out}/{name}", mode="overwrite", partition_by=("partner_id",))
        write_parquet(rows.where("partner_id is null").drop("partner_id"), f"{out}/without_partner/{name}", mode="overwrite")
    return report


PARTNER_DELIVERY_SQL = f"""
WITH p AS (SELECT lower(trim(artist_name)) AS a, lower(trim(track_title)) AS t, min(partner_id) AS partner_id
           FROM track_log GROUP BY ALL HAVING count(DISTINCT partner_id) = 1)
SELECT p.partner_id, artist_id, track_id, zipcode, subscription_type, count(*) AS spins
FROM ({ENRICHED_DATASET_SQL}) d LEFT JOIN p ON lower(trim(d.artist_name)) = p.a AND lower(trim(d.track_title)) = p.t
GROUP BY ALL
"""
