"""Turning a raw track log into a small, shareable, pseudonymised dataset.

All randomness comes from seeded hashes of (seed, column tag, row key), so
results do not depend on partitioning, and all work is Spark joins and
aggregates over the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.functions.draws import one_in, seeded_hash, uniform_int
from playlake.functions.labels import PLAY_SOURCES, SUBSCRIPTION_TYPES

# Labels the listener generator draws from.
AGE_BUCKETS = ("18-25", "26-40", "40-55", "65+")
GENDERS = ("M", "F", "Unknown")

ID_POOL = 999_999
_HASH_BUCKETS = 256


def sample_rows(df: DataFrame, key: str = "line_no", one_in_n: int = 21, seed: int = 42) -> DataFrame:
    """Keep each row with probability 1/``one_in_n``, decided by its key."""
    return df.where(one_in(seed, "sample", key, one_in_n))


def first_seen_label(df: DataFrame, key: str, label: str, order: str = "line_no") -> DataFrame:
    """Replace ``label`` by the one on the earliest row (by ``order``) of its ``key``.

    The earliest label per key is a partial aggregate (``min_by``), so a key
    on a third of all rows is reduced in every task before the shuffle; the
    small per-key table is then joined back.
    """
    first = df.groupBy(key).agg(F.min_by(label, order).alias("__first"))
    cols = [F.col("__first").alias(label) if c == label else F.col(c) for c in df.columns]
    return df.join(first, key).select(*cols)


def surrogate_map(df: DataFrame, column: str, seed: int = 42, pool: int = ID_POOL,
                  tag: str | None = None) -> DataFrame:
    """A one-to-one map ``column -> fake`` onto 1..``pool``.

    Distinct values are ranked by (seeded hash, value): values are split into
    256 slices by the hash's top byte and ranked per slice, and each slice's
    starting offset comes from a 256-row table of slice sizes.  The rank is
    the surrogate, so it is collision-free and the same on every cluster.
    Raises if the column has more distinct values than the pool holds.
    """
    tag = tag or column
    values = (df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
              .withColumn("h", seeded_hash(seed, tag, "value"))
              .withColumn("slice", F.shiftrightunsigned("h", 56).cast("int")))
    sizes = values.groupBy("slice").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("offset"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    if total > pool:
        raise ValueError(f"{column} has {total} distinct values, more than the pool of {pool}")
    ranked = values.withColumn("rn", F.row_number().over(Window.partitionBy("slice").orderBy("h", "value")))
    # At most 256 rows: broadcasting it is always safe.
    return (ranked.join(F.broadcast(offsets), "slice")
            .select(F.col("value").alias(column), (F.col("offset") + F.col("rn")).cast("long").alias("fake")))


def pseudonymize(df: DataFrame, column: str, out: str, seed: int = 42, pool: int = ID_POOL) -> DataFrame:
    """Add ``out``: the surrogate of ``column``.

    The map has at most ``pool`` rows (checked above), so its size is bounded
    whatever the log's size; adaptive execution broadcasts it when it is
    small enough and otherwise joins it sort-merge with skew splitting.
    """
    mapping = surrogate_map(df, column, seed, pool).withColumnRenamed("fake", out)
    return df.join(mapping, column, "left")


def synth_dimension(spark: SparkSession, n: int = 100, seed: int = 42) -> DataFrame:
    """An ``n``-row listener table: ids 1..n, uniform labels, country US,
    uniform five-digit zip codes."""
    def pick(labels, tag):
        arr = F.array(*[F.lit(x) for x in labels])
        return F.element_at(arr, uniform_int(seed, tag, "listener_id", 1, len(labels)).cast("int"))
    return (spark.range(1, n + 1).withColumnRenamed("id", "listener_id")
            .select("listener_id",
                    pick(AGE_BUCKETS, "age").alias("age"),
                    pick(GENDERS, "gender").alias("gender"),
                    pick(SUBSCRIPTION_TYPES, "subscription_type").alias("subscription_type"),
                    F.lit("US").alias("country"),
                    uniform_int(seed, "zipcode", "listener_id", 10000, 99999).cast("int").alias("zipcode")))


def synth_facts(df: DataFrame, key: str = "line_no", n_listeners: int = 100,
                day="2019-02-08", seed: int = 42) -> DataFrame:
    """Add a listener, play source, duration and a time of day to each row."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    midnight = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
    sources = F.array(*[F.lit(x) for x in PLAY_SOURCES])
    return df.withColumns({
        "date_time": F.timestamp_seconds(F.lit(midnight) + uniform_int(seed, "date_time", key, 0, 86399)),
        "elapsed_seconds": uniform_int(seed, "elapsed_seconds", key, 0, 300).cast("int"),
        "play_source": F.element_at(sources, uniform_int(seed, "play_source", key, 1,
                                                         len(PLAY_SOURCES)).cast("int")),
        "listener_id": uniform_int(seed, "listener_id", key, 1, n_listeners),
    })


def track_catalog(log: DataFrame) -> DataFrame:
    """One row per source track: first-seen title and artist, line count,
    distinct artists and titles, first and last line."""
    first = F.min_by(F.struct("track_title", "artist_id", "artist_name"), "line_no")
    return (log.groupBy("track_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("artist_id").alias("artists"),
                 F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                 F.count_distinct("track_title").alias("title_variants"))
            .select("track_id", "f.track_title", "f.artist_id", "f.artist_name", "lines", "artists",
                    "first_line", "last_line", "title_variants"))


ISRC_PATTERN = r"^[A-Z]{2}[A-Z0-9]{3}[0-9]{7}\z"
UPC_PATTERN = r"^[0-9]{12}\z"


def code_quality_by_partner(log: DataFrame) -> DataFrame:
    """Per content partner: lines, tracks, empty and malformed ISRC and UPC codes."""
    isrc, upc = F.col("isrc"), F.col("upc")
    return (log.groupBy("partner_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("track_id").alias("tracks"),
                 F.count_if(isrc == "").alias("empty_isrc"),
                 F.count_if((isrc != "") & ~isrc.rlike(ISRC_PATTERN)).alias("bad_isrc"),
                 F.count_if(upc == "").alias("empty_upc"),
                 F.count_if((upc != "") & ~upc.rlike(UPC_PATTERN)).alias("bad_upc")))

