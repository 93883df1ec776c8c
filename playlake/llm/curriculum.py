"""Mix sources to target weights along a time-varying curriculum.

Every source has a share of the training words and a weight schedule that
rises or falls while training runs.  The integral of the schedule is the
source's word demand up to any moment; inverting it gives each document the
moment at which the mix needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import saved

WORD = "[^\\x20\\x09-\\x0D]+"
ROWS_PER_SLICE = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float,
                   ramps: Sequence[tuple[float, float]]) -> DataFrame:
    """Words to take from each source (one row per source).

    Sources in code point order, null last, get ``weights`` in rotation and
    share ``share`` times all words.  A target stops at ``most`` times its
    source's size and the excess goes to the others by weight: target =
    min(most * size, level * weight) with one common level, found from running
    sums over the sources ordered by the level at which they fill up.
    """
    def turn(values) -> F.Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.col("rank") - 1, len(values)) + 1).cast("int"))

    ranked = (sizes.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy("no_source", "source")))
              .withColumn("weight", turn([float(w) for w in weights]))
              .withColumn("start", turn([float(a) for a, _ in ramps]))
              .withColumn("end", turn([float(b) for _, b in ramps]))
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    filling = Window.orderBy("full_at", "rank")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.sum("cap").over(filling) + F.col("cap"))
             / F.sum("weight").over(Window.orderBy(F.desc("full_at"), F.desc("rank"))))
    levels = ranked.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything)
    return levels.withColumn("common", first["level"]).select(
        "no_source", "source", "source_size", "start", "end",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                ramps: Sequence[tuple[float, float]] = ((1.4, 0.6), (1.0, 1.0), (0.6, 1.4)),
                seed: int = 0, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How often and when training reads each document.

    One row per row of ``docs`` (``doc_id``, ``source``, ``text``): its
    ``keys``, ``size`` (words; null text: 0), ``source_size``, ``target``
    (words wanted from its source), ``copies``, ``taken`` (``copies * size``)
    and ``positions``, the moments in [0, 1) at which its copies are read.

    ``ramps`` rotates over the sources like ``weights``: a source's weight
    runs linearly from ``start`` to ``end`` times its mean, and each pair must
    average 1.  A source's documents are read in a seeded order, again from
    the first when all are used, and a copy is taken if its middle word lies
    before the target, so a source misses it by half a document at most.
    Reruns agree.  Documents without words have no effect and may have
    positions; an empty table gives an empty result.
    """
    if any(a <= 0 or b < 0 or abs(a + b - 2) > 1e-9 for a, b in ramps):
        raise ValueError("each ramp must start above 0 and average 1")
    # The text parts documents without an id or with the same one.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sizes = saved(docs.select(
        F.struct(*keys).alias("keys"), F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("draw")))
    # Running sums over a source, however large: within slices of its seeded
    # order, then over the slices' totals.
    slices = max(1, sizes.count() // ROWS_PER_SLICE)
    sizes = sizes.withColumn("slice", F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * slices))
    source = ["no_source", "source"]
    targets = source_targets(sizes, weights, share, most, ramps)
    before = Window.partitionBy(*source).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy(*source, "slice").agg(F.sum("size").alias("words"))
              .withColumn("skipped", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words"))
    own = (Window.partitionBy(*source, "slice").orderBy("draw", "keys", "size")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offset = F.col("skipped") + F.col("upto") - F.col("size")
    read = (sizes.withColumn("upto", F.sum("size").over(own))
            .join(starts.join(targets, source), [*source, "slice"]).withColumn("offset", offset))
    copies = F.ceil((F.col("target") - F.col("offset") - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(copies, F.lit(0))).otherwise(F.lit(0)).cast("int")
    # Demand up to time t is target * (start * t + (end - start) * t^2 / 2).
    share_read = lambda k: (F.col("offset") + k * F.col("source_size")) / F.col("target")
    moment = lambda k: 2 * share_read(k) / (F.col("start") + F.sqrt(
        F.greatest(F.col("start") ** 2 + 2 * (F.col("end") - F.col("start")) * share_read(k), F.lit(0.0))))
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(
        F.array().cast("array<int>"))
    return read.withColumn("copies", copies).select(
        "keys.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.transform(numbers, moment).alias("positions"))


def training_order(docs: DataFrame, **mix) -> DataFrame:
    """The documents in the order in which training reads them, repeats
    included, with their ``position``; see :func:`mix_sources`.  Every row is
    read at its own positions, also if its ``doc_id`` is null or repeated."""
    # Numbers given to rows hold only once they are written.
    rows = saved(docs.drop("position").select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    reads = mix_sources(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), keys=["row"], **mix)
    return (rows.join(reads.select("row", F.explode("positions").alias("position")), "row")
            .select("doc.*", "position").orderBy("position", "doc_id"))
