"""Top-N per group without funnelling a whole group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int, spread_col: str, buckets: int = 64,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group under a total order.

    Ranking runs in two rounds.  First each group is split into ``buckets``
    slices by a hash of ``spread_col`` and ranked per slice, keeping ``n``
    rows per slice; then the at most ``n * buckets`` survivors of a group are
    ranked together.  Because ``order_cols`` is a total order, the global top
    ``n`` always survives the first round, so the result is exact while no
    task ever sorts a whole hot group.
    """
    slice_col = "__slice"
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets)))
    first = Window.partitionBy(*group_cols, slice_col).orderBy(*order_cols)
    survivors = (sliced.withColumn("__r", F.row_number().over(first))
                 .where(F.col("__r") <= n).drop("__r", slice_col))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (survivors.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .where(F.col(rank_name) <= n))
