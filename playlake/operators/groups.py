"""Divide people into groups that share what is published about them.

Groups are cut from the top down: each is divided between two neighbouring
values of one column, as evenly as possible, until no cut would leave enough
people on both sides.  People with equal values always stay together, so the
work is done on counted value combinations, not on people.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playlake.session import saved

#: Value combinations that one task divides by itself.
CELLS_PER_TASK = 100_000


def _sortable(df: DataFrame, column: str) -> Column:
    """The column as text that sorts like its values."""
    if isinstance(df.schema[column].dataType, IntegralType):
        above_zero = F.col(column).cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")
        return F.lpad(above_zero.cast("string"), 20, "0")
    return F.col(column).cast("string")


def best_cuts(cells: DataFrame, columns: Sequence[str], least: int) -> DataFrame:
    """The most even cut of every ``group`` that can be cut: ``column`` (its
    place) and ``value``, the last one on the lower side."""
    keys = F.array(*[_sortable(cells, c) for c in columns])
    counts = (cells.select("group", "people", F.posexplode(keys).alias("column", "value"))
              .groupBy("group", "column", "value").agg(F.sum("people").alias("people")))
    column = Window.partitionBy("group", "column")
    lower = F.sum("people").over(column.orderBy(F.col("value").asc_nulls_first())
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fewer = F.least(lower, F.sum("people").over(column) - lower)
    return (counts.withColumn("fewer", fewer).where(F.col("fewer") >= least)
            .groupBy("group").agg(F.min(F.struct((-F.col("fewer")).alias("rank"), "column", "value")).alias("cut"))
            .select("group", "cut.column", "cut.value"))


def _divide(values: np.ndarray, people: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Rows of each final group, by the same cuts as :func:`best_cuts`."""
    waiting = [np.arange(len(people))]
    while waiting:
        rows = waiting.pop()
        best, upper = least - 1, None
        for column in values[rows].T:
            found, which = np.unique(column, return_inverse=True)
            lower = np.cumsum(np.bincount(which, weights=people[rows]))
            fewer = np.minimum(lower, lower[-1] - lower)
            at = int(fewer.argmax())
            if fewer[at] > best:
                best, upper = fewer[at], column > found[at]
        if upper is None:
            yield rows
        else:
            waiting += [rows[upper], rows[~upper]]


def group_values(people: DataFrame, columns: Sequence[str], least: int = 10,
                 cells_per_task: int = CELLS_PER_TASK) -> DataFrame:
    """Every combination of ``columns`` in ``people`` with its ``group``.

    Each group has at least ``least`` people, unless there are fewer in all.
    Columns hold text or whole numbers; nulls are values that sort first.
    Groups of many combinations are cut by Spark, all at once, until each fits
    a task that finishes it; where that happens does not change the groups.
    """
    cells = saved(people.groupBy(*columns).agg(F.count(F.lit(1)).alias("people")).withColumn("group", F.lit("")))
    while True:
        large = cells.groupBy("group").count().where(F.col("count") > cells_per_task).select("group")
        cuts = saved(best_cuts(cells.join(large, "group", "left_semi"), columns, least))
        if cuts.isEmpty():
            break
        key = F.element_at(F.array(*[_sortable(cells, c) for c in columns]), F.col("column") + 1)
        upper = key.isNotNull() & (F.col("value").isNull() | (key > F.col("value")))
        side = F.when(F.col("column").isNull(), "").when(upper, "1").otherwise("0")
        cells = saved(cells.join(cuts, "group", "left").select(*columns, "people", F.concat("group", side).alias("group")))

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        codes = np.stack([pd.factorize(part[f"key{i}"], sort=True)[0] for i in range(len(columns))], axis=1)
        number = np.zeros(len(part), dtype=np.int64)
        for i, rows in enumerate(_divide(codes, part["people"].to_numpy(), least)):
            number[rows] = i
        return pd.DataFrame({"cell": part["cell"], "group": part["group"] + "/" + number.astype(str).astype(object)})

    keys = [_sortable(cells, c).alias(f"key{i}") for i, c in enumerate(columns)]
    # Numbers are stable because the cells are read from where they were written.
    cells = saved(cells.withColumn("cell", F.monotonically_increasing_id()))
    done = cells.select("cell", "group", "people", *keys).groupBy("group").applyInPandas(finish, "cell bigint, group string")
    return cells.drop("group").join(done, "cell").select(*columns, "people", "group")


def publish_groups(people: DataFrame, texts: dict[str, str], numbers: dict[str, tuple[str, str]], key: str,
                   least: int = 10) -> DataFrame:
    """``key`` of everyone with the values of their group in place of their own.

    ``texts`` maps columns to the name under which a group's distinct values
    are listed, ``numbers`` to the names of its first and last value."""
    columns = [*texts, *numbers]
    cells = saved(group_values(people, columns, least))
    # Wrapped in a struct, a null is collected like any other value.
    lists = [F.sort_array(F.transform(F.collect_set(F.struct(F.col(c).alias("v"))), lambda x: x["v"])).alias(name)
             for c, name in texts.items()]
    ends = [end for c, (low, high) in numbers.items()
            for end in (F.when(F.count(c) == F.count(F.lit(1)), F.min(c)).alias(low), F.max(c).alias(high))]
    published = cells.join(cells.groupBy("group").agg(*lists, *ends), "group").drop("group", "people")
    published = published.withColumnsRenamed({c: f"own_{c}" for c in columns})
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"own_{c}"))
    names = [*texts.values(), *[n for pair in numbers.values() for n in pair]]
    return people.join(published, same).select(key, *names)
