"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in at most ``d`` bits have a common neighbour
within ``d / 2`` bits of both.  So every fingerprint emits all variants within
half the distance, and fingerprints that meet on a variant are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.components import connected_components
from playlake.session import saved

SEED = 42


def simhash(text: str | None, words: int) -> int:
    """64 bits, each set if it is set in over half the shingles' hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer than ``words`` words is one shingle; one without words gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[min(words, len(found)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(first, last)), dtype=">u8", count=len(last))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) per row of ``docs``."""
    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([simhash(t, words) for t in part], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def ball(bits: int) -> list[int]:
    """Every 64-bit mask with at most ``bits`` ones, as signed numbers."""
    masks = [sum(1 << i for i in ones) for n in range(bits + 1) for ones in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    Documents link if their fingerprints differ in at most ``distance`` bits
    (even); ``component_id`` is the smallest ``doc_id`` that links reach, a
    document without links being its own.  Null and blank texts have
    fingerprint zero and link like any other.  Equal fingerprints are one node
    of the graph, and at most a ball of fingerprints meets on a variant, so
    neither copies nor near copies pile up.
    """
    if distance % 2:
        raise ValueError("distance must be even, as it is met half way from both sides")
    prints = saved(fingerprints(docs, words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    masks = F.array(*map(F.lit, ball(distance // 2)))
    variants = nodes.select("fingerprint", "node", F.explode(masks).alias("mask")).select(
        "fingerprint", "node", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    # All fingerprints on one variant are within reach of each other: linking
    # each to the one before it joins them all.
    meet = Window.partitionBy("variant").orderBy("node")
    links = (variants.select("node", "fingerprint", F.lag("node").over(meet).alias("other"),
                             F.lag("fingerprint").over(meet).alias("theirs"))
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("theirs"))) <= distance))
    groups = connected_components(links, "node", "other")
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group.

    Rows that share a ``doc_id`` stay if one of them would; rows without one stay."""
    extra = (near_duplicates(docs, words, distance).groupBy("doc_id")
             .agg(F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first")).where("not first").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
