"""Prepare a training corpus from raw documents, stage by stage.

Good texts stay, near duplicates and repeated passages go, then documents that
hold benchmark items, and what is left is put in training order by source.
Every stage takes and returns documents; ``run`` writes each stage's result to
the shared folder, starts the next one from there and removes what that one
has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import curriculum, decontaminate, quality, repeats, simhash
from playlake.session import remove_folder, work_dir
from playlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score at least 0.5 by the quality labels in ``root``."""
    model = quality.train_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return simhash.without_near_duplicates(docs, words=3, distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one has."""
    return repeats.without_repeats(docs, 50)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``root``."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def order_for_training(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, repeats included, with their position."""
    return curriculum.training_order(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", order_for_training),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs, folder, done = read_table(spark, root, "documents"), work_dir(spark, "corpus"), None
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if done:
            remove_folder(spark, done)
        done = f"{folder}/{name}"
    return docs
