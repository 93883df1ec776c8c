"""Corpus preparation jobs over stored tables, one per operator.

Each takes the session and the folder that holds the tables ``documents``,
``labels``, ``benchmark`` and ``pages``, and returns its result in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import bpe, curriculum, decontaminate, infill, language, quality, repeats, simhash, urls, warc
from playlake.llm.labelled import is_held_out
from playlake.session import work_dir
from playlake.sources.tables import read_table

#: Host, path start and verdict of the default list.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the word edits that part them."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that
    a document before it has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, 50, with_text=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    return curriculum.mix_sources(read_table(spark, root, "documents")).orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=3, distance=2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.train_quality(docs.where(~is_held_out()), read_table(spark, root, "labels"))
    score = quality.quality_score(F.col("text"), model)
    return docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def web_archives(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive all pages under ``path`` (default: a new shared folder), read the
    archives back and index them."""
    path = path or work_dir(spark, "archives")
    warc.write_archives(warc.plan_records(read_table(spark, root, "pages")), path)
    return warc.merge_index(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "urlkey", "captured", "archive",
        "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    samples = language.train_languages(docs.where(~is_held_out()).withColumnRenamed("lang", "label"))
    found = docs.select("doc_id", is_held_out().alias("held_out"),
                        language.identify_language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the default list allows or blocks every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def token_ids(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document, counted and hashed, and the hash of what they decode to.

    ``ranks`` is a vocabulary file (default: the one for many languages in the
    folder that the environment variable TOKENIZER_DIR names)."""
    known = bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encode_text(F.col("text"), known).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_tokens(F.col("ids"), known), 256).alias("decoded_sha256"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for filling in its middle, and hashes of the
    rearranged text and of what it is restored to."""
    cut = infill.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("text")).alias("output_sha256"),
                      digest(infill.restore(F.col("text"), F.col("form"))).alias("restored_sha256"))
