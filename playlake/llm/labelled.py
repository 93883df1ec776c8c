"""A bounded, repeatable sample of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.ranking import top_n_per_group


def labelled_ids(docs: DataFrame, labels: DataFrame | None = None, label: str = "label") -> DataFrame:
    """``doc_id``, ``label`` of documents with a label and a text that isn't blank.

    The label stands in ``docs`` itself or in ``labels``, by ``doc_id``."""
    filled = docs.where(F.length(F.trim("text")) > 0)
    found = filled if labels is None else filled.select("doc_id").join(
        labels.select("doc_id", label).dropDuplicates(["doc_id"]), "doc_id")
    return found.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("string").alias("label"))


def labelled_texts(docs: DataFrame, ids: DataFrame, per_label: int) -> list[tuple[str, str]]:
    """``(label, text)`` of up to ``per_label`` documents of every label in ``ids``.

    The documents with the smallest hashes of their ids are taken, in that
    order.  Only ids and labels are ranked and shuffled; texts are read for
    the chosen ones alone."""
    drawn = ids.withColumn("draw", F.xxhash64("doc_id"))
    chosen = top_n_per_group(drawn, ["label"], [F.col("draw"), F.col("doc_id")], per_label, "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("label", "rank", "text").collect()
    return [(r["label"], r["text"]) for r in sorted(rows, key=lambda r: (r["label"], r["rank"]))]


def is_held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
