"""Text quality by how well good and bad examples help to compress a text.

A compressor that starts with a dictionary of good texts shrinks good text
more than one that starts with bad texts.  The difference between the two
compressed sizes, relative to the text's size, is calibrated to a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.labelled import labelled_ids, labelled_texts

DICTIONARY_BYTES = 112 << 10
#: A dictionary helps at the start of what is compressed, so texts are
#: compressed in blocks; every block counts.
BLOCK = 1 << 10
LEVEL = 3
#: A short text says little: the share of good texts among the labelled ones
#: counts as much as this many bytes of it.
BASE_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of their difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float
    base: float

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.compressors = [_compressor(model.good), _compressor(model.bad)]

    def difference(self, text: str | None) -> float:
        """(bad - good) / plain size: positive if good examples help more."""
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return 0.0
        good, bad = (sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK))
                     for c in self.compressors)
        return (bad - good) / len(data)

    def score(self, text: str | None) -> float:
        known = len((text or "").encode("utf-8", "surrogatepass"))
        seen = self.model.slope * self.difference(text) + self.model.offset
        z = (known * seen + BASE_BYTES * self.model.base) / (known + BASE_BYTES)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_AUTO)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts' own bytes where they are too few to train on."""
    whole = [t.encode("utf-8", "surrogatepass") for t in texts]
    pieces = [t[i:i + BLOCK] for t in whole for i in range(0, len(t), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 2000) -> QualityModel:
    """Learn from the texts in ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most ``per_label`` documents of each label are read: every other one
    fills the dictionaries, the rest calibrate.  Without examples of both
    labels every text scores alike: 1 if only good ones are known, 0 if only
    bad ones, 0.5 if none.
    """
    ids = labelled_ids(docs, labels, label)
    count = {r["label"]: r["count"] for r in ids.where("label in ('0', '1')").groupBy("label").count().collect()}
    examples = labelled_texts(docs, ids, per_label)
    by = {label: [t for k, t in examples if k == label] for label in ("1", "0")}
    if not by["1"] or not by["0"]:
        sure = 500.0 * (bool(by["1"]) - bool(by["0"]))
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, sure, sure)
    good, bad = (_dictionary(by[label][::2]) for label in ("1", "0"))
    unfitted = QualityModel(good, bad, 0.0, 0.0, 0.0).scorer()
    x = [[unfitted.difference(t) for t in by[label][1::2] or by[label]] for label in ("1", "0")]
    return QualityModel(good, bad, *_logistic(np.array(x[0]), np.array(x[1])), math.log(count["1"] / count["0"]))


def _logistic(good: np.ndarray, bad: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through both classes, weighing the
    classes alike, by Newton steps with a small penalty on the slope."""
    x, y = np.concatenate([good, bad]), np.repeat([1.0, 0.0], [len(good), len(bad)])
    weight = np.repeat([0.5 / len(good), 0.5 / len(bad)], [len(good), len(bad)])
    scale = float(np.std(x)) or 1.0
    design, theta = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    penalty = np.diag([1e-3, 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + penalty @ theta
        curve = (design * (weight * p * (1 - p) + 1e-9)[:, None]).T @ design + penalty
        theta = theta - np.linalg.solve(curve, slope)
    return float(theta[0] / scale), float(theta[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """0 (like the bad examples) to 1 (like the good ones), from the whole text."""
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for part in texts:
            yield pd.Series([scorer.score(t) for t in part], dtype="float64")

    return of(text)

