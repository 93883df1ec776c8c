import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import infill


def by_characters(doc_id, text):
    """The same rearrangement on Python's strings."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    if not text or any(x in text for x in infill.MARKERS) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    if h[3] % 100 < 20:
        return f"<S>{s}<P>{p}<M>{m}", "spm", n, a, b - a
    return f"<P>{p}<S>{s}<M>{m}", "psm", n, a, b - a


def test_same_as_by_characters(spark):
    """Made-up texts of characters of one to four bytes, some with markers or parts of them."""
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices(["a", "é", "漢", "😀", "<", "S", ">", "P", "\n"], k=draw.randint(0, 60)))) for i in range(700)]
    rows += [(1000, None), (None, "no id"), (1001, ""), (1002, "x<M>y"), (1003, "ü" * 200_000), (1003, "ü" * 200_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, form int").repartition(3)
    out = infill.fill_in_middle(docs.withColumn("own", F.lit("kept")))
    assert out.columns == ["doc_id", "text", "own", "form", "n", "prefix_chars", "middle_chars"]
    got = out.select("*", infill.restore(F.col("text"), F.col("form")).alias("back")).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r[0], r["back"], *r[1:2], *r[3:7]) for r in got), key=key) == sorted(
        ((i, t or "", *by_characters(i, t)) for i, t in rows), key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"} and {r["own"] for r in got} == {"kept"}


def test_no_documents(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_cuts_convert_both_ways():
    text = "aé漢b😀" * 3
    index = infill.LongCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == at).all() and (index.to_chars(at) == chars).all()


def test_ambiguous_markers_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, text string")
    for markers in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infill.fill_in_middle(docs, markers=markers)
