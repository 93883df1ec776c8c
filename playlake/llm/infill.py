"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut in three at two characters.  Spark hands texts over as UTF-8,
where a character's number says where its bytes are only if all before it are
ASCII.  So the few longer characters of a batch are listed once, and a binary
search in that list turns any cut into a byte position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class LongCharacters:
    """Where in UTF-8 ``data`` characters of several bytes are, and by how many
    bytes each exceeds one."""

    def __init__(self, data: np.ndarray) -> None:
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
        self.chars = self.bytes - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """First byte of the characters with these numbers."""
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        """Number of the characters that begin at these bytes."""
        return at - self.excess[np.searchsorted(self.bytes, at)]


def _arrange(text: pa.Array, form: pa.Array, one: pa.Array, two: pa.Array, markers: tuple[str, str, str]) -> pa.Array:
    """Texts in their forms, cut at ``one`` and ``two`` modulo their lengths plus one."""
    prefix, suffix, middle = (m.encode() for m in markers)
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    start = ends[0]
    data = np.frombuffer(data or b"", np.uint8)[start:ends[-1]]
    long = LongCharacters(data)
    chars = long.to_chars(ends - start)
    n = np.diff(chars)
    cuts = [x.to_numpy(zero_copy_only=False).astype(np.int64) % (n + 1) for x in (one, two)]
    a, b = np.minimum(*cuts), np.maximum(*cuts)
    places = np.stack([long.to_bytes(chars[:-1] + x) for x in (0, a, b, n)], axis=1).tolist()
    whole, out = memoryview(data), []
    for kind, (i, j, k, l) in zip(form.to_pylist(), places):
        if kind == "psm":
            pieces = prefix, whole[i:j], suffix, whole[k:l], middle, whole[j:k]
        elif kind == "spm":
            pieces = suffix, whole[k:l], prefix, whole[i:j], middle, whole[j:k]
        else:
            pieces = whole[i:l],
        out.append(b"".join(pieces))
    plain = np.array([kind == "plain" for kind in form.to_pylist()], dtype=bool)
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n), pa.array(a, mask=plain), pa.array(b - a, mask=plain)],
        names=["text", "n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, plain: int = 10, spm: int = 20, seed: int = 1,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with ``text`` rearranged for learning to fill in its middle.

    A document is cut into prefix, middle and suffix at two characters drawn
    from its ``doc_id`` and ``seed``.  ``form`` says what ``text`` has become:
    ``psm`` (marked prefix, suffix, middle), ``spm`` (suffix, prefix, middle;
    ``spm`` percent of the cut documents) or ``plain`` (unchanged: ``plain``
    percent, empty texts and those that hold a marker already).  Adds
    ``form``, ``n`` (characters of the input), ``prefix_chars`` and
    ``middle_chars`` (null if plain); own columns of these names give way.
    Null texts become empty; rows that share an id, or have none, are cut at
    the same draws.  :func:`restore` undoes it.
    """
    if any(len(m) < 1 or any(m.endswith(m[:k]) for k in range(1, len(m))) for m in markers) or len(set(markers)) < 3:
        raise ValueError("markers must differ, and none may end as it begins")
    made = ("form", "n", "prefix_chars", "middle_chars")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")
    marked = text == ""
    for m in markers:
        marked = marked | F.contains(text, F.lit(m))
    form = F.when(marked | (draw(2) % 100 >= 100 - plain), "plain").when(draw(3) % 100 < spm, "spm").otherwise("psm")

    @F.arrow_udf("text string, n bigint, prefix_chars bigint, middle_chars bigint")
    def arrange(text: pa.Array, form: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        return _arrange(text, form, one, two, markers)

    kept = [c for c in docs.columns if c not in made]
    own = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own")
    cut = docs.select(own, text.alias("text"), form.alias("form"), draw(0).alias("one"), draw(1).alias("two")).select(
        "own", "form", arrange("text", "form", "one", "two").alias("cut"))
    return cut.select(*[F.col("cut.text") if c == "text" else F.col("own")[c].alias(c) for c in kept],
                      "form", "cut.n", "cut.prefix_chars", "cut.middle_chars")


def restore(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``text`` of."""
    prefix, suffix, middle = markers
    outer, last = F.substring_index(text, middle, 1), F.substring_index(text, middle, -1)

    def between(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring(outer, len(first) + 1, 1 << 30), second, 1), F.substring_index(outer, second, -1)

    p, s = between(prefix, suffix)
    s2, p2 = between(suffix, prefix)
    return F.when(form == "psm", F.concat(p, last, s)).when(form == "spm", F.concat(p2, last, s2)).otherwise(text)
