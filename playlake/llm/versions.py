"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to three of its cells.  Subtracting two tables leaves the digests that
only one text has, and peeling cells that hold a single one recovers them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Characters of any script, about one in thirty, after which a paragraph ends.
CUTS = "bkv" + "".join(chr(c) for c in range(0x370, 0xD800) if c * 0x9E3779B1 >> 16 & 31 == 0)
#: A paragraph here is a line, a sentence or a part of one, with the marks that
#: end it.  What it holds decides where it ends, so short texts and those
#: without full stops also share paragraphs with their edited versions.
PARAGRAPH = re.compile(rf"(?=[\s\S])[^\n.!?{CUTS}]{{0,40}}[{CUTS}]?(?:[\n.!?]+\s*)?")
HASHES = 3
CELL = np.dtype([("count", "<i4"), ("key", "<u8"), ("check", "<u4")])


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _check(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 99) >> np.uint64(32)).astype(np.uint32)


@dataclass
class Paragraphs:
    """Digests of many texts' paragraphs and the number of the text each is from.
    The second and later of equal paragraphs have digests of their own."""

    owner: np.ndarray
    digest: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: Sequence[str | None], known: dict[str, np.ndarray] | None = None) -> "Paragraphs":
        """``known`` holds the digests of texts seen before and gets those of new ones."""
        known, found = {} if known is None else known, []
        for text in texts:
            text = text or ""
            if text not in known:
                pieces = PARAGRAPH.findall(text)
                known[text] = np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, len(pieces))
            found.append(known[text])
        owner, digest = np.repeat(np.arange(len(texts)), [len(d) for d in found]), np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.lexsort((digest, owner))
        owner, digest = owner[order], digest[order]
        new = np.ones(len(digest), dtype=bool)
        new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
        at = np.arange(len(digest))
        repeat = at - np.maximum.accumulate(np.where(new, at, 0))
        return cls(owner, digest + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), len(texts))

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)

    def only(self, chosen: np.ndarray) -> "Paragraphs":
        """Those of the chosen texts, which are numbered anew."""
        number = np.full(self.texts, -1)
        number[chosen] = np.arange(len(chosen))
        held = number[self.owner] >= 0
        return Paragraphs(number[self.owner[held]], self.digest[held], len(chosen))


def _toggle(columns: Sequence[np.ndarray], width: int, owner: np.ndarray, keys: np.ndarray, signs) -> np.ndarray:
    """Add digests to, or take them from, the cells of their texts' tables,
    which lie one after another, ``width`` cells each.  Returns the cells."""
    count, key, check = columns
    checks, signs = _check(keys), np.broadcast_to(np.asarray(signs, np.int32), keys.shape)
    cells, touched = width // HASHES, []
    for h in range(HASHES):
        at = owner * width + h * cells + (_mix(keys, h + 1) % np.uint64(cells)).astype(np.int64)
        np.add.at(count, at, signs)
        np.bitwise_xor.at(key, at, keys)
        np.bitwise_xor.at(check, at, checks)
        touched.append(at)
    return np.concatenate(touched)


def _columns(table: np.ndarray) -> list[np.ndarray]:
    """Copies of a table's fields; ufuncs are several times faster on those."""
    return [table.reshape(-1)[name].copy() for name in CELL.names]


def sketch(paragraphs: Paragraphs, cells: int) -> np.ndarray:
    """A table of ``cells`` cells (a multiple of three) for every text."""
    table = np.zeros((paragraphs.texts, cells), dtype=CELL)
    columns = _columns(table)
    _toggle(columns, cells, paragraphs.owner, paragraphs.digest, np.int32(1))
    for name, values in zip(CELL.names, columns):
        table.reshape(-1)[name] = values
    return table


def subtract(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    left = np.empty_like(old)
    left["count"] = old["count"] - new["count"]
    left["key"], left["check"] = old["key"] ^ new["key"], old["check"] ^ new["check"]
    return left


def peel(left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Take single digests out of subtracted tables until none shows.

    Returns the text, digest and sign (1: old only, -1: new only) of each, and
    which texts were resolved in full.
    """
    width, columns, found = left.shape[1], _columns(left), []
    count, key, check = columns
    cells = np.arange(left.size)
    while True:
        cells = cells[np.abs(count[cells]) == 1]
        cells = cells[check[cells] == _check(key[cells])]
        if not len(cells) or len(found) > 64 * width:
            break
        single = np.zeros(len(cells), dtype=[("text", "i8"), ("key", "u8"), ("sign", "i4")])
        single["text"], single["key"], single["sign"] = cells // width, key[cells], count[cells]
        order = np.lexsort((single["sign"], single["key"], single["text"]))
        single = single[order]
        single = single[np.append(True, single[1:] != single[:-1])]
        # Only cells that have changed can show another single digest.
        cells = np.unique(_toggle(columns, width, single["text"], single["key"], -single["sign"]))
        found.append(single)
    every = np.concatenate(found) if found else np.zeros(0, dtype=[("text", "i8"), ("key", "u8"), ("sign", "i4")])
    full = ((count != 0) | (key != 0)).reshape(left.shape).any(axis=1)
    return every["text"], every["key"], every["sign"], ~full


def _differing(left: np.ndarray) -> np.ndarray:
    """About how many digests each subtracted table holds, by how far its
    counts scatter."""
    counts = left["count"].reshape(len(left), HASHES, -1).astype(float)
    cells = counts.shape[2]
    scatter = (counts ** 2).sum(axis=2) - counts.sum(axis=2) ** 2 / cells
    return scatter.mean(axis=1) / (1 - 1 / cells) if cells > 1 else scatter.mean(axis=1)


def differences(old: Paragraphs, new: Paragraphs, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, digest and sign of every paragraph that only one version has.

    Texts whose tables can't be peeled are sketched again from their paragraphs,
    at least twice as large and with room for what the last table seems to
    hold, until all are resolved.
    """
    size, found = np.full(old.texts, cells), []
    while size.any():
        cells = int(size[size > 0].min())
        chosen = np.flatnonzero(size == cells)
        left = subtract(sketch(old.only(chosen), cells), sketch(new.only(chosen), cells))
        text, key, sign, done = peel(left)
        kept = done[text]
        found.append((chosen[text[kept]], key[kept], sign[kept]))
        times = np.maximum(1, np.ceil(np.log2(np.maximum(1.6 * _differing(left) / cells, 1)))).astype(int)
        size[chosen] = np.where(done, 0, cells << times)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def _print(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(t.tobytes()).decode() for t in tables]


def compare_versions(versions: DataFrame, text: str, others: Sequence[str], cells: int = 24,
                     rows: int = 1000, most_bytes: int = 16 << 20) -> DataFrame:
    """Fingerprint ``text`` and each of ``others`` and compare them row by row.

    Keeps the columns that are no texts and adds ``fingerprint``, and for each
    other ``<name>_fingerprint``, ``<name>_likeness`` (twice the shared
    paragraphs over the sum of both counts; 1 for two empty texts),
    ``<name>_removed`` and ``<name>_added`` (how many paragraphs only the
    first or only the other text has).  Null texts count as empty; own
    columns named like the new ones give way.  ``rows`` rows are compared at
    once, fewer if their texts have more than ``most_bytes``.
    """
    texts = [text, *others]
    made = {"fingerprint": "string"}
    for o in others:
        made |= {f"{o}_fingerprint": "string", f"{o}_likeness": "double", f"{o}_removed": "int", f"{o}_added": "int"}
    kept = [f for f in versions.schema.fields if f.name not in {*texts, *made}]
    # The other columns travel as one, so that their names don't matter.
    packed = versions.select(F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("_row"), *texts)
    added = StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in made.items()))
    schema = StructType([packed.schema["_row"], *added])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            held = np.cumsum(sum(pc.fill_null(pc.binary_length(whole[t]), 0).to_numpy(zero_copy_only=False).astype("int64")
                                 for t in texts))
            at = end = 0
            while end < whole.num_rows:
                at, before = end, held[end - 1] if end else 0
                end = max(at + 1, min(at + rows, int(np.searchsorted(held, before + most_bytes, "right"))))
                part = whole.slice(at, end - at)
                known: dict[str, np.ndarray] = {}  # a text may also be another row's version
                own = Paragraphs.of(part[text].to_pylist(), known)
                out = [_print(sketch(own, cells))]
                for name in others:
                    other = Paragraphs.of(part[name].to_pylist(), known)
                    number, _, sign = differences(own, other, cells)
                    removed, added = (np.bincount(number[sign == s], minlength=part.num_rows) for s in (1, -1))
                    total = own.counts() + other.counts()
                    likeness = np.where(total > 0, 1 - (removed + added) / np.maximum(total, 1), 1.0)
                    out += [_print(sketch(other, cells)), likeness, removed.astype("int32"), added.astype("int32")]
                yield pa.record_batch([part["_row"], *map(pa.array, out)], names=["_row", *made])

    return packed.mapInArrow(run, schema).select("_row.*", *[f"`{m}`" for m in made])
