"""Remove passages that another document already has, to the byte.

Texts are held in blocks.  Every stretch of ``length`` bytes has a key, the
smallest hash of the short strings in it, so equal stretches have equal keys
wherever they stand.  Keys that two blocks share tell which stretches can
repeat; only those travel, grouped by key.  Each group's enhanced suffix array
is scanned with a stack for maximal repeats, and the byte ranges to remove go
back to the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Length of the hashed strings; must be a power of two.
SEED_BYTES = 16
BLOCK_BYTES = 8 << 20
#: Text whose keys meet in one group, on average.
GROUP_BYTES = 8 << 20
#: Stands for a missing ``doc_id``.
LAST_ID = (1 << 63) - 1
MIXED = "_block bigint, _group bigint, _keys binary"
SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Block:
    """Documents of one block as one array, ordered by id and text, so that a
    document has the same number whenever the block is read."""

    def __init__(self, ids: pd.Series, texts: pd.Series) -> None:
        every = list(zip(ids.tolist(), texts))
        self.order = sorted(range(len(every)), key=every.__getitem__)
        self.ids = ids.to_numpy("int64")[self.order]
        whole = [every[i][1] for i in self.order]
        self.sizes = np.array([len(t) for t in whole], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.bytes = b"".join(whole)
        self.data = np.frombuffer(self.bytes, dtype=np.uint8)

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of consecutive stretches with one key: first start, how many, key.

        A run is cut after ``2 * length``, so that text repeating itself at
        length falls into equal pieces."""
        found = []
        at = 0
        while at < len(self.sizes):
            # Some documents at a time, to stay within the processor's caches.
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + (1 << 19), "right")))
            base, end = self.starts[at], self.ends[to - 1]
            if end - base >= length:
                keys = stretch_keys(self.data[base:end], length)
                inside = np.zeros(len(keys) + 1, dtype=np.int8)
                long = self.sizes[at:to] >= length
                first = self.starts[at:to][long] - base
                np.add.at(inside, first, 1)
                np.add.at(inside, self.ends[at:to][long] - base - length + 1, -1)
                valid = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
                new = np.ones(len(keys), dtype=bool)
                new[1:] = keys[1:] != keys[:-1]
                new[first] = True
                starts = np.flatnonzero(new & valid)
                stops = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True)) + 1
                found.append((starts + base, stops - starts, keys[starts]))
            at = to
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts, counts, keys = (np.concatenate(x) for x in zip(*found))
        most = 2 * length
        if len(counts) and counts.max() > most:
            pieces = -(-counts // most)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            left = np.repeat(counts, pieces) - nth * most
            starts, keys, counts = np.repeat(starts, pieces) + nth * most, np.repeat(keys, pieces), np.minimum(left, most)
        return starts, counts, keys

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Number of the document that each position is in."""
        return np.searchsorted(self.ends, positions, "right")


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on.  Strings of twice
    the length are hashed from two halves; the last two may overlap."""
    hashes, size = SPREAD[data], 1
    while size < length:
        step = min(size, length - size)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[step:]
        size += step
    return hashes


def stretch_keys(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of the seeds in every stretch of ``length`` bytes."""
    hashes = string_hashes(data, SEED_BYTES)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    seeds, size = length - SEED_BYTES + 1, 1
    while size * 2 <= seeds:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[:len(hashes) - (seeds - size)], hashes[seeds - size:]) if seeds > size else hashes


def pack(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes of an array, first bytes of all its numbers first."""
    if isinstance(values, np.ndarray):
        values = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return zstandard.compress(values, 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    plain = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(plain.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def grouped(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key and what tells keys of a group apart.

    A group has as many keys however large the corpus, so 31 bits do; a rare
    clash only makes a piece travel in vain."""
    return keys % np.uint64(groups), ((keys // np.uint64(groups)).astype(np.uint32) & np.uint32(0xFFFFFFFE))


def _rows(block: int, group: np.ndarray, columns: dict[str, np.ndarray], names: list[str]) -> pd.DataFrame:
    """One row per group with each column's values for it as bytes."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
    out = {"_block": np.full(len(cuts), block, dtype=np.int64), "_group": group[cuts].astype(np.int64)}
    for name, values in columns.items():
        out[name] = [pack(x) for x in np.split(values[order], cuts[1:])] if len(cuts) else []
    return pd.DataFrame(out, columns=names)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _first_keys(pieces: list[bytes], length: int) -> np.ndarray:
    """The key of each piece, which all its stretches have."""
    heads = np.frombuffer(b"".join(p[:length] for p in pieces), dtype=np.uint8)
    out = []
    for at in range(0, len(pieces), 1 << 13):
        out.append(stretch_keys(heads[at * length:(at + (1 << 13)) * length], length)[::length])
    return np.concatenate(out)


def suffix_array(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and common prefixes of the suffixes that repeat.

    ``text`` holds several strings one after another and ``ends`` the end of
    the string that each position is in, where its suffix ends.  Only suffixes
    whose first ``length`` bytes occur twice take part; no other can share as
    much with a neighbour."""
    left = ends - np.arange(len(text))
    at = np.flatnonzero(left >= length)
    if not len(at):
        return at, at
    heads = string_hashes(text, length)[at]
    order = np.argsort(heads)
    same = heads[order[1:]] == heads[order[:-1]]
    at = at[np.sort(order[np.append(same, False) | np.append(False, same)])]
    if not len(at):
        return at, at
    width = int(left[at].max())
    rows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)[at]
    rows *= np.arange(width) < left[at][:, None]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, at = rows[order], at[order]
    differ = np.append(rows[1:] != rows[:-1], np.ones((len(at) - 1, 1), dtype=bool), axis=1)
    return at, np.minimum(differ.argmax(axis=1), np.minimum(left[at[1:]], left[at[:-1]]))


def maximal_repeats(common: list[int], before: list[int], docs: list[int],
                    length: int) -> Iterator[tuple[int, int, int, int]]:
    """Scan a suffix array for strings that no longer string replaces.

    ``common[i]`` is the common prefix of suffixes ``i`` and ``i + 1``,
    ``before`` the byte in front of each suffix (-1: start of its string) and
    ``docs`` its document.  Every inner node of the common-prefix tree whose
    suffixes follow different bytes yields first and last suffix, length and
    smallest document; they are all occurrences of the string.
    """
    stack: list[list[int]] = []
    for i, (shared, byte, doc) in enumerate(zip([*common, 0], before, docs)):
        first = i
        while stack and stack[-1][0] > shared:
            depth, first, b, d = stack.pop()
            byte, doc = byte if byte == b else -1, min(doc, d)
            if byte < 0:
                yield first, i, depth, doc
        if shared >= length:
            if stack and stack[-1][0] == shared:
                top = stack[-1]
                top[2], top[3] = byte if byte == top[2] else -1, min(doc, top[3])
            else:
                stack.append([shared, first, byte, doc])


def _covered(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of distinct ``pieces`` that one of a smaller document also has:
    piece, offset, length."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    order, common = suffix_array(text, ends[piece], length)
    if not len(order):
        return order, order, order
    starts = ends - sizes
    before = np.where(order == starts[piece[order]], -1, text[order - 1].astype(np.int64))
    owner = docs[piece[order]]
    reach = np.zeros(len(order), dtype=np.int64)
    for first, last, depth, doc in maximal_repeats(common.tolist(), before.tolist(), owner.tolist(), length):
        part = reach[first:last + 1]
        np.maximum(part, depth * (owner[first:last + 1] > doc), out=part)
    hit = np.flatnonzero(reach)
    return piece[order[hit]], order[hit] - starts[piece[order[hit]]], reach[hit]


def find_repeats(blocks: DataFrame, groups: int, length: int) -> DataFrame:
    """Byte ranges to remove, per block, of ``blocks`` (``_block``, ``doc_id``, ``_bytes``)."""
    def keys(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        """Every key of the block once, the lowest bit telling if two documents here have it."""
        block = Block(part["doc_id"], part["_bytes"])
        starts, _, found = block.stretches(length)
        order = np.lexsort((starts, found))
        found, owner = found[order], block.owners(starts[order])
        cuts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
        last = np.append(cuts[1:], len(found)) - 1 if len(found) else cuts
        group, rest = grouped(found[cuts], groups)
        rest |= owner[cuts] != owner[last]
        order = np.argsort(rest, kind="stable")
        return _rows(key[0], group[order], {"_keys": rest[order]}, ["_block", "_group", "_keys"])

    def meet(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        """Per block, those of its keys that another document also has."""
        held = [unpack(x, "u4") for x in part["_keys"]]
        every = np.sort(np.concatenate(held))
        plain = every >> np.uint32(1)
        again = np.append(plain[1:] == plain[:-1], False) | ((every & np.uint32(1)) == 1)
        wanted = np.unique(plain[again])
        rows = []
        for block, keys in zip(part["_block"], held):
            kept = keys[_among(keys >> np.uint32(1), wanted)]
            if len(kept):
                rows.append((block, key[0], pack(kept)))
        return pd.DataFrame(rows, columns=["_block", "_group", "_keys"])

    def pieces(key: tuple, part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """The text under shared keys.  Of equal pieces in the block only those
        of the smallest document travel; the others are removed for certain and
        ride along as ranges."""
        block = Block(part["doc_id"], part["_bytes"]) if len(part) else None
        names = ["_block", "_group", "docs", "rows", "starts", "sizes", "text", "sure"]
        if block is None or not len(wanted):
            return pd.DataFrame(columns=names).astype({"_block": "int64", "_group": "int64"})
        starts, counts, found = block.stretches(length)
        shared = np.sort(np.concatenate([np.uint64(g) << np.uint64(31) | unpack(x, "u4") >> np.uint32(1)
                                         for g, x in zip(wanted["_group"], wanted["_keys"])]))
        group, rest = grouped(found, groups)
        chosen = _among(group << np.uint64(31) | rest >> np.uint32(1), shared)
        starts, sizes, group = starts[chosen], counts[chosen] + length - 1, group[chosen].astype(np.int64)
        owner = block.owners(starts)
        ids = block.ids[owner]
        texts = [block.bytes[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
        first: dict[bytes, int] = {}
        # Documents and positions ascend, so the first owner is the smallest.
        own = np.fromiter((first.setdefault(t, o) == o for t, o in zip(texts, ids.tolist())), bool, len(texts))
        sure = np.stack([owner, starts - block.starts[owner], sizes], axis=1)[~own]
        kept = np.flatnonzero(own)
        kept = kept[np.argsort(group[kept], kind="stable")]
        group = group[kept]
        columns = {"docs": ids[kept], "rows": owner[kept].astype("u4"),
                   "starts": (starts[kept] - block.starts[owner[kept]]).astype("u4"), "sizes": sizes[kept].astype("u4")}
        out = _rows(key[0], group, columns, names[:-2])
        cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else [0]
        out["text"] = [pack(b"".join(texts[i] for i in kept[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        out["sure"] = b""
        if len(sure):
            out.loc[len(out)] = [key[0], key[0] % groups, *[b""] * 5, pack(sure.astype(np.int64).ravel())]
        return out

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        """Ranges to remove from the pieces of one group of keys, by block."""
        sure = part[part["sure"] != b""]
        ranges = [(np.full(len(x) // 3, b), x.reshape(-1, 3)) for b, x in
                  zip(sure["_block"], (unpack(x, "i8") for x in sure["sure"]))]
        part = part[part["sure"] == b""]
        empty = [np.zeros(0, np.int64)]
        docs, rows, starts, sizes = (np.concatenate([unpack(x, k).astype(np.int64) for x in part[name]] or empty)
                                     for name, k in (("docs", "i8"), ("rows", "u4"), ("starts", "u4"), ("sizes", "u4")))
        source = np.repeat(part["_block"].to_numpy("int64"), [len(unpack(x, "u4")) for x in part["sizes"]])
        text, ends = b"".join(map(zstandard.decompress, part["text"])), np.cumsum(sizes)
        if len(docs):
            number: dict[bytes, int] = {}
            which = np.fromiter((number.setdefault(text[b - s:b], len(number)) for b, s in
                                 zip(ends.tolist(), sizes.tolist())), np.int64, len(sizes))
            least = np.full(len(number), np.iinfo(np.int64).max)
            np.minimum.at(least, which, docs)
            gone = docs > least[which]
            ranges.append((source[gone], np.stack([rows, starts, sizes], axis=1)[gone]))
            # Different pieces under one key can still share a stretch.
            kinds = _first_keys(list(number), length)
            _, inverse, n = np.unique(kinds, return_inverse=True, return_counts=True)
            mixed = np.flatnonzero(n[inverse] > 1)
            if len(mixed):
                mixed = mixed[np.argsort(kinds[mixed], kind="stable")]
                distinct = list(number)
                stay = np.flatnonzero(~gone)
                stay = stay[np.argsort(which[stay], kind="stable")]
                for some in _batches(mixed, kinds[mixed], np.array([len(distinct[i]) for i in mixed])):
                    piece, offset, reach = _covered([distinct[i] for i in some], least[some], length)
                    lo = np.searchsorted(which[stay], some[piece], "left")
                    copies = np.searchsorted(which[stay], some[piece], "right") - lo
                    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    at = stay[np.repeat(lo, copies) + nth]
                    ranges.append((source[at], np.stack(
                        [rows[at], starts[at] + np.repeat(offset, copies), np.repeat(reach, copies)], axis=1)))
        if not ranges:
            return pd.DataFrame({"_block": np.zeros(0, np.int64), "ranges": []})
        out = _rows(0, np.concatenate([b for b, _ in ranges]), {"ranges": np.concatenate([x for _, x in ranges]).view("i8,i8,i8").ravel()},
                    ["_block", "_group", "ranges"])
        return pd.DataFrame({"_block": out["_group"], "ranges": out["ranges"]})

    met = blocks.groupBy("_block").applyInPandas(keys, MIXED).groupBy("_group").applyInPandas(meet, MIXED)
    told = blocks.groupBy("_block").cogroup(met.groupBy("_block")).applyInPandas(
        pieces, "_block bigint, _group bigint, docs binary, rows binary, starts binary, sizes binary, text binary, "
                "sure binary")
    return told.groupBy("_group").applyInPandas(compare, "_block bigint, ranges binary")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` to match.

    Documents of which nothing is left go; those that were empty stay.  Where
    a cut splits a character, its rest is replaced as invalid UTF-8 is."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    cut = remove_repeats(docs.select("doc_id", "text", others), length).where("n_removed = 0 or n_removed < n_bytes")
    cut = cut.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def _batches(items: np.ndarray, kinds: np.ndarray, sizes: np.ndarray, most: int = 1 << 20) -> Iterator[np.ndarray]:
    """Items in parts of about ``most`` bytes; those of one kind stay together."""
    last = np.flatnonzero(np.append(kinds[1:] != kinds[:-1], True)) + 1
    total, start = np.append(0, np.cumsum(sizes)), 0
    while start < len(items):
        fits = last[(last > start) & (total[last] - total[start] <= most)]
        end = int(fits[-1]) if len(fits) else int(last[last > start][0])
        yield items[start:end]
        start = end


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """Drop the bytes of every text that a document before it also has.

    Texts are judged as UTF-8 (null: empty).  A byte goes if a string of
    ``length`` bytes over it also starts anywhere in a document with a smaller
    ``doc_id``; strings never cross documents and are judged on the input.
    Returns the rows of ``docs`` without ``text`` but with ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and, unless
    ``with_text`` is false, ``kept`` (the remaining bytes, joined); own columns
    of these names give way.  Rows that share a ``doc_id`` are not held against
    each other; those without one come after all others.
    """
    made = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    made |= {"kept": "binary"} if with_text else {}
    others = [f for f in docs.schema.fields if f.name.lower() not in {"text", *made}]
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    spark = docs.sparkSession
    parts = max(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Every later step reads this one exchange of the texts.  The other columns
    # travel as one, so that their names and nulls don't matter.
    blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("_block"),
                         F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), text.alias("_bytes"),
                         F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("_row")).repartition(parts, "_block")
    found = find_repeats(blocks, max(1, -(-size // GROUP_BYTES)), length)

    def cut(part: pa.Table, ranges: pa.Table) -> pa.Table:
        block = Block(part["doc_id"].to_pandas(), part["_bytes"].to_pandas())
        delta = np.zeros(len(block.data) + 1, dtype=np.int32)
        for x in ranges["ranges"].to_pylist():
            found = unpack(x, "i8,i8,i8")
            row, start, n = (found[f"f{i}"] for i in range(3))
            at = block.starts[row] + start
            np.add.at(delta, at, 1)
            np.add.at(delta, at + n, -1)
        gone = np.cumsum(delta[:-1]) > 0
        rows = []
        for a, b in zip(block.starts.tolist(), block.ends.tolist()):
            lost = gone[a:b]
            n = int(np.count_nonzero(lost))
            kept = block.data[a:b][~lost].tobytes() if n else block.bytes[a:b]
            spans = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(lost[0]) if n else 0
            rows.append((b - a, n, spans, hashlib.sha256(kept).hexdigest(), *[kept] * with_text))
        return pa.table([part["_row"].take(block.order), *map(pa.array, zip(*rows))], names=["_row", *made])

    added = StructType.fromDDL(", ".join(f"{k} {v}" for k, v in made.items()))
    schema = StructType([blocks.schema["_row"], *added])
    left = blocks.groupBy("_block").cogroup(found.groupBy("_block")).applyInArrow(cut, schema)
    return left.select("_row.*", *made)
