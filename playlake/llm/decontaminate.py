"""Find benchmark items that leaked into documents, also slightly edited ones.

Documents and items are sequences of words.  A random walk reads a window of
words at a pace that depends on the words themselves, so two windows that an
insertion or deletion has shifted fall back into step: few edits become few
differing places of the walk.  Some places are drawn and hashed for every
window of a document and looked up among the items' windows, again with other
places and walks until an edited item is found as surely as asked.  What meets
is checked by its exact edit distance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a window, and how far apart an item's windows start.
WINDOW, EVERY = 10, 5
#: Items of fewer words are found by the longest run of words that edits must
#: leave whole, so surely.
SHORT = 15
#: Places of a walk that one sample reads, and samples from one walk.
PLACES, PER_WALK = 4, 2
#: Words walked through at once, few enough for the processor's caches.
SPAN = 1 << 14
#: How likely one sample finds an item of 15 words or more with a fifth of them
#: edited, at least; measured on made-up items.
FOUND_BY_ONE = 0.4
#: Items looked for in one pass; more are searched in several.
ITEMS_PER_PASS = 50_000

WORD_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BASE = 0x9E3779B97F4A7C15
PART = 1 << 20


def _powers(base: int) -> np.ndarray:
    out = np.full(PART + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


#: Characters of scripts written without spaces, each a word of its own, and their punctuation.
ALONE = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
MARKS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")


def plain(text: str | None) -> bytes:
    text = (text or "").lower()
    if not text.isascii() and (ALONE.search(text) or MARKS.search(text)):
        text = ALONE.sub(r" \1 ", MARKS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass")


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word: a run of letters, digits and non-ASCII
    characters.  Only what two words contain decides their hashes."""
    hashes, places, at = [], [], 0
    while at < len(data):
        part = np.frombuffer(data, np.uint8, min(PART, len(data) - at), at)
        inside = WORD_BYTE[part]
        if at + len(part) < len(data) and inside[-1] and not inside.all():
            # Leave the last word, which may go on, to the next part.
            part = part[:len(part) - int(np.argmin(inside[::-1]))]
            inside = inside[:len(part)]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edge[::2], edge[1::2]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[:len(part)], out=total[1:])
        hashes.append((total[last] - total[first]) * INVERSE[first])
        places.append(first + at)
        at += len(part)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return _mix(np.concatenate(hashes)), np.concatenate(places)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def most_edits(words: int, similarity: float) -> int:
    """Edits that an item of so many words may have; a fifth of 15 is 3, however
    ``1 - 0.8`` is rounded."""
    return int(words * (1 - similarity) + 1e-9)


def samples_for(recall: float) -> int:
    """How many samples find an edited item with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - FOUND_BY_ONE)))


def window_keys(words: np.ndarray, size: int, samples: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each sample and its key of the window of ``size`` words from every word on.

    A walk stays on a word or goes on to the next by a bit that the word and
    the step decide.  A sample reads it at one step of each part of the walk."""
    n, steps = len(words), size * 3 // 2
    padded = np.append(words, np.zeros(steps + 1, dtype=np.uint64))
    start, draw = np.arange(n, dtype=np.int64), np.random.default_rng(11 * size)
    places = min(PLACES, steps)
    cuts = np.linspace(0, steps, places + 1).astype(int)
    for first in range(0, samples, PER_WALK):
        read_at = [draw.integers(cuts[:-1], cuts[1:]) for _ in range(PER_WALK)][:samples - first]
        pace, place = _mix(padded + np.uint64(first + 1)), start.copy()
        keys = [np.full(n, k + 1, dtype=np.uint64) for k in range(len(read_at))]
        for step in range(max(map(max, read_at)) + 1):
            wanted = [k for k, at in enumerate(read_at) if step in at]
            if wanted:
                seen = padded[place]
                if step >= size:
                    seen *= place - start < size
                for k in wanted:
                    keys[k] *= np.uint64(BASE)
                    keys[k] += seen
            place += (pace[place] >> np.uint64(step) & np.uint64(1)).view(np.int64)
        for k, key in enumerate(keys):
            yield first + k, key


def least_edits(item: list[bytes], text: list[bytes]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a stretch of ``text``, and where
    the first such stretch ends.  One pass with a bit per word of the item."""
    n, bits = len(item), {}
    for i, word in enumerate(item):
        bits[word] = bits.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score, best = full, 0, n, (n, 0)
    for j, word in enumerate(text):
        eq = bits.get(word, 0)
        xv = eq | down
        xh = (((eq & up) + up) ^ up) | eq
        ph, mh = down | (full & ~(xh | up)), up & xh
        score += bool(ph & top) - bool(mh & top)
        ph, mh = ph << 1 & full, mh << 1 & full
        up, down = mh | (full & ~(xv | ph)), ph & xv
        if score < best[0]:
            best = score, j + 1
    return best


@dataclass
class ItemIndex:
    """Keys of the items' windows by window size and sample, in order, and of
    each its item and offset."""

    items: dict[int, list[bytes]]
    similarity: float = 0.8
    recall: float = 0.95
    tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    seen: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def samples(self, size: int) -> int:
        return samples_for(self.recall) if size == WINDOW else 1

    def __post_init__(self) -> None:
        by: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for item, words in self.items.items():
            hashes, _ = word_hashes(b" ".join(words))
            size, every, n = WINDOW, EVERY, len(words)
            if n < SHORT:
                edits = most_edits(n, self.similarity)
                size, every = min(WINDOW - 1, max(1, -(-(n - edits) // (edits + 1)))), 1
            offsets = sorted({*range(0, n - size, every), n - size})
            for sample, keys in window_keys(hashes, size, self.samples(size)):
                by.setdefault((size, sample), []).extend((int(keys[o]), item, o) for o in offsets)
        for k, rows in by.items():
            rows.sort()
            keys, items, offsets = zip(*rows)
            self.tables[k] = np.array(keys, np.uint64), np.array(items, np.int64), np.array(offsets, np.int64)
            self.seen[k] = np.zeros(1 << 18 if len(keys) < 1 << 13 else 1 << 24, dtype=bool)
            self.seen[k][self.tables[k][0] & np.uint64(len(self.seen[k]) - 1)] = True

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Items, where a window like one of theirs starts and its offset in the item."""
        for at in range(0, len(words), SPAN):
            own = min(SPAN, len(words) - at)
            for size in {size for size, _ in self.tables}:
                for sample, keys in window_keys(words[at:at + own + 2 * size], size, self.samples(size)):
                    seen, (known, items, offsets) = self.seen[size, sample], self.tables[size, sample]
                    keys = keys[:own]
                    hit = np.flatnonzero(seen[(keys & np.uint64(len(seen) - 1)).astype(np.int64)])
                    lo, hi = (np.searchsorted(known, keys[hit], side) for side in ("left", "right"))
                    n = hi - lo
                    row = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
                    yield items[row], np.repeat(hit, n) + at, offsets[row]


def _leaks(texts: list[str | None], index: ItemIndex) -> list[list[dict]]:
    """Per text the items found in it with their fewest edits."""
    out: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    data = [plain(t) for t in texts]
    at = 0
    while at < len(data):
        # Short texts are searched together; what a piece over two texts finds
        # fails the exact check, which sees one text only.
        size, to = len(data[at]), at + 1
        while to < len(data) and size + len(data[to]) < PART // 2:
            size, to = size + len(data[to]) + 1, to + 1
        joined = b" ".join(data[at:to])
        ends = np.cumsum([len(d) + 1 for d in data[at:to]])
        hashes, places = word_hashes(joined)
        bounds = np.append(0, np.searchsorted(places, ends)).tolist()
        found = set()
        for items, hits, offsets in index.candidates(hashes):
            docs = np.searchsorted(ends, places[hits], "right")
            found.update(zip(docs.tolist(), items.tolist(), (hits - offsets).tolist()))
        stretches: list[list[int]] = []
        for doc, item, start in sorted(found):
            n = len(index.items[item])
            most = most_edits(n, index.similarity)
            a, b = max(bounds[doc], start - most), min(bounds[doc + 1], start + n + most)
            # Stretches that overlap are read once.
            if stretches and stretches[-1][:2] == [doc, item] and a <= stretches[-1][3]:
                stretches[-1][3] = b
            else:
                stretches.append([doc, item, a, b])
        for doc, item, a, b in stretches:
            words, known = index.items[item], out[at + doc]
            most = most_edits(len(words), index.similarity)
            text = WORD.findall(joined, int(places[a]), int(places[b]) if b < len(places) else len(joined))
            # Every word of the item that the text lacks takes an edit.
            if len(set(words).difference(text)) > most:
                continue
            edits, _ = least_edits(words, text)
            if edits <= most and edits < known.get(item, (len(words) + 1, 0))[0]:
                known[item] = edits, len(words)
        at = to
    return [[{"item_id": i, "edits": e, "words": n} for i, (e, n) in sorted(x.items())] for x in out]


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Array of ``item_id``, ``edits``, ``words`` for the items found in a text."""
    @F.pandas_udf("array<struct<item_id: bigint, edits: int, words: int>>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(_leaks(part.tolist(), index), dtype=object)

    return of(text)


def item_indexes(benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95,
                 per_pass: int = ITEMS_PER_PASS) -> Iterator[ItemIndex]:
    """Indexes of ``benchmark`` (``item_id``, ``text``), each of a bounded part.

    Items without a word or an id are left out.  Rows that share an ``item_id`` have the
    one with the greatest text."""
    items = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    passes = max(1, -(-items.count() // per_pass))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        words = {r["item_id"]: WORD.findall(plain(r["text"])) for r in part}
        kept = {i: w for i, w in words.items() if w}
        if kept:
            yield ItemIndex(kept, similarity, recall)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``words`` for every item found in a document.

    An item is found if a stretch of the document turns into it by word edits
    (insert, delete, replace) of at most ``1 - similarity`` of its ``words``,
    case and punctuation aside; each character of a script without spaces is a
    word.  Items of under 15 words and unedited ones are always found, others
    with probability ``recall`` at least.  Clean, empty and null texts give no row."""
    found = [docs.select("doc_id", F.explode(leaked_items(F.col("text"), index)).alias("leak"))
             for index in item_indexes(benchmark, similarity, recall)]
    if not found:
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("edits"),
                           F.lit(0).alias("words")).where("false")
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """The rows of ``docs`` in which no item is found; see :func:`find_leaks`."""
    for index in item_indexes(benchmark, similarity, recall):
        docs = docs.where(F.size(leaked_items(F.col("text"), index)) == 0)
    return docs
