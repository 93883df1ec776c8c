"""Byte-level BPE: texts to token ids and back.

A text is split into words by a pattern.  Each word starts as single bytes;
again and again the neighbours whose joint bytes have the lowest rank merge,
the leftmost first.  Short words take their steps side by side, one merge of
every word at a time, as columns of NumPy arrays.  In long words candidates
wait in buckets, one per rank, under a hierarchy of bitmaps in which the next
rank is found by its lowest set bits, so a word of a million bytes costs little
more a byte than one of a hundred.  All long words of some texts share the
buckets, as no merge crosses their borders.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabularies of this family split text: contractions, then letters,
#: digits or other marks with the space before them, then spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64
#: Words and characters handled at once.
PART = 100_000
#: Texts encoded or decoded before their results are passed on.
ROWS = 500
#: The most bytes of a short word, and how many short words merge side by side.
SHORT, SIDE_BY_SIDE = 64, 4096
#: Above every candidate of a short word.
NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Places waiting by rank; the bucket of the lowest rank comes first.

    A bit of ``levels[0]`` tells whether a rank has a bucket, a bit of every
    level above whether any of 64 bits below it is set."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.levels = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * max(1, ranks))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, rank: int, places: list[int]) -> None:
        """Let places wait at a rank that has no bucket; later ones are added to ``buckets``."""
        self.buckets[rank] = places
        for level in self.levels:
            above, bits = rank >> 6, level[rank >> 6]
            level[above] = bits | 1 << (rank & 63)
            if bits:
                break
            rank = above

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its places from left to right."""
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            if level[at >> 6]:
                break
            at >>= 6
        return rank, sorted(self.buckets.pop(rank))


class PairTable:
    """Tokens numbered from 0, single bytes first, and the rank of any two joined."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        numbers = {bytes([b]): b for b in range(256)}
        for token in ranks:
            numbers.setdefault(token, len(numbers))
        #: Stands beside a word's first and last token and joins with none.
        self.border = len(numbers)
        #: Each token's rank; -1 for a byte that is no token.
        self.ranks = np.array([ranks.get(token, -1) for token in numbers])
        self.numbers = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.numbers[list(ranks.values())] = [numbers[token] for token in ranks]
        pairs = [(numbers[token[:i]] * (self.border + 1) + numbers[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in numbers and token[i:] in numbers]
        keys, joint = np.array([*pairs, (NO_PAIR, 0)], np.int64).T
        order = np.argsort(keys)
        self.keys, self.joint = keys[order], joint[order]

    def candidates(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place in one number for tokens that join, else ``NO_PAIR``."""
        keys = left * (self.border + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.joint[at] * SHORT + places, NO_PAIR)


class Encoder:
    """Encodes texts, remembering words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self.double = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)
        self.pairs = PairTable(ranks)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word's tokens, as little-endian unsigned 32-bit integers."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = bisect_right(order, SHORT, key=lambda i: len(words[i]))
        out = [b""] * len(words)
        for some in batched(order[:short], SIDE_BY_SIDE):
            for i, ids in zip(some, self.merge_short([words[i] for i in some])):
                out[i] = ids
        if short < len(order):
            for i, ids in zip(order[short:], self.merge_long([words[i] for i in order[short:]])):
                out[i] = ids
        return out

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """:meth:`merge` for words of at most ``SHORT`` bytes."""
        pairs, n = self.pairs, len(words)
        lengths = np.array([*map(len, words)])
        longest = int(lengths.max(initial=0))
        if not longest:
            return [b""] * n
        # Row p holds the token that starts at byte p of each word; the last
        # row is the border after a word and, as row -1, before it.
        padded = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(n, longest).T
        rows = np.arange(longest + 1)[:, None]
        tokens = np.full((longest + 1, n), pairs.border)
        inside = rows[:-1] < lengths
        tokens[:-1][inside] = padded[inside]
        following, before = np.repeat(rows + 1, n, axis=1), np.repeat(rows - 1, n, axis=1)
        best = np.full((longest + 1, n), NO_PAIR)
        ranks = self.double[padded[:-1].astype(np.int64) << 8 | padded[1:]]
        joins = (ranks >= 0) & inside[1:]
        best[:-2][joins] = (ranks * SHORT + rows[:-2])[joins]
        column = np.arange(n)  # the words that still merge, and their columns of ``best``
        while column.size:
            lowest = best.min(axis=0)
            going = lowest < NO_PAIR
            if going.sum() < 0.8 * going.size:
                column, best, lowest = column[going], best[:, going], lowest[going]
                going = slice(None)
            here = np.arange(column.size)[going]
            word, place = column[going], lowest[going] % SHORT
            gone = following[place, word]
            after, first = following[gone, word], before[place, word]
            token = pairs.numbers[lowest[going] // SHORT]
            tokens[place, word], tokens[gone, word] = token, -1
            following[place, word], before[after, word] = after, place
            best[gone, here] = NO_PAIR
            best[place, here] = pairs.candidates(token, tokens[after, word], place)
            best[first, here] = pairs.candidates(tokens[first, word], token, first)
        ids = np.where((tokens >= 0) & (tokens < pairs.border), pairs.ranks[np.minimum(tokens, pairs.border - 1)], -1).T
        out, cuts = ids[ids >= 0].astype("<u4").tobytes(), np.cumsum([0, *(4 * (ids >= 0).sum(axis=1))]).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge_long(self, words: list[bytes]) -> list[bytes]:
        """:meth:`merge` for words of any length."""
        data, get, queue = b"".join(words), self.ranks.get, self.queue
        buckets, n = queue.buckets, len(data)
        starts = np.cumsum([0, *map(len, words)])
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        # A token is known by its first byte: its id, where it ends, the first
        # byte of the one before it (-1 at a word's start), and the rank of its
        # bytes joined with the next token's.
        ids = self.single[codes].tolist()
        end, before = list(range(1, n + 1)), np.arange(-1, n)
        before[starts] = -1
        pairs = np.append(self.double[codes[:-1] << 8 | codes[1:]], -1) if n else codes
        pairs[starts[1:] - 1] = -1
        before, joint = before.tolist(), pairs.tolist()
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        cuts = np.flatnonzero(np.diff(pairs[order], prepend=-1)).tolist()
        order = order.tolist()
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            queue.push(joint[order[a]], order[a:b])
        while queue:
            rank, places = queue.pop()
            for at, place in enumerate(places, 1):
                if joint[place] != rank:
                    continue  # one of the two has merged with another since
                gone = end[place]
                end[place] = following = end[gone]
                ids[place], ids[gone], joint[gone], joint[place] = rank, -1, -1, -1
                lower = False
                if before[following] >= 0:
                    before[following] = place
                    found = get(data[place:end[following]])
                    if found is not None:
                        joint[place] = found
                        lower = found < rank
                        if found in buckets:
                            buckets[found].append(place)
                        else:
                            queue.push(found, [place])
                first = before[place]
                if first >= 0:
                    found = get(data[first:following])
                    if found is None:
                        joint[first] = -1
                    else:
                        joint[first] = found
                        lower = lower or found < rank
                        if found in buckets:
                            buckets[found].append(first)
                        else:
                            queue.push(found, [first])
                if lower:  # which goes before the other places
                    if at < len(places):
                        queue.push(rank, places[at:])
                    break
        tokens = np.array(ids, dtype=np.int64)
        kept = np.flatnonzero(tokens >= 0)
        out, cuts = tokens[kept].astype("<u4").tobytes(), (4 * np.searchsorted(kept, starts)).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, words: Iterable[str]) -> None:
        new = []
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            else:
                new.append((word, data))
        self.known.update(zip([w for w, _ in new], self.merge([d for _, d in new])))

    def split(self, text: str) -> Iterator[list[str]]:
        """A text's words, in parts if it is long."""
        if len(text) <= PART:
            yield self.pattern.findall(text)
        else:
            yield from batched((m[0] for m in self.pattern.finditer(text)), PART)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of every text."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []

        def finish() -> None:
            words = set().union(*(w for _, w in waiting))
            if len(self.known) + len(words) > KNOWN_WORDS:
                self.known.clear()
            self.learn(words - self.known.keys())
            for i, found in waiting:
                out[i].append(b"".join(map(self.known.__getitem__, found)))
            for word in [w for w in words if len(w) > KNOWN_LENGTH]:
                del self.known[word]
            waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            out.append([])
            for words in self.split(text or ""):
                waiting.append((i, words))
                held += len(words)
                if held >= PART:
                    finish()
                    held = 0
        finish()
        return [b"".join(x) for x in out]


#: The encoder that a Python worker keeps from task to task, by its vocabulary.
ENCODERS: dict[str, Encoder] = {}


def kept_encoder(name: str, ranks: dict[bytes, int], pattern: str) -> Encoder:
    if name not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[name] = Encoder(ranks, pattern)
    return ENCODERS[name]


def slices(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in pieces of at most ``ROWS``, so that a worker holds few results."""
    for part in parts:
        for at in range(0, len(part) or 1, ROWS):
            yield part.slice(at, ROWS)


def encode_text(text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Token ids of each text as binary, four bytes an id, the lowest first.

    Every match of ``pattern`` is encoded by itself; special tokens are
    ordinary text.  Null and empty texts have no ids.  Memory grows with the
    longest single match, by about a hundred bytes a byte.  Which characters
    are letters or digits follows the Unicode version of the ``regex`` library."""
    name = hashlib.sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()

    @F.arrow_udf("binary")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(name, ranks, pattern)
        for part in slices(parts):
            yield pa.array(encoder.encode(x.as_py() for x in part), pa.binary())

    return of(text)


def decode_tokens(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ids made by :func:`encode_text` stand for; null stays null.

    Ids may end within a character, so the result is binary."""
    @F.arrow_udf("binary")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = {rank: token for token, rank in ranks.items()}
        for part in slices(parts):
            yield pa.array([None if ids is None else b"".join(map(known.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                            for ids in part.to_pylist()], pa.binary())

    return of(tokens)
