"""Language identification by cross-parsing.

A text is cut into phrases, each the longest that also occurs in a sample of a
language.  The language whose sample needs the fewest phrases is the text's.
A suffix automaton of the sample finds the phrases in one pass.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.labelled import labelled_ids, labelled_texts

#: Symbols of the automata: 0 for everything that is no letter, 63 to fill up
#: rows, and letters between.
SYMBOLS, FILL = 64, 63
#: Texts are parsed in rows of this many characters, side by side.
ROW = 256
UNKNOWN = "und"

Samples = tuple[tuple[str, str], ...]


@lru_cache(maxsize=2)
def _symbols(samples: Samples) -> np.ndarray:
    """Symbol of every code point: the samples' most frequent letters get one
    each, other letters share them."""
    table = np.fromiter((1 + c % (FILL - 1) if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint8, 0x110000)
    common = Counter(c for _, text in samples for c in text.lower() if c.isalpha()).most_common(FILL - 1)
    for i, (letter, _) in enumerate(sorted(common, key=lambda x: (-x[1], x[0]))):
        table[ord(letter)] = 1 + i
    return table


def _encode(text: str, table: np.ndarray) -> np.ndarray:
    return table[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")]


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state by symbol, -1: none) of the smallest automaton that
    accepts every substring; state 0 is the start."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at >= 0:
            to = follow[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and follow[at].get(c) == to:
                    follow[at][c] = copy
                    at = link[at]
        last = new
    table = np.full((len(follow), SYMBOLS), -1, dtype=np.int32)
    for state, out in enumerate(follow):
        table[state, list(out.keys())] = list(out.values())
    return table


@lru_cache(maxsize=2)
def _parsers(samples: Samples) -> list[np.ndarray]:
    """Per language, what each state and symbol lead to: twice the next row's
    start, plus 1 if a new phrase begins."""
    made = []
    for _, text in samples:
        table = suffix_automaton(_encode(text, _symbols(samples)).tolist())
        fresh = np.maximum(table[0], 0)
        step = np.where(table >= 0, table * (2 * SYMBOLS), fresh * (2 * SYMBOLS) + 1)
        step[:, FILL] = np.arange(len(table)) * (2 * SYMBOLS)
        made.append(step.astype(np.int32).ravel())
    return made


def count_phrases(texts: list[str], samples: Samples) -> np.ndarray:
    """Phrases that each text (row) needs per language (column)."""
    table, parsers = _symbols(samples), _parsers(samples)
    counts = np.zeros((len(texts), len(samples)))
    rows, owner = [], []

    def parse() -> None:
        grid = np.ascontiguousarray(np.concatenate(rows).T).astype(np.int32)
        for k, step in enumerate(parsers):
            state, phrases = np.zeros(grid.shape[1], np.int32), np.zeros(grid.shape[1], np.int32)
            for symbols in grid:
                state = step[(state >> 1) + symbols]
                phrases += state & 1
            counts[:, k] += np.bincount(np.concatenate(owner), phrases + 1, len(texts))
        rows.clear()
        owner.clear()

    held = 0
    for i, text in enumerate(texts):
        codes = _encode(text, table)
        for at in range(0, len(codes), ROW << 14):
            part = codes[at:at + (ROW << 14)]
            n = -(-len(part) // ROW)
            rows.append(np.pad(part, (0, n * ROW - len(part)), constant_values=FILL).reshape(n, ROW))
            owner.append(np.full(n, i))
            held += n
            if held >= 1 << 14:
                parse()
                held = 0
    if rows:
        parse()
    return counts


def train_languages(docs: DataFrame, characters: int = 40_000, per_language: int = 200) -> Samples:
    """A sample of every language in ``docs`` (``doc_id``, ``text``, ``label``).

    It holds up to ``characters`` characters from up to ``per_language``
    documents, an equal share of each, so that no single one fills it.  A
    checksum of the text says where in it the share begins, as many documents
    may start with the same header or menu."""
    by: dict[str, list[str]] = {}
    for label, text in labelled_texts(docs, labelled_ids(docs), per_language):
        by.setdefault(label, []).append(text)

    def share(text: str, n: int) -> str:
        at = zlib.crc32(text.encode("utf-8", "surrogatepass")) % (max(0, len(text) - n) + 1)
        return text[at:at + n]

    return tuple((label, "\n".join(share(t, max(1, characters // len(texts))) for t in texts))
                 for label, texts in sorted(by.items()))


def identify_language(text: Column, samples: Samples) -> Column:
    """Struct ``lang``, ``score`` for the whole text.

    ``score`` is the runner-up's share of the phrases that the best two
    languages need: 0.5 for a tie (the first name wins), near 1 for a clear
    case, 1 if only one language is known.  A null text, one without letters
    and any text when no language is known are ``und`` with score 0.
    """
    names = [name for name, _ in samples]

    @F.pandas_udf("lang string, score double")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t or "" for t in part]
            lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if names and texts:
                counts = count_phrases(texts, samples)
                known = np.array([any(map(str.isalpha, t)) for t in texts])
                best = counts.argmin(axis=1)
                lang[known] = np.array(names, dtype=object)[best[known]]
                two = np.sort(counts, axis=1)[:, :2]
                score[known] = (two[:, -1] / np.maximum(two.sum(axis=1), 1))[known] if len(names) > 1 else 1.0
            yield pd.DataFrame({"lang": lang, "score": score})

    return of(text)
