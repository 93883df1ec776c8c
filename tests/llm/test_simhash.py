import random
import re

import pytest
import xxhash

from playlake.llm.components import connected_components
from playlake.llm.simhash import near_duplicates, simhash, without_near_duplicates


def plain_simhash(text, k=3):
    """The definition, bit by bit."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_like_brute_force(spark):
    """Made-up texts: copies, one-word edits, blanks and strangers."""
    draw = random.Random(5)
    base = [" ".join(draw.choices(["Ab", "cÉd", "ef", "gh", "ij\tk", "l"], k=120)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "one two", *base]
    for text in base:
        words = text.split(" ")
        for _ in range(8):
            words = [*words]
            words[draw.randrange(len(words))] = draw.choice(["new", "ef", "gh"])
            texts.append(" ".join(words))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    component = groups(pairs, prints)
    assert len(set(component.values())) < len(prints) - 10
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_long_text_and_unpaired_shingles():
    assert simhash("word " * 200_000, 3) == plain_simhash("word " * 10)


def test_first_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "same text here", 1), (1, "same text here", 2), (2, "something else entirely", 3)],
                                 "doc_id bigint, text string, component_id int")
    out = without_near_duplicates(docs)
    assert out.columns == docs.columns and sorted(r["doc_id"] for r in out.collect()) == [1, 2]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_distance_is_met_half_way(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), distance=3)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7)]
    pairs += [tuple(draw.sample(range(1000, 1200), 2)) for _ in range(90)]
    expected = groups(pairs, {n for p in pairs if p[0] != p[1] for n in p} | {7})
    del expected[7]
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert len(got) == len(expected) and {r["node"]: r["component"] for r in got} == expected
