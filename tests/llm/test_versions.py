import random

import numpy as np

from playlake.llm.versions import PARAGRAPH, Paragraphs, compare_versions, differences, peel, sketch, subtract


def test_peeling_recovers_what_differs():
    """Made-up lines; small tables make most texts need a second, larger one."""
    draw = random.Random(4)
    old = ["\n".join(draw.choices("abcdefgh", k=draw.randint(0, 30))) for _ in range(50)]
    new = ["\n".join(draw.sample(t.split("\n"), k=max(0, len(t.split("\n")) - 3)) + draw.choices("xyz", k=5)) for t in old]
    a, b = Paragraphs.of(old), Paragraphs.of(new)
    text, digest, sign = differences(a, b, cells=3)
    for i in range(50):
        x, y = (set(p.digest[p.owner == i].tolist()) for p in (a, b))
        assert sorted(digest[(text == i) & (sign == 1)].tolist()) == sorted(x - y)
        assert sorted(digest[(text == i) & (sign == -1)].tolist()) == sorted(y - x)


def test_equal_tables_leave_nothing():
    a = Paragraphs.of(["One. Two.\nThree", "", None])
    text, _, _, done = peel(subtract(sketch(a, 24), sketch(a, 24)))
    assert not len(text) and done.all() and np.bincount(a.owner, minlength=3).tolist() == [3, 0, 0]


def test_texts_without_full_stops_share_what_is_kept():
    """Made-up texts of one sentence, the second in a script without spaces."""
    draw = random.Random(6)
    for letters in ("abcdefghijklmnopqrstuvwxyz    ", [chr(c) for c in range(0x4E00, 0x5E00)]):
        kept, old, new = ("".join(draw.choices(letters, k=300)) for _ in range(3))
        a, b = Paragraphs.of([kept + old]), Paragraphs.of([kept + new])
        assert "".join(PARAGRAPH.findall(kept)) == kept
        assert 0.3 < 2 * len(np.intersect1d(a.digest, b.digest)) / (len(a.digest) + len(b.digest)) < 0.7


def test_versions_side_by_side(spark):
    rows = [(1, "A b. C d. E f. G h.", "A b. C d. X. Y.", "k"), (2, None, "", "k"), (3, "Same.", "Same.", None),
            (4, "Word " * 50_000, None, "k")]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, fingerprint_of string")
    out = {r["doc_id"]: r for r in compare_versions(versions, "text", ["edited"]).collect()}
    assert [out[i]["edited_likeness"] for i in (1, 2, 3, 4)] == [0.5, 1.0, 1.0, 0.0]
    assert (out[1]["edited_removed"], out[1]["edited_added"]) == (2, 2)
    assert out[3]["fingerprint"] == out[3]["edited_fingerprint"] != out[2]["fingerprint"]
    assert compare_versions(versions.limit(0), "text", ["edited"]).count() == 0
    parts = compare_versions(versions.coalesce(1), "text", ["edited"], rows=3, most_bytes=10).collect()
    assert {r["doc_id"]: r for r in parts} == out
