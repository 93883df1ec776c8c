import random
import re

from playlake.llm.curriculum import mix_sources, training_order

DOCS = "doc_id bigint, text string, source string, size int"


def expected_targets(totals, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight, cap, share the excess out again, until none is above."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(totals.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * totals[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * totals[s]
            left -= target[s]
        free -= full
    return target


def made_up_docs():
    draw = random.Random(8)
    sources = ["a"] * 300 + ["b"] * 60 + ["c", "Z", "é", None, "", "d"] * 12
    return [(i, " \t".join(["w\u00a0x"] * draw.randint(0, 40)) if i % 17 else None, s, 1) for i, s in enumerate(sources)]


def test_targets_and_taken_words(spark):
    rows = made_up_docs()
    got = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    size = {i: len(re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    totals, taken = {}, {}
    for r in got:
        assert r["size"] == size[r["doc_id"]] and r["taken"] in (0, r["size"], 2 * r["size"])
        totals[source[r["doc_id"]]] = r["source_size"]
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
    assert len(got) == len(rows) and sum(totals.values()) == sum(size.values())
    targets = expected_targets(totals)
    for r in got:
        assert abs(r["target"] - targets[source[r["doc_id"]]]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 20 for s in totals)
    again = mix_sources(spark.createDataFrame(rows, DOCS).repartition(5))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_early_sources_come_early(spark):
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    out = training_order(docs, ramps=((2.0, 0.0), (1.0, 1.0), (0.1, 1.9))).collect()
    at = [r["position"] for r in out]
    mean = lambda s: sum(r["position"] for r in out if r["source"] == s) / sum(r["source"] == s for r in out)
    assert at == sorted(at) and 0 <= at[0] and at[-1] < 1 and mean("") < 0.45 and mean("a") > 0.55


def test_every_row_has_its_own_positions(spark):
    """Rows without an id or with a repeated one are read as often as planned."""
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i}", "ab"[i % 2], i) for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS)
    planned = sum(r["copies"] for r in mix_sources(docs).collect())
    out = training_order(docs).collect()
    reads = [r["size"] for r in out]
    assert len(out) == planned == 135 and set(reads) == set(range(90)) and max(map(reads.count, reads)) == 2
    again = training_order(docs.repartition(5)).collect()
    assert [(r["size"], r["position"]) for r in again] == [(r["size"], r["position"]) for r in out]


def test_empty_and_wordless(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(1, None, None, 0), (2, " ", "a", 0), (2, " ", "a", 0)]
    assert [(r["taken"], r["target"]) for r in mix_sources(spark.createDataFrame(rows, DOCS)).collect()] == [(0, 0.0)] * 3
