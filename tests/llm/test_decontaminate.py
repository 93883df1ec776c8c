import random

from playlake.llm import decontaminate
from playlake.llm.decontaminate import find_leaks, least_edits, without_leaks

BENCHMARK = "item_id bigint, text string"


def words(draw, n, of=4000):
    return [f"w{min(draw.randrange(of), draw.randrange(of))}" for _ in range(n)]


def edited(draw, item, edits):
    """The item after that many random word edits."""
    item = [*item]
    for _ in range(edits):
        at = draw.randrange(len(item))
        kind = draw.choice("idr")
        if kind == "i":
            item.insert(at, "new")
        elif kind == "d" and len(item) > 5:
            del item[at]
        else:
            item[at] = "other"
    return item


def levenshtein_within(item, text):
    row = [0] * (len(text) + 1)
    for i, w in enumerate(item, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (w != t)))
    return min(row)


def test_edits_like_the_plain_table():
    draw = random.Random(1)
    for _ in range(200):
        item, text = draw.choices("abcd", k=draw.randint(1, 70)), draw.choices("abcd", k=draw.randint(0, 90))
        assert least_edits(item, text)[0] == levenshtein_within(item, text)


def test_finds_edited_items_and_nothing_else(spark):
    """Items of made-up words, with up to a fifth of them edited."""
    draw = random.Random(2)
    items = {i: words(draw, draw.choice([3, 5, 8, 12, 15, 20, 25, 40, 44, 59, 90])) for i in range(60)}
    docs, expected = [], {}
    for i in range(400):
        text = words(draw, draw.randint(0, 200))
        if i % 2:
            item = draw.randrange(60)
            leak = edited(draw, items[item], draw.randint(0, len(items[item]) // 5))
            at = draw.choice([0, len(text), draw.randint(0, len(text))])
            text[at:at] = [w.upper() + "," for w in leak]
        docs.append((i, " ".join(text)))
        for k, item in items.items():
            edits = levenshtein_within(item, [w.strip(",").lower() for w in text]) if i % 2 else len(item)
            if edits <= 0.2 * len(item):
                expected[i, k] = edits
    frame = spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], BENCHMARK)
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_leaks(frame, benchmark).collect()}
    assert found.items() <= expected.items() and sum(5 * e == len(items[k]) for (_, k), e in expected.items()) > 5
    missed = [(k, e) for (i, k), e in expected.items() if (i, k) not in found]
    assert all(len(items[k]) >= 15 and e for k, e in missed) and len(missed) <= 0.05 * len(expected)
    clean = {r["doc_id"] for r in without_leaks(frame, benchmark).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _ in found} | {900, 901}


def test_items_in_long_texts():
    """Edited items of made-up words where the searched parts of a text meet, and a word said over and over."""
    draw = random.Random(3)
    items = {i: words(draw, 40) for i in range(3)} | {3: ["la"] * 15}
    text = words(draw, 140_000) + ["la"] * 20_000
    for i, at in enumerate([65_510, 65_530 + 65_536, 139_000]):
        text[at:at] = edited(draw, items[i], 8)
    index = decontaminate.ItemIndex({i: [w.encode() for w in item] for i, item in items.items()})
    assert [x["item_id"] for x in decontaminate._leaks([" ".join(text)], index)[0]] == [0, 1, 2, 3]


def test_recall_is_kept_at_the_most_edits():
    """Made-up items of 15 to 59 words, a full fifth of them edited."""
    draw = random.Random(7)
    items = {i: words(draw, draw.randint(15, 59)) for i in range(400)}
    texts = [" ".join([*words(draw, 20), *edited(draw, w, len(w) // 5), *words(draw, 20)]) for w in items.values()]
    for recall in (0.5, 0.9, 0.95):
        index = decontaminate.ItemIndex({i: [w.encode() for w in item] for i, item in items.items()}, recall=recall)
        found = sum(i in {x["item_id"] for x in r} for i, r in enumerate(decontaminate._leaks(texts, index)))
        assert found >= recall * len(items)


def test_scripts_without_spaces():
    items = {1: "東京は日本の首都であり、最大の都市である。", 2: "กรุงเทพเป็นเมืองหลวง", 3: "北京"}
    index = decontaminate.ItemIndex({i: decontaminate.WORD.findall(decontaminate.plain(t)) for i, t in items.items()})
    texts = ["問:東京は日本国の首都であり最大の都市である。", "xกรุงเทพเป็นเมืองหลวงx", "北京市 und mehr", "京北 東京"]
    assert [[x["item_id"] for x in r] for r in decontaminate._leaks(texts, index)] == [[1], [2], [3], []]


def test_several_passes_and_odd_items(spark):
    rows = [(1, "alpha beta gamma delta epsilon zeta"), (1, "alpha beta gamma delta epsilon zeta"), (2, None),
            (None, "one two three four five six"), (3, "too short"), (4, "Un deux trois quatre cinq: six!")]
    benchmark = spark.createDataFrame(rows, BENCHMARK)
    assert len(list(decontaminate.item_indexes(benchmark, per_pass=1))) >= 2
    docs = spark.createDataFrame([(1, "so alpha beta gamma delta epsilon zeta it is", 5),
                                  (2, "un deux trois quatre cinq six", 6), (3, "too short", 7)],
                                 "doc_id bigint, text string, item_id int")
    got = sorted(tuple(r) for r in find_leaks(docs, benchmark).collect())
    assert got == [(1, 1, 0, 6), (2, 4, 0, 6), (3, 3, 0, 2)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and without_leaks(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark).columns == docs.columns


def test_words_do_not_depend_on_where_they_stand():
    text = b"one two " * 300_000 + b"one"
    hashes, places = decontaminate.word_hashes(text)
    assert len(set(hashes.tolist())) == 2 and len(hashes) == 600_001 and places[-1] == len(text) - 3
