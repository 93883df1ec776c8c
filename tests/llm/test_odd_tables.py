"""Every operator on made-up rows with nulls, repeats, long texts and columns
named like the operators' own."""

import pytest
from pyspark.sql import functions as F

from playlake.llm import curriculum, decontaminate, language, quality, quotes, repeats, simhash, urls, versions, warc

CLASHING = ("_block", "_bytes", "_group", "ranges", "kept", "fingerprint", "component_id", "node", "draw", "slice",
            "size", "target", "positions", "position", "label", "rank", "leak", "item_id", "words", "archive", "place")
TEXT = "A passage of well over fifty bytes that several of the made-up documents hold."
BIG = (1 << 62) + 1
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(
    f"`{c}` bigint" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(5, TEXT, "en", "a", 1), (5, TEXT, "en", "a", 1), (None, TEXT, None, None, None), (None, None, None, None, None),
            (BIG, f"Other words. {TEXT}", "en", None, 3), (2, "", "", "", 0), (3, None, "de", "a", None), (4, long, "en", "b", 9),
            (BIG + 1, f"{long} {TEXT}", "de", "b", 9)]
    return spark.createDataFrame([(*r, *[BIG if i % 2 else None] * len(CLASHING)) for i, r in enumerate(rows)], DOCS)


def ids(frame):
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is not None, i))


def test_repeats(docs):
    out = repeats.remove_repeats(docs)
    assert ids(out) == ids(docs)
    lost = sorted((r["doc_id"] or 0, r["n_removed"]) for r in out.collect())
    assert lost[:2] == [(0, 0), (0, len(TEXT))] and [n for i, n in lost if i == 5] == [0, 0]
    assert dict(lost)[BIG] == len(TEXT)
    docs = docs.withColumn("never_null", F.lit(1))
    left = repeats.without_repeats(docs)
    assert left.dtypes == docs.dtypes
    assert {r["place"] for r in left.collect()} == {None, BIG}


def test_near_duplicates(docs):
    assert ids(simhash.near_duplicates(docs)) == ids(docs)
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and [i for i in ids(left) if i] == [2, 4, 5, 5, BIG]


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, TEXT, 1), (1, TEXT, 1), (None, TEXT, 1), (2, None, 1), (3, "", 1)],
                                  "item_id bigint, text string, doc_id int")
    found = decontaminate.find_leaks(docs, items)
    assert ids(found) == [None, 5, 5, BIG, BIG + 1] and {r["item_id"] for r in found.collect()} == {1}
    left = decontaminate.without_leaks(docs, items)
    assert left.schema == docs.schema and ids(left) == [None, 2, 3, 4]


def test_mix(docs):
    assert ids(curriculum.mix_sources(docs)) == ids(docs)
    assert "position" in curriculum.training_order(docs).columns
    assert curriculum.training_order(docs.limit(0)).count() == 0


def test_models(spark, docs):
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 0), (4, 0, None), (None, 1, 0), (3, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        scored = docs.select("doc_id", quality.quality_score(docs["text"], quality.train_quality(docs, some)).alias("s"))
        assert ids(scored) == ids(docs) and all(0 <= r["s"] <= 1 for r in scored.collect())
    for some in (docs, docs.limit(0)):
        model = language.train_languages(some)
        named = docs.select("doc_id", language.identify_language(docs["text"], model).alias("l"))
        assert named.count() == docs.count()


def test_versions(docs):
    pairs = docs.withColumn("other", docs["source"]).withColumn("never_null", F.lit(1))
    out = versions.compare_versions(pairs, "text", ["other"])
    assert ids(out) == ids(docs) and out.where("place is not null").first()["place"] == BIG


def test_archives(spark, scratch):
    rows = [(None, None, None, 1), (None, "http://a.org/", TEXT * 2, 1), (BIG, "http://a.org/", TEXT * 2, 1),
            (BIG, "http://a.org/", TEXT * 2, 1), (BIG + 1, "http://b.org/", TEXT * 2, 1), (7, None, TEXT, 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, run int")
    warc.write_archives(warc.plan_records(pages), f"{scratch}/odd")
    out = warc.merge_index(warc.read_archives(spark, f"{scratch}/odd")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in out if r["payload_bytes"] > 100) == [
        (0, "response", None), (BIG, "response", None), (BIG, "response", None), (BIG + 1, "revisit", BIG)]
    assert len(out) == len(rows)


def test_urls_and_quotes(spark):
    names = "page_id bigint, url string, short string, u_url string, r_host string, u_host string, best string"
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.net/", *"abcde"), (1, None, *"abcde"), (1, None, *"abcde")], names)
    out = urls.judge_urls(pages, rules)
    assert out.columns[:7] == pages.columns and out.count() == 3
    turns = spark.createDataFrame([(None, 1, None, "> a\nb", 1), (1, 1, "a", "x", 1), (1, 2, None, "> x\n" + "y\n" * 50_000, 1)],
                                  "conv_id bigint, turn bigint, role string, text string, reply_to int")
    assert [r["reply_to"] for r in quotes.link_quotes(turns).collect()] == [None, None, 1]
