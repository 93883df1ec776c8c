import glob
import gzip
import hashlib
import os
import random

import pytest

from playlake.llm import warc

PAGES = "page_id bigint, url string, html string, payload_bytes string"


def test_round_trip(spark, scratch):
    """Made-up pages with copies, record marks inside payloads and odd URLs."""
    long, marked = "<p>é</p>" * 40, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5 + "\0"
    rows = [(9, "http://b.org/x", long), (4, "http://a.b.org/y?q#f", long), (5, None, long), (6, "no scheme", None),
            (7, "http://B.org/x", ""), (8, "http://b.org/a b\nc", "tiny"), (3, "http://b.org/", "tiny"),
            (1, "http://b.org/x", marked), (2, "http://b.org/x", marked), (10, "http://z", "long " * 4_000_000)]
    path = f"{scratch}/archives"
    warc.write_archives(warc.plan_records(spark.createDataFrame([(*r, "?") for r in rows], PAGES).repartition(3)), path)
    out = warc.merge_index(warc.read_archives(spark, path)).collect()
    order = [(r["urlkey"], r["captured"], r["page_id"]) for r in out]
    assert order == sorted(order)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in out}
    first = {5: 4, 9: 4, 2: 1}
    assert got == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                       "revisit" if i in first else "response", first.get(i)) for i, _, h in rows}
    one = next(r for r in out if r["page_id"] == 1)
    data = open(one["archive"].removeprefix("file:"), "rb").read()
    assert gzip.decompress(data).count(b"WARC-Record-ID") >= 1
    assert next(warc.parse_archive(data[one["offset"]:]))[2].decode() == marked


def test_no_pages(spark, scratch):
    warc.write_archives(warc.plan_records(spark.createDataFrame([], PAGES)), f"{scratch}/none")
    assert warc.merge_index(warc.read_archives(spark, f"{scratch}/none")).count() == 0


def test_archives_end_by_size(spark, scratch):
    """Made-up pages that do not compress, one larger than an archive."""
    draw = random.Random(3)
    rows = [(i, "http://b.org/", draw.randbytes(200_000 if i == 7 else 5_000).hex()) for i in range(60)]
    records = warc.plan_records(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    warc.write_archives(records.coalesce(1), f"{scratch}/archives", archive_bytes=50_000)
    out = warc.read_archives(spark, f"{scratch}/archives")
    assert sorted(r["page_id"] for r in out.collect()) == list(range(60))
    sizes = {f: os.path.getsize(f) for f in glob.glob(f"{scratch}/archives/*/part-*")}
    big = [r["archive"].removeprefix("file:") for r in out.where("page_id = 7").collect()]
    assert len(sizes) > 5 and all(n < 57_000 for f, n in sizes.items() if f not in big)


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="ends within"):
        list(warc.parse_archive(gzip.compress(b"WARC/1.1\r\n")[:-4]))


def test_loser_tree_merges_any_runs():
    draw = random.Random(6)
    for n in range(12):
        runs = [sorted((draw.randrange(20), i) for i in range(draw.randrange(9))) for _ in range(n)]
        assert list(warc.merge_runs(runs)) == sorted(e for r in runs for e in r)
