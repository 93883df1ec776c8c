"""Time parsing and formatting, landed-line parsing and delivered files."""

import datetime as dt
import glob
import gzip
import os
from contextlib import contextmanager

from pyspark.sql import functions as F

from playlake.functions.times import format_event_time, parse_event_time, utc_date, utc_hour
from playlake.sources import tsv
from playlake.sources.sinks import single_file, write_delivery_tsv
from tests.helpers import spin, spins_df, ts


def _gz_lines(path):
    files = sorted(glob.glob(f"{path}/part-*"))
    out = []
    for f in files:
        with gzip.open(f, "rt", encoding="utf-8", newline="\n") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return files, out


def test_parse_unpadded_and_junk(spark):
    df = spark.createDataFrame([("2019-02-08 6:5:7",), ("2019-02-08 06:05:07",), ("2019-02-08 25:0:0",),
                                ("2019-02-08 24:00:00",), ("2019-02-30 1:1:1",), ("n/a",), ("junk",),
                                ("2019-02-08 6:5:7 x",), (None,)], "raw string")
    got = [r[0] for r in df.select(parse_event_time("raw")).collect()]
    want = dt.datetime(2019, 2, 8, 6, 5, 7, tzinfo=dt.timezone.utc)
    assert [g is not None and g.astimezone(dt.timezone.utc) == want for g in got[:2]] == [True, True]
    assert got[2:] == [None] * 7


def test_format_is_session_zone_independent(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 15, 6, 5, 56, 123456, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    texts = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        texts.append(df.select(format_event_time("t"), utc_hour("t"), utc_date("t")).first())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {tuple(t) for t in texts} == {("2019-01-15T06:05:56.123Z", 6, dt.date(2019, 1, 15))}


def test_spin_lines_parse_and_reject(spark):
    # Made-up landed lines: header, a clean line, a padded CR line, junk time,
    # a line with an extra tab in the title, an empty line.
    f = "landing/c000/spins-2019-02-08.tsv"
    lines = spark.createDataFrame([
        (f, 1, "fake_artist_id\tartist_name\tfake_track_id\ttrack_title\tdate_time\telapsed_seconds\tplay_source\tfake_listener_id"),
        (f, 2, "1\tA\t2\t\"Q\"\t2019-02-08 6:5:7\t31\tStation\t7"),
        (f, 3, "1\tA\t2\tT\t2019-02-08 06:05:07\tx\tStation\t7\r"),
        (f, 4, "1\tA\t2\tT\tn/a\t10\tAlbum\t"),
        (f, 5, "1\tA\t2\tT\tab\t2019-02-08 6:5:7\t31\tStation\t7"),
        (f, 6, ""),
    ], "file string, line_no long, line string")
    ok, bad = tsv.parse_spin_lines(lines)
    got = {r["line_no"]: r for r in ok.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2]["track_title"] == '"Q"' and got[2]["batch_day"] == dt.date(2019, 2, 8)
    assert got[3]["elapsed_seconds"] is None and got[3]["play_source"] == "Station"
    assert got[4]["date_time"] is None and got[4]["listener_id"] is None
    assert [r["line_no"] for r in bad.collect()] == [5]
    issues = {r["line_no"]: r["issue"] for r in tsv.line_issues(lines).collect()}
    assert issues == {3: "bad_number", 4: "bad_number", 5: "field_count", 6: "empty"}


def test_listener_lines_keep_text_and_drop_leading_zeros(spark):
    f = "landing/c000/listeners.tsv"
    lines = spark.createDataFrame([(f, 1, "﻿fake_listener_id\tage\tgender\tsubscription_type\tcountry\tfake_zipcode"),
                                   (f, 2, "1\t18-25\tF\t Family\tUS\t02134"),
                                   (f, 3, "2\t18-25\tF\tPlus\tUS\t")],
                                  "file string, line_no long, line string")
    ok, _ = tsv.parse_listener_lines(lines)
    got = {r["listener_id"]: (r["subscription_type"], r["zipcode"]) for r in ok.collect()}
    assert got == {1: (" Family", 2134), 2: ("Plus", None)}


def test_scan_tsv_schema_keeps_zip_text(spark, scratch):
    path = f"{scratch}/l.tsv"
    with open(path, "w") as fh:
        fh.write("id\tzip\n1\t01234\n")
    assert tsv.scan_tsv(spark, path).first()["zip"] == 1234
    assert tsv.scan_tsv(spark, path, "id int, zip string").first()["zip"] == "01234"


def test_delivery_tsv_bytes(spark, scratch):
    # Made-up titles with a quote, tab, newline, accent, outer spaces and empty text.
    titles = ['say "hi"', "a\tb", "line\nbreak", "café", "  padded  ", "", None]
    df = spins_df(spark, [spin(listener=i, title=t, t=ts(6, 5, 56)) for i, t in enumerate(titles)])
    out = f"{scratch}/dataset"
    write_delivery_tsv(df.select("listener_id", "track_title", "date_time").repartition(3), out,
                       order_by=["listener_id"])
    files, lines = _gz_lines(out)
    assert len(files) == 1
    assert lines[0] == "listener_id\ttrack_title\tdate_time"
    assert lines[1:] == [f"{i}\t{t}\t2019-02-08T06:05:56.000Z" for i, t in
                         enumerate(['say "hi"', "a b", "line break", "café", "  padded  ", "", ""])]
    with gzip.open(files[0], "rb") as fh:
        assert b"\x00" not in fh.read()


def test_delivery_tsv_empty_frame_has_header_only(spark, scratch):
    df = spark.createDataFrame([], "zipcode int, subscription_type string, spins long")
    write_delivery_tsv(df, f"{scratch}/empty", order_by=["zipcode"])
    files, lines = _gz_lines(f"{scratch}/empty")
    assert len(files) == 1 and lines == ["zipcode\tsubscription_type\tspins"]


def _gzip_members(path):
    import zlib
    data, members = open(path, "rb").read(), 0
    while data:
        d = zlib.decompressobj(zlib.MAX_WBITS | 16)
        d.decompress(data)
        data, members = d.unused_data, members + 1
    return members


@contextmanager
def _raw_local_files(spark):
    """Serve file: paths with Hadoop's raw local file system, which joins
    files in place, as HDFS does."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    conf.set("fs.file.impl.disable.cache", "true")
    try:
        yield
    finally:
        conf.unset("fs.file.impl")
        conf.unset("fs.file.impl.disable.cache")


def test_unsorted_single_file_is_written_in_parallel_and_joined(spark, scratch):
    df = spark.range(5000).repartition(6).select(F.col("id"), (F.col("id") % 7).alias("k"))
    out = f"file://{scratch}/joined"
    with _raw_local_files(spark):
        writers = write_delivery_tsv(df, out)
    files, lines = _gz_lines(f"{scratch}/joined")
    assert writers > 1 and len(files) == 1
    assert _gzip_members(files[0]) == writers
    assert lines[0] == "id\tk"
    assert sorted(lines[1:]) == sorted(f"{i}\t{i % 7}" for i in range(5000))
    assert spark.read.text(out).count() == 5001


def test_single_file_falls_back_to_one_writer_without_in_place_joins(spark, scratch):
    df = spark.range(100).repartition(4)
    assert write_delivery_tsv(df, f"{scratch}/one") == 1
    files, lines = _gz_lines(f"{scratch}/one")
    assert len(files) == 1 and _gzip_members(files[0]) == 1
    assert lines[0] == "id" and sorted(int(x) for x in lines[1:]) == list(range(100))


def test_single_file_sorted_without_coalescing(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(1000).repartition(16).select((F.col("id") * 7 % 1000).alias("k"))
        single_file(df, ["k"]).write.mode("overwrite").csv(f"{scratch}/one")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [p for p in os.listdir(f"{scratch}/one") if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{scratch}/one/{parts[0]}") as fh:
        assert [int(x) for x in fh.read().split()] == list(range(1000))


def test_line_terminators_are_not_ignored(spark):
    df = spark.createDataFrame([("2019-02-08 6:5:7\r",), ("2019-02-08 6:5:7\n",)], "raw string")
    assert [r[0] for r in df.select(parse_event_time("raw")).collect()] == [None, None]
    # Made-up landed line ending in two carriage returns: only one is removed.
    f = "landing/c000/spins-2019-02-08.tsv"
    lines = spark.createDataFrame([(f, 2, "1\tA\t2\tT\t2019-02-08 6:5:7\t31\tStation\t7\r\r")],
                                  "file string, line_no long, line string")
    ok, _ = tsv.parse_spin_lines(lines)
    assert ok.first()["listener_id"] is None
    assert {r["issue"] for r in tsv.line_issues(lines).collect()} == {"bad_number"}
