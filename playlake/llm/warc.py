"""Web archives: write captures, read them back, and index them in global order.

Archives hold one gzip member per record.  Every archive is read into a run of
index entries sorted by URL key and time; runs are cut at common range borders
and each range merges its pieces of all runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import saved

ENTRY = ("urlkey string, captured string, page_id bigint, payload_bytes bigint, payload_digest string, "
         "record_type string, refers_to bigint, archive string, offset bigint, run bigint, place int")
#: Size at which an archive ends; readers take an archive as one value.
ARCHIVE_BYTES = 64 << 20


def plan_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Decide which captures are stored in full and which refer to another.

    Of pages with equal ``html`` of at least ``least_bytes`` UTF-8 bytes, that
    with the smallest ``page_id`` is a ``response`` and the others are
    ``revisit`` records that refer to it.  A null ``html`` is empty; a page
    without ``page_id`` is stored in full.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    listed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                          F.octet_length(body).cast("long").alias("payload_bytes"),
                          F.sha2(body, 256).alias("payload_digest"))
    first = (listed.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    return listed.join(first, "payload_digest", "left").select(
        "page_id", "url", F.when(~again, F.col("html")).alias("html"), "payload_bytes", "payload_digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"))


def _record(page_id: str, url: str | None, html: str | None, size: int, digest: str, kind: str, refers: str,
            captured: str) -> bytes:
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": captured,
            "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if kind == "revisit":
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:page:{refers}>"}
    else:
        block += html.encode("utf-8", "surrogatepass")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member without its last byte, a zero that the writer adds.

    The last byte tells the size in 16 MiB; a larger record is followed by an
    empty member, whose last byte is zero too."""
    made = gzip.compress(record, compresslevel=5, mtime=0)
    return (made if made[-1] == 0 else made + gzip.compress(b"", mtime=0))[:-1]


def write_archives(records: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write planned records as WARC 1.1 files, one gzip member a record.

    ``captured`` is the UTC time of the crawl.  A file ends with the record
    that takes it past ``archive_bytes``, so it is only much larger if one
    record is.  Spark's text writer puts the records into files of the target
    file system one after another."""
    def members(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, size = 0, 0
        for part in parts:
            made = []
            for row in part.itertuples(index=False):
                member = _member(_record(*row, captured))
                made.append((number, member))
                size += len(member) + 1
                if size >= archive_bytes:
                    number, size = number + 1, 0
            yield pd.DataFrame(made, columns=["number", "value"])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = records.select(text("page_id"), "url", "html", "payload_bytes", "payload_digest", "record_type",
                          text("refers_to"))
    rows.mapInPandas(members, "number int, value binary").select("number", F.col("value").cast("string")).write.option(
        "lineSep", "\0").partitionBy("number").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, WARC headers and HTTP payload of every record of an archive."""
    view, at, step = memoryview(data), 0, 1 << 16
    while at < len(data):
        member, pieces, fed = zlib.decompressobj(wbits=31), [], at
        while not member.eof and fed < len(data):
            pieces.append(member.decompress(view[fed:fed + step]))
            fed += step
        if not member.eof:
            raise ValueError(f"the archive ends within the record at {at}")
        record, start = b"".join(pieces), at
        at = min(fed, len(data)) - len(member.unused_data)
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = rest[:int(fields["Content-Length"])]
            yield start, fields, block.partition(b"\r\n\r\n")[2]


def url_key(url: str) -> str:
    """Host labels in reverse order, then path and query: pages of a domain sort together."""
    rest = url.partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^#]*)", rest, re.S).groups() if rest else ("", url)
    return ",".join(reversed(host.lower().split("."))) + ")" + (path or "/")


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all records, each archive a run sorted by key and time.

    A task holds an archive's compressed bytes and unpacks one record at a time.
    Payload sizes and digests are computed from what the archive holds; a
    revisit has those that its record states."""
    def entries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ENTRY.split(", ")]
        for part in parts:
            for name, data in zip(part["path"], part["content"]):
                rows = []
                for offset, fields, payload in parse_archive(data):
                    page = _page_id(fields["WARC-Record-ID"])
                    kind, refers, size = fields["WARC-Type"], None, len(payload)
                    digest = hashlib.sha256(payload).hexdigest()
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "revisit":
                        refers, size, digest = _page_id(fields["WARC-Refers-To"]), None, stated
                    elif digest != stated:
                        raise ValueError(f"payload of page {page} in {name} differs from its digest")
                    rows.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page, size, digest, kind,
                                 refers, name, offset))
                rows.sort(key=lambda r: (*r[:2], r[2] is not None, r[2] or 0))
                run = int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big", signed=True)
                yield pd.DataFrame([(*r, run, i) for i, r in enumerate(rows)], columns=names, dtype=object)

    found = saved(spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(entries, ENTRY))
    # A revisit has no payload of its own: its size is that of what it refers to.
    whole = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("size")).distinct()
    again = found.where("record_type = 'revisit'").join(whole, ["refers_to", "payload_digest"], "left").select(
        *[F.col("size").alias(c) if c == "payload_bytes" else F.col(c) for c in found.columns])
    return found.where("record_type = 'response'").unionAll(again)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All entries of sorted runs in one order, by a loser tree.

    Inner node ``i`` keeps the run that lost the match there; the overall
    winner's next entry replays only the matches on its way up."""
    sources: list[Iterator[tuple]] = [iter(r) for r in runs if r]
    heads = [next(s) for s in sources]
    width = len(heads)
    if not width:
        return
    over = [False] * width
    beats = lambda a, b: not over[a] and (over[b] or (heads[a], a) < (heads[b], b))
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while not over[best]:
        yield heads[best]
        following = next(sources[best], None)
        if following is None:
            over[best] = True
        else:
            heads[best] = following
        node = (best + width) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(entries: DataFrame) -> DataFrame:
    """Entries of all runs in global order of URL key, time and page (null first).

    Ranges are cut within a URL's captures if need be, so a page captured
    without end is spread like any other."""
    columns = [c for c in entries.columns if c not in ("run", "place")]

    def merge(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [p for p in parts if p.num_rows]
        if not pieces:
            return
        whole = pa.Table.from_batches(pieces).sort_by([("run", "ascending"), ("place", "ascending")])
        keys, times, ids, runs = (whole[c].to_pylist() for c in ("urlkey", "captured", "page_id", "run"))
        ordered: dict[int, list[tuple]] = {}
        for i, page in enumerate(ids):
            ordered.setdefault(runs[i], []).append((keys[i], times[i], page is not None, page or 0, i))
        yield from whole.select(columns).take([e[-1] for e in merge_runs(list(ordered.values()))]).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.select(columns).schema.fields)
    return saved(entries).repartitionByRange("urlkey", "captured", "page_id").mapInArrow(merge, schema)
