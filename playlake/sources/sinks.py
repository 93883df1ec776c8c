"""Writers: Parquet tables and the single-file gzip TSV deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from playlake.functions.times import format_event_time

# Characters that would break a tab-separated line; each becomes one space.
_BREAKING = "[\t\r\n\u0000]"

# Hadoop path capability of file systems that can join files in place
# (HDFS does it by moving blocks, without copying bytes).
CONCAT_CAPABILITY = "fs.capability.paths.concat"


def write_parquet(df: DataFrame, path: str, mode: str = "error",
                  partition_by: Sequence[str] = (), whole: bool = False) -> None:
    """Write Snappy Parquet.  With ``partition_by`` and mode ``overwrite`` only
    the partitions present in ``df`` are replaced (dynamic overwrite), unless
    ``whole`` asks for the whole table."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.parquet(path)


def single_file(df: DataFrame, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Gather rows into one partition so the writer makes one file.

    The sort is planned after the shuffle (``sortWithinPartitions``), so the
    order survives; ``coalesce(1)`` is avoided because it would also pull the
    work of the stage before it into one task.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    return one


def tsv_field(col: Column, data_type) -> Column:
    """Render one value as delivered: integers in decimal, instants as UTC ISO
    text, text with tab, CR, LF and NUL replaced by spaces; null as empty."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = format_event_time(col.cast("timestamp"))
    elif isinstance(data_type, StringType):
        text = F.regexp_replace(col, _BREAKING, " ")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def tsv_line(df: DataFrame) -> Column:
    """The row rendered as one line: its fields joined by tabs."""
    return F.concat_ws("\t", *[tsv_field(F.col(f.name), f.dataType) for f in df.schema.fields])


def _file_system(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def can_join_files(spark, path: str) -> bool:
    """Whether the file system serving ``path`` joins files in place; a
    file system that cannot answer is taken not to."""
    try:
        fs, hpath = _file_system(spark, path)
        return bool(fs.hasPathCapability(hpath, CONCAT_CAPABILITY))
    except Exception:
        return False


def join_part_files(spark, path: str) -> int | None:
    """Join the part files of the folder ``path``, in part order, into one
    file and return how many were joined; ``None`` when the file system
    cannot do it, leaving the folder to be written again.

    Concatenated gzip files are one valid gzip file (a sequence of members),
    so each task can compress its own part.  The parts go into a new empty
    file; file systems differ in whether the target keeps its own bytes and
    whether sources are removed, so leftover parts are deleted here and the
    joined length is checked against the parts.
    """
    fs, folder = _file_system(spark, path)
    parts = [st for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
    parts.sort(key=lambda st: int(st.getPath().getName().split("-")[1].split(".")[0]))
    if len(parts) <= 1:
        return len(parts)
    jvm = spark.sparkContext._jvm
    suffix = parts[0].getPath().getName().split(".", 1)[1] if "." in parts[0].getPath().getName() else ""
    target = jvm.org.apache.hadoop.fs.Path(folder, f"part-00000-{uuid.uuid4()}-joined.{suffix}".rstrip("."))
    sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, st in enumerate(parts):
        sources[i] = st.getPath()
    total = sum(st.getLen() for st in parts)
    try:
        fs.create(target, False).close()
        fs.concat(target, sources)
    except Exception:
        if fs.exists(target):
            fs.delete(target, False)
        return None
    for st in parts:
        if fs.exists(st.getPath()):
            fs.delete(st.getPath(), False)
    if fs.getFileStatus(target).getLen() != total:
        return None
    return len(parts)


def write_delivery_tsv(df: DataFrame, path: str, order_by: Sequence[str] = (),
                       single: bool = True, mode: str = "overwrite") -> int:
    """Write a gzip TSV with a header line and no quoting or escaping, and
    return how many tasks wrote it.

    Lines are built with column expressions and written by the text source,
    so the bytes are exactly the rendered fields.  With ``single`` the output
    is one file (what recipients expect), header first, rows sorted by
    ``order_by``.  An unsorted single file on a file system that joins files
    in place is written by every task in parallel, the header part first,
    and the parts are then joined; elsewhere, or with ``order_by``, one task
    writes it.  Without ``single`` every task writes its own part file and
    the header is the first part file.
    """
    keys = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    body = df.select(F.lit(1).alias("__h"), *keys, tsv_line(df).alias("line"))
    head = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("__h"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(f"__o{i}") for i, c in enumerate(order_by)],
        F.lit("\t".join(df.columns)).alias("line"))
    # The header's one partition comes first in the union, so it is part 0.
    lines = head.unionByName(body)
    spark = df.sparkSession
    if not single or (not order_by and can_join_files(spark, path)):
        lines.select("line").write.mode(mode).option("compression", "gzip").text(path)
        if not single:
            return 0
        joined = join_part_files(spark, path)
        if joined is not None:
            return joined
        mode = "overwrite"
    order = [F.col("__h")] + [F.col(f"__o{i}").asc_nulls_first() for i in range(len(order_by))]
    single_file(lines, order).select("line").write.mode(mode).option("compression", "gzip").text(path)
    return 1
