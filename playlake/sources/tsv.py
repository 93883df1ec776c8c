"""Parsing landed tab-separated files held as lines ``(file, line_no, line)``.

Each line is one row, so a malformed line is one bad row, never a failed
job.  Every check and cast is a
built-in expression; nothing runs in Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.times import parse_event_time

SPIN_FILE = r"spins-(\d{4}-\d{2}-\d{2})\.tsv\z"
LISTENER_FILE = r"listeners\.tsv\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"

# Field names and types of the two file kinds, in header order.
SPIN_FIELDS = (("artist_id", "bigint"), ("artist_name", "string"), ("track_id", "bigint"),
               ("track_title", "string"), ("date_time", "timestamp"), ("elapsed_seconds", "int"),
               ("play_source", "string"), ("listener_id", "bigint"))
LISTENER_FIELDS = (("listener_id", "bigint"), ("age", "string"), ("gender", "string"),
                   ("subscription_type", "string"), ("country", "string"), ("zipcode", "int"))


def body_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Lines after the header of the matching files, one trailing carriage
    return removed, split on tabs into ``fields``."""
    text = F.regexp_replace("line", "\r\\z", "")
    return (lines.where(F.col("file").rlike(file_pattern) & (F.col("line_no") > 1))
            .withColumn("text", text)
            .withColumn("fields", F.split("text", "\t", -1)))


def whole_number(field: Column, to: str) -> Column:
    """A whole decimal number cast to ``to``; null when empty, junk or too large."""
    return F.when(field.rlike(WHOLE_NUMBER), field.try_cast(to))


def typed_fields(fields: Column, spec) -> list[Column]:
    out = []
    for i, (name, kind) in enumerate(spec):
        raw = fields.getItem(i)
        if kind == "string":
            value = raw
        elif kind == "timestamp":
            value = parse_event_time(raw)
        else:
            value = whole_number(raw, kind)
        out.append(value.alias(name))
    return out


def parse_spin_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed plays, rejected lines) of spin files.  The batch day
    comes from the file name; empty lines are skipped."""
    body = body_lines(lines, SPIN_FILE).where(F.col("text") != "")
    ok = F.size("fields") == len(SPIN_FIELDS)
    accepted = body.where(ok).select(
        "file", "line_no",
        F.try_to_date(F.regexp_extract("file", SPIN_FILE, 1)).alias("batch_day"),
        *typed_fields(F.col("fields"), SPIN_FIELDS))
    rejected = body.where(~ok).select("file", "line_no", F.col("line").alias("text"))
    return accepted, rejected


def parse_listener_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed listeners, rejected lines) of listener files."""
    body = body_lines(lines, LISTENER_FILE).where(F.col("text") != "")
    ok = F.size("fields") == len(LISTENER_FIELDS)
    accepted = body.where(ok).select("file", "line_no", *typed_fields(F.col("fields"), LISTENER_FIELDS))
    rejected = body.where(~ok).select("file", "line_no", F.col("line").alias("text"))
    return accepted, rejected


def event_times(lines: DataFrame) -> DataFrame:
    """The raw time field of spin lines with at least five fields, parsed."""
    body = body_lines(lines, SPIN_FILE).where(F.size("fields") >= 5)
    raw = F.col("fields").getItem(4)
    return body.select("file", "line_no", raw.alias("raw"), parse_event_time(raw).alias("parsed"))


def _bad_number(fields: Column, positions) -> Column:
    bad = F.lit(False)
    for i in positions:
        bad = bad | ~F.coalesce(fields.getItem(i).rlike(WHOLE_NUMBER), F.lit(False))
    return bad


def line_issues(lines: DataFrame) -> DataFrame:
    """The first problem of each landed line a converter cannot load cleanly."""
    def issues(pattern, n_fields, number_positions, time_position):
        body = body_lines(lines, pattern)
        f = F.col("fields")
        issue = (F.when(F.col("text") == "", F.lit("empty"))
                 .when(F.size(f) != n_fields, F.lit("field_count"))
                 .when(_bad_number(f, number_positions), F.lit("bad_number")))
        if time_position is not None:
            issue = issue.when(parse_event_time(f.getItem(time_position)).isNull(), F.lit("bad_time"))
        return body.select("file", "line_no", issue.alias("issue")).where(F.col("issue").isNotNull())
    spins = issues(SPIN_FILE, len(SPIN_FIELDS), (0, 2, 5, 7), 4)
    listeners = issues(LISTENER_FILE, len(LISTENER_FIELDS), (0, 5), None)
    return spins.unionByName(listeners)


def scan_tsv(spark, path: str, schema=None, files: str = "*") -> DataFrame:
    """Read tab-separated files with a header row.

    Without a schema, types are inferred (an extra pass over the files, and
    zip codes such as ``01234`` become numbers); with a schema the files are
    read once and values keep the declared type.  Quotes are ordinary
    characters, as in the delivered files.  ``path`` may be a folder, whose
    files of all depths are read, or those whose names match ``files``.  A
    string column named ``rejected`` in the schema gets the text of lines with
    too few or too many fields.
    """
    reader = (spark.read.option("sep", "\t").option("header", True).option("quote", "")
              .option("recursiveFileLookup", True).option("pathGlobFilter", files)
              .option("columnNameOfCorruptRecord", "rejected"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
