"""Time parsing and formatting that never depends on the session time zone.

Play times are instants.  Calendar parts are computed from epoch seconds, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd H:m:s' with one or two digits per time part, nothing else.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

_DAY_SECONDS = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(raw: Column | str) -> Column:
    """Parse unpadded text such as ``2019-02-08 6:5:7`` as a UTC instant.

    Hours above 23, minutes or seconds above 59, impossible dates, extra text
    and junk give null instead of an error.
    """
    raw = _col(raw)
    parts = [F.regexp_extract(raw, EVENT_TIME_PATTERN, i) for i in range(1, 7)]
    y, mo, d, h, mi, s = [p.try_cast("int") for p in parts]
    ok = raw.rlike(EVENT_TIME_PATTERN) & (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / _DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour 0-23 of an instant."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def format_event_time(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC.

    Milliseconds are truncated; the text is the same in every session zone.
    """
    micros = F.unix_micros(_col(ts))
    day_us = F.lit(_DAY_SECONDS * 1_000_000)
    days = F.floor(micros / day_us)
    rem = micros - days * day_us
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.floor(rem / 3_600_000_000),
        F.pmod(F.floor(rem / 60_000_000), F.lit(60)),
        F.pmod(F.floor(rem / 1_000_000), F.lit(60)),
        F.pmod(F.floor(rem / 1000), F.lit(1000)),
    )
