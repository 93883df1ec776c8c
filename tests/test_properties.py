"""Property tests of the time and label functions against plain Python."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from playlake.functions.times import format_event_time, parse_event_time, utc_date, utc_hour

UTC = dt.timezone.utc
instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)) \
    .map(lambda d: d.replace(tzinfo=UTC))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instants, min_size=1, max_size=200))
def test_format_and_calendar_parts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp")
    got = df.select("t", format_event_time("t"), utc_date("t"), utc_hour("t")).collect()
    for t, text, day, hour in got:
        t = t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=dt.datetime.now().astimezone().tzinfo).astimezone(UTC)
        assert text == t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
        assert day == t.date() and hour == t.hour


def _python_parse(raw):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", raw)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)
    except ValueError:
        return None


def _part(n, lo=0, hi=99):
    return st.integers(lo, hi).flatmap(lambda v: st.sampled_from([str(v), f"{v:0{n}d}"]))


times = st.tuples(st.integers(1970, 2099), st.integers(0, 13), st.integers(0, 32), _part(2, 0, 26),
                  _part(2, 0, 61), _part(2, 0, 61), st.sampled_from(["", "", "", " x", "\r"])) \
    .map(lambda p: f"{p[0]}-{p[1]:02d}-{p[2]:02d} {p[3]}:{p[4]}:{p[5]}{p[6]}")
junk = st.text(alphabet="0123456789-: an/", max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(times, junk), min_size=1, max_size=200))
def test_parse_matches_strict_python_reading(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    for raw, parsed in df.select("raw", parse_event_time("raw")).collect():
        want = _python_parse(raw)
        if want is None:
            assert parsed is None, raw
        else:
            assert parsed is not None and parsed.astimezone(UTC) == want, raw


def _python_canonical(raw, labels):
    if raw is None:
        return None
    norm = raw.strip(" \t\n\r\f\v").lower()
    return next((label for label in labels if label.lower() == norm), None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 60), st.integers(0, 5)),
                min_size=1, max_size=300))
def test_top_n_matches_brute_force(spark, rows):
    from pyspark.sql import functions as F

    from playlake.operators.ranking import top_n_per_group
    best = {}
    for g, item, n in rows:
        best[(g, item)] = best.get((g, item), 0) + n
    df = spark.createDataFrame([(g, i, n) for (g, i), n in best.items()], "g int, item int, n int")
    got = sorted((r["g"], r["rank"], r["item"]) for r in
                 top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("item")], 3, "item", 4).collect())
    want = []
    for g in sorted({g for g, _ in best}):
        ranked = sorted((-n, i) for (gg, i), n in best.items() if gg == g)[:3]
        want += [(g, k + 1, i) for k, (_, i) in enumerate(ranked)]
    assert got == sorted(want)


def _python_sessions(points, gap):
    out = []
    for lid in sorted({p[0] for p in points}):
        ts = sorted(t for l, t in points if l == lid)
        start = prev = ts[0]
        count = 0
        for t in ts:
            if (t - prev).total_seconds() > gap:
                out.append((lid, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        out.append((lid, start, prev, count))
    return sorted(out)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 6 * 3600)), min_size=1, max_size=200))
def test_sessions_match_brute_force(spark, plays):
    from playlake.operators.activity import listening_sessions
    base = dt.datetime(2019, 2, 8, tzinfo=UTC)
    rows = [(dt.date(2019, 2, 8), 1, "a", k, "t", base + dt.timedelta(seconds=s), 40, "Station", lid)
            for k, (lid, s) in enumerate(plays)]
    df = spark.createDataFrame(rows, "batch_day date, artist_id bigint, artist_name string, track_id bigint, "
                                     "track_title string, date_time timestamp, elapsed_seconds int, "
                                     "play_source string, listener_id bigint")
    got = sorted((r["listener_id"], r["session_start"].astimezone(UTC), r["session_end"].astimezone(UTC),
                  r["plays"]) for r in listening_sessions(df).collect())
    want = _python_sessions([(lid, base + dt.timedelta(seconds=s)) for lid, s in plays], 1800)
    assert got == want
