"""Plays at the same moment, second by second, on made-up rows."""

import datetime as dt
import random

from playlake.operators.concurrent import peak_listening

from helpers import D, as_set, spin, spins_df, ts

NEXT = D + dt.timedelta(1)


def made_up_plays(seed, n):
    """Most plays around two hour borders, one of them midnight; one listener has a third."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        start = draw.choice([ts(23, 50), ts(13, 55)]) + dt.timedelta(seconds=draw.randrange(1200))
        out.append(spin(draw.choice([7, draw.randrange(12), draw.randrange(12)]), draw.choice([0, 1, 29, 31, 200, 3600, 3601]),
                        track=draw.randrange(3), t=start))
    return [*out, *out[:9], spin(None, 500), spin(3, None)]


def test_peak_like_counting_every_second(spark):
    rows = made_up_plays(4, 120)
    counts, days = {}, set()
    for r in rows:
        if r[8] is not None and r[6] and 1 <= r[6] <= 3600:
            days.add(r[5].date())
            for k in range(r[6]):
                counts.setdefault(r[5] + dt.timedelta(seconds=k), set()).add(r[8])
    expected = {}
    for t, who in sorted(counts.items()):
        if t.date() in days and len(who) > expected.get(t.date(), (0,))[0]:
            expected[t.date()] = len(who), t
    got = {r["day"]: (r["listeners"], r["peak_start"].astimezone(dt.timezone.utc)) for r in
           peak_listening(spins_df(spark, rows)).collect()}
    assert got == expected and set(got) == {D, NEXT}


def test_no_peak_on_a_day_that_only_ends_a_play(spark):
    got = peak_listening(spins_df(spark, [spin(1, 600, t=ts(23, 55))])).collect()
    assert [(r["day"], r["listeners"]) for r in got] == [(D, 1)]
    assert peak_listening(spins_df(spark, [])).count() == 0


def conflicts(rows):
    plays = {}
    for r in rows:
        if r[8] is not None and r[6] and 31 <= r[6] <= 3600:
            key = r[8], r[3], r[5]
            plays[key] = max(plays.get(key, 0), r[6])
    end = lambda p: p[2] + dt.timedelta(seconds=plays[p])
    clash = lambda p, q: p != q and p[0] == q[0] and min(end(p), end(q)) - max(p[2], q[2]) > dt.timedelta(seconds=30)
    return {(*p, plays[p]) for p in plays if any(clash(p, q) for q in plays)}
