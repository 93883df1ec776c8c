"""The report brought up to date day by day, on made-up rows."""

import datetime as dt

import pytest

from playlake.plans import changes

from helpers import D, as_set, listener, listeners_df, spin, spins_df

D9, D10, D11 = (D + dt.timedelta(k) for k in (1, 2, 3))
SPINS = [spin(1), spin(1), spin(1, track=2), spin(2), spin(3, secs=30), spin(1, day=D10), spin(None, day=D10), spin(2, day=D11)]
LISTENERS = [listener(1, day=D9), listener(2, zipcode=None, day=D9), listener(1, day=D10), listener(1, zipcode=20002, day=D10),
             listener(2, zipcode=30003, day=D10)]
EXPECTED = [(D10, None, "Plus", 1, 0, -1), (D10, 10001, "Plus", 2, 3, 1), (D10, 20002, "Plus", 0, 3, 3),
            (D10, 30003, "Plus", 0, 1, 1), (D11, 30003, "Plus", 1, 2, 1), (D9, None, "Plus", 0, 1, 1), (D9, 10001, "Plus", 0, 2, 2)]


def save(spark, root, spins, listeners):
    spins_df(spark, spins).write.mode("overwrite").parquet(f"{root}/spins.parquet")
    listeners_df(spark, listeners).write.mode("overwrite").parquet(f"{root}/listeners.parquet")


def test_days_added_later(spark, scratch):
    """Plays before the first snapshot count from it on; a listener with two rows counts twice."""
    store = f"{scratch}/store"
    for last in (D9, D11, D11):
        save(spark, scratch, [r for r in SPINS if r[0] <= last], [r for r in LISTENERS if r[-1] <= last])
        got = changes.report_changes(spark, scratch, store)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted([r for r in EXPECTED if r[0] <= last], key=repr)


@pytest.mark.parametrize("stop_at", range(1, 12))
def test_stopped_at_any_write(spark, scratch, monkeypatch, stop_at):
    save(spark, scratch, SPINS, LISTENERS)
    write, calls = changes.write_parquet, []

    def stopping(df, path, **options):
        calls.append(path)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(changes, "write_parquet", stopping)
    with pytest.raises(RuntimeError):
        changes.report_changes(spark, scratch, f"{scratch}/store")
    assert as_set(changes.report_changes(spark, scratch, f"{scratch}/store")) == sorted(EXPECTED, key=repr)


def test_no_rows(spark, scratch):
    save(spark, scratch, [], [])
    assert changes.report_changes(spark, scratch).count() == 0
