"""Listeners are published in groups that nobody stands out from."""

import os
import random

import pytest

from playlake.operators import groups
from playlake.plans import shareable
from tests.helpers import D, listener, listeners_df

LISTS = ("ages", "genders", "subscription_types", "countries")
first = lambda v: (v is not None, v or 0) if not isinstance(v, str) else (True, v)


def check_groups(people, published, least=10):
    """``people``: own values by listener; ``published``: what stands for them."""
    assert sorted(people) == sorted(published)
    members = {}
    for who, row in published.items():
        members.setdefault(row, []).append(people[who])
    for row, own in members.items():
        assert len(own) >= min(least, len(people))
        for i, column in enumerate(zip(*own)):
            ordered = sorted(column, key=first)
            distinct = sorted(set(column), key=first)
            assert row[i] == (tuple(distinct) if i < 4 else (distinct[0], distinct[-1]))
            for cut in range(least, len(own) - least + 1):
                assert ordered[cut - 1] == ordered[cut], "the group can be cut further"
    for own in set(people.values()):
        fits = [row for row in members if all(v in row[i] for i, v in enumerate(own[:4]))
                and first(row[4][0]) <= first(own[4]) <= first(row[4][1])]
        assert len(fits) == 1


def published(df):
    return {r["listener_id"]: (*[tuple(r[c]) for c in LISTS], (r["zip_from"], r["zip_to"])) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_stored_listeners(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    if not os.path.exists(f"{root}/listeners.parquet"):
        pytest.skip(f"no tables under {root}")
    rows = spark.read.parquet(f"{root}/listeners.parquet").collect()
    newest, people = max(r["snapshot_day"] for r in rows), {}
    for r in rows:
        if r["snapshot_day"] == newest:
            own = tuple(r[c] for c in ("age", "gender", "subscription_type", "country", "zipcode"))
            people[r["listener_id"]] = min(own, people.get(r["listener_id"], own), key=lambda o: [first(v) for v in o])
    check_groups(people, published(shareable.listeners_in_groups(spark, root)))


@pytest.mark.parametrize("n", [0, 1, 9, 25])
def test_few_listeners(spark, scratch, n):
    rows = [listener(i, zipcode=None if i % 3 else i, gender=None if i % 2 else "F") for i in range(n)]
    listeners_df(spark, rows).write.parquet(f"{scratch}/listeners.parquet")
    got = published(shareable.listeners_in_groups(spark, scratch))
    check_groups({r[0]: (r[1], r[2], r[3], r[4], r[5]) for r in rows}, got)


def test_groups_do_not_depend_on_who_cuts_them(spark):
    """Made-up people, a third of them alike; Spark's cuts and a task's agree."""
    draw = random.Random(4)
    rows = [("x", 5) if i % 3 == 0 else (draw.choice(["x", "y", "é", "", None]), draw.choice([None, *range(-40, 40)]))
            for i in range(900)]
    people = spark.createDataFrame(rows, "label string, number int")

    def found(cells_per_task):
        by_group = {}
        for r in groups.group_values(people, ["label", "number"], 10, cells_per_task).collect():
            by_group.setdefault(r["group"], set()).add((r["label"], r["number"]))
        return sorted(map(repr, map(lambda g: sorted(g, key=repr), by_group.values())))

    assert len(found(1000)) > 20 and found(1000) == found(30) == found(1)
