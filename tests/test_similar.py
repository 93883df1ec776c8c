"""Similar tracks and artist names against all pairs of made-up rows."""

import random

import duckdb
import pytest
from playlake.plans.similar import ALL_SIMILAR_TRACKS, track_similarity_minhash


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_share_of_similar_tracks_found(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW spins AS SELECT * FROM read_parquet('{small}/spins.parquet')")
    exact = {(a, b): j for a, b, j in con.execute(ALL_SIMILAR_TRACKS).fetchall()}
    got = {(r[0], r[1]): r[2] for r in track_similarity_minhash(spark, small).collect()}
    assert all(j == pytest.approx(exact[pair]) for pair, j in got.items())
    assert len(got) >= 0.93 * len(exact) and {p for p, j in exact.items() if j >= 0.45} <= got.keys()
