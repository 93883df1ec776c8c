"""Pieces of DuckDB SQL shared by the reference queries that test the jobs.

The jobs never run this SQL; tests run it with DuckDB over the same Parquet
tables and compare the answers.
"""

from __future__ import annotations

from playlake.functions.labels import PLAY_SOURCES, SUBSCRIPTION_TYPES

VALID_PLAYS = "SELECT DISTINCT * FROM spins WHERE elapsed_seconds > 30"

LATEST_SNAPSHOT = ("SELECT * FROM listeners "
                   "WHERE snapshot_day = (SELECT max(snapshot_day) FROM listeners)")


def utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def utc_hour(expr: str) -> str:
    return f"CAST(hour(timezone('UTC', {expr})) AS INTEGER)"


def canonical(expr: str, labels: tuple[str, ...]) -> str:
    norm = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    whens = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)
    return f"(CASE {norm} {whens} ELSE NULL END)"


def canonical_source(expr: str = "play_source") -> str:
    return canonical(expr, PLAY_SOURCES)


def canonical_subscription(expr: str = "subscription_type") -> str:
    return canonical(expr, SUBSCRIPTION_TYPES)


def in_list(labels: tuple[str, ...]) -> str:
    return ", ".join(f"'{label}'" for label in labels)
