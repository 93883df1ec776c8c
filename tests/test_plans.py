"""Plan properties every job must keep, in its result and in all it writes."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from playlake.__main__ import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
#: Reads a folder of files, not tables.
SKIPPED = {"tsv_folder_to_parquet"}


@pytest.fixture()
def plans(monkeypatch):
    """Plans of all that is saved, written or collected while a test runs."""
    seen = []

    def watch(owner, name, frame):
        original = getattr(owner, name)

        def call(self, *args, **kwargs):
            seen.append(frame(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(owner, name, call)

    watch(DataFrame, "checkpoint", lambda df: df)
    watch(DataFrame, "collect", lambda df: df)
    for name in ("parquet", "text"):
        watch(DataFrameWriter, name, lambda writer: writer._df)
    return seen


@pytest.mark.parametrize("name,most", [("listening_sessions", 1), ("hot_listeners", 1),
                                       ("report_reconciliation", 2), ("session_stats_by_day", 1)])
def test_spins_are_read_once(spark, small, plans, name, most):
    """The reconciliation also lists the days that have no dataset rows."""
    result = jobs()[name](spark, small)
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert sum(line.count("FileScan parquet") for plan in set(plans) for line in plan.splitlines()
               if "elapsed_seconds" in line or "batch_day" in line) <= most
