"""Test KNN imputation jobs with the block partitioning used for large tables."""

import pytest
from clinmart.operators.neighbours import search
from clinmart.plans import cleaning, cleaning_sql
from tests.helpers import assert_same_rows, run_sql


def force_large_data_plan(monkeypatch):
    """Lower the block size limits and return a list that records each distance probe call."""
    probe_calls = []
    kth_distances = search.kth_distances
    monkeypatch.setattr(
        search,
        "kth_distances",
        lambda *args: probe_calls.append(1) or kth_distances(*args),
    )
    for name in ("MIN_CELL_ROWS", "MAX_CELL_ROWS", "PROBED_CELL_ROWS"):
        monkeypatch.setattr(search, name, 300)
    return probe_calls


def test_repair_cholesterol_is_independent_of_donor_partitioning(
    spark, small, monkeypatch
):
    probe_calls = force_large_data_plan(monkeypatch)
    assert_same_rows(
        cleaning.repair_cholesterol(spark, small),
        run_sql(small, cleaning_sql.REPAIR_CHOLESTEROL),
    )
    assert len(probe_calls) == 1
