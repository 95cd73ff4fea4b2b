"""Test the memory usage of a task that grows a subtree from synthetic rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from clinmart.models import unpruned_tree
from clinmart.operators.batches import to_lists


def test_grow_subtree_avoids_extra_row_copies(monkeypatch):
    rng = np.random.default_rng(0)
    allocated_bytes = []
    grow_branch = unpruned_tree.grow_branch
    batches = rng.integers(0, 50, (6, 5000, 13)).astype(float)
    table = pa.concat_tables(
        pa.table(
            {
                "features": to_lists(x),
                "label": (x[:, 0] > x[:, 1]).astype(np.int32),
                "node": np.ones(5000, int),
            }
        )
        for x in batches
    )

    def grow_branch_spy(*args):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return grow_branch(*args)

    monkeypatch.setattr(unpruned_tree, "grow_branch", grow_branch_spy)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        subtree = unpruned_tree._grow_subtree(table)
        allocated_bytes.append(tracemalloc.get_traced_memory()[1])
    finally:
        tracemalloc.stop()
    assert sum(allocated_bytes) < 2.2 * batches.nbytes
    assert (
        unpruned_tree._with_probability(table, subtree)["probability"].to_pylist()
        == table["label"].to_pylist()
    )
