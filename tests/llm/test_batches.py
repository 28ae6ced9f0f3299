"""The helpers that tasks use on Arrow batches."""

import time

import numpy as np

from newsloom.llm import batches
from newsloom.llm.components import local_connected_components
from tests.llm.corpus import find_min_reachable_nodes


def test_input_is_read_ahead_only_while_a_result_stalls_and_within_bounds(monkeypatch):
    read = []
    results = batches.map_batches(str, (read.append(n) or n for n in range(20)))
    assert [next(results), next(results)] == ["0", "1"] and read == [0, 1]
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.001)
    monkeypatch.setattr(batches, "READ_AHEAD", 3)
    assert next(results) == "2"
    time.sleep(0.5)
    assert read == [0, 1, 2, 3, 4, 5]
    assert list(results) == [str(n) for n in range(3, 20)]


def test_runs_become_sorted_sets_without_merging_across_rows():
    values, offsets = batches.distinct_per_segment(
        np.array([3, 1, 3, 3, 3]), np.array([0, 0, 3, 5, 5])
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 3, 3], [0, 0, 2, 3, 3])


def test_local_roots_equal_those_of_repeated_relaxation():
    a, b = np.random.default_rng(0).integers(300, size=(2, 220))
    expected = find_min_reachable_nodes(range(300), list(zip(a.tolist(), b.tolist())))
    assert local_connected_components(300, a, b).tolist() == list(expected.values())
