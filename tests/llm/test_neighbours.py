"""Distances and graphs of the nearest-neighbour search."""

from __future__ import annotations

import numpy as np

from headline_analytics.llm import neighbours


def test_distances_are_measured_only_where_wanted():
    vectors = np.random.default_rng(3).random((50, 8), np.float32)
    ends = np.array([[1, 2, -1], [49, 50, 0]])  # -1 and 50 stand for no vertex
    wanted = np.array([[True, False, False], [True, False, True]])
    got = neighbours.wanted_distances(vectors[:2], vectors, ends, wanted)
    assert got.dtype == np.float32 and np.isinf(got[~wanted]).all()
    every = neighbours.squared_distances(vectors[:2], vectors[np.clip(ends, 0, 49)])
    assert np.array_equal(got[wanted], every[wanted])


def test_graphs_of_few_and_equal_vectors():
    for vectors in (np.ones((1, 4), np.float32), np.eye(2, 4, dtype=np.float32), np.ones((40, 4), np.float32)):
        graph = neighbours.build_graph(vectors)
        found, far = neighbours.beam_search(vectors, graph, vectors, 3)
        assert graph.shape == (len(vectors), neighbours.DEGREE)
        assert (found[:, 0] >= 0).all() and (far[:, 0] == 0).all()
