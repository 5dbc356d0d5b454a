"""Outlines too large or dense for one task are split across tasks without changing the result."""

import random

import numpy as np

from mapfolio.kernels.rings import Edges, link_tile_edges
from tests.support.inputs import block


def test_ring_within_single_tile_forms_one_chain():
    vertices = np.exp(2j * np.pi * np.arange(1000) / 1000)
    all_true = np.ones(1000, bool)
    edges = Edges(np.zeros(1000, int), vertices, np.roll(vertices, -1), all_true)
    linked = link_tile_edges(
        edges.take(np.random.default_rng(0).permutation(1000)), all_true, all_true
    )
    assert np.flatnonzero(linked.head).tolist() == [0]
    assert (linked.start == np.roll(vertices, 500)).all()
