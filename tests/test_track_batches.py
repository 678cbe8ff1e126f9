"""Tests that a tile's pairwise distances are computed exactly in one batch, for any track length or location."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from modelyard.plans.tracks import similar
from modelyard.plans.tracks.layout import CELL_COLUMNS, Members, cell_width


@pytest.mark.parametrize("diagonal", [True, False])
@pytest.mark.parametrize(("cell", "reach"), [(0, 100), (5_000_000, 100), (-1, 100_000)])
def test_tile_distances_are_computed_exactly_in_one_batch(
    monkeypatch, diagonal, cell, reach
):
    rng = np.random.default_rng(0)
    tracks = [
        cell * cell_width(reach) + rng.integers(0, 2 * reach, (size, 2))
        for size in [*range(1, 80), 300]
    ]
    sides = [int(not diagonal and i >= 70) for i in range(len(tracks))]
    members = [
        {"side": side, "slack": 0.0, "xs": track[:, 0], "ys": track[:, 1]}
        for side, track in zip(sides, tracks)
    ]
    row = {"diagonal": diagonal, "members": members} | dict.fromkeys(CELL_COLUMNS, cell)
    (tile,) = Members.unpack([pa.RecordBatch.from_pylist([row])])
    expected = []
    for a, b in combinations(range(len(tracks)), 2):
        distances = np.sqrt(((tracks[a][:, None] - tracks[b]) ** 2).sum(axis=2))
        hausdorff = max(distances.min(axis=0).max(), distances.min(axis=1).max())
        if hausdorff <= reach and (diagonal or sides[a] != sides[b]):
            expected.append((a, b, hausdorff))
    monkeypatch.setattr(similar, "LEVELS", 7, raising=False)
    (batch,) = similar._find_close_pairs(tile, reach)
    assert list(zip(*batch)) == expected
