"""Walking coverage of areas against counting a fine grid of points."""

from __future__ import annotations

import numpy as np
import pytest

from headway.functions.geo import EARTH_RADIUS_M
from headway.operators.coverage import covered_share
from headway.plans.equity import tract_walk_coverage
from tests.conftest import data_dir

POLYGONS = "k string, geometry array<array<array<array<double>>>>"


def ring(*corners):
    return [[float(x), float(y)] for x, y in [*corners, corners[0]]]


def test_share_of_area_near_stops(spark):
    square = ring((0, 40), (0.02, 40), (0.02, 40.02), (0, 40.02))
    hole = ring((0.005, 40.005), (0.005, 40.01), (0.01, 40.01), (0.01, 40.005))
    triangle = ring((0.03, 40), (0.05, 40), (0.04, 40.015))
    areas = [("square", [[square, hole]]), ("triangle", [[triangle]]), ("far", [[ring((1, 1), (1.1, 1), (1, 1.1))]]), ("flat", [[ring((0, 0), (1, 0))]]), ("none", None)]
    stops = [(40.004, 0.004), (40.004, 0.004), (40.006, 0.006), (40.021, 0.01), (40.005, 0.04), (None, 1.0)]
    got = {r.k: r.covered_share for r in covered_share(
        spark.createDataFrame(areas, POLYGONS), "k", spark.createDataFrame(stops, "latitude double, longitude double"), 400.0).collect()}

    def near(x, y):
        out = np.zeros(x.shape, bool)
        for lat, lon in stops[:-1]:
            h = np.sin(np.radians(y - lat) / 2) ** 2 + np.cos(np.radians(y)) * np.cos(np.radians(lat)) * np.sin(np.radians(x - lon) / 2) ** 2
            out |= 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(h)) <= 400
        return out

    x, y = np.meshgrid((np.arange(1500) + 0.5) / 1500 * 0.02, 40 + (np.arange(1500) + 0.5) / 1500 * 0.02)
    inside = ~((x > 0.005) & (x < 0.01) & (y > 40.005) & (y < 40.01))
    assert got["square"] == pytest.approx((near(x, y) & inside).sum() / inside.sum(), abs=0.001)
    x = x + 0.03
    inside = (y - 40 < 1.5 * (x - 0.03)) & (y - 40 < 1.5 * (0.05 - x))
    assert got["triangle"] == pytest.approx((near(x, y) & inside).sum() / inside.sum(), abs=0.001)
    assert got["far"] == got["flat"] == got["none"] == 0


def test_every_tract_is_reported(spark):
    root = data_dir("odd")
    rows = tract_walk_coverage(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/tracts.parquet").count()
    assert all(0 <= r.covered_share <= 1 for r in rows) and any(0 < r.covered_share < 1 for r in rows)
