"""Distribution centre sites against a search over a grid (made-up points)."""

import os

import numpy as np
import pytest

from compare import data_root
from vitrine import jobs
from vitrine.reports.sites import EARTH_KM, closest_site


def mean_km(lat, lng, weight, at_lat, at_lng):
    """The haversine formula."""
    a, b, c, d = map(np.radians, (lat, lng, at_lat, at_lng))
    h = np.sin((a - c) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((b - d) / 2) ** 2
    return float((2 * EARTH_KM * np.arcsin(np.sqrt(h)) * weight).sum() / weight.sum())


def best_on_grid(lat, lng, weight):
    low, high = np.array([lat.min(), lng.min()]), np.array([lat.max(), lng.max()])
    for _ in range(12):
        grid = [(mean_km(lat, lng, weight, x, y), x, y) for x in np.linspace(low[0], high[0], 15) for y in np.linspace(low[1], high[1], 15)]
        best, x, y = min(grid)
        reach = (high - low) / 5
        low, high = np.array([x, y]) - reach, np.array([x, y]) + reach
    return best


@pytest.mark.parametrize("case", ["spread", "one heavy point", "an outlier", "two points", "one point"])
def test_site_is_as_good_as_on_a_fine_grid(case):
    rng = np.random.default_rng(7)
    n = {"two points": 2, "one point": 1}.get(case, 40)
    lat, lng, weight = rng.normal(-23, 2, n), rng.normal(-46, 3, n), rng.integers(1, 20, n).astype(float)
    if case == "one heavy point":
        weight[3] = 1000
    if case == "an outlier":
        lat[0], lng[0] = 45, 8
    *site, got = closest_site(lat, lng, weight)
    assert got == pytest.approx(mean_km(lat, lng, weight, *site), abs=1e-3)
    assert got <= best_on_grid(lat, lng, weight) * 1.001 + 0.001


def test_job_covers_the_leading_states(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.distribution_centre_sites(spark, folder).collect()
    leading = {r.customer_state: r.orders for r in jobs.top_states(spark, folder).collect()}
    assert {r.customer_state for r in rows} <= set(leading) and rows
    assert all(0 < r.orders <= leading[r.customer_state] and r.mean_km >= 0 for r in rows)
