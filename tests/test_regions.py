"""Rings, smoothing, adaptive cells and steady intervals against plain NumPy versions."""

import itertools

import numpy as np
import pandas as pd
import pytest

from skygrid.plans import rates, regions
from tests import brute


def test_rings_reach_across_the_poles_and_ra_zero(spark):
    rng = np.random.default_rng(1)
    ra, dec = rng.uniform(0, 360, 4000), np.degrees(np.arcsin(rng.uniform(-1, 1, 4000)))
    dec[:400] = np.sign(dec[:400]) * rng.uniform(80, 90, 400)
    ra[400:600] = rng.choice([0, 360, -0.5, 359.9, 720.2], 200)
    markers = [(1, 0.1, 0.0, 9), (2, 359.5, 85.0, 12), (3, 200.0, -90.0, None), (4, 10.0, 88.0, 0), (5, float("nan"), 0.0, 9), (6, 5.0, 91.0, 9), (7, 90.0, 10.0, 100), (8, 100.0, 60.0, 200)]
    photons = spark.createDataFrame(pd.DataFrame({"ra": ra, "dec": dec, "bin": (np.arange(4000) % 3).astype("int32")}))
    got = regions.ring_spectra(photons, spark.createDataFrame(markers, "marker_id long, ra_deg double, dec_deg double, radius_px int")).toPandas()
    assert len(got) == 40 * len(markers)

    def vector(a, d):
        a, d = np.radians(a), np.radians(d)
        return np.stack([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)], -1)

    for marker, a, d, r in markers:
        r = 9 if r is None else r
        inside = np.degrees(np.arccos(np.clip(vector(ra, dec) @ vector(a, d), -1, 1))) < r + 0.01 if r and np.isfinite(a) and abs(d) <= 90 else np.zeros(4000, bool)
        mine = got[got["marker_id"] == marker].set_index("bin")["n"]
        assert [mine[b] for b in range(3)] == [int((inside & (np.arange(4000) % 3 == b)).sum()) for b in range(3)]


def test_adaptive_cells_cover_the_sky_once(spark, odd):
    photons = brute.valid(brute.latest(brute.photons(odd)))
    ra, dec, e = (photons[c].to_numpy("float64") for c in ("ra_deg", "dec_deg", "energy_mev"))
    use = (ra >= 0) & (ra <= 360) & (np.abs(dec) <= 90) & (e >= 0) & (e < 400_000)
    ra, dec = ra[use] % 360, dec[use]
    want, todo = [], [(0, i, j, np.ones(len(ra), bool)) for i in range(4) for j in range(2)]
    while todo:
        level, i, j, among = todo.pop()
        size = 90 / 2**level
        mine = among & (np.floor(ra / size) == i) & (np.minimum(np.floor((dec + 90) / size), 2 * 2**level - 1) == j)
        if mine.sum() > 100 and level < 16:
            todo += [(level + 1, 2 * i + a, 2 * j + b, mine) for a in (0, 1) for b in (0, 1)]
        else:
            want.append((level, i, j, int(mine.sum())))
    assert sorted(map(tuple, regions.adaptive_sky_grid(spark, odd).collect())) == sorted(want)


def test_smoothing_keeps_the_counts_and_their_neighbourhoods(spark):
    cells = [(0, 0, 100, 7), (359, 89, 50, 0), (10, 90, 3, 3), (20, -88, 0, 11)]
    got = regions.smoothed(spark.createDataFrame(cells, "ra_ix long, dec_ix long, red long, green long")).toPandas()
    ra, dec = np.radians(np.arange(360))[:, None], np.radians(np.arange(-90, 91))[None]
    edges = np.radians(np.clip(np.arange(-90.5, 91), -90, 90))
    want = np.zeros((2, 360, 181))
    for a, d, red, green in cells:
        cosine = np.sin(dec) * np.sin(np.radians(d)) + np.cos(dec) * np.cos(np.radians(d)) * np.cos(ra - np.radians(a))
        away = np.degrees(np.arccos(np.clip(cosine, -1, 1)))
        weight = np.where(away < 3.5, np.exp(-away * away / 2), 0) * np.diff(np.sin(edges))
        want += np.array([red, green])[:, None, None] * weight / weight.sum()
    assert len(got) == 360 * 181
    for c, band in zip(("red", "green"), want, strict=True):
        found = np.zeros((360, 181))
        found[got["ra_ix"], got["dec_ix"] + 90] = got[c]
        assert np.allclose(found, band, atol=1e-6) and found.sum() == pytest.approx(sum(x[2 + (c == "green")] for x in cells))


def test_steady_intervals_equal_trying_all_splits():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.choice([0, 1, 3, 40], (300, 7)))
    live = rng.choice([1000.0, 2500.0], 7)
    got = rates.steady_intervals(counts, live)
    for curve, begins in zip(counts, got, strict=True):
        tried = []
        for size in range(7):
            for cuts in itertools.combinations(range(1, 7), size):
                edges = [0, *cuts, 7]
                parts = [(curve[a:b].sum(), live[a:b].sum()) for a, b in itertools.pairwise(edges)]
                tried.append((-round(sum((n * np.log(n / t) if n else 0) - 4 for n, t in parts), 6), len(parts), [-x for x in edges]))
        assert np.flatnonzero(begins).tolist() == [-x for x in min(tried)[2]][:-1]
