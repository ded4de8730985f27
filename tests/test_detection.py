"""Photon groups, point sources and spectral slopes against plain NumPy versions."""

import numpy as np
import pandas as pd
import pytest

from skygrid.plans import detection
from tests import brute


def angles(ra, dec, other_ra, other_dec):
    """Degrees between positions, from the chord between unit vectors."""
    def vector(a, d):
        a, d = np.radians(np.asarray(a, "float64")), np.radians(np.asarray(d, "float64"))
        return np.stack([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)], -1)
    return np.degrees(2 * np.arcsin(np.clip(np.linalg.norm(vector(ra, dec) - vector(other_ra, other_dec), axis=-1) / 2, 0, 1)))


def on_axis(tables_dir):
    rows = brute.valid(brute.latest(brute.photons(tables_dir)))
    return rows[(rows["energy_mev"] >= 0) & (rows["energy_mev"] < 400_000) & (rows["dec_deg"].abs() <= 90)]


def grouped(rows, link=0.03):
    """Groups by a walk over all close pairs."""
    rows = rows.sort_values(["run_id", "event_id"]).reset_index(drop=True)
    left, out = set(rows.index), []
    ra, dec = rows["ra_deg"].to_numpy("float64"), rows["dec_deg"].to_numpy("float64")
    while left:
        todo, members = [left.pop()], []
        while todo:
            i = todo.pop()
            members.append(i)
            band = np.flatnonzero(np.abs(dec - dec[i]) < link)
            near = {int(j) for j in band[angles(ra[i], dec[i], ra[band], dec[band]) < link]} & left
            left -= near
            todo += near
        if len(members) > 1:
            group = rows.loc[sorted(members)]
            top = group.loc[group["energy_mev"].astype("float64").idxmax()]
            out.append((*group.iloc[0][["run_id", "event_id"]].astype("int64"), len(members), *[float(top[c]) for c in ("ra_deg", "dec_deg", "energy_mev")]))
    return sorted(out)


def test_groups_of_staged_photons(spark, odd):
    got = detection.photon_groups(spark, odd)
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "bigint", "float", "float", "float"]
    assert sorted(map(tuple, got.collect())) == grouped(on_axis(odd))


def test_groups_cross_grid_lines_the_poles_and_ra_zero(spark):
    rng = np.random.default_rng(3)
    crowd = [(rng.normal(a, s / max(np.cos(np.radians(d)), 1e-3), n), rng.normal(d, s, n)) for a, d, s, n in ((0, 0, 0.2, 500), (100, 60, 0.01, 800), (100.08, 60, 0.01, 800), (359.99, -45, 0.1, 300))]
    poles = (rng.uniform(0, 360, 300), np.concatenate([rng.uniform(89.7, 90, 150), rng.uniform(-90, -89.8, 150)]))
    ra, dec = (np.concatenate([c[i] for c in [*crowd, poles]]) for i in (0, 1))
    rows = pd.DataFrame({"run_id": rng.integers(0, 5, len(ra)), "event_id": rng.permutation(len(ra)), "ra_deg": ra.astype("float32"), "dec_deg": dec.astype("float32"), "energy_mev": rng.integers(1, 9, len(ra)).astype("float32")})
    assert sorted(map(tuple, detection.close_groups(spark.createDataFrame(rows)).collect())) == grouped(rows)
    assert detection.close_groups(spark.createDataFrame(rows).limit(0)).count() == 0


def test_crowded_cells_are_compared_in_full(spark):
    """Only two of the photons are close enough, and neither is the first of its part."""
    ra = np.concatenate([np.linspace(10.0002, 10.0040, 40), np.linspace(10.0339, 10.0380, 40)])
    rows = pd.DataFrame({"run_id": 1, "event_id": np.arange(80), "ra_deg": ra.astype("float32"), "dec_deg": np.float32(0.001), "energy_mev": np.float32(5)})
    want = grouped(rows)
    assert len(want) == 1
    assert sorted(map(tuple, detection.close_groups(spark.createDataFrame(rows)).collect())) == want


def test_point_sources(spark):
    rng = np.random.default_rng(4)
    ra, dec = [rng.uniform(0, 360, 20_000)], [np.degrees(np.arcsin(rng.uniform(-1, 1, 20_000)))]
    for a, d in ((0.2, 10.1), (359.8, -40.0), (50.0, 89.9), (200.5, 30.0), (10.0, -90.0)):
        ra.append(a + rng.normal(0, 0.2, 60) / max(np.cos(np.radians(d)), 0.01))
        dec.append(np.clip(d + rng.normal(0, 0.2, 60), -90, 90))
    ra, dec = np.concatenate(ra), np.concatenate(dec)
    points = [(a, d) for d in range(-89, 90) for a in range(360)] + [(0, -90), (0, 90)]
    area = (1 - np.cos(np.radians(0.8))) / (np.cos(np.radians(1.6)) - np.cos(np.radians(3.2)))
    found = []
    order = np.argsort(dec)
    ra, dec = ra[order], dec[order]
    for a, d in points:
        band = slice(*np.searchsorted(dec, [d - 3.3, d + 3.3]))
        away = angles(a, d, ra[band], dec[band])
        on, off = int((away < 0.8).sum()), int(((away >= 1.6) & (away < 3.2)).sum())
        if on > area * off:
            s = (2 * (on * np.log((1 + area) / area * on / (on + off)) + (off * np.log((1 + area) * off / (on + off)) if off else 0))) ** 0.5
            if s >= 5:
                found.append((-round(s, 9), d, a, on, off))
    want = [x for x in found if not any(y < x and angles(x[2], x[1], y[2], y[1]) < 1.6 for y in found)]
    assert len(want) >= 5
    got = detection.significant_points(spark.createDataFrame(pd.DataFrame({"ra": ra, "dec": dec}))).collect()
    assert sorted((-round(r["significance"], 9), r["dec_ix"], r["ra_ix"], r["n_on"], r["n_off"]) for r in got) == sorted(want)
    assert all(r["background"] == pytest.approx(area * r["n_off"]) for r in got)


def test_slopes_make_the_energies_most_likely(spark, odd):
    rows = brute.nearest_cells(brute.valid(brute.latest(brute.photons(odd))))
    rows = rows[(rows["energy_mev"] >= 100) & (rows["energy_mev"] < 400_000)]
    got = detection.cell_spectral_slopes(spark, odd).toPandas().set_index(["ra_ix", "dec_ix"])
    assert len(got) == len(rows.groupby(["ra_ix", "dec_ix"]))
    x = (np.arange(200_000) + 0.5) / 200_000 * np.log(4000)
    for cell, energies in list(rows.groupby(["ra_ix", "dec_ix"])["energy_mev"])[:300]:
        mine, logs = got.loc[cell], np.log(energies.to_numpy("float64") / 100)
        assert mine["n"] == len(logs)
        # The likelihood is greatest where the law's mean of ln E is that of the photons.
        # The sums over 200,000 steps that stand for its integrals are good to about 1e-5.
        weight = np.exp(-(mine["slope"] - 1) * (x - x[0 if mine["slope"] > 1 else -1]))
        mean = (weight * x).sum() / weight.sum()
        assert mean == pytest.approx(logs.mean(), rel=1e-4)
        assert mine["slope_error"] == pytest.approx((len(logs) * (weight * (x - mean) ** 2).sum() / weight.sum()) ** -0.5, rel=1e-4)


def test_slopes_of_extreme_cells(spark):
    cells = [(0, 0, 100.0), (0, 0, 100.0), (1, 0, 399_999.0), (2, 0, 100.0 * 4000**0.5), (3, 0, 100.00001)]
    got = {r["ra_ix"]: r for r in detection.power_laws(spark.createDataFrame(cells, "ra_ix long, dec_ix long, energy_mev double")).collect()}
    assert got[0]["slope"] is None and got[0]["slope_error"] is None and got[0]["n"] == 2
    assert got[1]["slope"] < -1000 and got[3]["slope"] == pytest.approx(1e7, rel=1e-3)
    assert got[2]["slope"] == pytest.approx(1, abs=1e-9)
