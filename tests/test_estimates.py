"""Approximate jobs and clusters against exact brute-force answers on the odd tables."""

import math
from collections import deque

import numpy as np

from skygrid.plans import estimates
from tests import brute


def test_distinct_positions_within_five_percent(spark, odd):
    got = {r.week_id: r.n_positions_est for r in estimates.approx_distinct_positions(spark, odd).collect()}
    v = brute.valid(brute.photons(odd))
    pos = v.assign(ra=v["ra_deg"].astype("float64") + 0.0, dec=v["dec_deg"].astype("float64") + 0.0)
    exact = pos.groupby("week_id")[["ra", "dec"]].apply(lambda g: len(g.drop_duplicates())).to_dict()
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n


def test_cell_quantiles_within_rank_bounds(spark, odd):
    got = {(r.ra_ix, r.dec_ix): r for r in estimates.approx_cell_energy_quantiles(spark, odd).collect()}
    cells = brute.nearest_cells(brute.valid(brute.photons(odd)))
    assert len(got) == cells.groupby(["ra_ix", "dec_ix"]).ngroups
    for (ra, dec), g in cells.groupby(["ra_ix", "dec_ix"]):
        e = np.sort(g["energy_mev"].astype("float64").to_numpy())
        n = len(e)
        r = got[(ra, dec)]
        assert r.n == n
        for q, est in ((0.5, r.median_mev), (0.9, r.p90_mev)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert e[lo - 1] <= est <= e[hi - 1]


def _bright(odd):
    p = brute.nearest_cells(brute.valid(brute.latest(brute.photons(odd))))
    p = p[(p["bin"] >= 0) & (p["bin"] <= 39)]
    n = p.groupby(["ra_ix", "dec_ix"]).size()
    return n[n >= 0.0005 * len(p)]


def test_bright_cell_clusters_match_graph_search(spark, odd):
    bright = _bright(odd)
    cells = set(bright.index)
    comp = {}
    for c in sorted(cells, key=lambda c: (c[1], c[0])):
        if c in comp:
            continue
        seen, todo = [c], deque([c])
        comp[c] = c
        while todo:
            ra, dec = todo.popleft()
            for o in cells:
                if o not in comp and abs(o[1] - dec) <= 1 and (abs(o[0] - ra) <= 1 or abs(o[0] - ra) >= 359):
                    comp[o] = c
                    seen.append(o)
                    todo.append(o)
    sizes = {}
    for v in comp.values():
        sizes[v] = sizes.get(v, 0) + 1
    got = {(r.ra_ix, r.dec_ix): r for r in estimates.bright_cell_clusters(spark, odd).collect()}
    assert set(got) == cells
    for c, r in got.items():
        first = min((o for o in cells if comp[o] == comp[c]), key=lambda o: (o[1], o[0]))
        assert (r.cluster_ra, r.cluster_dec) == first
        assert r.cluster_size == sizes[comp[c]]
        assert r.n == bright[c]


def test_heavy_cells_bounds(spark, odd):
    p = brute.nearest_cells(brute.valid(brute.photons(odd)))
    p = p[(p["bin"] >= 0) & (p["bin"] <= 39)]
    n = p.groupby(["ra_ix", "dec_ix"]).size()
    total = len(p)
    got = {(r.ra_ix, r.dec_ix): r.n_est for r in estimates.approx_heavy_cells(spark, odd).collect()}
    for c, k in n.items():
        if k >= 0.001 * total:
            assert c in got and abs(got[c] - k) <= 0.0001 * total
        if k < 0.0005 * total:
            assert c not in got


def test_cells_are_neighbours_beyond_a_full_turn(spark):
    """Positions outside RA 0-360, made up for the test, join across any distance of 359 or more."""
    from skygrid.operators.clusters import neighbour_edges

    cells = [(-5, 10), (370, 11), (0, 10), (359, 10), (180, 10), (181, 11)]
    got = {tuple(r) for r in neighbour_edges(spark.createDataFrame(cells, "ra_ix long, dec_ix long")).collect()}
    want = {(*a, *b) for a in cells for b in cells if a != b and abs(a[1] - b[1]) <= 1 and not 1 < abs(a[0] - b[0]) < 359}
    assert got == want


def test_missing_older_store_reads_as_empty(spark, small, tmp_path):
    import os

    from skygrid.plans import store

    os.symlink(f"{small}/photon_events.parquet", tmp_path / "photon_events.parquet")
    got = store.weekly_count_update(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in store.replace_counts(spark, small).collect()}
