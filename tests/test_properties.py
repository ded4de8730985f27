"""Properties of the counting jobs on generated photons."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skygrid.operators import history as hist
from skygrid.operators import spectra as sp
from skygrid.params import EnergyAxis, Grid
from tests.fixtures import PHOTON_SCHEMA

AXIS = EnergyAxis()
GRID = Grid()

coords = st.integers(0, 2880).map(lambda k: k / 8.0)
decs = st.integers(-720, 720).map(lambda k: k / 8.0)
energies = st.one_of(st.integers(-10, 450_000).map(float), st.just(10_000.0), st.just(399_999.0), st.just(float("nan")))
photon = st.tuples(coords, decs, energies, st.integers(865, 867))


def _df(spark, rows):
    t = dt.datetime(2024, 7, 1)
    data = [(1, i, w, float(i), ra, dec, e, t) for i, (ra, dec, e, w) in enumerate(rows)]
    return spark.createDataFrame(data, PHOTON_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(photon, min_size=0, max_size=60))
def test_counts_sum_to_in_range_rows_and_weeks_merge_in_any_order(spark, rows):
    df = _df(spark, rows)
    counts = sp.cell_bin_counts(df, GRID, AXIS)
    in_range = sum(1 for ra, dec, e, w in rows if e == e and 0 <= e < 400_000)
    assert (counts.agg(F.sum("n")).collect()[0][0] or 0) == in_range
    per_week = [sp.cell_counts_long(df.where(F.col("week_id") == w), GRID, AXIS) for w in (865, 866, 867)]
    forward = hist.positive_bins(hist.merge_long(*per_week))
    backward = hist.positive_bins(hist.merge_long(*reversed(per_week)))
    assert _rows(forward) == _rows(backward) == _rows(counts.select("ra_ix", "dec_ix", "bin", "n"))
    assert _rows(sp.cell_bin_counts(df.repartition(5), GRID, AXIS)) == _rows(counts)
    lists = sp.cell_energy_lists(df, AXIS)
    sizes = {(r.ra_deg, r.dec_deg, r.bin): len(r.energies) for r in lists.collect()}
    assert sum(sizes.values()) == in_range
