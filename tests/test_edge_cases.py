"""Hand-derived answers on the edge photons: grid modes, bins, means, lists, weekly and
cumulative counts, colours, pixels and painting order."""

from pyspark.sql import functions as F

from skygrid.functions import columns as cols
from skygrid.operators import bands as bd
from skygrid.operators import history as hist
from skygrid.operators import raster as rs
from skygrid.operators import spectra as sp
from skygrid.params import Bands, EnergyAxis, Grid
from tests.fixtures import edge_events

AXIS = EnergyAxis()
NEAREST, TRUNC = Grid(0, "nearest"), Grid(0, "truncate")


def _week(spark, w):
    return edge_events(spark).where(F.col("week_id") == w)


def test_truncate_and_nearest_cells(spark):
    ev = edge_events(spark)
    got = {
        r.event_id: ((r.t_ra, r.t_dec), (r.n_ra, r.n_dec))
        for r in ev.select(
            "event_id",
            cols.cell_index("ra_deg", TRUNC).alias("t_ra"), cols.cell_index("dec_deg", TRUNC).alias("t_dec"),
            cols.cell_index("ra_deg", NEAREST).alias("n_ra"), cols.cell_index("dec_deg", NEAREST).alias("n_dec"),
        ).collect()
    }
    assert got[3] == ((10, 20), (10, 20))
    assert got[4] == ((10, 20), (11, 21))
    assert got[5] == ((11, 21), (12, 22))
    assert got[6] == ((0, 0), (0, 0))
    assert got[8] == ((0, 0), (1, -1))
    assert got[9] == ((359, 89), (360, 90))


def test_energy_bins_and_range(spark):
    ev = edge_events(spark)
    bins = {r.event_id: (r.b, r.rb) for r in ev.select(
        "event_id", cols.energy_bin("energy_mev", AXIS).alias("b"), cols.in_range_bin("energy_mev", AXIS).alias("rb")).collect()}
    assert bins[3] == (1, 1)
    assert bins[4] == (0, 0)
    assert bins[6] == (7, 7)
    assert bins[7] == (39, 39)
    assert bins[9] == (40, None)


def test_mean_energy_week_865(spark):
    got = {(r.ra_ix, r.dec_ix): r.mean_energy_mev for r in sp.cell_mean_energy(_week(spark, 865), TRUNC).collect()}
    assert got[(0, 0)] == 470099 / 3
    assert got[(10, 20)] == 5499.875
    assert got[(11, 21)] == 69999
    assert got[(359, 89)] == 400000


def test_energy_lists_week_865(spark):
    rows = sp.energy_lists_wide(_week(spark, 865), AXIS).collect()
    assert len(rows) == 8
    by_pos = {(r.ra_deg, r.dec_deg): r for r in rows}
    assert by_pos[(10.25, 20.25)].bin_00 == "500.0;1500.0"
    assert by_pos[(10.5, 20.5)].bin_01 == "10000.0"
    off = by_pos[(359.75, 89.75)]
    assert all(off[f"bin_{k:02d}"] == "" for k in range(40))


def test_weekly_rows_repeat_and_cumulative_merges(spark):
    weekly = sp.position_counts_wide(_week(spark, 865), NEAREST, AXIS)
    cells = [(r.ra, r.dec) for r in weekly.collect()]
    assert len(cells) == 8
    assert cells.count((0.0, 0.0)) == 2 and cells.count((10.0, 20.0)) == 2
    long = sp.cell_counts_long(_week(spark, 865), NEAREST, AXIS, keep_empty_cells=True)
    merged = hist.cells(hist.merge_long(long), AXIS)
    assert merged.count() == 6


def _both_weeks_cells(spark):
    long = sp.cell_counts_long(edge_events(spark), NEAREST, AXIS, keep_empty_cells=True)
    return hist.cells(hist.merge_long(long), AXIS)


def test_cumulative_counts_both_weeks(spark):
    long = hist.positive_bins(hist.merge_long(sp.cell_counts_long(edge_events(spark), NEAREST, AXIS, keep_empty_cells=True)))
    got = {}
    for r in long.collect():
        got.setdefault((r.ra_ix, r.dec_ix), {})[r.bin] = r.n
    assert got == {
        (128, -45): {2: 1}, (1, -1): {0: 1}, (0, 0): {7: 1, 39: 1}, (10, 20): {0: 3, 1: 1},
        (11, 21): {0: 1}, (12, 22): {6: 1},
    }
    assert _both_weeks_cells(spark).count() == 7


def test_bands_colours_pixels(spark):
    cells = _both_weeks_cells(spark)
    sums = {(r.ra_ix, r.dec_ix): (r.red, r.green, r.blue) for r in bd.band_sums(cells, AXIS, Bands.equal(18)).collect()}
    assert sums[(10, 20)] == (4, 0, 0) and sums[(0, 0)] == (0, 1, 0) and sums[(360, 90)] == (0, 0, 0)
    colours = {(r.ra_ix, r.dec_ix): (r.red, r.green, r.blue) for r in bd.rgb_channels(cells, AXIS).collect()}
    assert colours[(128, -45)] == (0, 1, 0)
    assert colours[(10, 20)] == (3, 1, 0)
    assert colours[(0, 0)] == (0, 0, 0)
    px = {(r.ra_ix, r.dec_ix): (r.px_row, r.px_col) for r in rs.pixel_rectangular(cells).collect()}
    assert px[(128, -45)] == (131, 48) and px[(1, -1)] == (4, 92) and px[(360, 90)] == (363, 183)
    mx = bd.band_maxima(bd.band_sums(cells, AXIS, Bands.equal(18))).collect()[0]
    assert (mx.red_max, mx.green_max, mx.blue_max, mx.n_cells) == (4, 1, 0, 7)
    norm = {(r.ra_ix, r.dec_ix): (r.red, r.green, r.blue) for r in bd.rgb_normalize(bd.band_sums(cells, AXIS, Bands.equal(18))).collect()}
    assert norm[(10, 20)] == (255, 0, 0) and norm[(1, -1)] == (63, 0, 0)


def test_painting_order(spark):
    cells = _both_weeks_cells(spark)
    painted = rs.splat(rs.pixel_rectangular(bd.rgb_channels(cells, AXIS)), rs.Canvas(0), 1)
    got = {(r.px_row, r.px_col): (r.red, r.green, r.blue) for r in painted.collect()}
    assert len(got) == 21
    assert got[(13, 113)] == (1, 0, 0)
    assert got[(14, 114)] == (0, 1, 0)
    assert got[(3, 92)] == (0, 0, 0)


def test_saturation_with_gain(spark):
    rows = [(i, 865, 50.0, 10.0, 500.0) for i in range(300)]
    cells = hist.cells(sp.cell_counts_long(edge_events(spark, rows), NEAREST, AXIS), AXIS)
    r = bd.rgb_channels(cells, AXIS).collect()[0]
    assert (r.red, r.green, r.alpha) == (255, 0, 255)


def test_marker_rings_clip_and_zero_radius(spark):
    markers = spark.createDataFrame(
        [(1, 128.0, -45.0, 9), (2, 0.0, -90.0, 9), (3, 10.0, 10.0, 0), (4, 50.0, 0.0, None)],
        "marker_id BIGINT, ra_deg DOUBLE, dec_deg DOUBLE, radius_px INT",
    )
    rings = rs.marker_rings(markers, rs.Canvas(0)).collect()
    ids = {r.marker_id for r in rings}
    assert 3 not in ids
    for r in rings:
        assert 0 <= r.px_row < 360 and 0 <= r.px_col < 180
        cr, cc, rad = {1: (131, 48, 9), 2: (3, 3, 9), 4: (53, 93, 9)}[r.marker_id]
        d2 = (r.px_row - cr) ** 2 + (r.px_col - cc) ** 2
        assert (2 * rad - 1) ** 2 <= 4 * d2 < (2 * rad + 1) ** 2
    full = [r for r in rings if r.marker_id == 1]
    clipped = [r for r in rings if r.marker_id == 2]
    assert len(clipped) < len(full)


def test_uneven_axis_last_bin_runs_past_max(spark):
    axis = EnergyAxis(30_000, 100_000)
    assert axis.n_bins == 4
    rows = [(1, 865, 5.0, 5.0, 110_000.0), (2, 865, 5.0, 5.0, 120_000.0), (3, 865, 5.0, 5.0, 29_999.0)]
    got = {(r.bin, r.n) for r in sp.cell_bin_counts(edge_events(spark, rows), NEAREST, axis).collect()}
    assert got == {(3, 1), (0, 1)}
    assert axis.labels()[0] == "0.0-30.0 GeV"
    assert EnergyAxis().labels()[-1] == "390.0-400.0 GeV"


def test_transposed_marker_matches_swapped_placement(spark):
    markers = spark.createDataFrame([(1, 128.0, -45.0, 9)], "marker_id BIGINT, ra_deg DOUBLE, dec_deg DOUBLE, radius_px INT")
    straight = {(r.px_row, r.px_col) for r in rs.marker_rings(markers, rs.Canvas(0)).collect()}
    swapped = {(r.px_row, r.px_col) for r in rs.marker_rings(markers, rs.Canvas(0), transpose=True).collect()}
    assert (131 + 9, 48) in straight
    assert (48 + 9, 131) in swapped
