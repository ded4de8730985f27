"""Decisions that differ from a naive float pipeline: exact counts past 2^24, rendering of
empty inputs, and export order."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from skygrid.operators import bands as bd
from skygrid.operators import history as hist
from skygrid.operators import raster as rs
from skygrid.operators import spectra as sp
from skygrid.params import EnergyAxis, Grid
from skygrid.sources.csv_io import export_wide_csv
from tests.fixtures import edge_events

AXIS = EnergyAxis()


def _store(spark, rows):
    cols = ", ".join(f"n_{k:02d} FLOAT" for k in range(40))
    return spark.createDataFrame([(ra, dec, *counts) for ra, dec, counts in rows], f"ra FLOAT, dec FLOAT, {cols}")


def test_counts_stay_exact_past_float_limit(spark):
    stored = _store(spark, [(147.0, 13.0, [16_777_216.0] + [0.0] * 39), (147.0, -0.0, [1.0] * 40)])
    fresh = sp.cell_counts_long(edge_events(spark, [(1, 865, 147.0, 13.0, 5.0)]), Grid(), AXIS)
    total = hist.positive_bins(hist.merge_long(hist.history_long(stored, AXIS), fresh))
    got = {(r.ra_ix, r.dec_ix, r.bin): r.n for r in total.collect()}
    assert got[(147, 13, 0)] == 16_777_217
    assert got[(147, 0, 39)] == 1


def test_empty_store_renders_black_canvas(spark):
    empty = _store(spark, [])
    cells = hist.stored_cells(empty, AXIS, 7)
    painted = rs.splat(rs.pixel_rectangular(bd.rgb_channels(cells, AXIS)), rs.Canvas(0), 1)
    assert painted.count() == 0
    dense = rs.dense(painted, rs.Canvas(0))
    assert dense.count() == 64_800
    assert dense.where((F.col("red") != 0) | (F.col("alpha") != 255)).count() == 0
    mx = bd.band_maxima(bd.band_sums(hist.stored_cells(empty, AXIS, 18), AXIS)).collect()[0]
    assert (mx.red_max, mx.green_max, mx.blue_max, mx.n_cells) == (0, 0, 0, 0)


def test_export_is_sorted_by_dec_then_ra_with_labels(spark):
    stored = _store(spark, [(10.0, 5.0, [1.0] * 40), (3.0, 5.0, [2.0] * 40), (50.0, -7.0, [3.0] * 40)])
    wide = hist.wide_with_degrees(hist.cells(hist.history_long(stored, AXIS), AXIS), Grid(), AXIS)
    path = os.path.join(tempfile.mkdtemp(prefix="skygrid-export-test-"), "counts.csv")
    export_wide_csv(wide, path, AXIS)
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(parts) == 1
    with open(parts[0]) as f:
        lines = f.read().splitlines()
    assert lines[0].split(",")[:3] == ["RA", "DEC", "0.0-10.0 GeV"] and lines[0].endswith("390.0-400.0 GeV")
    assert [tuple(line.split(",")[:2]) for line in lines[1:]] == [("50.0", "-7.0"), ("3.0", "5.0"), ("10.0", "5.0")]


def test_parallel_export_is_sorted_over_its_parts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="skygrid-export-test-"), "wide.csv")
    rows = spark.range(5000).select(F.expr("id * 7 % 360 + 0.5D AS ra"), F.expr("id * 13 % 181 - 90.0D AS dec"), "id")
    wide = rows.select("ra", "dec", *[(F.col("id") if i == 0 else F.lit(0)).alias(c) for i, c in enumerate(AXIS.column_names())])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_wide_csv(wide, path, AXIS, single_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found, parts = [], sorted(glob.glob(os.path.join(path, "part-*")))
    for part in parts:
        with open(part) as f:
            assert next(f).startswith("RA,DEC,0.0-10.0 GeV,")
            found += [tuple(map(float, line.split(",")[:3])) for line in f]
    assert len(parts) > 1
    assert [(dec, ra) for ra, dec, _ in found] == sorted((dec, ra) for ra, dec, _ in found)
    assert sorted(n for *_, n in found) == list(range(5000))
