"""FITS decoding on files assembled by the tests: plain, awkward and broken ones."""

import math

import numpy as np
import pytest

from skygrid.functions import fits
from skygrid.sources import fits_scan
from tests.fitsbuild import CORE, bintable, card, plain, primary

ROWS = [(752269047.5, 128.1, -45.25, 147.25), (752269048.0, 0.0, 90.0, float("nan")), (752269049.0, 359.9, -0.0, 1e5)]


def _files(spark, items):
    return spark.createDataFrame(items, "path STRING, content BINARY")


def test_plain_file(spark):
    buf = plain(ROWS)
    assert fits.check(buf) == ("ok", 3)
    units, complete = fits.walk(buf)
    assert complete and [u.extname for u in units] == [None, "EVENTS"]
    rows = fits_scan.scan_events(_files(spark, [("/l/photon/w0872/a.fits", buf)])).orderBy("row_in_file").collect()
    assert [r.row_in_file for r in rows] == [0, 1, 2]
    assert rows[0].ra_deg == float(np.float32(128.1))
    assert math.isnan(rows[1].energy_mev)
    assert rows[0].ra_single and not rows[0].time_single


def test_awkward_file(spark):
    cols = [
        ("energy", "1J", ">i4", {"TSCAL": 0.5, "TZERO": 10.0, "TNULL": -1}),
        ("FLAGS", "32X", None, None),
        ("Dec", "1E", ">f4", None),
        ("VEC", "3E", None, None),
        ("ra", "1E", ">f4", None),
        ("TIME", "1D", ">f8", None),
    ]
    first = bintable("EVENTS", CORE, [(1.0, 1.0, 1.0, 1.0)])
    second = bintable("events  ", cols, [(100, 0, 5.5, 0, 7.25, 3.0), (-1, 0, 6.5, 0, 8.25, 4.0)],
                      extra_cards=[card("COMMENT", "x" * 60)] * 40, min_blocks=2)
    buf = primary() + first + second
    assert fits.check(buf) == ("ok", 2)
    rows = fits_scan.scan_events(_files(spark, [("/l/photon/w0872/b.fits", buf)])).orderBy("row_in_file").collect()
    assert len(rows) == 2
    assert rows[0].energy_mev == 100 * 0.5 + 10.0 and not rows[0].energy_single
    assert rows[1].energy_mev is None
    assert (rows[0].ra_deg, rows[0].dec_deg, rows[0].time_s) == (7.25, 5.5, 3.0)
    inv = fits_scan.header_inventory(_files(spark, [("p", buf)])).orderBy("hdu_index").collect()
    assert [r.extname for r in inv] == [None, "EVENTS", "events"]
    assert inv[2].header_blocks == 2 and inv[2].columns == ["energy", "FLAGS", "Dec", "VEC", "ra", "TIME"]
    assert inv[0].columns == [] and inv[0].n_rows == 0


# Broken files (empty, an HTML page, cut short, no events, no rows), made up for the test.
@pytest.mark.parametrize(
    "buf,status",
    [
        (b"", "empty"),
        (b"<!DOCTYPE html><html>made up error page</html>", "not_fits"),
        (plain(ROWS)[:-100], "truncated"),
        (primary() + bintable("GTI", [("START", "1D", ">f8", None)], [(1.0,)]), "no_events"),
        (primary() + bintable("EVENTS", CORE, []), "zero_rows"),
    ],
)
def test_broken_files(spark, buf, status):
    assert fits.check(buf)[0] == status
    files = _files(spark, [("/l/photon/w0872/bad.fits", buf)])
    assert fits_scan.scan_events(files).count() == 0
    assert fits_scan.check_files(files).collect()[0].status == status
    if status not in ("zero_rows",):
        with pytest.raises(Exception):
            fits_scan.scan_events(files, skip_bad=False).collect()


def test_large_file_is_split_into_chunks(spark):
    rows = [(float(i), float(i % 360), float(i % 90), float(i * 10)) for i in range(5000)]
    files = _files(spark, [("/l/photon/w0872/big.fits", plain(rows))])
    chunks = fits_scan.event_chunks(files, chunk_bytes=20 * 700)
    assert chunks.count() == 8
    got = fits_scan.scan_events(files, chunk_bytes=20 * 700).orderBy("row_in_file").collect()
    assert [r.row_in_file for r in got] == list(range(5000))
    assert all(r.time_s == float(r.row_in_file) and r.energy_mev == r.row_in_file * 10.0 for r in got)


def test_text_widening_of_single_precision(spark):
    df = spark.createDataFrame([(float(np.float32(128.1)), True), (0.1, False)], "v DOUBLE, s BOOLEAN")
    got = [r[0] for r in df.select(fits_scan.as_text_double("v", "s")).collect()]
    assert got == [128.1, 0.1]
