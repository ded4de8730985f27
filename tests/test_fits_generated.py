"""Generated FITS event tables (random column order, formats, scaling, nulls and extra
columns) decode to the values computed independently here, through both readers."""

import os
import tempfile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skygrid.sources import fits_scan
from skygrid.sources.fits_source import read_fits_events
from tests.fitsbuild import bintable, primary

FORMATS = {"E": ("1E", ">f4"), "D": ("1D", ">f8"), "J": ("1J", ">i4"), "I": ("1I", ">i2")}


@st.composite
def tables(draw):
    n = draw(st.integers(0, 40))
    cols, expect = [], {}
    for name in ["TIME", "RA", "DEC", "ENERGY"]:
        code = draw(st.sampled_from(["E", "D", "J", "I"]))
        tform, dt = FORMATS[code]
        extra = {}
        if code in ("J", "I"):
            extra = {"TSCAL": draw(st.sampled_from([0.5, 0.25, 2.0])), "TZERO": draw(st.sampled_from([0.0, 10.0])), "TNULL": -7}
            raw = draw(st.lists(st.one_of(st.integers(-100, 1000), st.just(-7)), min_size=n, max_size=n))
            vals = [None if r == -7 else r * extra["TSCAL"] + extra["TZERO"] for r in raw]
        else:
            raw = draw(st.lists(st.floats(-1e5, 1e5, width=32), min_size=n, max_size=n))
            vals = [float(np.asarray(r, dtype=dt).astype(np.float64)) for r in raw]
        cols.append((draw(st.sampled_from([name, name.lower(), name.title()])), tform, dt, extra, raw))
        expect[name] = vals
    extras = draw(st.integers(0, 2))
    for k in range(extras):
        cols.insert(draw(st.integers(0, len(cols))), (f"X{k}", "16X", None, None, [0] * n))
    order = draw(st.permutations(list(range(len(cols)))))
    cols = [cols[i] for i in order]
    return cols, expect, n


def _build(cols, n):
    spec = [(name, tform, dt, extra) for name, tform, dt, extra, _ in cols]
    rows = [tuple(c[4][i] for c in cols) for i in range(n)]
    return primary() + bintable("EVENTS", spec, rows)


@settings(max_examples=6, deadline=None)
@given(tables(), st.integers(1, 5))
def test_generated_tables_decode_through_both_readers(spark, table, splits):
    cols, expect, n = table
    data = _build(cols, n)
    folder = tempfile.mkdtemp(prefix="skygrid-fits-gen-")
    path = os.path.join(folder, "w0872", "g.fits")
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as f:
        f.write(data)
    by_table = fits_scan.scan_events(spark.createDataFrame([(path, data)], "path STRING, content BINARY"), chunk_bytes=max(1, len(data) // splits))
    by_path = read_fits_events(spark, folder, split_bytes=max(2880, len(data) // splits))
    for df in (by_table, by_path):
        got = sorted((r.row_in_file, r.time_s, r.ra_deg, r.dec_deg, r.energy_mev) for r in df.collect())
        assert [g[0] for g in got] == list(range(n))
        for g in got:
            i = g[0]
            assert list(g[1:]) == [expect[c][i] for c in ("TIME", "RA", "DEC", "ENERGY")]
