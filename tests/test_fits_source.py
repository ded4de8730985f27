"""Reading FITS files from storage paths with byte-range splits."""

import os
import tempfile

import pytest

from skygrid.sources.fits_source import read_fits_events
from tests.fitsbuild import plain, primary


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_split_reads_every_row_once(spark):
    folder = tempfile.mkdtemp(prefix="skygrid-fits-source-")
    rows = [(float(i), float(i % 360), float(i % 90 - 45), float(i * 7)) for i in range(3000)]
    _write(folder, "w0872/a.fits", plain(rows))
    _write(folder, "w0872/b.fits", plain(rows[:10]))
    # Broken and unrelated files, made up for the test.
    _write(folder, "w0873/html.fits", b"<html>made up error page</html>")
    _write(folder, "w0873/notes.txt", b"not an event file")
    df = read_fits_events(spark, folder, split_bytes=8000)
    got = df.select("path", "row_in_file", "time_s", "energy_mev").collect()
    a = sorted((r.row_in_file, r.time_s, r.energy_mev) for r in got if r.path.endswith("a.fits"))
    assert a == [(i, float(i), float(i * 7)) for i in range(3000)]
    assert sum(1 for r in got if r.path.endswith("b.fits")) == 10
    assert df.rdd.getNumPartitions() > 3


def test_unreadable_file_fails_without_skip(spark):
    folder = tempfile.mkdtemp(prefix="skygrid-fits-source-")
    _write(folder, "x.fits", primary()[:1000])  # a truncated header, made up for the test
    assert read_fits_events(spark, folder).count() == 0
    with pytest.raises(Exception):
        read_fits_events(spark, folder, skip_bad=False).collect()


def test_status_report_and_ingest_from_storage(spark):
    from skygrid.plans.landing import file_outcomes, ingest_from_storage
    from skygrid.sources.fits_source import file_report

    folder = tempfile.mkdtemp(prefix="skygrid-fits-source-")
    rows = [(float(i), 10.0, 20.0, 500.0) for i in range(40)] + [(1.0, float("nan"), 0.0, 1.0)]
    good = _write(folder, "photon/w0872/good.fits", plain(rows))
    # An empty and a truncated landing, made up for the test.
    _write(folder, "photon/w0872/empty.fits", b"")
    _write(folder, "photon/w0873/cut.fits", plain(rows)[:3000])
    report = {r.path: (r.status, r.n_events) for r in file_report(spark, folder).collect()}
    assert report[good] == ("ok", 41)
    assert sorted(s for s, _ in report.values()) == ["empty", "ok", "truncated"]
    out = f"{tempfile.mkdtemp(prefix='skygrid-storage-ingest-')}/staged"
    none = spark.createDataFrame([], "source_file STRING")
    staged = ingest_from_storage(spark, folder, none, out, split_bytes=3000)
    assert staged.count() == 40
    assert {r.week_id for r in staged.collect()} == {872}
    again = ingest_from_storage(spark, folder, none, out)
    assert again.count() == 40
    rejected = [r.status for r in file_outcomes(spark, out).where("status != 'ok'").collect()]
    assert sorted(rejected) == ["empty", "truncated"]
