"""Decoding landed files into staged rows, on the landed files of the test tables."""

import os
import tempfile

from pyspark.sql import functions as F

from skygrid.plans import landing
from skygrid.sources import fits_scan
from skygrid.sources.tables import fits_files, photon_events


def test_scan_rows_equal_event_counts_of_usable_files(spark, odd):
    checked = {r.path: r for r in landing.landed_file_check(spark, odd).collect()}
    rows = landing.fits_events_scan(spark, odd)
    per_file = {r.path: r["count"] for r in rows.groupBy("path").count().collect()}
    assert per_file == {p: r.n_events for p, r in checked.items() if r.status == "ok"}


def test_ingest_stages_valid_rows_once(spark, odd):
    out = f"{tempfile.mkdtemp(prefix='skygrid-ingest-test-')}/staged"
    files = fits_files(spark, odd)
    staged_before = photon_events(spark, odd).select("source_file")
    first = landing.ingest(files, staged_before, out)
    n = first.count()
    scanned = landing.fits_events_scan(spark, odd).where(
        F.col("path").contains("/photon/")
        & F.col("time_s").isNotNull() & ~F.isnan("time_s")
        & (F.abs("ra_deg") < float("inf")) & (F.abs("dec_deg") < float("inf")) & (F.abs("energy_mev") < float("inf"))
    )
    assert n == scanned.count() > 0
    again = landing.ingest(files, staged_before, out)
    assert again.count() == n
    assert again.select("source_file", "row_in_file").distinct().count() == n
    weeks = {r.week_id for r in again.select("week_id").distinct().collect()}
    assert weeks <= {872, 873}
    assert {f"week_id={w}" for w in weeks} <= set(os.listdir(f"{out}/rows"))


def test_reruns_and_a_stopped_run_change_nothing(spark, odd):
    out = f"{tempfile.mkdtemp(prefix='skygrid-ingest-test-')}/staged"
    files, none = fits_files(spark, odd), spark.createDataFrame([], "source_file STRING")
    # Half a batch without its commit file, as a stopped run leaves it; made up for the test.
    landing.decoded_rows(files).limit(30).drop("week_id").write.parquet(f"{out}/rows/week_id=872/batch=stopped")

    def counts():
        tables = (landing.staged_rows, landing.quarantined_rows, landing.file_outcomes)
        return [t(spark, out).count() for t in tables]

    landing.ingest(files, none, out)
    first = counts()
    assert first[0] == landing.decoded_rows(files.where("path LIKE '%/photon/%.fits'")).where("reason IS NULL").count() > 0
    landing.ingest(files, none, out)
    landing.ingest(files, none, out)
    assert counts() == first


def test_only_broken_files(spark, odd):
    # An empty landing, made up for the test.
    files = fits_files(spark, odd).limit(0).union(spark.sql("SELECT '/photon/w0872/x.fits', TIMESTAMP '2024-01-01', 0L, X''"))
    out = f"{tempfile.mkdtemp(prefix='skygrid-ingest-test-')}/staged"
    assert landing.ingest(files, spark.createDataFrame([], "source_file STRING"), out).count() == 0
    assert [r.status for r in landing.file_outcomes(spark, out).collect()] == ["empty"]


def test_single_precision_values_read_as_their_text(spark, odd):
    rows = fits_scan.scan_events(fits_files(spark, odd)).where(F.col("ra_single")).limit(50).collect()
    staged = {(r.source_file, r.row_in_file): r for r in landing.decoded_rows(fits_files(spark, odd)).collect()}
    import numpy as np

    for r in rows:
        s = staged[(r.path, r.row_in_file)]
        if s.ra_deg is not None and np.isfinite(s.ra_deg):
            assert s.ra_deg == float(repr(np.float32(r.ra_deg)).split("(")[1].rstrip(")"))


def test_streaming_ingest_equals_batch_ingest_from_nothing(spark, odd):
    from skygrid.streaming import jobs

    streamed = jobs.streaming_fits_ingest(spark, odd)
    out = f"{tempfile.mkdtemp(prefix='skygrid-ingest-test-')}/staged"
    batch = landing.ingest(fits_files(spark, odd), spark.createDataFrame([], "source_file STRING"), out)
    a = sorted(tuple(r) for r in streamed.collect())
    b = sorted(tuple(r) for r in batch.collect())
    assert a == b and len(a) > 0
