"""Streaming jobs stopped and restarted while new staged files land: nothing is lost and
nothing is counted twice."""

import tempfile

from pyspark.sql import functions as F

from skygrid.plans import spectra, store
from skygrid.streaming import jobs
from skygrid.testing.compare import diff, duckdb_result, spark_result


def _landing(spark, odd):
    """A tables folder whose photon_events is a folder of part files, filled in two steps."""
    root = tempfile.mkdtemp(prefix="skygrid-stream-test-")
    pe = spark.read.parquet(f"{odd}/photon_events.parquet")
    spark.read.parquet(f"{odd}/count_store.parquet").write.parquet(f"{root}/count_store.parquet")
    pe.where(F.col("week_id") < 866).repartition(3).write.parquet(f"{root}/photon_events.parquet")
    rest = pe.where((F.col("week_id") >= 866) | F.col("week_id").isNull()).repartition(3)
    return root, rest


def test_cell_counts_resume_after_stop(spark, odd):
    root, rest = _landing(spark, odd)
    base = tempfile.mkdtemp(prefix="skygrid-stream-run-")
    jobs.cell_counts_into(spark, root, base, max_files_per_trigger=1)
    rest.write.mode("append").parquet(f"{root}/photon_events.parquet")
    jobs.cell_counts_into(spark, root, base, max_files_per_trigger=2)
    again = jobs.cell_counts_into(spark, root, base)
    assert diff(spark_result(again), duckdb_result(odd, spectra.CELL_BIN_COUNTS_SQL)) is None


def test_store_update_resume_after_stop(spark, odd):
    root, rest = _landing(spark, odd)
    base = tempfile.mkdtemp(prefix="skygrid-stream-run-")
    jobs.store_update_into(spark, root, base, max_files_per_trigger=1)
    rest.write.mode("append").parquet(f"{root}/photon_events.parquet")
    out = jobs.store_update_into(spark, root, base)
    assert diff(spark_result(out), duckdb_result(odd, store.STORE_BACKFILL_RESUME_SQL)) is None


def test_dedup_resume_after_stop(spark, odd):
    root, rest = _landing(spark, odd)
    base = tempfile.mkdtemp(prefix="skygrid-stream-run-")
    jobs.dedup_into(spark, root, base)
    rest.write.mode("append").parquet(f"{root}/photon_events.parquet")
    out = jobs.dedup_into(spark, root, base, max_files_per_trigger=1)
    assert diff(spark_result(out), duckdb_result(odd, jobs.STREAMING_EVENT_DEDUP_SQL)) is None


def test_dedup_passes_each_photon_on_once(spark, small):
    root = tempfile.mkdtemp(prefix="skygrid-stream-test-")
    base = tempfile.mkdtemp(prefix="skygrid-stream-run-")
    rows = spark.read.parquet(f"{small}/photon_events.parquet")
    # Copies staged later land later, so nothing needs a correction.
    later = rows.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")).limit(500)
    for part in (rows, later, later):
        part.write.mode("append").parquet(f"{root}/photon_events.parquet")
        out = jobs.dedup_into(spark, root, base)
    emitted = spark.read.parquet(f"{base}/emitted")
    photons = rows.select("run_id", "event_id").distinct().count()
    assert emitted.count() == out.count() == photons


def test_fits_ingest_restart_stages_each_file_once(spark, odd):
    root = tempfile.mkdtemp(prefix="skygrid-stream-test-")
    files = spark.read.parquet(f"{odd}/fits_files.parquet")
    files.where(F.col("path").contains("w0872")).write.parquet(f"{root}/fits_files.parquet")
    base = tempfile.mkdtemp(prefix="skygrid-stream-run-")
    first = jobs.fits_ingest_into(spark, root, base).count()
    files.where(~F.col("path").contains("w0872")).write.mode("append").parquet(f"{root}/fits_files.parquet")
    jobs.fits_ingest_into(spark, root, base)
    again = jobs.fits_ingest_into(spark, root, base)
    full = jobs.streaming_fits_ingest(spark, odd)
    assert 0 < first < again.count() == full.count()
    assert again.select("source_file", "row_in_file").distinct().count() == again.count()


def test_store_update_and_dedup_of_an_empty_table(spark, small):
    root = tempfile.mkdtemp(prefix="skygrid-stream-test-")
    for table in ("photon_events", "count_store"):
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    assert jobs.streaming_event_dedup(spark, root).count() == 0
    assert jobs.streaming_store_update(spark, root).count() == 0
