"""Count store behaviour: history import, idempotent weeks, resume, parameter checks,
missing stores, CSV forms."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skygrid.params import EnergyAxis, Grid
from skygrid.plans.store import add_week_to_store, backfill, staged_weeks, week_counts
from skygrid.sources.csv_io import export_name, read_counts_store_csv, read_wide_csv
from skygrid.sources.store import CountStore, StoreDamaged, StoreMismatch
from skygrid.sources.tables import count_store, photon_events


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _fresh(spark):
    return CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), Grid(), EnergyAxis())


def test_rerun_week_changes_nothing(spark, small):
    store = _fresh(spark)
    events = photon_events(spark, small)
    assert store.add_week(865, week_counts(events, 865))
    once = _rows(store.positive_totals())
    assert not store.add_week(865, week_counts(events, 865))
    store.write_week(865, week_counts(events, 865))
    assert _rows(store.positive_totals()) == once


def test_backfill_resume_equals_single_pass_in_any_order(spark, small):
    events = photon_events(spark, small)
    weeks = staged_weeks(events)
    full = _fresh(spark)
    full.write_weeks(week_counts(events, None), weeks)
    expected = _rows(full.positive_totals())

    stopped = _fresh(spark)
    backfill(spark, stopped, events, weeks[:3], weeks_at_once=2)
    backfill(spark, stopped, events, list(reversed(weeks)))
    assert _rows(stopped.positive_totals()) == expected
    assert stopped.recorded_weeks() == set(weeks)


def test_uncommitted_version_is_invisible_and_nothing_is_deleted(spark, small):
    store = _fresh(spark)
    events = photon_events(spark, small)
    store.write_week(866, week_counts(events, 866))
    committed = _rows(store.counts())
    store._write_version(week_counts(events, 866).withColumn("n", F.col("n") * 100).withColumn("week_id", F.lit(866)))
    assert _rows(store.counts()) == committed
    reopened = CountStore.under(spark, store.root.rsplit("/", 1)[0], Grid(), EnergyAxis())
    assert _rows(reopened.counts()) == committed
    versions = spark.read.parquet(store.counts_path).select("version").distinct().count()
    assert versions == 2


def test_other_parameters_are_refused(spark):
    base = tempfile.mkdtemp(prefix="skygrid-store-test-")
    root = f"{base}/store"
    CountStore(spark, root, Grid(0), EnergyAxis()).open()
    with pytest.raises(StoreMismatch):
        CountStore(spark, root, Grid(1), EnergyAxis()).open()


def test_history_import_once_and_replace(spark, small):
    store = _fresh(spark)
    assert store.import_history(count_store(spark, small))
    assert not store.import_history(count_store(spark, small))
    events = photon_events(spark, small)
    store.replace_all(865, week_counts(events, 865))
    assert store.recorded_weeks() == {865}


def test_counts_store_csv_forms(spark):
    base = tempfile.mkdtemp(prefix="skygrid-csv-test-")
    missing = read_counts_store_csv(spark, f"{base}/nothing", EnergyAxis())
    assert missing.count() == 0
    path = f"{base}/store"
    os.makedirs(path)
    line = ["10.0", "-0.0", "3.0", "", "16777216.0"] + ["0.0"] * 37
    with open(f"{path}/part.csv", "w") as f:
        f.write(",".join(line) + "\n")
    r = read_counts_store_csv(spark, path, EnergyAxis()).collect()[0]
    assert (r.ra, r.dec, r.n_00, r.n_01, r.n_02) == (10.0, 0.0, 3, None, 16777216)
    assert str(r.dec) == "0.0"
    # A deliberately malformed store line, made up for the test.
    with open(f"{path}/part.csv", "w") as f:
        f.write("not,a,number\n")
    with pytest.raises(Exception):
        read_counts_store_csv(spark, path, EnergyAxis()).collect()


def test_week_added_in_two_halves_equals_whole(spark, small):
    from skygrid.operators import history as hist
    from skygrid.operators import spectra as sp

    events = photon_events(spark, small).where(F.col("week_id") == 865)
    history = hist.history_long(count_store(spark, small), EnergyAxis())
    whole = sp.cell_counts_long(events, Grid(), EnergyAxis(), keep_empty_cells=True)
    halves = [
        sp.cell_counts_long(events.where(F.col("event_id") % 2 == r), Grid(), EnergyAxis(), keep_empty_cells=True)
        for r in (0, 1)
    ]
    one = hist.positive_bins(hist.merge_long(history, whole))
    two = hist.positive_bins(hist.merge_long(hist.merge_long(history, halves[0]), halves[1]))
    assert _rows(one) == _rows(two)


def test_running_total_takes_week_after_week(spark, small):
    for grid in (Grid(), Grid(1)):
        store = CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), grid, EnergyAxis())
        events = photon_events(spark, small)
        folders = [add_week_to_store(store, events, week) for week in (865, 866, 866)]
        two = CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), grid, EnergyAxis())
        two.write_weeks(week_counts(events.where(F.col("week_id").isin(865, 866)), None, grid), [865, 866])
        assert _rows(store.positive_totals()) == _rows(two.positive_totals())
        total = sum(r[3] for r in _rows(store.positive_totals()))
        assert len(set(folders)) == 3
        for folder in folders[1:]:
            path = f"{folder}/{export_name('cumulative_counts', grid, EnergyAxis(), 866)}"
            wide = read_wide_csv(spark, path, EnergyAxis())
            counts = [sum(r[2:]) for r in wide.collect()]
            assert sum(counts) == total


def test_damaged_commit_file_fails(spark, small):
    store = _fresh(spark)
    events = photon_events(spark, small)
    store.write_week(867, week_counts(events, 867))
    # A commit file cut off mid-write, made up for the test.
    with open(f"{store.ledger_path}/99999999999999999999-cut.json", "w") as f:
        f.write('[{"week_id": 868, "version": "x", "ki')
    reopened = CountStore.under(spark, store.root.rsplit("/", 1)[0], Grid(), EnergyAxis())
    with pytest.raises(StoreDamaged):
        reopened.recorded_weeks()
