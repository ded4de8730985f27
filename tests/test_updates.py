"""The lasting count store over several runs, and comparing its versions."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from skygrid.params import EnergyAxis, Grid
from skygrid.plans import updates
from skygrid.plans.store import photon_week_counts
from skygrid.sources.csv_io import export_name, read_wide_csv
from skygrid.sources.files import read_small
from skygrid.sources.store import CountStore
from skygrid.sources.tables import count_store, photon_events


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _store(spark, grid=Grid()):
    return CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), grid, EnergyAxis())


@pytest.mark.parametrize("precision", [0, 1])
def test_two_runs_and_a_stop_give_the_totals_of_one(spark, small, precision):
    events = photon_events(spark, small).where("week_id < 864")
    once, twice = _store(spark, Grid(precision)), _store(spark, Grid(precision))
    for store in (once, twice):
        store.import_history(count_store(spark, small), [861])
    assert updates.add_missing_weeks(once, events) == [860, 862, 863]
    assert updates.add_missing_weeks(twice, events.where("week_id < 862")) == [860]
    # A run that stops between the counts of week 862 and their export.
    twice.write_weeks(photon_week_counts(events, twice.grid).where("week_id = 862"), [862])
    reopened = CountStore(spark, twice.root, twice.grid, twice.axis).open()
    assert updates.add_missing_weeks(reopened, events) == [863]
    assert updates.add_missing_weeks(reopened, events) == []
    totals = _rows(updates.running_totals(once))
    assert _rows(updates.running_totals(reopened)) == totals and {r[0] for r in totals} == {860, 862, 863}
    for week in (860, 862, 863):
        folder = json.loads(read_small(f"{reopened.root}/exports/week{week}.json"))["folder"]
        wide = read_wide_csv(spark, f"{folder}/{export_name('cumulative_counts', reopened.grid, reopened.axis, week)}", reopened.axis)
        before = reopened.counts().where(F.col("week_id") <= week).where("bin IS NOT NULL").agg(F.sum("n")).first()[0]
        assert sum(sum(r[2:]) for r in wide.collect()) == before


def test_exchanged_versions_turn_the_sign(spark):
    store = _store(spark)
    schema = "ra_ix long, dec_ix long, bin int, n long"
    old = store.write_week(865, spark.createDataFrame([(1, 2, 0, 5), (1, 2, 1, 4), (3, 3, None, 0)], schema))
    new = store.write_week(865, spark.createDataFrame([(1, 2, 0, 7), (1, 2, 1, 4), (9, 9, 3, 1)], schema))
    assert _rows(updates.compare_versions(store, old, new)) == [(865, 1, 2, 0, 5, 7, 2), (865, 9, 9, 3, 0, 1, 1)]
    assert _rows(updates.compare_versions(store, new, old)) == [(865, 1, 2, 0, 7, 5, -2), (865, 9, 9, 3, 1, 0, -1)]
    later = store.write_week(866, spark.createDataFrame([(1, 2, 0, 5)], schema))
    assert _rows(updates.compare_weeks(store, (865, old), (866, later))) == [(1, 2, 1, 4, 0, -4)]
    with pytest.raises(ValueError):
        store.version_counts("never-written")
