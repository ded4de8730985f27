"""The weekly job from landed files to totals, against counts added up in pandas."""

import glob
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skygrid.params import EnergyAxis, Grid
from skygrid.plans import landing, weekly
from skygrid.sources.store import CountStore
from skygrid.sources.tables import fits_files, photon_events


def expected(spark, tables_dir, grid=Grid(0, "nearest"), axis=EnergyAxis()):
    """(ra_ix, dec_ix, bin) -> (new, total)."""
    staged = set(pd.read_parquet(f"{tables_dir}/photon_events.parquet", columns=["source_file"])["source_file"])
    rows = landing.fits_events_scan(spark, tables_dir).toPandas()
    rows = rows[rows["path"].str.contains("/photon/") & rows["path"].str.endswith(".fits") & ~rows["path"].isin(staged)]
    values = rows[["time_s", "ra_deg", "dec_deg", "energy_mev"]].astype("float64").to_numpy()
    values = values[np.isfinite(values).all(axis=1)]
    bins = np.floor(values[:, 3] / axis.width_mev)
    keep = (bins >= 0) & (bins < axis.n_bins)
    new = Counter(zip(*(np.rint(values[keep, i] * grid.scale).astype(int) for i in (1, 2)), bins[keep].astype(int), strict=True))
    total = Counter(new)
    if grid.precision == 0:
        for row in pd.read_parquet(f"{tables_dir}/count_store.parquet").to_dict("records"):
            for k in range(axis.n_bins):
                n = row[f"n_{k:02d}"]
                if not pd.isna(n):
                    total[round(row["ra"]), round(row["dec"]), k] += int(n)
    return {k: (new.get(k, 0), n) for k, n in total.items() if n > 0}


def found(df):
    return {(r.ra_ix, r.dec_ix, r.bin): (r.n_new, r.n_total) for r in df.collect()}


@pytest.mark.parametrize("name", ["odd", "small"])
def test_totals_exports_and_image(spark, request, name):
    tables_dir, base = request.getfixturevalue(name), tempfile.mkdtemp(prefix="skygrid-weekly-test-")
    got = weekly.weekly_run(spark, tables_dir, base)
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "int", "bigint", "bigint"]
    want = expected(spark, tables_dir)
    assert found(got) == want and any(new for new, _ in want.values())
    outputs = [f"{base}/*/exports/*", f"{base}/*/images/*"]
    before = [sorted(glob.glob(p)) for p in outputs]
    assert all(before)
    assert found(weekly.weekly_run(spark, tables_dir, base)) == want
    assert [sorted(glob.glob(p)) for p in outputs] == before


def test_late_files_and_a_stop_before_the_end(spark, odd, monkeypatch):
    base = tempfile.mkdtemp(prefix="skygrid-weekly-test-")
    files, staged = fits_files(spark, odd), photon_events(spark, odd).select("source_file")
    store = CountStore.under(spark, base)
    some = F.crc32("path") % 2 == 0
    landing.ingest(files.where(some), staged, f"{base}/staged")
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(weekly, "write_store_image", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            weekly.add_staged_batches(store, f"{base}/staged")
    landing.ingest(files, staged, f"{base}/staged")
    assert weekly.add_staged_batches(store, f"{base}/staged")
    assert {k: n for k, (n, _) in found(weekly.new_and_total(store)).items()} == {k: n for k, (n, _) in expected(spark, odd).items() if n}
    assert weekly.add_staged_batches(store, f"{base}/staged") == []


def test_another_grid_and_axis(spark, odd):
    base, grid, axis = tempfile.mkdtemp(prefix="skygrid-weekly-test-"), Grid(1, "nearest"), EnergyAxis(50_000, 200_000)
    landing.ingest(fits_files(spark, odd), photon_events(spark, odd).select("source_file"), f"{base}/staged")
    store = CountStore.under(spark, base, grid, axis)
    weekly.add_staged_batches(store, f"{base}/staged")
    assert found(weekly.new_and_total(store)) == expected(spark, odd, grid, axis)
