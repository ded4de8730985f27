"""The whole weekly job: from landed photon files to totals, exports and the sky image."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators.spectra import CELL, cell_counts_long
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.image import write_store_image
from skygrid.plans.landing import ingest, staged_batches, staged_rows, weeks_of_batches
from skygrid.plans.store import export_update
from skygrid.plans.workspace import checkpoint_root
from skygrid.sources.files import list_names, write_small
from skygrid.sources.store import HISTORY_WEEK, CountStore
from skygrid.sources.tables import COUNT_STORE, fits_files, photon_events, read_parquet_or_none, table_path

GRID, AXIS = Grid(0, "nearest"), EnergyAxis()
# Photons from files whose path names no week are kept in the store under this number.
NO_WEEK = 0
MARKERS = "marker_id BIGINT, ra_deg DOUBLE, dec_deg DOUBLE, radius_px INT"


def add_staged_batches(store: CountStore, staged_dir: str, markers: DataFrame | None = None) -> list[int]:
    """Bring ``store`` up to date with the photons staged under ``staged_dir``: totals, the
    exports of every week concerned, and the sky image.  Returns those weeks.

    A week that gets new files is counted again from all its staged rows, so late files are
    added and nothing counts twice.  A batch is done once a small file says so, which is
    written last: a run that stopped before it is made up for by the next one."""
    spark, notes = store.spark, f"{store.root}/batches"
    done = set(list_names(notes))
    new = [b for b in staged_batches(staged_dir) if f"{b}.json" not in done]
    if not new:
        return []
    weeks = sorted({NO_WEEK if w is None else w for w in weeks_of_batches(spark, staged_dir, new)})
    if weeks:
        rows = staged_rows(spark, staged_dir).withColumn("week_id", F.coalesce("week_id", F.lit(NO_WEEK))).where(F.col("week_id").isin(weeks))
        store.write_weeks(cell_counts_long(rows, store.grid, store.axis, keys=["week_id"], keep_empty_cells=True), weeks)
    for week in weeks:
        export_update(store, week)
    write_store_image(store, spark.createDataFrame([], MARKERS) if markers is None else markers)
    for batch in new:
        write_small(f"{notes}/{batch}.json", b"{}")
    return weeks


def new_and_total(store: CountStore) -> DataFrame:
    """``ra_ix, dec_ix, bin, n_new, n_total``: positive totals, and what came after the history."""
    later = F.when(F.col("week_id") != HISTORY_WEEK, F.col("n")).otherwise(0)
    counts = store.counts().where("bin IS NOT NULL").groupBy(*CELL, "bin")
    return counts.agg(F.sum(later).alias("n_new"), F.sum("n").alias("n_total")).where("n_total > 0")


def weekly_run(spark: SparkSession, tables_dir: str, base: str | None = None, grid: Grid = GRID, axis: EnergyAxis = AXIS) -> DataFrame:
    """Decode newly landed photon files, add their photons to the lasting totals, export the
    counts and redraw the sky image.

    Staged rows, rejected files and quarantined rows lie under ``base``/staged, the store with
    its exports and images beside them.  ``base`` is by default in the session's shared folder;
    later runs on it take up only files that have landed since."""
    base = (base or f"{checkpoint_root(spark)}/skygrid/weekly-{zlib.crc32(tables_dir.encode()):08x}").rstrip("/")
    ingest(fits_files(spark, tables_dir), photon_events(spark, tables_dir).select("source_file"), f"{base}/staged")
    store = CountStore.under(spark, base, grid, axis)
    history = read_parquet_or_none(spark, table_path(tables_dir, COUNT_STORE))
    if history is not None:
        store.import_history(history)
    add_staged_batches(store, f"{base}/staged")
    return new_and_total(store)
