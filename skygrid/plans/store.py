"""Count-store jobs: weekly updates, cumulative totals, backfill, exports and checks.

The given ``count_store`` table is the older cumulative store in its wide form; jobs that
maintain a store import it once as history into a week-partitioned store
(``skygrid.sources.store``) under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.functions.columns import all_finite, is_finite, no_negative_zero
from skygrid.operators import events as ev
from skygrid.operators import history as hist
from skygrid.operators import spectra as sp
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.image import RINGS_SQL, store_pixels, write_store_image
from skygrid.plans.spectra import WEEKLY_POSITION_COUNTS_SQL
from skygrid.plans.workspace import run_dir
from skygrid.sources.csv_io import export_name, export_wide_csv, read_wide_csv
from skygrid.sources.store import CountStore
from skygrid.sources.tables import COUNT_STORE, count_store, photon_events, read_parquet_or_none, sky_markers, table_path

GRID = Grid(0, "nearest")
AXIS = EnergyAxis()
WEEK = 865

_FINITE_ALL = "coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)"
_NEAREST_CELL = "CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix"
_N = [f"n_{k:02d}" for k in range(40)]
# DuckDB: the stored rows in long form, one row per positive count.
_HISTORY_SQL = f"""
history AS (
  SELECT CAST(round_even(ra::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec::DOUBLE, 0) AS BIGINT) AS dec_ix,
         CAST(substr(b, 3) AS INTEGER) AS bin, CAST(coalesce(v, 0) AS BIGINT) AS n
  FROM (UNPIVOT (SELECT ra, dec, {", ".join(_N)} FROM count_store) ON {", ".join(_N)} INTO NAME b VALUE v))"""


def _events(spark: SparkSession, tables_dir: str, week: int | None = None) -> DataFrame:
    df = photon_events(spark, tables_dir)
    if week is not None:
        df = df.where(F.col("week_id") == week)
    return df


def week_counts(events: DataFrame, week: int | None, grid: Grid = GRID, axis: EnergyAxis = AXIS,
                dedup: bool = True) -> DataFrame:
    """Long counts of one week (or of every week, keyed by ``week_id``) with presence rows.

    With ``dedup`` each photon counts once, from its latest copy within the week."""
    df = events if week is None else events.where(F.col("week_id") == week)
    df = df.select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE)
    rows = ev.valid_latest(df, per_week=True) if dedup else df
    keys = ["week_id"] if week is None else []
    return sp.cell_counts_long(rows, grid, axis, keys=keys, keep_empty_cells=True)


def _store_with_history(spark: SparkSession, tables_dir: str, job: str) -> CountStore:
    """A new store with the older one as its history; a missing older store reads as empty."""
    store = CountStore.under(spark, run_dir(spark, job), GRID, AXIS)
    history = read_parquet_or_none(spark, table_path(tables_dir, COUNT_STORE))
    if history is not None:
        store.import_history(history)
    return store


def export_update(store: CountStore, week: int, through: list[int] | None = None) -> str:
    """The weekly and cumulative wide tables as labelled CSV, DEC then RA order, in a new
    folder for each update; returns that folder.  ``through`` has the weeks that the
    cumulative table adds up, by default all.

    The cumulative table pivots the per-week rows directly (the per-bin sums add the
    weeks), so the totals take a single aggregate."""
    grid, axis = store.grid, store.axis
    folder = f"{store.root}/exports/week{week}-{uuid.uuid4().hex[:12]}"
    # Only whole-degree grids are small enough for one file.
    single = grid.precision == 0
    counts = store.counts()
    summed = counts if through is None else counts.where(F.col("week_id").isin(through))
    for kind, long in (("weekly_counts", counts.where(F.col("week_id") == week)), ("cumulative_counts", summed)):
        wide = hist.wide_with_degrees(hist.cells(long, axis), grid, axis)
        export_wide_csv(wide, f"{folder}/{export_name(kind, grid, axis, week)}", axis, single_file=single)
    return folder


def add_week_to_store(store: CountStore, events: DataFrame, week: int) -> str:
    """Add one week of ``events`` to an existing store, on the store's own grid and energy
    axis, and export the week and the new totals; returns the folder of the exports.

    A week that the store already records is not counted again, only exported again, so a
    run that stopped halfway can be repeated."""
    store.add_week(week, week_counts(events, week, store.grid, store.axis))
    return export_update(store, week)


def weekly_count_update(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """Add one week's photon counts to the cumulative store and return the new totals.

    A new store imports the older wide store as history and takes the week; later weeks go
    into the same store with ``add_week_to_store``.  Returns the positive cumulative counts
    per (cell, bin)."""
    store = _store_with_history(spark, tables_dir, "weekly_count_update")
    add_week_to_store(store, _events(spark, tables_dir, week), week)
    return store.positive_totals()


_WEEK_PHOTONS = f"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn
                          FROM photon_events WHERE week_id = {WEEK}) WHERE rn = 1),
fresh AS (SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin, 1 AS n
          FROM latest WHERE {_FINITE_ALL})"""

WEEKLY_COUNT_UPDATE_SQL = f"""
WITH {_HISTORY_SQL},
{_WEEK_PHOTONS}
SELECT ra_ix, dec_ix, bin, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT * FROM history UNION ALL SELECT * FROM fresh WHERE bin BETWEEN 0 AND 39)
GROUP BY ra_ix, dec_ix, bin HAVING sum(n) > 0
"""


def photon_week_counts(events: DataFrame, grid: Grid = GRID, axis: EnergyAxis = AXIS) -> DataFrame:
    """Long counts by ``week_id`` with presence rows: each photon counts once in the whole
    table, in the week of its latest copy."""
    rows = ev.valid_latest(events.select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    return sp.cell_counts_long(rows, grid, axis, keys=["week_id"], keep_empty_cells=True)


def updated_sky_image(spark: SparkSession, tables_dir: str, grid: Grid = GRID, axis: EnergyAxis = AXIS) -> DataFrame:
    """Add all staged photons to the cumulative store, write the image of the new totals with
    its marker rings as PNG tiles, and return it as dense RGBA pixel rows."""
    store = CountStore.under(spark, run_dir(spark, "updated_sky_image"), grid, axis)
    store.import_history(count_store(spark, tables_dir))
    events, markers = photon_events(spark, tables_dir), sky_markers(spark, tables_dir)
    store.write_weeks(photon_week_counts(events, grid, axis), staged_weeks(events))
    write_store_image(store, markers)
    return store_pixels(store, markers)


UPDATED_SKY_IMAGE_SQL = f"""
WITH {_HISTORY_SQL},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn
                          FROM photon_events) WHERE rn = 1 AND {_FINITE_ALL}),
stored AS (SELECT * FROM history UNION ALL
           SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER), 1 FROM latest),
cells AS (SELECT ra_ix, dec_ix, least(255, coalesce(sum(n) FILTER (WHERE bin = 0), 0)) AS red,
                 least(255, coalesce(sum(n) FILTER (WHERE bin BETWEEN 1 AND 6), 0)) AS green FROM stored GROUP BY 1, 2),
px AS (SELECT *, ra_ix + 3 + dr AS px_row, dec_ix + 93 + dc AS px_col
       FROM cells, (VALUES (-1), (0)) r(dr), (VALUES (-1), (0)) c(dc)),
painted AS (SELECT px_row, px_col, arg_max(red, (dec_ix, ra_ix)) AS red, arg_max(green, (dec_ix, ra_ix)) AS green FROM px GROUP BY 1, 2),
{RINGS_SQL},
ringed AS (SELECT DISTINCT px_row, px_col, true AS ring FROM rings),
canvas AS (SELECT r AS px_row, c AS px_col FROM range(360) t(r), range(180) u(c))
SELECT CAST(px_row AS INTEGER) AS px_row, CAST(px_col AS INTEGER) AS px_col,
       CAST(CASE WHEN ring THEN 255 ELSE coalesce(red, 0) END AS INTEGER) AS red,
       CAST(CASE WHEN ring THEN 255 ELSE coalesce(green, 0) END AS INTEGER) AS green,
       CASE WHEN ring THEN 255 ELSE 0 END AS blue, 255 AS alpha
FROM canvas LEFT JOIN painted USING (px_row, px_col) LEFT JOIN ringed USING (px_row, px_col)
"""


def cumulative_counts(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """Stored history plus one week's counts (every valid row counting), per cell and bin."""
    history = hist.history_long(count_store(spark, tables_dir), AXIS)
    fresh = week_counts(_events(spark, tables_dir, week), week, dedup=False)
    return hist.positive_bins(hist.merge_long(history, fresh))


CUMULATIVE_COUNTS_SQL = f"""
WITH {_HISTORY_SQL},
fresh AS (SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin, 1 AS n
          FROM photon_events WHERE week_id = {WEEK} AND {_FINITE_ALL})
SELECT ra_ix, dec_ix, bin, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT * FROM history UNION ALL SELECT * FROM fresh WHERE bin BETWEEN 0 AND 39)
GROUP BY ra_ix, dec_ix, bin HAVING sum(n) > 0
"""


def counts_union(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """Stored wide rows appended to one week's per-position wide rows, nothing merged."""
    weekly = sp.position_counts_wide(_events(spark, tables_dir, week).select(*ev.CORE), GRID, AXIS)
    return hist.union_wide(weekly, hist.store_rows(count_store(spark, tables_dir), AXIS))


COUNTS_UNION_SQL = f"""
{WEEKLY_POSITION_COUNTS_SQL}
UNION ALL
SELECT ra::DOUBLE + 0.0 AS ra, dec::DOUBLE + 0.0 AS dec, {", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in _N)}
FROM count_store
"""


def replace_counts(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """Overwrite mode: the store afterwards holds only this week's counts."""
    store = _store_with_history(spark, tables_dir, "replace_counts")
    store.replace_all(week, week_counts(_events(spark, tables_dir, week), week))
    return store.positive_totals()


REPLACE_COUNTS_SQL = f"""
WITH {_WEEK_PHOTONS}
SELECT ra_ix, dec_ix, bin, CAST(sum(n) AS BIGINT) AS n FROM fresh WHERE bin BETWEEN 0 AND 39
GROUP BY ra_ix, dec_ix, bin
"""


def backfill(spark: SparkSession, store: CountStore, events: DataFrame, weeks: list[int], weeks_at_once: int = 26) -> list[int]:
    """Add every week of ``weeks`` the store does not yet record, in order.

    One scan of ``events`` counts ``weeks_at_once`` weeks, which are committed together
    before the next ones start; after a stop, calling this again resumes at the first
    unrecorded week.  Returns the weeks added by this call."""
    done = store.recorded_weeks()
    missing = [w for w in sorted(weeks) if w not in done]
    for i in range(0, len(missing), weeks_at_once):
        some = missing[i : i + weeks_at_once]
        store.write_weeks(week_counts(events.where(F.col("week_id").isin(some)), None, store.grid, store.axis), some)
    return missing


def staged_weeks(events: DataFrame) -> list[int]:
    """The distinct weeks present (a small list of partition values)."""
    return sorted(int(r[0]) for r in events.select("week_id").distinct().collect() if r[0] is not None)


def store_backfill_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cumulative store from the history and every staged week, resumable after a stop."""
    store = _store_with_history(spark, tables_dir, "store_backfill")
    events = photon_events(spark, tables_dir)
    backfill(spark, store, events, staged_weeks(events))
    return store.positive_totals()


STORE_BACKFILL_RESUME_SQL = f"""
WITH {_HISTORY_SQL},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_id, run_id, event_id ORDER BY ingested_at DESC) AS rn
                          FROM photon_events) WHERE rn = 1),
fresh AS (SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin, 1 AS n
          FROM latest WHERE {_FINITE_ALL})
SELECT ra_ix, dec_ix, bin, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT * FROM history UNION ALL SELECT * FROM fresh WHERE bin BETWEEN 0 AND 39)
GROUP BY ra_ix, dec_ix, bin HAVING sum(n) > 0
"""


def cumulative_export(spark: SparkSession, tables_dir: str, week: int = WEEK) -> str:
    """Write history plus one week (each photon once) as the labelled wide CSV; returns its path."""
    history = hist.history_long(count_store(spark, tables_dir), AXIS)
    fresh = week_counts(_events(spark, tables_dir, week), week)
    wide = hist.wide_with_degrees(hist.cells(hist.merge_long(history, fresh), AXIS), GRID, AXIS)
    path = f"{run_dir(spark, 'export')}/{export_name('cumulative_counts', GRID, AXIS)}"
    export_wide_csv(wide, path, AXIS)
    return path


def result_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cumulative counts as one sorted, labelled wide CSV and read it back."""
    return read_wide_csv(spark, cumulative_export(spark, tables_dir), AXIS)


RESULT_CSV_EXPORT_SQL = f"""
WITH {_HISTORY_SQL},
{_WEEK_PHOTONS},
cells AS (SELECT ra_ix, dec_ix, bin, n FROM history
          UNION ALL SELECT ra_ix, dec_ix, CASE WHEN bin BETWEEN 0 AND 39 THEN bin END, n FROM fresh)
SELECT CAST(ra_ix AS DOUBLE) AS ra, CAST(dec_ix AS DOUBLE) AS dec,
       {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE bin = {k}), 0) AS BIGINT) AS n_{k:02d}" for k in range(40))}
FROM cells GROUP BY ra_ix, dec_ix
"""


def store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cells with repeated rows, missing or non-whole counts, values at the float
    limit, -0.0 coordinates or malformed positions."""
    df = count_store(spark, tables_dir)
    names = hist.store_count_columns(df, AXIS)
    ra, dec = F.col("ra").cast("double"), F.col("dec").cast("double")
    nulls = sum((F.col(c).isNull().cast("long") for c in names), F.lit(0).cast("long"))
    non_whole = F.lit(False)
    at_limit = F.lit(False)
    for c in names:
        v = F.col(c).cast("double")
        non_whole = non_whole | F.coalesce(v.isNotNull() & (~is_finite(v) | (F.rint(v) != v) | (v < 0)), F.lit(False))
        at_limit = at_limit | F.coalesce(v >= F.lit(16_777_216.0), F.lit(False))
    neg_zero = (F.col("ra").cast("string") == "-0.0") | (F.col("dec").cast("string") == "-0.0")
    bad_pos = (
        ~all_finite(ra, dec) | (F.rint(ra) != ra) | (F.rint(dec) != dec) | (ra < 0) | (ra > 360) | (dec < -90) | (dec > 90)
    )
    per_row = df.select(
        no_negative_zero(ra).alias("ra"), no_negative_zero(dec).alias("dec"),
        nulls.alias("_nulls"), non_whole.alias("_nw"), at_limit.alias("_lim"), neg_zero.alias("_nz"),
        F.coalesce(bad_pos, F.lit(True)).alias("_bad"),
    )
    cells = per_row.groupBy("ra", "dec").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("_nulls").cast("long").alias("null_counts"),
        F.bool_or("_nw").alias("non_whole"),
        F.bool_or("_lim").alias("at_limit"),
        F.bool_or("_nz").alias("negative_zero"),
        F.bool_or("_bad").alias("bad_position"),
    )
    issue = (F.col("n_rows") > 1) | (F.col("null_counts") > 0) | F.col("non_whole") | F.col("at_limit") | F.col("negative_zero") | F.col("bad_position")
    return cells.where(issue)


STORE_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT ra::DOUBLE + 0.0 AS ra, dec::DOUBLE + 0.0 AS dec, count(*) AS n_rows,
         CAST(sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _N)}) AS BIGINT) AS null_counts,
         bool_or({" OR ".join(f"coalesce(NOT isfinite({c}) OR round_even({c}::DOUBLE, 0) <> {c}::DOUBLE OR {c} < 0, false)" for c in _N)}) AS non_whole,
         bool_or({" OR ".join(f"coalesce({c} >= 16777216, false)" for c in _N)}) AS at_limit,
         bool_or((ra = 0 AND signbit(ra)) OR (dec = 0 AND signbit(dec))) AS negative_zero,
         bool_or(coalesce(NOT (isfinite(ra) AND isfinite(dec)) OR round_even(ra::DOUBLE, 0) <> ra::DOUBLE
                 OR round_even(dec::DOUBLE, 0) <> dec::DOUBLE OR ra < 0 OR ra > 360 OR dec < -90 OR dec > 90, true)) AS bad_position
  FROM count_store GROUP BY ra::DOUBLE + 0.0, dec::DOUBLE + 0.0)
WHERE n_rows > 1 OR null_counts > 0 OR non_whole OR at_limit OR negative_zero OR bad_position
"""


def sky_order(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The first ``k`` stored cells in ascending DEC, then RA order, with their totals."""
    wide = hist.stored_cells(count_store(spark, tables_dir), AXIS)
    total = sum((F.col(c) for c in AXIS.column_names()), F.lit(0).cast("long"))
    cells = wide.select(*sp.CELL, total.alias("total"))
    order = [F.col("dec_ix").asc(), F.col("ra_ix").asc()]
    top = cells.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *sp.CELL, "total")


_STORED_CELLS_SQL = f"""
cells AS (SELECT CAST(round_even(ra::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec::DOUBLE, 0) AS BIGINT) AS dec_ix,
                 {", ".join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in _N)}
          FROM count_store GROUP BY 1, 2)"""

SKY_ORDER_SQL = f"""
WITH {_STORED_CELLS_SQL}
SELECT CAST(row_number() OVER (ORDER BY dec_ix, ra_ix) AS INTEGER) AS rank, ra_ix, dec_ix,
       CAST({" + ".join(_N)} AS BIGINT) AS total
FROM cells ORDER BY dec_ix, ra_ix LIMIT 100
"""
