"""Keeping one count store up to date: running totals and re-processed weeks."""

from __future__ import annotations

import json
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.functions.columns import all_finite, in_range_bin
from skygrid.operators import events as ev
from skygrid.operators.spectra import CELL
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.store import export_update, photon_week_counts, staged_weeks
from skygrid.plans.workspace import checkpoint_root, run_dir
from skygrid.sources.files import list_names, write_small
from skygrid.sources.store import HISTORY_WEEK, CountStore
from skygrid.sources.tables import count_store, photon_events, reprocessed_events, store_weeks

GRID, AXIS = Grid(0, "nearest"), EnergyAxis()
WEEKS_AT_ONCE = 26
EXPORTS_AT_ONCE = 4

_PHOTONS_SQL = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY {stamp} DESC) AS rn FROM {table}) WHERE rn = 1"""
_COUNTS_SQL = """
SELECT week_id, CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix,
       CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin, count(*) AS n
FROM ({photons}) WHERE coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)
  AND floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39 GROUP BY ALL"""
_STAGED = _PHOTONS_SQL.format(table="photon_events", stamp="ingested_at")
_REPROCESSED = _PHOTONS_SQL.format(table="reprocessed_events", stamp="processed_at")


def held_weeks(entries: DataFrame, grid: Grid, axis: EnergyAxis) -> list[int]:
    """Weeks that the older store of this grid and energy axis holds (a short list)."""
    same = (F.col("grid_precision") == grid.precision) & (F.col("bin_width_mev") == axis.width_mev) & (F.col("max_energy_mev") == axis.max_mev)
    return sorted(r[0] for r in entries.where(same).select("week_id").distinct().collect())


def add_missing_weeks(store: CountStore, events: DataFrame, weeks_at_once: int = WEEKS_AT_ONCE) -> list[int]:
    """Add every staged week that ``store`` does not hold, in order, and export the week and
    the totals after it; returns the added weeks.

    One scan counts ``weeks_at_once`` weeks.  Their counts and their entries in the store are
    one commit, so a run that stopped can be repeated: weeks already there are skipped, and
    exports that the stop prevented are made up for."""
    done = store.recorded_weeks(refresh=True)
    missing = [w for w in staged_weeks(events) if w not in done]
    export_missing(store)
    counts = photon_week_counts(events, store.grid, store.axis)
    for i in range(0, len(missing), weeks_at_once):
        some = missing[i : i + weeks_at_once]
        store.write_weeks(counts.where(F.col("week_id").isin(some)), some)
        export_missing(store)
    return missing


def export_missing(store: CountStore) -> None:
    """Export each added week, and the totals right after it, unless that was done before.

    A small file beside the exports says where a week's tables are."""
    order = list(store.current_versions())

    def export(week: int) -> None:
        folder = export_update(store, week, order[: order.index(week) + 1])
        write_small(f"{store.root}/exports/week{week}.json", json.dumps({"folder": folder}).encode())

    exported = set(list_names(f"{store.root}/exports"))
    with ThreadPoolExecutor(EXPORTS_AT_ONCE) as pool:
        list(pool.map(export, [w for w in store.added_weeks() if f"week{w}.json" not in exported]))


def running_totals(store: CountStore) -> DataFrame:
    """``week_id, ra_ix, dec_ix, bin, n_week, n_total``: each added week's counts, and the
    store's count right after that week.

    Only cells and bins that a week adds to have a row, so the table grows with the photons'
    spread, not with weeks times cells."""
    # The weeks in the order in which they came into the store; the history is the first.
    order = F.array(*map(F.lit, store.current_versions()))
    so_far = Window.partitionBy(*CELL, "bin").orderBy(F.array_position(order, F.col("week_id"))).rowsBetween(Window.unboundedPreceding, 0)
    counts = positive_bins_by_week(store.counts())
    totals = counts.withColumn("n_total", F.sum("n").over(so_far)).where(F.col("week_id") != HISTORY_WEEK)
    return totals.select("week_id", *CELL, "bin", F.col("n").alias("n_week"), "n_total")


def positive_bins_by_week(long: DataFrame) -> DataFrame:
    """In-range counts of every week, the rows of one cell and bin added (a stored cell can
    have several)."""
    counts = long.where("bin IS NOT NULL").groupBy("week_id", *CELL, "bin").agg(F.sum("n").alias("n"))
    return counts.where("n <> 0")


def running_total_updates(spark: SparkSession, tables_dir: str, base: str | None = None, grid: Grid = GRID, axis: EnergyAxis = AXIS) -> DataFrame:
    """Bring the lasting count store of ``tables_dir`` up to date and report the running total
    of each cell and bin after every added week.

    The store lies under ``base``, by default in the session's shared folder, and starts from
    the older store.  Later runs find it there and add only new weeks."""
    base = base or f"{checkpoint_root(spark)}/skygrid/lasting-{zlib.crc32(tables_dir.encode()):08x}"
    store = CountStore.under(spark, base, grid, axis)
    if HISTORY_WEEK not in store.recorded_weeks():
        store.import_history(count_store(spark, tables_dir), held_weeks(store_weeks(spark, tables_dir), grid, axis))
    add_missing_weeks(store, photon_events(spark, tables_dir))
    return running_totals(store)


RUNNING_TOTAL_UPDATES_SQL = f"""
WITH fresh AS ({_COUNTS_SQL.format(photons=_STAGED)}),
added AS (SELECT * FROM fresh WHERE week_id NOT IN (
  SELECT week_id FROM store_weeks WHERE grid_precision = 0 AND bin_width_mev = 10000 AND max_energy_mev = 400000)),
history AS (
  SELECT CAST(round_even(ra::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec::DOUBLE, 0) AS BIGINT) AS dec_ix,
         CAST(substr(b, 3) AS INTEGER) AS bin, sum(CAST(coalesce(v, 0) AS BIGINT)) AS stored
  FROM (UNPIVOT (SELECT * FROM count_store) ON COLUMNS('n_.*') INTO NAME b VALUE v) GROUP BY ALL)
SELECT week_id, ra_ix, dec_ix, bin, n AS n_week,
       CAST(coalesce(stored, 0) + sum(n) OVER (PARTITION BY ra_ix, dec_ix, bin ORDER BY week_id) AS BIGINT) AS n_total
FROM added LEFT JOIN history USING (ra_ix, dec_ix, bin)
"""


def count_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n_old, n_new, diff`` where the counts of two long tables differ."""
    count = {"n_old": F.lit(0).cast("long"), "n_new": F.lit(0).cast("long")}
    sides = [t.where("bin IS NOT NULL").select(*keys, *[(F.col("n") if c == own else zero).alias(c) for c, zero in count.items()]) for t, own in ((old, "n_old"), (new, "n_new"))]
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in count])
    return both.where("n_old <> n_new").withColumn("diff", F.col("n_new") - F.col("n_old"))


def compare_versions(store: CountStore, old: str, new: str) -> DataFrame:
    """Changes from one committed version to another, week by week."""
    return count_changes(store.version_counts(old), store.version_counts(new), ["week_id", *CELL, "bin"])


def compare_weeks(store: CountStore, old: tuple[int, str], new: tuple[int, str]) -> DataFrame:
    """Changes from one ``(week, version)`` to another, also of different weeks."""
    sides = [store.version_counts(version).where(F.col("week_id") == week) for week, version in (old, new)]
    return count_changes(*sides, [*CELL, "bin"])


def store_week_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the re-processed weeks in their staged and in their new version, and report
    each cell and bin whose counts differ."""
    store = CountStore.under(spark, run_dir(spark, "store_week_diff"), GRID, AXIS)
    fresh, staged = reprocessed_events(spark, tables_dir), photon_events(spark, tables_dir)
    weeks = staged_weeks(fresh)
    old = store.write_weeks(photon_week_counts(staged).where(F.col("week_id").isin(weeks)), weeks)
    return compare_versions(store, old, store.write_weeks(photon_week_counts(fresh), weeks))


STORE_WEEK_DIFF_SQL = f"""
WITH old AS (SELECT * FROM ({_COUNTS_SQL.format(photons=_STAGED)}) WHERE week_id IN (SELECT week_id FROM reprocessed_events)),
new AS ({_COUNTS_SQL.format(photons=_REPROCESSED)})
SELECT week_id, ra_ix, dec_ix, bin, coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new, coalesce(new.n, 0) - coalesce(old.n, 0) AS diff
FROM old FULL JOIN new USING (week_id, ra_ix, dec_ix, bin) WHERE coalesce(old.n, 0) <> coalesce(new.n, 0)
"""


def reprocessed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the re-processed weeks in the count store that holds the totals, and report
    each cell and bin's total before and after.

    All weeks change with one commit, so a run that stops leaves every week as it was; the
    replaced counts stay readable as a version."""
    store = CountStore.under(spark, run_dir(spark, "reprocessed_totals"), GRID, AXIS)
    store.import_history(count_store(spark, tables_dir))
    staged, fresh = photon_events(spark, tables_dir), reprocessed_events(spark, tables_dir)
    store.write_weeks(photon_week_counts(staged), staged_weeks(staged))
    before = store.counts()
    store.write_weeks(photon_week_counts(fresh), staged_weeks(fresh))
    zero = F.lit(0).cast("long")
    sides = [before.select(*CELL, "bin", F.col("n").alias("n_before"), zero.alias("n_after")), store.counts().select(*CELL, "bin", zero.alias("n_before"), F.col("n").alias("n_after"))]
    totals = sides[0].union(sides[1]).where("bin IS NOT NULL").groupBy(*CELL, "bin").agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    return totals.where("n_before > 0 OR n_after > 0")


REPROCESSED_TOTALS_SQL = f"""
WITH staged AS ({_COUNTS_SQL.format(photons=_STAGED)}), fresh AS ({_COUNTS_SQL.format(photons=_REPROCESSED)}),
parts AS (
  SELECT CAST(round_even(ra::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec::DOUBLE, 0) AS BIGINT) AS dec_ix,
         CAST(substr(b, 3) AS INTEGER) AS bin, CAST(coalesce(v, 0) AS BIGINT) AS old, CAST(coalesce(v, 0) AS BIGINT) AS new
  FROM (UNPIVOT (SELECT * FROM count_store) ON COLUMNS('n_.*') INTO NAME b VALUE v)
  UNION ALL SELECT ra_ix, dec_ix, bin, n, CASE WHEN week_id IN (SELECT week_id FROM reprocessed_events) THEN 0 ELSE n END FROM staged
  UNION ALL SELECT ra_ix, dec_ix, bin, 0, n FROM fresh)
SELECT ra_ix, dec_ix, bin, CAST(sum(old) AS BIGINT) AS n_before, CAST(sum(new) AS BIGINT) AS n_after
FROM parts GROUP BY ALL HAVING sum(old) > 0 OR sum(new) > 0
"""


def bin_migration(staged: DataFrame, fresh: DataFrame, axis: EnergyAxis = AXIS) -> DataFrame:
    """``old_bin, new_bin, n``: how photons moved between energy bins in a new processing.

    A null old bin means gained, a null new bin lost.  Both versions meet in one aggregate
    by photon, which also picks each version's latest copy."""
    value = F.when(all_finite(*ev.CORE), in_range_bin("energy_mev", axis))
    kinds = [t.select(*ev.PHOTON_KEY, "week_id", "ingested_at", value.alias("bin"), F.lit(new).alias("new")) for t, new in ((staged, False), (fresh, True))]
    old_at, new_at = F.when(~F.col("new"), F.col("ingested_at")), F.when(F.col("new"), F.col("ingested_at"))
    photons = kinds[0].unionByName(kinds[1]).groupBy(*ev.PHOTON_KEY).agg(
        F.max_by("week_id", old_at).alias("week_id"), F.max_by("bin", old_at).alias("old"), F.max_by("bin", new_at).alias("new_bin"),
    )
    weeks = fresh.select("week_id").distinct().withColumn("replaced", F.lit(True))
    moved = photons.join(weeks, "week_id", "left").select(F.when(F.col("replaced"), F.col("old")).alias("old_bin"), "new_bin")
    return moved.where("old_bin IS NOT NULL OR new_bin IS NOT NULL").groupBy("old_bin", "new_bin").agg(F.count(F.lit(1)).alias("n"))


def reprocessing_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How re-processing moved photons between energy bins, lost and gained ones included."""
    return bin_migration(photon_events(spark, tables_dir), reprocessed_events(spark, tables_dir))


_BIN_SQL = """CASE WHEN isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev) AND floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39
       THEN CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) END"""
REPROCESSING_MIGRATION_SQL = f"""
WITH old AS (SELECT run_id, event_id, {_BIN_SQL} AS old_bin FROM ({_STAGED}) WHERE week_id IN (SELECT week_id FROM reprocessed_events)),
new AS (SELECT run_id, event_id, {_BIN_SQL} AS new_bin FROM ({_REPROCESSED}))
SELECT old_bin, new_bin, count(*) AS n FROM old FULL JOIN new USING (run_id, event_id)
WHERE old_bin IS NOT NULL OR new_bin IS NOT NULL GROUP BY ALL
"""
