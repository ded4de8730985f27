"""Spectra jobs over the staged photons: counts, means and energy lists per sky cell.

Counting jobs take every valid row (repeats included) unless they say "photons", in which
case each ``(run_id, event_id)`` counts once, from its most recently staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import in_range_bin
from skygrid.operators import events as ev
from skygrid.operators import spectra as sp
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.workspace import run_dir
from skygrid.sources.csv_io import export_name, export_wide_csv
from skygrid.sources.tables import photon_events

NEAREST = Grid(0, "nearest")
TRUNCATE = Grid(0, "truncate")
AXIS = EnergyAxis()
COARSE_AXIS = EnergyAxis(30_000, 100_000)
WEEK = 865

_FINITE_ALL = "coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)"
_NEAREST_CELL = "CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix"
_LATEST_VALID = f"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn
                          FROM photon_events) WHERE rn = 1),
photons AS (SELECT * FROM latest WHERE {_FINITE_ALL})"""


def _core(spark: SparkSession, tables_dir: str, week: int | None = None, extra: list[str] | None = None) -> DataFrame:
    df = photon_events(spark, tables_dir)
    if week is not None:
        df = df.where(F.col("week_id") == week)
    return df.select(*(extra or []), *ev.CORE)


def cell_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per nearest one-degree cell and 10 GeV bin over the whole staged table."""
    return sp.cell_bin_counts(_core(spark, tables_dir), NEAREST, AXIS)


CELL_BIN_COUNTS_SQL = f"""
SELECT ra_ix, dec_ix, bin, count(*) AS n FROM (
  SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin
  FROM photon_events WHERE {_FINITE_ALL}) WHERE bin BETWEEN 0 AND 39
GROUP BY ra_ix, dec_ix, bin
"""


def cell_bin_counts_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per tenth-of-a-degree cell and 10 GeV bin."""
    return sp.cell_bin_counts(_core(spark, tables_dir), Grid(1, "nearest"), AXIS)


CELL_BIN_COUNTS_FINE_SQL = f"""
SELECT ra_ix, dec_ix, bin, count(*) AS n FROM (
  SELECT CAST(round_even(ra_deg::DOUBLE * 10, 0) AS BIGINT) AS ra_ix,
         CAST(round_even(dec_deg::DOUBLE * 10, 0) AS BIGINT) AS dec_ix,
         CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin
  FROM photon_events WHERE {_FINITE_ALL}) WHERE bin BETWEEN 0 AND 39
GROUP BY ra_ix, dec_ix, bin
"""


def cell_bin_counts_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per truncated one-degree cell and 10 GeV bin."""
    return sp.cell_bin_counts(_core(spark, tables_dir), TRUNCATE, AXIS)


CELL_BIN_COUNTS_TRUNCATE_SQL = f"""
SELECT ra_ix, dec_ix, bin, count(*) AS n FROM (
  SELECT CAST(trunc(ra_deg::DOUBLE) AS BIGINT) AS ra_ix, CAST(trunc(dec_deg::DOUBLE) AS BIGINT) AS dec_ix,
         CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin
  FROM photon_events WHERE {_FINITE_ALL}) WHERE bin BETWEEN 0 AND 39
GROUP BY ra_ix, dec_ix, bin
"""


def cell_bin_counts_coarse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per nearest cell on a 30 GeV axis up to 100 GeV (4 bins, the last past M)."""
    return sp.cell_bin_counts(_core(spark, tables_dir), NEAREST, COARSE_AXIS)


CELL_BIN_COUNTS_COARSE_SQL = f"""
SELECT ra_ix, dec_ix, bin, count(*) AS n FROM (
  SELECT {_NEAREST_CELL}, CAST(floor(energy_mev::DOUBLE / 30000.0) AS INTEGER) AS bin
  FROM photon_events WHERE {_FINITE_ALL}) WHERE bin BETWEEN 0 AND 3
GROUP BY ra_ix, dec_ix, bin
"""


def cell_mean_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean energy per truncated one-degree cell, every valid row, no energy cut."""
    return sp.cell_mean_energy(_core(spark, tables_dir), TRUNCATE)


CELL_MEAN_ENERGY_SQL = f"""
SELECT CAST(trunc(ra_deg::DOUBLE) AS BIGINT) AS ra_ix, CAST(trunc(dec_deg::DOUBLE) AS BIGINT) AS dec_ix,
       avg(energy_mev::DOUBLE) AS mean_energy_mev, count(*) AS n_photons
FROM photon_events WHERE {_FINITE_ALL} GROUP BY 1, 2
"""


def weekly_mean_energy(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """Mean energy per truncated cell for one week, reported in DEC then RA order."""
    out = sp.cell_mean_energy(_core(spark, tables_dir, week), TRUNCATE)
    return out.orderBy("dec_ix", "ra_ix")


WEEKLY_MEAN_ENERGY_SQL = f"""
SELECT CAST(trunc(ra_deg::DOUBLE) AS BIGINT) AS ra_ix, CAST(trunc(dec_deg::DOUBLE) AS BIGINT) AS dec_ix,
       avg(energy_mev::DOUBLE) AS mean_energy_mev, count(*) AS n_photons
FROM photon_events WHERE week_id = {WEEK} AND {_FINITE_ALL} GROUP BY 1, 2
"""


def all_sky_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photons per 10 GeV bin over all weeks, all 40 bins present."""
    photons = ev.valid_latest(photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    long = photons.select(in_range_bin("energy_mev", AXIS).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return sp.spectrum(long, AXIS)


ALL_SKY_SPECTRUM_SQL = f"""
WITH {_LATEST_VALID},
binned AS (SELECT CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin FROM photons)
SELECT CAST(r.bin AS INTEGER) AS bin, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(40) r(bin) LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON c.bin = r.bin
"""


def energy_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 energy bins with their export labels and edges, and the staged rows (every
    valid row) that fall in each."""
    spark_axis = spark.range(AXIS.n_bins).select(F.col("id").cast("int").alias("bin"))
    labelled = spark_axis.select(
        "bin",
        F.format_string("%.1f-%.1f GeV", F.col("bin") * (AXIS.width_mev / 1000.0), (F.col("bin") + 1) * (AXIS.width_mev / 1000.0)).alias("label"),
        (F.col("bin") * float(AXIS.width_mev)).alias("lo_mev"),
        ((F.col("bin") + 1) * float(AXIS.width_mev)).alias("hi_mev"),
    )
    rows = ev.valid(_core(spark, tables_dir)).select(in_range_bin("energy_mev", AXIS).alias("bin"))
    per_bin = rows.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
    # per_bin has at most one row per bin of the axis, so broadcasting it is bounded.
    return labelled.join(F.broadcast(per_bin), "bin", "left").select(
        "bin", "label", "lo_mev", "hi_mev", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


ENERGY_AXIS_SQL = f"""
SELECT CAST(r.b AS INTEGER) AS bin, printf('%.1f-%.1f GeV', r.b * 10.0, (r.b + 1) * 10.0) AS label,
       r.b * 10000.0 AS lo_mev, (r.b + 1) * 10000.0 AS hi_mev, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM range(40) r(b) LEFT JOIN (
  SELECT floor(energy_mev::DOUBLE / 10000.0) AS b, count(*) AS n FROM photon_events WHERE {_FINITE_ALL} GROUP BY 1) c ON c.b = r.b
"""


def cell_energy_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-range energy per exact position and bin, ascending, repeats kept."""
    return sp.cell_energy_lists(_core(spark, tables_dir), AXIS)


CELL_ENERGY_LISTS_SQL = f"""
SELECT ra_deg, dec_deg, bin, list_sort(list(e)) AS energies FROM (
  SELECT ra_deg::DOUBLE + 0.0 AS ra_deg, dec_deg::DOUBLE + 0.0 AS dec_deg,
         CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin, energy_mev::DOUBLE AS e
  FROM photon_events WHERE {_FINITE_ALL}) WHERE bin BETWEEN 0 AND 39
GROUP BY ra_deg, dec_deg, bin
"""


def _lists_sql(where: str) -> str:
    cols = ",\n       ".join(
        f"coalesce(string_agg(CAST(e AS VARCHAR), ';' ORDER BY e) FILTER (WHERE bin = {k}), '') AS bin_{k:02d}"
        for k in range(40)
    )
    return f"""
SELECT ra_deg, dec_deg,
       {cols}
FROM (SELECT ra_deg::DOUBLE + 0.0 AS ra_deg, dec_deg::DOUBLE + 0.0 AS dec_deg, energy_mev AS e,
             floor(energy_mev::DOUBLE / 10000.0) AS bin
      FROM photon_events WHERE {where})
GROUP BY ra_deg, dec_deg
"""


def energy_lists_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact position, one ';'-joined text column of ascending energies per bin."""
    return sp.energy_lists_wide(_core(spark, tables_dir), AXIS)


ENERGY_LISTS_WIDE_SQL = _lists_sql(_FINITE_ALL)


def weekly_energy_lists(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """One week's energy lists per exact position, exported as the labelled wide CSV."""
    folder = run_dir(spark, "energy_lists")
    sp.energy_lists_wide(_core(spark, tables_dir, week), AXIS).write.parquet(f"{folder}/lists")
    wide = spark.read.parquet(f"{folder}/lists")
    out = f"{folder}/{export_name('energy_lists', NEAREST, AXIS, week)}"
    export_wide_csv(wide.withColumnRenamed("ra_deg", "ra").withColumnRenamed("dec_deg", "dec"), out, AXIS, "bin_", single_file=False)
    return wide


WEEKLY_ENERGY_LISTS_SQL = _lists_sql(f"week_id = {WEEK} AND {_FINITE_ALL}")


def bin_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per nearest cell with one count column per bin (0 when empty)."""
    return sp.bin_counts_wide(_core(spark, tables_dir), NEAREST, AXIS)


def _wide_counts_sql(key_sql: str, group: str, where: str) -> str:
    cols = ",\n       ".join(f"count(*) FILTER (WHERE bin = {k}) AS n_{k:02d}" for k in range(40))
    return f"""
SELECT {group},
       {cols}
FROM (SELECT {key_sql}, floor(energy_mev::DOUBLE / 10000.0) AS bin FROM photon_events WHERE {where})
GROUP BY {group}
"""


BIN_COUNTS_WIDE_SQL = _wide_counts_sql(_NEAREST_CELL, "ra_ix, dec_ix", _FINITE_ALL)


def weekly_position_counts(spark: SparkSession, tables_dir: str, week: int = WEEK) -> DataFrame:
    """One week's counts per exact position, coordinates rounded afterwards, rows not
    merged; exported as the labelled weekly CSV in DEC, RA order."""
    wide = sp.position_counts_wide(_core(spark, tables_dir, week), NEAREST, AXIS)
    out = f"{run_dir(spark, 'weekly_counts')}/{export_name('weekly_counts', NEAREST, AXIS, week)}"
    export_wide_csv(wide, out, AXIS, single_file=False)
    return wide


WEEKLY_POSITION_COUNTS_SQL = f"""
SELECT CAST(CAST(round_even(ra_deg, 0) AS BIGINT) AS DOUBLE) AS ra,
       CAST(CAST(round_even(dec_deg, 0) AS BIGINT) AS DOUBLE) AS dec,
       {", ".join(f"n_{k:02d}" for k in range(40))}
FROM ({_wide_counts_sql("ra_deg::DOUBLE + 0.0 AS ra_deg, dec_deg::DOUBLE + 0.0 AS dec_deg", "ra_deg, dec_deg", f"week_id = {WEEK} AND {_FINITE_ALL}")})
"""


def brightest_cells(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty nearest one-degree cells with the most in-range photons."""
    photons = ev.valid_latest(photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    return sp.top_cells(sp.cell_counts(photons, NEAREST, AXIS), k)


BRIGHTEST_CELLS_SQL = f"""
WITH {_LATEST_VALID},
cells AS (SELECT {_NEAREST_CELL}, count(*) AS n FROM photons
          WHERE floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39 GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, dec_ix, ra_ix) AS INTEGER) AS rank, ra_ix, dec_ix, n
FROM cells ORDER BY n DESC, dec_ix, ra_ix LIMIT 20
"""


def cell_week_lightcurve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range photons per nearest cell and week."""
    photons = ev.valid_latest(photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    return sp.cell_counts(photons, NEAREST, AXIS, keys=["week_id"]).select(*sp.CELL, "week_id", "n")


CELL_WEEK_LIGHTCURVE_SQL = f"""
WITH {_LATEST_VALID}
SELECT {_NEAREST_CELL}, week_id, count(*) AS n FROM photons
WHERE floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39 GROUP BY 1, 2, 3
"""
