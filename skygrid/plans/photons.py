"""Per-photon jobs: sky cells, energy bins, projections and event hygiene.

Each job reads ``photon_events`` with only the columns it needs and keeps the table's
parallelism: mappings are narrow projections, reductions are keyed on the photon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import all_finite, cell_index, energy_bin, in_range_bin
from skygrid.operators import events as ev
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.workspace import run_dir
from skygrid.sources.tables import photon_events

AXIS = EnergyAxis()

# Shared DuckDB helper: the validity test of the core fields.
_FINITE_POS = "coalesce(isfinite(ra_deg) AND isfinite(dec_deg), false)"
_FINITE_ALL = "coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)"


def cell_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated one-degree cell of every distinct staged copy with a finite position."""
    g = Grid(0, "truncate")
    rows = ev.distinct_copies(photon_events(spark, tables_dir).select(*ev.COPY_KEY, "ra_deg", "dec_deg"))
    return rows.where(all_finite("ra_deg", "dec_deg")).select(
        *ev.COPY_KEY, cell_index("ra_deg", g).alias("ra_ix"), cell_index("dec_deg", g).alias("dec_ix")
    )


CELL_TRUNCATE_SQL = f"""
SELECT DISTINCT run_id, event_id, ingested_at,
       CAST(trunc(ra_deg::DOUBLE) AS BIGINT) AS ra_ix,
       CAST(trunc(dec_deg::DOUBLE) AS BIGINT) AS dec_ix
FROM photon_events WHERE {_FINITE_POS}
"""


def cell_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest cell at precision 0 and 1 (halves to even, no RA wrap) per distinct copy."""
    g0, g1 = Grid(0), Grid(1)
    rows = ev.distinct_copies(photon_events(spark, tables_dir).select(*ev.COPY_KEY, "ra_deg", "dec_deg"))
    return rows.where(all_finite("ra_deg", "dec_deg")).select(
        *ev.COPY_KEY,
        cell_index("ra_deg", g0).alias("ra_ix"),
        cell_index("dec_deg", g0).alias("dec_ix"),
        cell_index("ra_deg", g1).alias("ra_ix1"),
        cell_index("dec_deg", g1).alias("dec_ix1"),
    )


CELL_NEAREST_SQL = f"""
SELECT DISTINCT run_id, event_id, ingested_at,
       CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix,
       CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix,
       CAST(round_even(ra_deg::DOUBLE * 10, 0) AS BIGINT) AS ra_ix1,
       CAST(round_even(dec_deg::DOUBLE * 10, 0) AS BIGINT) AS dec_ix1
FROM photon_events WHERE {_FINITE_POS}
"""


def energy_bin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 GeV bin of every distinct copy with a finite energy, with its edges, no cut."""
    rows = ev.distinct_copies(photon_events(spark, tables_dir).select(*ev.COPY_KEY, "energy_mev"))
    b = energy_bin("energy_mev", AXIS)
    return rows.where(all_finite("energy_mev")).select(
        *ev.COPY_KEY,
        b.alias("bin"),
        (b.cast("double") * float(AXIS.width_mev)).alias("bin_lo_mev"),
        (b.cast("double") * float(AXIS.width_mev) + float(AXIS.width_mev)).alias("bin_hi_mev"),
    )


ENERGY_BIN_SQL = """
SELECT run_id, event_id, ingested_at, bin,
       bin * 10000.0 AS bin_lo_mev, bin * 10000.0 + 10000.0 AS bin_hi_mev
FROM (SELECT DISTINCT run_id, event_id, ingested_at,
             CAST(floor(energy_mev::DOUBLE / 10000.0) AS INTEGER) AS bin
      FROM photon_events WHERE coalesce(isfinite(energy_mev), false))
"""


def energy_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin of every valid distinct copy when inside the 40 output bins, else null."""
    rows = ev.distinct_copies(photon_events(spark, tables_dir).select(*ev.COPY_KEY, *ev.CORE))
    return ev.valid(rows).select(*ev.COPY_KEY, in_range_bin("energy_mev", AXIS).alias("in_range_bin"))


ENERGY_RANGE_FILTER_SQL = f"""
SELECT run_id, event_id, ingested_at,
       CASE WHEN b BETWEEN 0 AND 39 THEN CAST(b AS INTEGER) END AS in_range_bin
FROM (SELECT DISTINCT run_id, event_id, ingested_at, floor(energy_mev::DOUBLE / 10000.0) AS b
      FROM photon_events WHERE {_FINITE_ALL})
"""


def event_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week and the four core fields as DOUBLE, rows with a missing or non-finite one dropped."""
    return ev.projection(photon_events(spark, tables_dir))


EVENT_PROJECTION_SQL = """
SELECT week_id, time_s::DOUBLE AS time_s, ra_deg::DOUBLE AS ra_deg, dec_deg::DOUBLE AS dec_deg,
       energy_mev::DOUBLE AS energy_mev
FROM photon_events
WHERE coalesce(isfinite(time_s) AND isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)
"""


def event_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest staged rows, ranked in a repeatable order."""
    return ev.preview(photon_events(spark, tables_dir), 10)


EVENT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time_s, run_id, event_id, ingested_at) AS INTEGER) AS rank,
       time_s, run_id, event_id, ra_deg::DOUBLE AS ra_deg, dec_deg::DOUBLE AS dec_deg,
       energy_mev::DOUBLE AS energy_mev
FROM photon_events
ORDER BY time_s, run_id, event_id, ingested_at
LIMIT 10
"""


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photon's most recently staged copy, all columns unchanged."""
    return ev.dedup_latest(photon_events(spark, tables_dir))


EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn
  FROM photon_events) WHERE rn = 1
"""


def duplicate_photons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons staged more than once, with copies, staging times and value agreement."""
    return ev.duplicates(photon_events(spark, tables_dir))


DUPLICATE_PHOTONS_SQL = """
SELECT run_id, event_id, count(*) AS n_copies, count(DISTINCT ingested_at) AS n_ingests,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (week_id, time_s, ra_deg, dec_deg, energy_mev, zenith_deg, theta_deg,
                       event_class, conversion_type, source_file, row_in_file)) = 1 AS same_values
FROM photon_events GROUP BY run_id, event_id HAVING count(*) > 1
"""


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged copies that break a rule, with the first rule broken.

    The usable rows are written on unchanged, and the broken ones with their reason."""
    out = run_dir(spark, "quarantine")
    write_quarantine(photon_events(spark, tables_dir), out)
    return ev.distinct_broken(spark.read.parquet(f"{out}/quarantine"))


def write_quarantine(rows: DataFrame, out_dir: str) -> None:
    """Write ``rows`` in two tables: ``usable`` and, with a reason each, ``quarantine``."""
    usable, broken = ev.split_quarantine(rows)
    usable.write.parquet(f"{out_dir}/usable")
    broken.write.parquet(f"{out_dir}/quarantine")


EVENT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT DISTINCT run_id, event_id, ingested_at,
    CASE WHEN ra_deg IS NULL OR dec_deg IS NULL OR energy_mev IS NULL THEN 'null'
         WHEN NOT (isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev)) THEN 'not_finite'
         WHEN energy_mev < 0 THEN 'negative_energy'
         WHEN ra_deg < 0 OR ra_deg > 360 THEN 'ra_range'
         WHEN dec_deg < -90 OR dec_deg > 90 THEN 'dec_range' END AS reason
  FROM photon_events) WHERE reason IS NOT NULL
"""


def week_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct copies whose arrival time lies outside the week of their file."""
    return ev.week_time_mismatches(photon_events(spark, tables_dir))


WEEK_TIME_CHECK_SQL = """
SELECT * FROM (
  SELECT DISTINCT run_id, event_id, ingested_at, week_id,
         CAST(floor((time_s - 745000000.0) / 604800.0) + 860 AS INTEGER) AS time_week
  FROM photon_events) WHERE time_week <> week_id
"""


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-week staging summary."""
    pe = photon_events(spark, tables_dir).select(
        "week_id", *ev.PHOTON_KEY, "ingested_at", "source_file", "time_s", *ev.CORE
    )
    return ev.weekly_summary(pe, AXIS)


WEEKLY_SUMMARY_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_id, run_id, event_id ORDER BY ingested_at DESC) AS rn
                 FROM photon_events) WHERE rn = 1),
flags AS (
  SELECT week_id, coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false) AS ok,
         energy_mev FROM latest)
SELECT w.week_id, w.n_rows, w.n_photons, f.n_valid, f.n_in_range, w.n_files, w.first_time_s, w.last_time_s
FROM (SELECT week_id, count(*) AS n_rows, count(DISTINCT (run_id, event_id)) AS n_photons,
             count(DISTINCT source_file) AS n_files, min(time_s) AS first_time_s, max(time_s) AS last_time_s
      FROM photon_events GROUP BY week_id) w
JOIN (SELECT week_id, count(*) FILTER (WHERE ok) AS n_valid,
             count(*) FILTER (WHERE ok AND floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39) AS n_in_range
      FROM flags GROUP BY week_id) f USING (week_id)
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between the end of each staged batch's week and its staging time."""
    return ev.late_batches(photon_events(spark, tables_dir).select("source_file", "ingested_at", "week_id"))


LATE_FILES_SQL = """
SELECT source_file, ingested_at, week_id, lag_hours, lag_hours > 168 AS late, n_rows FROM (
  SELECT source_file, ingested_at, min(week_id) AS week_id, count(*) AS n_rows,
         date_diff('microsecond', TIMESTAMP '2024-06-01 00:00:00' + to_weeks(min(week_id) - 859),
                   ingested_at)::DOUBLE / 3600e6 AS lag_hours
  FROM photon_events GROUP BY source_file, ingested_at)
"""
