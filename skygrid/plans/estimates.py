"""Estimates and structure over the photon map: distinct positions, energy quantiles,
heavy cells and clusters of bright cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators import approx
from skygrid.operators import events as ev
from skygrid.operators import spectra as sp
from skygrid.operators.clusters import clusters
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.workspace import checkpoint_root
from skygrid.sources.tables import photon_events

GRID = Grid(0, "nearest")
AXIS = EnergyAxis()


def approx_distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact positions of each week's valid rows (about 1% error)."""
    rows = ev.valid(photon_events(spark, tables_dir).select("week_id", *ev.CORE))
    return approx.distinct_positions(rows, ["week_id"], rsd=0.01)


def approx_cell_energy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and approximate median and 90th percentile energy per nearest cell."""
    rows = sp.with_cell(ev.valid(photon_events(spark, tables_dir).select(*ev.CORE)), GRID)
    q = approx.cell_quantiles(rows, (0.5, 0.9), 10_000)
    return q.select(*sp.CELL, "n", F.col("_q")[0].alias("median_mev"), F.col("_q")[1].alias("p90_mev"))


def approx_heavy_cells(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Cells holding at least a thousandth of all in-range rows, with their counts."""
    per_cell = sp.cell_counts(photon_events(spark, tables_dir).select(*ev.CORE), GRID, AXIS)
    return approx.heavy_cells(per_cell, share).select(*sp.CELL, F.col("n").cast("double").alias("n_est"))


def bright_cell_clusters(spark: SparkSession, tables_dir: str, share: float = 0.0005) -> DataFrame:
    """Connected groups of bright cells (at least ``share`` of all in-range photons),
    neighbours across RA 0/360 included."""
    checkpoint_root(spark)
    photons = ev.valid_latest(photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    per_cell = sp.cell_counts(photons, GRID, AXIS)
    bright = approx.heavy_cells(per_cell, share).checkpoint(eager=True)
    return bright.join(clusters(bright), sp.CELL).select(*sp.CELL, "n", "cluster_ra", "cluster_dec", "cluster_size")


APPROX_HEAVY_CELLS_SQL = """
WITH cells AS (
  SELECT CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix, count(*) AS n
  FROM photon_events WHERE coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)
    AND floor(energy_mev::DOUBLE / 10000.0) BETWEEN 0 AND 39 GROUP BY 1, 2)
SELECT ra_ix, dec_ix, n::DOUBLE AS n_est FROM cells WHERE n >= 0.001 * (SELECT sum(n) FROM cells)
"""
