"""Rates and excesses per sky cell and week, to find sources that flare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import in_range_bin
from skygrid.functions.shipping import ship_by_value
from skygrid.operators import events as ev
from skygrid.operators.events import MISSION_EPOCH_S, MISSION_EPOCH_WEEK, WEEK_S
from skygrid.operators.spectra import CELL, with_cell
from skygrid.params import EnergyAxis, Grid
from skygrid.sources.tables import PHOTON_RUNS, load, photon_events

GRID, AXIS = Grid(0, "nearest"), EnergyAxis()
# An interval more must raise the log likelihood by over this much.
INTERVAL_COST = 4.0

_PHOTONS = """
photons AS (SELECT *, CAST(round_even(ra_deg::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE, 0) AS BIGINT) AS dec_ix
            FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn FROM photon_events)
            WHERE rn = 1 AND coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)
              AND floor(energy_mev::DOUBLE / 10000) BETWEEN 0 AND 39)"""


def _photons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photon once, from its latest copy, with its cell; only energies on the axis."""
    rows = photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE)
    return with_cell(ev.valid_latest(rows).where(in_range_bin("energy_mev", AXIS).isNotNull()), GRID)


def cell_week_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photon excess of each cell and week over the cell's mean weekly count.

    Weeks in which a cell has no photon count as zero in its mean."""
    counts = _photons(spark, tables_dir).groupBy(*CELL, "week_id").agg(F.count(F.lit(1)).alias("n"))
    weeks = counts.agg(F.countDistinct("week_id") + F.max(F.col("week_id").isNull().cast("int")))
    means = counts.groupBy(*CELL).agg(F.sum("n").alias("total")).crossJoin(F.broadcast(weeks.toDF("weeks")))
    mean, excess = F.col("total") / F.col("weeks"), F.col("n") - F.col("total") / F.col("weeks")
    return counts.join(means, CELL).select(
        *CELL, "week_id", "n", mean.alias("mean_n"), excess.alias("excess"), (excess / F.sqrt(mean)).alias("significance")
    )


CELL_WEEK_SIGNIFICANCE_SQL = f"""
WITH {_PHOTONS},
counts AS (SELECT ra_ix, dec_ix, week_id, count(*) AS n FROM photons GROUP BY ALL),
means AS (SELECT ra_ix, dec_ix, sum(n)::DOUBLE / (SELECT count(*) FROM (SELECT DISTINCT week_id FROM photons)) AS mean_n FROM counts GROUP BY ALL)
SELECT ra_ix, dec_ix, week_id, n, mean_n, n - mean_n AS excess, (n - mean_n) / sqrt(mean_n) AS significance
FROM counts JOIN means USING (ra_ix, dec_ix)
"""


def _run_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, run_week, live_s`` of the runs with a usable live time."""
    week = (F.floor((F.col("start_s") - MISSION_EPOCH_S) / WEEK_S) + MISSION_EPOCH_WEEK).cast("int")
    finite = F.abs("start_s") < float("inf")
    runs = load(spark, tables_dir, PHOTON_RUNS).where(finite & (F.col("live_s") > 0) & (F.col("live_s") < float("inf")))
    return runs.select("run_id", week.alias("run_week"), "live_s")


def _run_week_counts(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """Photons per cell and week of their run; photons shrink to one row per run and cell
    before they meet the runs."""
    counts = _photons(spark, tables_dir).groupBy("run_id", *CELL).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(runs.select("run_id", "run_week"), "run_id").groupBy("run_week", *CELL).agg(F.sum("n").alias("n"))


def cell_exposure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons per hour of live time, by cell and by the week in which their run began.

    Runs without a usable live time, and their photons, are left out."""
    runs = _run_weeks(spark, tables_dir)
    live = runs.groupBy("run_week").agg(F.sum("live_s").alias("live_s"))
    counts = _run_week_counts(spark, tables_dir, runs)
    return counts.join(live, "run_week").select("run_week", *CELL, "n", "live_s", (3600 * F.col("n") / F.col("live_s")).alias("rate_per_hour"))


CELL_EXPOSURE_RATES_SQL = f"""
WITH {_PHOTONS},
runs AS (SELECT run_id, CAST(floor((start_s - {MISSION_EPOCH_S}) / {WEEK_S}) + {MISSION_EPOCH_WEEK} AS INTEGER) AS run_week, live_s
         FROM photon_runs WHERE isfinite(start_s) AND isfinite(live_s) AND live_s > 0),
live AS (SELECT run_week, sum(live_s) AS live_s FROM runs GROUP BY 1)
SELECT run_week, ra_ix, dec_ix, count(*) AS n, any_value(live.live_s) AS live_s, 3600.0 * count(*) / any_value(live.live_s) AS rate_per_hour
FROM photons JOIN runs USING (run_id) JOIN live USING (run_week) GROUP BY 1, 2, 3
"""


def steady_intervals(counts: np.ndarray, live: np.ndarray, cost: float = INTERVAL_COST) -> np.ndarray:
    """Where each light curve's intervals of steady rate begin, as booleans per week.

    ``counts`` has a row for each curve and a column for each week, ``live`` the weeks' live
    times.  The best split maximises the sum of n ln(n / live) - cost over its intervals; among
    equals it has fewer intervals, then longer first ones.  The best split from each week on is
    built from those of later weeks, for all curves at once."""
    curves, weeks = counts.shape
    n, t = np.pad(counts.cumsum(1), ((0, 0), (1, 0))), np.append(0, live.cumsum())
    best, size = np.zeros((curves, weeks + 1)), np.zeros((curves, weeks + 1), int)
    end = np.zeros((curves, weeks), int)
    for first in reversed(range(weeks)):
        best[:, first] = -np.inf
        for after in range(first + 1, weeks + 1):
            inside = n[:, after] - n[:, first]
            value = inside * np.log(np.maximum(inside, 1) / (t[after] - t[first])) - cost + best[:, after]
            slack = 1e-9 * (1 + np.abs(value))
            equal = np.abs(value - best[:, first]) <= slack
            take = (value > best[:, first] + slack) | (equal & (size[:, after] + 1 <= size[:, first]))
            best[take, first], size[take, first], end[take, first] = value[take], size[take, after] + 1, after
    begins, at = np.zeros((curves, weeks), bool), np.zeros(curves, int)
    while (open_ := np.flatnonzero(at < weeks)).size:
        begins[open_, at[open_]] = True
        at[open_] = end[open_, at[open_]]
    return begins


def flare_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's light curve as intervals of steady photon rate.

    Weeks are those in which a run with a usable live time began; a cell's weeks without
    photons count as zero.  Only one row per week passes through the driver."""
    ship_by_value()
    runs = _run_weeks(spark, tables_dir)
    live = runs.groupBy("run_week").agg(F.sum("live_s").alias("live_s")).orderBy("run_week").toPandas()
    weeks, seconds = live["run_week"].to_numpy(), live["live_s"].to_numpy(float)

    def split(batches):
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(weeks)))
            lists = batch.column("weeks")
            row, entry = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy())), lists.flatten()
            counts[row, np.searchsorted(weeks, entry.field("run_week").to_numpy())] = entry.field("n").to_numpy()
            row, first = np.nonzero(steady_intervals(counts, seconds))
            after = np.where(np.append(row[1:] == row[:-1], False), np.append(first[1:], 0), len(weeks))
            n, t = np.pad(counts.cumsum(1), ((0, 0), (1, 0))), np.append(0, seconds.cumsum())
            cells = [batch.column(c).take(pa.array(row)) for c in CELL]
            found = [weeks[first].astype(np.int32), weeks[after - 1].astype(np.int32), (n[row, after] - n[row, first]).astype(np.int64), t[after] - t[first]]
            yield pa.RecordBatch.from_arrays([*cells, *map(pa.array, found)], [*CELL, "first_week", "last_week", "n", "live_s"])

    curves = _run_week_counts(spark, tables_dir, runs).groupBy(*CELL).agg(F.collect_list(F.struct("run_week", "n")).alias("weeks"))
    found = curves.mapInArrow(split, "ra_ix long, dec_ix long, first_week int, last_week int, n long, live_s double")
    return found.withColumn("rate_per_hour", 3600 * F.col("n") / F.col("live_s"))
