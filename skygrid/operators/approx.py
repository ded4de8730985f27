"""Bounded-size summaries: approximate distinct counts, quantiles and heavy cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.functions.columns import no_negative_zero, widen
from skygrid.operators.spectra import CELL


def distinct_positions(rows: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact positions per key (relative standard
    deviation ``rsd``; -0.0 counts as 0.0).  Sketches merge map-side, so the shuffle
    carries one small sketch per key and task."""
    pos = F.struct(no_negative_zero(widen("ra_deg")), no_negative_zero(widen("dec_deg")))
    return rows.groupBy(*keys).agg(F.approx_count_distinct(pos, rsd).cast("double").alias("n_positions_est"))


def cell_quantiles(rows: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate energy quantiles per cell.

    ``percentile_approx`` keeps a mergeable sketch whose rank error is at most n/accuracy,
    so the state per cell is bounded however many photons a bright cell holds."""
    q = F.percentile_approx(widen("energy_mev"), list(quantiles), accuracy)
    return rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def heavy_cells(per_cell: DataFrame, share: float) -> DataFrame:
    """Cells whose count is at least ``share`` of the total.

    The total is a scalar subquery over the per-cell counts (no cross join, no driver
    round trip).  Counts per cell are exact: the grid bounds the number of cells, and the
    partial aggregation that produced them is cheaper than any sketch of the photons."""
    total = per_cell.agg(F.sum("n").alias("N")).scalar()
    return per_cell.where(F.col("n") >= F.lit(share) * total)
