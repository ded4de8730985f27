"""The cumulative count history: wide stored rows to long cell counts, and merging weeks.

The stored wide form has one row per cell and one count column per bin, but a cell can
appear in more than one row (their counts add), counts are single precision, DEC 0 can be
stored as -0.0 and a count can be null (read as 0).  Everything is normalised into the long
form ``(ra_ix, dec_ix, bin, n BIGINT)`` where summing is exact beyond 2^24.

A null ``bin`` row with ``n = 0`` marks a cell that exists but has no in-range counts, so
such cells survive into wide exports.  Volumes here are bounded by the grid, not by the
photon count: 65,341 cells at precision 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.functions.columns import cell_degrees, no_negative_zero
from skygrid.operators.spectra import CELL
from skygrid.params import EnergyAxis, Grid


def store_count_columns(df: DataFrame, axis: EnergyAxis) -> list[str]:
    names = axis.column_names()
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"stored counts lack columns {missing[:3]}...; was the store built with another axis?")
    return names


def whole_count(c) -> F.Column:
    """A stored count as BIGINT, exact for whole float values (null stays null)."""
    return F.col(c).cast("double").try_cast("long")


def store_rows(df: DataFrame, axis: EnergyAxis) -> DataFrame:
    """Stored wide rows as ``ra, dec`` DOUBLE (-0.0 as 0.0) and BIGINT counts, unmerged."""
    return df.select(
        no_negative_zero(F.col("ra").cast("double")).alias("ra"),
        no_negative_zero(F.col("dec").cast("double")).alias("dec"),
        *[whole_count(c).alias(c) for c in store_count_columns(df, axis)],
    )


def history_long(df: DataFrame, axis: EnergyAxis, grid: Grid = Grid()) -> DataFrame:
    """Stored wide rows as long ``(ra_ix, dec_ix, bin, n)`` rows, unmerged.

    Counts other than zero become one row each; every stored row also yields one presence row
    with a null bin and ``n = 0``.
    """
    names = store_count_columns(df, axis)
    scale = float(grid.scale)
    counts = F.array(*[F.coalesce(whole_count(c), F.lit(0)) for c in names], F.lit(0).cast("long"))
    exploded = df.select(
        F.rint(F.col("ra").cast("double") * scale).try_cast("long").alias("ra_ix"),
        F.rint(F.col("dec").cast("double") * scale).try_cast("long").alias("dec_ix"),
        F.posexplode(counts).alias("bin", "n"),
    )
    last = len(names)
    return exploded.where((F.col("n") != 0) | (F.col("bin") == last)).select(
        *CELL,
        F.when(F.col("bin") < last, F.col("bin")).cast("int").alias("bin"),
        F.col("n").cast("long").alias("n"),
    )


def merge_long(*parts: DataFrame) -> DataFrame:
    """Add long count tables cell by cell and bin by bin (presence rows keep cells)."""
    allp = parts[0].select(*CELL, "bin", "n")
    for p in parts[1:]:
        allp = allp.unionByName(p.select(*CELL, "bin", "n"))
    return allp.groupBy(*CELL, "bin").agg(F.sum("n").cast("long").alias("n"))


def positive_bins(long: DataFrame) -> DataFrame:
    """Only in-range bins with a positive total."""
    return long.where(F.col("bin").isNotNull() & (F.col("n") > 0)).select(*CELL, "bin", "n")


def cells(long: DataFrame, axis: EnergyAxis, upto: int | None = None) -> DataFrame:
    """Merged cells in wide form, ``n_00 ..`` BIGINT with 0 for empty bins.

    ``upto`` keeps only the first ``upto`` bins (the image reads 18)."""
    names = axis.column_names()[: upto or axis.n_bins]
    cols = [
        F.coalesce(F.sum(F.when(F.col("bin") == k, F.col("n"))), F.lit(0)).cast("long").alias(name)
        for k, name in enumerate(names)
    ]
    return long.groupBy(*CELL).agg(*cols)


def stored_cells(df: DataFrame, axis: EnergyAxis, upto: int | None = None) -> DataFrame:
    """Stored wide rows merged per cell: one row per (ra_ix, dec_ix) with summed counts.

    A single aggregate over the stored rows (no unpivot needed): per-bin sums of the
    BIGINT counts, nulls counted as 0.
    """
    names = store_count_columns(df, axis)[: upto or axis.n_bins]
    rows = df.select(
        F.rint(F.col("ra").cast("double")).try_cast("long").alias("ra_ix"),
        F.rint(F.col("dec").cast("double")).try_cast("long").alias("dec_ix"),
        *[F.coalesce(whole_count(c), F.lit(0)).alias(c) for c in names],
    )
    return rows.groupBy(*CELL).agg(*[F.sum(c).cast("long").alias(c) for c in names])


def wide_with_degrees(wide: DataFrame, grid: Grid, axis: EnergyAxis) -> DataFrame:
    """Wide cells with ``ra, dec`` in degrees as DOUBLE, ordered columns."""
    return wide.select(
        cell_degrees("ra_ix", grid).alias("ra"),
        cell_degrees("dec_ix", grid).alias("dec"),
        *[c for c in axis.column_names() if c in wide.columns],
    )


def union_wide(week_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored wide rows appended to a week's wide rows by column name, nothing merged."""
    return week_rows.unionByName(stored)
