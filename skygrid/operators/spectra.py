"""Sky-grid spectra: counts, means and energy lists per cell and energy bin.

The working form is the sparse long table ``(ra_ix, dec_ix, bin, n)``.  Counting is a hash
aggregate with partial aggregation: each task reduces its rows to at most one row per
(cell, bin) before the shuffle, so the shuffled volume is bounded by the grid size
(65,341 cells x 40 bins at precision 0) rather than by the photon count, and a bright
cell holding a large share of all photons costs no more than any other cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygrid.functions.columns import (
    cell_degrees,
    cell_index,
    float_text,
    in_range_bin,
    no_negative_zero,
    widen,
)
from skygrid.operators.events import valid
from skygrid.params import EnergyAxis, Grid

CELL = ["ra_ix", "dec_ix"]
POSITION = ["ra_deg", "dec_deg"]


def with_cell(df: DataFrame, grid: Grid, ra: str = "ra_deg", dec: str = "dec_deg") -> DataFrame:
    return df.withColumn("ra_ix", cell_index(ra, grid)).withColumn("dec_ix", cell_index(dec, grid))


def binned(df: DataFrame, grid: Grid, axis: EnergyAxis, keys: list[str] | None = None) -> DataFrame:
    """Valid photons as ``(keys..., ra_ix, dec_ix, bin)``; ``bin`` is null outside the axis,
    so cells whose photons are all out of range still exist downstream."""
    keys = keys or []
    rows = valid(df.select(*keys, "ra_deg", "dec_deg", "energy_mev"))
    return rows.select(
        *keys,
        cell_index("ra_deg", grid).alias("ra_ix"),
        cell_index("dec_deg", grid).alias("dec_ix"),
        in_range_bin("energy_mev", axis).alias("bin"),
    )


def cell_counts_long(df: DataFrame, grid: Grid, axis: EnergyAxis, keys: list[str] | None = None,
                     keep_empty_cells: bool = False) -> DataFrame:
    """Photons per ``(keys..., ra_ix, dec_ix, bin)``.

    With ``keep_empty_cells`` the out-of-range photons of a cell are kept as one row with a
    null ``bin`` (so the cell survives into stores and wide tables); otherwise only bins
    0..B-1 are returned.
    """
    keys = keys or []
    rows = binned(df, grid, axis, keys)
    if not keep_empty_cells:
        rows = rows.where(F.col("bin").isNotNull())
    return rows.groupBy(*keys, *CELL, "bin").agg(F.count(F.lit(1)).alias("n"))


def cell_counts(df: DataFrame, grid: Grid, axis: EnergyAxis, keys: list[str] | None = None) -> DataFrame:
    """In-range photons per ``(keys..., ra_ix, dec_ix)`` (all bins together)."""
    keys = keys or []
    rows = binned(df, grid, axis, keys).where(F.col("bin").isNotNull())
    return rows.groupBy(*keys, *CELL).agg(F.count(F.lit(1)).alias("n"))


def cell_bin_counts(df: DataFrame, grid: Grid, axis: EnergyAxis) -> DataFrame:
    """Photons per cell and in-range energy bin, every valid row counting."""
    return cell_counts_long(df, grid, axis).select(*CELL, "bin", "n")


def cell_mean_energy(df: DataFrame, grid: Grid) -> DataFrame:
    """Mean energy and photon count per cell, with no energy cut."""
    rows = valid(df.select("ra_deg", "dec_deg", "energy_mev"))
    return (
        with_cell(rows, grid)
        .groupBy(*CELL)
        .agg(F.avg(widen("energy_mev")).alias("mean_energy_mev"), F.count(F.lit(1)).alias("n_photons"))
    )


def exact_positions(df: DataFrame) -> DataFrame:
    """Valid rows keyed on the exact stored position as DOUBLE (-0.0 folded into 0.0)."""
    rows = valid(df.select("ra_deg", "dec_deg", "energy_mev"))
    return rows.select(
        no_negative_zero(widen("ra_deg")).alias("ra_deg"),
        no_negative_zero(widen("dec_deg")).alias("dec_deg"),
        "energy_mev",
    )


def cell_energy_lists(df: DataFrame, axis: EnergyAxis) -> DataFrame:
    """Every in-range energy per exact position and bin, ascending, repeats kept.

    ``collect_list`` merges partial lists map-side; the list of one (position, bin) is the
    output row itself, so it is as long as that row requires and no longer.
    """
    rows = exact_positions(df).select(*POSITION, in_range_bin("energy_mev", axis).alias("bin"), widen("energy_mev").alias("e"))
    return (
        rows.where(F.col("bin").isNotNull())
        .groupBy(*POSITION, "bin")
        .agg(F.sort_array(F.collect_list("e")).alias("energies"))
    )


def energy_lists_wide(df: DataFrame, axis: EnergyAxis, prefix: str = "bin_") -> DataFrame:
    """One row per exact position; per bin the ascending energies as shortest float text
    joined by ';' (an empty bin is ''); positions with only out-of-range photons are kept.

    One aggregate collects (bin, energy, text) of the in-range photons per position with a
    single shuffle; the collected array is read once for all columns.
    """
    b = in_range_bin("energy_mev", axis)
    photon = F.struct(b.alias("b"), widen("energy_mev").alias("e"), float_text(F.col("energy_mev").cast("float")).alias("t"))
    rows = exact_positions(df).select(*POSITION, F.when(b.isNotNull(), photon).alias("p"))
    # collect_list skips nulls but keeps their positions, with an empty list.
    grouped = rows.groupBy(*POSITION).agg(F.array_sort(F.collect_list("p")).alias("ps"))
    texts = grouped.select(*POSITION, _texts_by_bin("ps", axis.n_bins).alias("texts"))
    return texts.select(*POSITION, *[F.col("texts")[k].alias(name) for k, name in enumerate(axis.column_names(prefix))])


def _texts_by_bin(photons: str, n_bins: int) -> Column:
    """An array with one text per bin from ``photons``, (bin, energy, text) in order.

    All texts are written into one line, with a '|' for every step to the next bin."""
    def written(photon, i):
        before = F.get(F.col(photons), i - 1)["b"]
        steps = F.repeat(F.lit("|"), photon["b"] - F.coalesce(before, F.lit(0)))
        return F.concat(F.when(before == photon["b"], F.lit(";")).otherwise(steps), photon["t"])

    last = F.coalesce(F.get(F.col(photons), F.size(photons) - 1)["b"], F.lit(0))
    line = F.concat(F.array_join(F.transform(photons, written), ""), F.repeat(F.lit("|"), F.lit(n_bins - 1) - last))
    return F.split(line, r"\|")


def bin_counts_wide(df: DataFrame, grid: Grid, axis: EnergyAxis) -> DataFrame:
    """Photons per cell, one count column per bin, straight from the events."""
    rows = binned(df, grid, axis)
    cols = [F.count_if(F.col("bin") == k).cast("long").alias(name) for k, name in enumerate(axis.column_names())]
    return rows.groupBy(*CELL).agg(*cols)


def position_counts_wide(df: DataFrame, grid: Grid, axis: EnergyAxis) -> DataFrame:
    """Counts per exact position, then coordinates rounded to the grid without merging, so
    distinct positions in one cell stay separate rows (the weekly export table)."""
    rows = exact_positions(df).select(*POSITION, in_range_bin("energy_mev", axis).alias("bin"))
    cols = [F.count_if(F.col("bin") == k).cast("long").alias(name) for k, name in enumerate(axis.column_names())]
    per_pos = rows.groupBy(*POSITION).agg(*cols)
    return per_pos.select(
        cell_degrees(cell_index("ra_deg", grid), grid).alias("ra"),
        cell_degrees(cell_index("dec_deg", grid), grid).alias("dec"),
        *axis.column_names(),
    )


def spectrum(long: DataFrame, axis: EnergyAxis) -> DataFrame:
    """Counts per bin over the whole sky, every bin of the axis present (0 when empty).

    The axis is a generated table of B rows; the join is against an aggregate that has at
    most B rows, so both sides are bounded by the axis length.
    """
    spark = long.sparkSession
    bins = spark.range(axis.n_bins).select(F.col("id").cast("int").alias("bin"))
    per_bin = long.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.sum("n").alias("n"))
    return bins.join(per_bin, "bin", "left").select("bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def top_cells(per_cell: DataFrame, k: int, value: str = "n") -> DataFrame:
    """The k cells with the largest ``value``; ties go to smaller dec_ix, then ra_ix.

    The limit is a TakeOrderedAndProject (per-task top k, then one small merge)."""
    order = [F.col(value).desc(), F.col("dec_ix").asc(), F.col("ra_ix").asc()]
    top = per_cell.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ra_ix", "dec_ix", value)
