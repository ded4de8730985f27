"""Colour bands over merged cells: band sums, band maxima and channel values.

Inputs are merged wide cells ``(ra_ix, dec_ix, n_00, ...)``.  Band maxima are one global
aggregate; channels that need them read it as a scalar subquery, so no cross join and no
round trip through the driver is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygrid.operators.spectra import CELL
from skygrid.params import Bands, EnergyAxis

CHANNELS = ("red", "green", "blue")


def band_sum(bins: tuple[int, int] | None, axis: EnergyAxis) -> Column:
    """Sum of the bins ``lo..hi`` (inclusive) as BIGINT; an empty band sums to 0."""
    if bins is None:
        return F.lit(0).cast("long")
    names = axis.column_names()
    lo, hi = bins
    total = F.lit(0).cast("long")
    for c in names[lo : hi + 1]:
        total = total + F.coalesce(F.col(c), F.lit(0)).cast("long")
    return total


def cell_totals(wide: DataFrame, axis: EnergyAxis, n_bins: int = 18) -> DataFrame:
    """Total per cell over the first ``n_bins`` bins."""
    return wide.select(*CELL, band_sum((0, n_bins - 1), axis).alias("total"))


def band_sums(wide: DataFrame, axis: EnergyAxis, bands: Bands = Bands.equal(18)) -> DataFrame:
    return wide.select(*CELL, *[band_sum(getattr(bands, ch), axis).alias(ch) for ch in CHANNELS])


def band_maxima(sums: DataFrame) -> DataFrame:
    """Largest sum of each band (0 when there are no cells) and the number of cells."""
    return sums.agg(
        *[F.coalesce(F.max(ch), F.lit(0)).cast("long").alias(f"{ch}_max") for ch in CHANNELS],
        F.count(F.lit(1)).cast("long").alias("n_cells"),
    )


def rgb_channels(wide: DataFrame, axis: EnergyAxis, bands: Bands = Bands.image(), gain: int = 1) -> DataFrame:
    """Each channel is ``min(255, band sum * gain)``; alpha is opaque."""
    return wide.select(
        *CELL,
        *[F.least(F.lit(255), band_sum(getattr(bands, ch), axis) * F.lit(gain)).cast("int").alias(ch) for ch in CHANNELS],
        F.lit(255).alias("alpha"),
    )


def rgb_normalize(sums: DataFrame) -> DataFrame:
    """Each channel is ``floor(255 * band / band maximum)`` in exact integer arithmetic; a
    maximum of 0 gives 0.  The maxima come from one scalar subquery."""
    mx = band_maxima(sums).select(F.struct(*[f"{ch}_max" for ch in CHANNELS])).scalar()
    out = sums.withColumn("_mx", mx)
    chans = []
    for ch in CHANNELS:
        m = F.col(f"_mx.{ch}_max")
        scaled = F.expr(f"(255 * {ch}) div nullif(_mx.{ch}_max, 0)")
        chans.append(F.when(m > 0, scaled).otherwise(F.lit(0)).cast("int").alias(ch))
    return out.select(*CELL, *chans)
