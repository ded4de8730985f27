"""Sources on the sky: groups of close photons, significant points and spectral slopes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import cell_index, in_range_bin, widen
from skygrid.operators import events as ev
from skygrid.operators.clusters import connected
from skygrid.operators.spectra import CELL
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.regions import ring_cells, separation, sky_photons
from skygrid.plans.workspace import saved
from skygrid.sources.tables import photon_events

GRID, AXIS = Grid(0, "nearest"), EnergyAxis()
LINK_DEG = 0.03
# Angles are compared to a trillionth of a degree.
ROUNDING_DEG = 5e-13
# A cell of the link grid is divided in so many parts each way; one photon stands for each part.
PARTS = 4
# Cells are numbered along rows of the sky; no row has so many.
ROW = 1 << 32
# Photons of a source, and of its surroundings, lie within these distances of its point.
ON_DEG, OFF_FROM_DEG, OFF_TO_DEG = 0.8, 1.6, 3.2
SIGNIFICANCE = 5.0
# Energies that a power law is fitted to.
LOWEST_MEV, HIGHEST_MEV = 100.0, 400_000.0
HALVINGS = 64


def _columns(row: Column, height: float) -> Column:
    """How many link cells a row of the sky has: none is wider than high."""
    low = row * height - 90
    nearest = F.greatest(low, -(low + height), F.lit(0.0))
    return F.greatest(F.ceil(F.cos(F.radians(nearest)) * 360 / height), F.lit(1))


def _cell(ra: Column, dec: Column, height: float) -> Column:
    """The link cell of a position, as one number."""
    row = F.floor((dec + 90) / height)
    columns = _columns(row, height)
    return row * ROW + F.least(F.floor(ra * columns / 360), columns - 1)


def _reached(places: DataFrame, radius: float, height: float) -> DataFrame:
    """``places`` (ra, dec) with a row for each ``block``, a cell of ``height``, that holds
    positions within ``radius`` that are not further south."""
    pole = F.abs("dec") + radius >= 89.99
    width = F.when(pole, 360.0).otherwise(F.degrees(F.asin(F.least(math.sin(math.radians(radius)) / F.cos(F.radians("dec")), F.lit(1.0)))) * 1.001)
    top = F.floor((F.least(F.col("dec") + radius, F.lit(90.0)) + 90) / height)
    rows = places.withColumn("width", width).withColumn("row", F.explode(F.sequence(F.floor((F.col("dec") + 90) / height), top)))
    rows = rows.withColumn("columns", _columns(F.col("row"), height))
    first, last = (F.floor((F.col("ra") + side * F.col("width")) * F.col("columns") / 360) for side in (-1, 1))
    around = last - first >= F.col("columns") - 1
    reached = F.sequence(F.when(around, F.lit(0)).otherwise(first), F.when(around, F.col("columns") - 1).otherwise(last))
    rows = rows.withColumn("col", F.explode(reached))
    return rows.select(*places.columns, (F.col("row") * ROW + F.pmod("col", "columns")).alias("block"))


def linked_cells(photons: DataFrame, parts: DataFrame, link: float, height: float) -> DataFrame:
    """``cell, label`` of the cells whose photons are linked to those of others: cells with
    equal labels hold photons that are connected.

    ``photons`` (cell, ra, dec) of one cell are always linked.  Cells are first compared by one
    photon from each of their ``parts`` (cell, ra, dec, more).  All photons of two cells are
    compared only if that finds no link, neither directly nor over other cells, so a dense
    source costs no more than its cells."""
    def near(radius: float) -> Column:
        return separation(F.col("ra"), F.col("dec"), F.col("other_ra"), F.col("other_dec")) < radius

    # Other photons of two parts may be closer than the two that stand for them, by a diagonal each.
    radius, block = link + 3 * height / PARTS, 3 * link
    places = parts.select("cell", "ra", "dec", "more")
    others = places.select(*[F.col(c).alias(f"other_{c}") for c in places.columns], _cell(F.col("ra"), F.col("dec"), block).alias("block"))
    pairs = _reached(places, radius, block).join(others, "block").where((F.col("cell") != F.col("other_cell")) & F.col("other_dec").between(F.col("dec"), F.col("dec") + radius))
    pairs = pairs.withColumn("linked", near(link - ROUNDING_DEG)).where(F.col("linked") | ((F.col("more") | F.col("other_more")) & near(radius)))
    pairs = saved(pairs.select(F.least("cell", "other_cell").alias("src"), F.greatest("cell", "other_cell").alias("dst"), "linked").distinct(), "cell-pairs")
    labels = connected(pairs.where("linked").select("src", "dst"))

    apart = pairs.where("not linked").select(F.col("src").alias("cell"), F.col("dst").alias("other_cell"))
    spots = photons.select("cell", "ra", "dec").distinct()
    for end in ("", "other_"):
        apart = apart.join(labels.select(F.col("node").alias(f"{end}cell"), F.col("root").alias(f"{end}root")), f"{end}cell", "left")
        apart = apart.withColumn(f"{end}label", F.coalesce(f"{end}root", f"{end}cell"))
    apart = apart.where("label != other_label")
    for end in ("", "other_"):
        apart = apart.join(spots.select(*[F.col(c).alias(f"{end}{c}") for c in spots.columns]), f"{end}cell")
    found = saved(apart.where(near(link - ROUNDING_DEG)).select(F.col("label").alias("src"), F.col("other_label").alias("dst")).distinct(), "further-links")
    joined = connected(found).select(F.col("node").alias("label"), F.col("root").alias("joined"))
    # A cell without links so far is its own label.
    labels = labels.select(F.col("node").alias("cell"), F.col("root").alias("label")).join(joined, "label", "full")
    return labels.select(F.coalesce("cell", "label").alias("cell"), F.coalesce("joined", "label").alias("label"))


def close_groups(photons: DataFrame, link: float = LINK_DEG) -> DataFrame:
    """Groups of at least two ``photons`` (run_id, event_id, ra_deg, dec_deg, energy_mev) that
    are connected by links shorter than ``link`` degrees.

    Per group: the names of its first photon, its size ``n``, and position and energy of its
    most energetic photon (the first of equals)."""
    height = 0.7 * link
    ra, dec = F.pmod(widen("ra_deg"), F.lit(360.0)).alias("ra"), widen("dec_deg").alias("dec")
    rows = saved(photons.select(*ev.PHOTON_KEY, *ev.CORE), "photons").select("*", ra, dec)
    rows = rows.withColumn("cell", _cell(F.col("ra"), F.col("dec"), height))
    name, place = F.struct(*ev.PHOTON_KEY), F.struct("ra", "dec")
    strongest = F.struct((-F.col("energy_mev")).alias("e"), *ev.PHOTON_KEY, F.struct(*ev.CORE).alias("values"))
    # Each part of a cell is one row before groups are put together, however many photons it holds.
    part = [F.floor(F.col("ra") * _columns(F.floor((F.col("dec") + 90) / height), height) * PARTS / 360).alias("x"), F.floor((F.col("dec") + 90) * PARTS / height).alias("y")]
    parts = rows.groupBy("cell", *part).agg(F.count(F.lit(1)).alias("n"), F.min(name).alias("first"), F.min(strongest).alias("top"), F.min(place).alias("place"), F.max(place).alias("last"))
    parts = saved(parts.select("cell", "n", "first", "top", "place.*", (F.col("place") != F.col("last")).alias("more")), "cell-parts")
    groups = parts.join(linked_cells(rows, parts, link, height), "cell", "left").groupBy(F.coalesce("label", "cell").alias("label"))
    groups = groups.agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.min("top").alias("top")).where("n > 1")
    return groups.select("first.*", "n", "top.values.*")


def photon_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photons that lie close together on the sky, wherever grid lines run.

    Takes each photon's latest copy if it is valid, on the sky and on the energy axis."""
    events = photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE)
    photons = ev.valid_latest(events).where(in_range_bin("energy_mev", AXIS).isNotNull() & F.col("dec_deg").between(-90, 90))
    return close_groups(photons.select(*ev.PHOTON_KEY, *ev.CORE))


def significant_points(photons: DataFrame, least: float = SIGNIFICANCE) -> DataFrame:
    """``ra_ix, dec_ix, n_on, n_off, background, significance`` of the whole-degree points where
    ``photons`` (ra, dec) stand out from their surroundings most.

    Every photon finds the points around it by itself, so only sums per point are shuffled.
    The significance is that of Li and Ma for a source on a background of known area.  A point
    is left out if a stronger one lies within the inner edge of its surroundings."""
    on_sky = (F.abs("cell_dec") < 90) | (F.col("cell_ra") == 0)
    away = separation(F.col("ra"), F.col("dec"), F.col("cell_ra"), F.col("cell_dec"))
    rows = ring_cells(photons.select(F.pmod("ra", F.lit(360.0)).alias("ra"), "dec", F.lit(OFF_TO_DEG).alias("radius"))).where(on_sky).withColumn("away", away)
    rows = rows.where((F.col("away") < ON_DEG) | ((F.col("away") >= OFF_FROM_DEG) & (F.col("away") < OFF_TO_DEG)))
    points = rows.groupBy(F.col("cell_ra").alias("ra_ix"), F.col("cell_dec").alias("dec_ix")).agg(
        F.count(F.when(F.col("away") < ON_DEG, 1)).alias("n_on"), F.count(F.when(F.col("away") >= OFF_FROM_DEG, 1)).alias("n_off"))
    on, inner, outer = (math.cos(math.radians(x)) for x in (ON_DEG, OFF_FROM_DEG, OFF_TO_DEG))
    area, total = (1 - on) / (inner - outer), F.col("n_on") + F.col("n_off")

    def term(n: str, share: float) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(share * F.col(n) / total)).otherwise(0.0)

    both = term("n_on", (1 + area) / area) + term("n_off", 1 + area)
    points = points.withColumn("background", area * F.col("n_off")).withColumn("significance", F.sqrt(2 * F.greatest(both, F.lit(0.0))))
    found = points.where((F.col("n_on") > F.col("background")) & (F.col("significance") >= least)).checkpoint(eager=True)

    order = [(-F.col("significance")).alias("s"), "dec_ix", "ra_ix"]
    rings = ring_cells(found.select(F.col("ra_ix").cast("double").alias("ra"), F.col("dec_ix").cast("double").alias("dec"), F.lit(OFF_FROM_DEG).alias("radius"), F.struct(*order).alias("stronger")))
    rings = rings.where(on_sky & (away < OFF_FROM_DEG)).select(F.col("cell_ra").alias("ra_ix"), F.col("cell_dec").alias("dec_ix"), "stronger")
    strongest = rings.groupBy(*CELL).agg(F.min("stronger").alias("stronger"))
    return found.join(strongest, CELL).where(F.col("stronger") == F.struct(*order)).select(*CELL, "n_on", "n_off", "background", "significance")


def source_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point sources: each reported once, at the whole-degree point where it is strongest."""
    return significant_points(sky_photons(photon_events(spark, tables_dir)))


def power_laws(photons: DataFrame, lowest: float = LOWEST_MEV, highest: float = HIGHEST_MEV) -> DataFrame:
    """``ra_ix, dec_ix, n, slope, slope_error``: the power law E^-slope between two energies that
    makes the energies of each cell's ``photons`` (ra_ix, dec_ix, energy_mev) most likely.

    ln E then falls exponentially over a bounded range, so the mean of ln E decides the slope.
    It is found by halving an interval.  Cells whose energies all equal the lowest have none."""
    span = math.log(highest / lowest)
    cells = photons.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.avg(F.log(widen("energy_mev") / lowest) / span).alias("mean"))

    def mean(y: Column) -> Column:
        """Mean of x in 0-1 under a density of exp(-xy); the series avoids a difference of large numbers."""
        return F.when(y < 0.05, 0.5 - y / 12 + F.pow(y, 3) / 720 - F.pow(y, 5) / 30240).otherwise(1 / y - 1 / F.expm1(y))

    # A rising density is a falling one seen from the other end.
    folded = F.least(F.col("mean"), 1 - F.col("mean"))
    start = F.struct(F.lit(0.0).alias("low"), (1 / folded).alias("high"))

    def halve(at: Column, _: Column) -> Column:
        middle = (at["low"] + at["high"]) / 2
        above = mean(middle) > folded
        return F.struct(F.when(above, middle).otherwise(at["low"]).alias("low"), F.when(above, at["high"]).otherwise(middle).alias("high"))

    rate = F.when(F.col("mean") > 0, F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda at: at["low"]))
    y = F.col("rate")
    spread = F.when(y < 0.05, 1 / 12 - y * y / 240 + F.pow(y, 4) / 6048).otherwise(1 / (y * y) - 1 / (4 * F.pow(F.sinh(y / 2), 2)))
    slope = 1 + F.when(F.col("mean") > 0.5, -y).otherwise(y) / span
    return cells.withColumn("rate", rate).select(*CELL, "n", slope.alias("slope"), (1 / (span * F.sqrt(F.col("n") * spread))).alias("slope_error"))


def cell_spectral_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard and soft spectra: the slope of a power law in each one-degree cell.

    Takes each photon's latest copy if it is valid and its energy within the fitted range."""
    events = photon_events(spark, tables_dir).select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE)
    photons = ev.valid_latest(events).where((F.col("energy_mev") >= LOWEST_MEV) & (F.col("energy_mev") < HIGHEST_MEV))
    return power_laws(photons.select(cell_index("ra_deg", GRID).alias("ra_ix"), cell_index("dec_deg", GRID).alias("dec_ix"), "energy_mev"))
