"""Photons around marked positions, and grids that follow the photons' density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.functions.columns import all_finite, in_range_bin, widen
from skygrid.operators import events as ev
from skygrid.operators import history as hist
from skygrid.params import EnergyAxis, Grid
from skygrid.plans.store import photon_week_counts
from skygrid.sources.tables import count_store, photon_events, sky_markers

AXIS = EnergyAxis()
DEFAULT_RADIUS = 9
# Positions on the ring itself count as inside.
MARGIN_DEG = 0.01
# Counts are spread over cells closer than this many degrees.
REACH_DEG = 3.5
# A cell of the adaptive grid with more photons is divided, down to the last level.
CELL_PHOTONS = 100
LAST_LEVEL = 16

_PHOTONS_SQL = """
photons AS (SELECT run_id, event_id, ra_deg::DOUBLE AS ra, dec_deg::DOUBLE AS dec, CAST(floor(energy_mev::DOUBLE / 10000) AS INTEGER) AS bin
            FROM (SELECT *, row_number() OVER (PARTITION BY run_id, event_id ORDER BY ingested_at DESC) AS rn FROM photon_events)
            WHERE rn = 1 AND coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false)
              AND floor(energy_mev::DOUBLE / 10000) BETWEEN 0 AND 39 AND dec_deg BETWEEN -90 AND 90)"""


def sky_photons(events: DataFrame, axis: EnergyAxis = AXIS) -> DataFrame:
    """``ra, dec, bin`` of each photon's latest copy, if it is valid and its energy on the axis."""
    rows = ev.valid_latest(events.select(*ev.PHOTON_KEY, "ingested_at", "week_id", *ev.CORE))
    rows = rows.select(widen("ra_deg").alias("ra"), widen("dec_deg").alias("dec"), in_range_bin("energy_mev", axis).alias("bin"))
    return rows.where(F.col("bin").isNotNull() & F.col("dec").between(-90, 90))


def separation(ra: Column, dec: Column, other_ra: Column, other_dec: Column) -> Column:
    """Angle between two positions on the sphere in degrees, exact also for small ones."""
    up, across = F.sin(F.radians(dec - other_dec) / 2), F.sin(F.radians(ra - other_ra) / 2)
    half = up * up + F.cos(F.radians(dec)) * F.cos(F.radians(other_dec)) * across * across
    return F.degrees(2 * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def ring_cells(rings: DataFrame) -> DataFrame:
    """``rings`` (ra, dec, radius) with a row for each one-degree cell that a ring may touch.

    Cells are named by the whole degrees below them.  A ring spans asin(sin r / cos DEC) to
    both sides in RA, and all of RA if it reaches a pole."""
    low, high = F.greatest(F.floor(F.col("dec") - F.col("radius")), F.lit(-90)), F.least(F.floor(F.col("dec") + F.col("radius")), F.lit(90))
    pole = F.abs("dec") + F.col("radius") >= 89.99
    width = F.when(~pole, F.degrees(F.asin(F.least(F.sin(F.radians("radius")) / F.cos(F.radians("dec")), F.lit(1.0)))))
    first, last = F.floor(F.col("ra") - width), F.floor(F.col("ra") + width)
    around = pole | (last - first >= 359)
    ras = F.sequence(F.when(around, F.lit(0)).otherwise(first).cast("long"), F.when(around, F.lit(359)).otherwise(last).cast("long"))
    rows = rings.withColumn("cell_dec", F.explode(F.sequence(low.cast("long"), high.cast("long"))))
    return rows.withColumn("cell_ra", F.explode(ras)).withColumn("cell_ra", F.pmod("cell_ra", F.lit(360)))


def ring_spectra(photons: DataFrame, markers: DataFrame, axis: EnergyAxis = AXIS) -> DataFrame:
    """``marker_id, bin, n``: photons (ra, dec, bin) inside each marker's ring, every bin of the
    axis present.

    Photons meet only the rings that touch their cell.  A photon counts for every ring it is
    in; a marker without a valid position, or with a radius of 0, has none."""
    radius = F.coalesce("radius_px", F.lit(DEFAULT_RADIUS))
    usable = markers.where(all_finite("ra_deg", "dec_deg") & F.col("dec_deg").between(-90, 90) & (radius > 0))
    rings = usable.select("marker_id", F.pmod("ra_deg", F.lit(360.0)).alias("ra"), F.col("dec_deg").alias("dec"), F.least(radius + MARGIN_DEG, F.lit(181.0)).alias("radius"))
    rings = ring_cells(rings).select("marker_id", "cell_ra", "cell_dec", F.col("ra").alias("ring_ra"), F.col("dec").alias("ring_dec"), "radius")
    placed = photons.withColumn("cell_ra", F.pmod(F.floor("ra"), F.lit(360))).withColumn("cell_dec", F.floor("dec"))
    inside = separation(F.col("ra"), F.col("dec"), F.col("ring_ra"), F.col("ring_dec")) < F.col("radius")
    counts = placed.join(rings, ["cell_ra", "cell_dec"]).where(inside).groupBy("marker_id", "bin").agg(F.count(F.lit(1)).alias("n"))
    every = markers.select("marker_id", F.explode(F.sequence(F.lit(0), F.lit(axis.n_bins - 1))).alias("bin"))
    return every.join(counts, ["marker_id", "bin"], "left").select("marker_id", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def marker_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy spectrum of the photons inside the ring around each marked sky position."""
    return ring_spectra(sky_photons(photon_events(spark, tables_dir)), sky_markers(spark, tables_dir))


MARKER_SPECTRA_SQL = f"""
WITH {_PHOTONS_SQL},
found AS (SELECT marker_id, bin, count(*) AS n FROM photons, sky_markers
          WHERE isfinite(ra_deg) AND dec_deg BETWEEN -90 AND 90 AND coalesce(radius_px, 9) > 0
            AND degrees(2 * asin(sqrt(least(1, sin(radians(dec - dec_deg) / 2) ** 2 + cos(radians(dec)) * cos(radians(dec_deg)) * sin(radians(ra - ra_deg) / 2) ** 2))))
              < coalesce(radius_px, 9) + {MARGIN_DEG} GROUP BY ALL)
SELECT sky_markers.marker_id, CAST(b AS INTEGER) AS bin, coalesce(n, 0) AS n
FROM sky_markers CROSS JOIN range(40) r(b) LEFT JOIN found ON found.marker_id = sky_markers.marker_id AND found.bin = b
"""


def adaptive_cells(photons: DataFrame, most: int = CELL_PHOTONS, last_level: int = LAST_LEVEL) -> DataFrame:
    """``level, ra_ix, dec_ix, n``: cells of at most ``most`` photons (ra, dec) that cover the
    sky once.

    Level 0 has eight cells of 90 by 90 degrees, and a cell with more photons gives way to its four quarters.
    Photons are counted in the smallest cells first; larger cells add up those counts."""
    size = 90 / 2**last_level
    # RA 360 is RA 0, and the northernmost cells hold DEC 90.
    ra = F.pmod(F.floor(F.col("ra") / size), F.lit(4 << last_level))
    dec = F.least(F.floor((F.col("dec") + 90) / size), F.lit((2 << last_level) - 1))
    smallest = photons.groupBy(ra.alias("ra"), dec.alias("dec")).agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(last_level))).alias("level")
    above = [F.expr(f"shiftright({c}, {last_level} - level)").alias(f"{c}_ix") for c in ("ra", "dec")]
    counts = smallest.select("*", levels).select("level", *above, "n").groupBy("level", "ra_ix", "dec_ix").agg(F.sum("n").alias("n"))
    divided = counts.where((F.col("n") > most) & (F.col("level") < last_level))
    quarter = F.array(F.lit(0), F.lit(1))
    parts = divided.withColumn("a", F.explode(quarter)).withColumn("b", F.explode(quarter)).select(
        (F.col("level") + 1).alias("level"), (F.col("ra_ix") * 2 + F.col("a")).alias("ra_ix"), (F.col("dec_ix") * 2 + F.col("b")).alias("dec_ix"))
    top = photons.sparkSession.range(8).select(F.lit(0).alias("level"), F.expr("id div 2").alias("ra_ix"), (F.col("id") % 2).alias("dec_ix"))
    found = top.union(parts).join(counts, ["level", "ra_ix", "dec_ix"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return found.where((F.col("n") <= most) | (F.col("level") == last_level)).select("level", "ra_ix", "dec_ix", "n")


def adaptive_sky_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sky cells that are small where photons are dense and large where they are sparse."""
    photons = sky_photons(photon_events(spark, tables_dir)).where(F.col("ra").between(0, 360))
    return adaptive_cells(photons)


def smoothing_shares(spark: SparkSession, reach: float = REACH_DEG) -> DataFrame:
    """``dec_ix, to_dec, step, share``: what a whole-degree cell gives to the cell ``step``
    further in RA at ``to_dec``.

    Shares fall with the distance on the sphere as exp(-d^2 / 2), are in proportion to the
    receiving cell's area, and add up to one.  They are the same at every RA, so the table has
    a bounded size."""
    near = int(reach) + 1
    rows = spark.range(-90, 91).select(F.col("id").alias("dec_ix"), F.explode(F.sequence(F.lit(-near), F.lit(near))).alias("up"))
    rows = rows.select("dec_ix", (F.col("dec_ix") + F.col("up")).alias("to_dec"), F.explode(F.sequence(F.lit(0), F.lit(359))).alias("step"))
    rows = rows.where(F.col("to_dec").between(-90, 90))
    away = separation(F.lit(0.0), F.col("dec_ix"), F.col("step"), F.col("to_dec"))
    area = F.sin(F.radians(F.least(F.col("to_dec") + 0.5, F.lit(90)))) - F.sin(F.radians(F.greatest(F.col("to_dec") - 0.5, F.lit(-90))))
    rows = rows.withColumn("d", away).where(F.col("d") < reach).withColumn("weight", area * F.exp(-F.col("d") * F.col("d") / 2))
    total = rows.groupBy("dec_ix").agg(F.sum("weight").alias("total"))
    return rows.join(total, "dec_ix").select("dec_ix", "to_dec", "step", (F.col("weight") / F.col("total")).alias("share"))


def smoothed(cells: DataFrame) -> DataFrame:
    """``ra_ix, dec_ix, red, green`` for every whole-degree cell of the sky: the band counts of
    ``cells`` shared out among their neighbours, across RA 0/360 and the poles."""
    spark = cells.sparkSession
    given = cells.join(smoothing_shares(spark), "dec_ix").select(
        F.pmod(F.col("ra_ix") + F.col("step"), F.lit(360)).alias("ra_ix"), F.col("to_dec").alias("dec_ix"),
        *[(F.col(c) * F.col("share")).alias(c) for c in ("red", "green")])
    sums = given.groupBy("ra_ix", "dec_ix").agg(F.sum("red").alias("red"), F.sum("green").alias("green"))
    sky = spark.range(360 * 181).select((F.col("id") % 360).alias("ra_ix"), (F.expr("id div 360") - 90).alias("dec_ix"))
    return sky.join(sums, ["ra_ix", "dec_ix"], "left").fillna(0.0, ["red", "green"])


def smoothed_sky_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative counts with all staged photons, smoothed in the image's two colour bands."""
    counts = hist.merge_long(hist.history_long(count_store(spark, tables_dir), AXIS), photon_week_counts(photon_events(spark, tables_dir), Grid(), AXIS))
    on_sky = counts.where(F.col("ra_ix").between(0, 360) & F.col("dec_ix").between(-90, 90))
    bands = [F.sum(F.when(F.col("bin").between(*b), F.col("n")).otherwise(0)).alias(c) for c, b in (("red", (0, 0)), ("green", (1, 6)))]
    return smoothed(on_sky.groupBy((F.col("ra_ix") % 360).alias("ra_ix"), "dec_ix").agg(*bands))
