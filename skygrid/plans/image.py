"""Image jobs: colour bands, pixels and rasters of the cumulative count map.

Cells are the stored wide rows merged per whole-degree cell (-0.0 equal to 0, null
counts as 0).  The canvas is 360 rows (RA) by 180 columns (DEC) at precision 0.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.operators import bands as bd
from skygrid.operators import history as hist
from skygrid.operators import raster as rs
from skygrid.operators import spectra as sp
from skygrid.params import Bands, EnergyAxis, Grid
from skygrid.plans.workspace import run_dir
from skygrid.sources.png_tiles import image_name, write_png_tiles
from skygrid.sources.store import CountStore
from skygrid.sources.tables import count_store, photon_events, sky_markers

AXIS = EnergyAxis()
CANVAS = rs.Canvas(0)
IMAGE_BINS = 18

_N = [f"n_{k:02d}" for k in range(40)]
_CELLS_SQL = f"""
cells AS (SELECT CAST(round_even(ra::DOUBLE, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec::DOUBLE, 0) AS BIGINT) AS dec_ix,
                 {", ".join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in _N)}
          FROM count_store GROUP BY 1, 2)"""


def _sum_sql(lo: int, hi: int) -> str:
    return "(" + " + ".join(_N[lo : hi + 1]) + ")"


def stored_cells(spark: SparkSession, tables_dir: str, upto: int | None = None) -> DataFrame:
    return hist.stored_cells(count_store(spark, tables_dir), AXIS, upto)


def cell_total_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored photons per cell over the 18 bins the image reads (0-180 GeV)."""
    return bd.cell_totals(stored_cells(spark, tables_dir, IMAGE_BINS), AXIS, IMAGE_BINS)


CELL_TOTAL_COUNTS_SQL = f"WITH {_CELLS_SQL} SELECT ra_ix, dec_ix, CAST({_sum_sql(0, 17)} AS BIGINT) AS total FROM cells"


def band_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three equal bands of six 10 GeV bins per stored cell."""
    return bd.band_sums(stored_cells(spark, tables_dir, IMAGE_BINS), AXIS, Bands.equal(IMAGE_BINS))


_BANDS_SQL = (
    f"CAST({_sum_sql(0, 5)} AS BIGINT) AS red, CAST({_sum_sql(6, 11)} AS BIGINT) AS green, "
    f"CAST({_sum_sql(12, 17)} AS BIGINT) AS blue"
)
BAND_SUMS_SQL = f"WITH {_CELLS_SQL} SELECT ra_ix, dec_ix, {_BANDS_SQL} FROM cells"


def band_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest band sum of each colour over all stored cells, and the number of cells."""
    return bd.band_maxima(bd.band_sums(stored_cells(spark, tables_dir, IMAGE_BINS), AXIS, Bands.equal(IMAGE_BINS)))


BAND_MAXIMA_SQL = f"""
WITH {_CELLS_SQL}, b AS (SELECT {_BANDS_SQL} FROM cells)
SELECT CAST(coalesce(max(red), 0) AS BIGINT) AS red_max, CAST(coalesce(max(green), 0) AS BIGINT) AS green_max,
       CAST(coalesce(max(blue), 0) AS BIGINT) AS blue_max, count(*) AS n_cells FROM b
"""


def pixel_rectangular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image pixel of every stored cell on the rectangular projection (not clipped)."""
    cells = stored_cells(spark, tables_dir, 1).select(*sp.CELL)
    return rs.pixel_rectangular(cells, CANVAS).select(*sp.CELL, *rs.PIXEL)


PIXEL_RECTANGULAR_SQL = f"""
WITH {_CELLS_SQL}
SELECT ra_ix, dec_ix, CAST(ra_ix + 3 AS INTEGER) AS px_row, CAST(dec_ix + 93 AS INTEGER) AS px_col FROM cells
"""


def pixel_sinusoidal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image pixel of every stored cell on the sinusoidal projection (not clipped)."""
    cells = stored_cells(spark, tables_dir, 1).select(*sp.CELL)
    return rs.pixel_sinusoidal(cells, CANVAS).select(*sp.CELL, *rs.PIXEL)


PIXEL_SINUSOIDAL_SQL = f"""
WITH {_CELLS_SQL}
SELECT ra_ix, dec_ix, CAST(trunc(ra_ix * cos(dec_ix * pi() / 180)) + 3 AS INTEGER) AS px_row,
       CAST(dec_ix + 93 AS INTEGER) AS px_col FROM cells
"""


def coloured_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cells with the image colouring (red bin 0, green bins 1-6, gain 1) and pixels."""
    wide = stored_cells(spark, tables_dir, 7)
    return rs.pixel_rectangular(bd.rgb_channels(wide, AXIS, Bands.image(), 1), CANVAS)


def rgb_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour of every stored cell, each channel saturating at 255."""
    return bd.rgb_channels(stored_cells(spark, tables_dir, 7), AXIS, Bands.image(), 1)


_RGB_SQL = f"""CAST(least(255, n_00) AS INTEGER) AS red, CAST(least(255, {_sum_sql(1, 6)}) AS INTEGER) AS green,
       0 AS blue, 255 AS alpha"""
RGB_CHANNELS_SQL = f"WITH {_CELLS_SQL} SELECT ra_ix, dec_ix, {_RGB_SQL} FROM cells"


def rgb_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band sums scaled to 0-255 against each band's maximum, in exact integer arithmetic."""
    return bd.rgb_normalize(bd.band_sums(stored_cells(spark, tables_dir, IMAGE_BINS), AXIS, Bands.equal(IMAGE_BINS)))


RGB_NORMALIZE_SQL = f"""
WITH {_CELLS_SQL}, b AS (SELECT ra_ix, dec_ix, {_BANDS_SQL} FROM cells),
m AS (SELECT max(red) AS mr, max(green) AS mg, max(blue) AS mb FROM b)
SELECT ra_ix, dec_ix,
       CAST(CASE WHEN mr > 0 THEN (255 * red) // mr ELSE 0 END AS INTEGER) AS red,
       CAST(CASE WHEN mg > 0 THEN (255 * green) // mg ELSE 0 END AS INTEGER) AS green,
       CAST(CASE WHEN mb > 0 THEN (255 * blue) // mb ELSE 0 END AS INTEGER) AS blue
FROM b, m
"""


def raster_splat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Painted pixels: each cell's 2x2 block, the cell last in (DEC, RA) order winning."""
    return rs.splat(coloured_cells(spark, tables_dir), CANVAS, 1)


_SPLAT_SQL = f"""
WITH {_CELLS_SQL},
px AS (SELECT ra_ix, dec_ix, ra_ix + 3 + dr AS px_row, dec_ix + 93 + dc AS px_col, {_RGB_SQL}
       FROM cells, (VALUES (-1), (0)) r(dr), (VALUES (-1), (0)) c(dc)),
painted AS (
  SELECT CAST(px_row AS INTEGER) AS px_row, CAST(px_col AS INTEGER) AS px_col,
         arg_max(red, (dec_ix, ra_ix)) AS red, arg_max(green, (dec_ix, ra_ix)) AS green,
         arg_max(blue, (dec_ix, ra_ix)) AS blue, arg_max(alpha, (dec_ix, ra_ix)) AS alpha
  FROM px WHERE px_row BETWEEN 0 AND 359 AND px_col BETWEEN 0 AND 179 GROUP BY 1, 2),
canvas AS (SELECT CAST(r AS INTEGER) AS px_row, CAST(c AS INTEGER) AS px_col FROM range(360) t(r), range(180) u(c))"""

RASTER_SPLAT_SQL = f"{_SPLAT_SQL} SELECT * FROM painted"


def raster_canvas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full 360 x 180 RGBA image: painted cells over opaque black, no markers."""
    return rs.dense(raster_splat(spark, tables_dir), CANVAS)


_CANVAS_SQL = f"""{_SPLAT_SQL},
dense AS (SELECT canvas.px_row, canvas.px_col, coalesce(red, 0) AS red, coalesce(green, 0) AS green,
                 coalesce(blue, 0) AS blue, coalesce(alpha, 255) AS alpha
          FROM canvas LEFT JOIN painted USING (px_row, px_col))"""

RASTER_CANVAS_SQL = f"{_CANVAS_SQL} SELECT * FROM dense"


def raster_grayscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey level of every canvas pixel: the mean of its four channels, alpha included."""
    return rs.grayscale(raster_canvas(spark, tables_dir))


RASTER_GRAYSCALE_SQL = f"{_CANVAS_SQL} SELECT px_row, px_col, (red + green + blue + alpha) / 4.0 AS gray FROM dense"


def raster_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring pixels around each marked sky position, clipped to the canvas."""
    return rs.marker_rings(sky_markers(spark, tables_dir), CANVAS)


RINGS_SQL = """
rings AS (
  SELECT marker_id, CAST(cr + dr AS INTEGER) AS px_row, CAST(cc + dc AS INTEGER) AS px_col FROM (
    SELECT marker_id, CAST(trunc(ra_deg) AS BIGINT) + 3 AS cr, CAST(trunc(dec_deg + 90) AS BIGINT) + 3 AS cc,
           coalesce(radius_px, 9) AS r FROM sky_markers) m,
    LATERAL (SELECT unnest(range(-m.r, m.r + 1)) AS dr) a, LATERAL (SELECT unnest(range(-m.r, m.r + 1)) AS dc) b
  WHERE r > 0 AND (2 * r - 1) * (2 * r - 1) <= 4 * (dr * dr + dc * dc) AND 4 * (dr * dr + dc * dc) < (2 * r + 1) * (2 * r + 1)
    AND cr + dr BETWEEN 0 AND 359 AND cc + dc BETWEEN 0 AND 179)"""

RASTER_MARKER_SQL = f"WITH {RINGS_SQL} SELECT * FROM rings"


def rendered_pixels(spark: SparkSession, tables_dir: str, canvas: rs.Canvas = CANVAS) -> DataFrame:
    """The sky image as dense pixel rows: painted cells, black background, white rings."""
    dense = rs.dense(rs.splat(coloured_cells(spark, tables_dir), canvas, 1), canvas)
    return rs.overlay_rings(dense, rs.marker_rings(sky_markers(spark, tables_dir), canvas))


SKY_IMAGE_RENDER_SQL = f"""{_CANVAS_SQL}, {RINGS_SQL}
SELECT d.px_row, d.px_col,
       CASE WHEN h.px_row IS NULL THEN red ELSE 255 END AS red,
       CASE WHEN h.px_row IS NULL THEN green ELSE 255 END AS green,
       CASE WHEN h.px_row IS NULL THEN blue ELSE 255 END AS blue,
       CASE WHEN h.px_row IS NULL THEN alpha ELSE 255 END AS alpha
FROM dense d LEFT JOIN (SELECT DISTINCT px_row, px_col FROM rings) h USING (px_row, px_col)
"""


def _store_layers(store: CountStore, markers: DataFrame) -> tuple[DataFrame, DataFrame, rs.Canvas]:
    """Painted pixels of a store's totals, ring pixels, and the canvas of the store's grid."""
    canvas = rs.Canvas(store.grid.precision)
    wide = hist.cells(store.counts(), store.axis, upto=7)
    coloured = rs.pixel_rectangular(bd.rgb_channels(wide, store.axis, Bands.image(), 1), canvas)
    return rs.splat(coloured, canvas, 1), rs.marker_rings(markers, canvas), canvas


def store_pixels(store: CountStore, markers: DataFrame) -> DataFrame:
    """The sky image of a count store's totals, on the canvas of the store's own grid."""
    painted, rings, canvas = _store_layers(store, markers)
    return rs.overlay_rings(rs.dense(painted, canvas), rings)


def write_store_image(store: CountStore, markers: DataFrame, tile: int = 512) -> DataFrame:
    """Write the sky image of a store's totals as PNG tiles, in a new folder beside the
    counts whose name carries the store's parameters; returns one row per tile."""
    painted, rings, canvas = _store_layers(store, markers)
    name = image_name(store.grid.precision, store.axis.width_mev, store.axis.max_mev)
    folder = f"{store.root}/images/{name}-{uuid.uuid4().hex[:12]}"
    rings = rings.select(*rs.PIXEL, *[F.lit(255).alias(c) for c in rs.RGBA])
    tiles = write_png_tiles([painted, rings], folder, canvas, tile)
    tiles.write.parquet(f"{folder}/index")
    return store.spark.read.schema(tiles.schema).parquet(f"{folder}/index")


def raster_splat_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The precision-1 photon count map painted straight from staged photons onto the
    3600 x 1800 canvas (every valid row counting)."""
    fine = rs.Canvas(1)
    rows = photon_events(spark, tables_dir).select("ra_deg", "dec_deg", "energy_mev")
    long = sp.cell_counts_long(rows, Grid(1, "nearest"), AXIS, keep_empty_cells=True)
    wide = hist.cells(long, AXIS, upto=7)
    coloured = rs.pixel_rectangular(bd.rgb_channels(wide, AXIS, Bands.image(), 1), fine)
    return rs.splat(coloured, fine, 1)


RASTER_SPLAT_FINE_SQL = """
WITH cells AS (
  SELECT CAST(round_even(ra_deg::DOUBLE * 10, 0) AS BIGINT) AS ra_ix, CAST(round_even(dec_deg::DOUBLE * 10, 0) AS BIGINT) AS dec_ix,
         count(*) FILTER (WHERE floor(energy_mev::DOUBLE / 10000.0) = 0) AS n0,
         count(*) FILTER (WHERE floor(energy_mev::DOUBLE / 10000.0) BETWEEN 1 AND 6) AS n16
  FROM photon_events WHERE coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false) GROUP BY 1, 2),
px AS (SELECT ra_ix, dec_ix, ra_ix + 3 + dr AS px_row, dec_ix + 903 + dc AS px_col,
              CAST(least(255, n0) AS INTEGER) AS red, CAST(least(255, n16) AS INTEGER) AS green, 0 AS blue, 255 AS alpha
       FROM cells, (VALUES (-1), (0)) r(dr), (VALUES (-1), (0)) c(dc))
SELECT CAST(px_row AS INTEGER) AS px_row, CAST(px_col AS INTEGER) AS px_col,
       arg_max(red, (dec_ix, ra_ix)) AS red, arg_max(green, (dec_ix, ra_ix)) AS green,
       arg_max(blue, (dec_ix, ra_ix)) AS blue, arg_max(alpha, (dec_ix, ra_ix)) AS alpha
FROM px WHERE px_row BETWEEN 0 AND 3599 AND px_col BETWEEN 0 AND 1799 GROUP BY 1, 2
"""


def _tiles(spark: SparkSession, tables_dir: str, tile: int = 128) -> tuple[DataFrame, str]:
    painted = rs.splat(coloured_cells(spark, tables_dir), CANVAS, 1)
    rings = rs.marker_rings(sky_markers(spark, tables_dir), CANVAS).select(
        *rs.PIXEL, *[F.lit(255).alias(c) for c in rs.RGBA]
    )
    out = f"{run_dir(spark, 'sky_image')}/{image_name(CANVAS.precision, AXIS.width_mev, AXIS.max_mev)}"
    return write_png_tiles([painted, rings], out, CANVAS, tile), out


def raster_png_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the rendered sky image (cells and marker rings) as PNG tiles written by the
    executors; one row per tile with its size, path and channel sums."""
    tiles, _ = _tiles(spark, tables_dir)
    return tiles


def sky_image_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the cumulative count map as the RGBA sky raster with marker rings, write it
    as PNG tiles (empty tiles included) and return the raster's pixel rows."""
    tiles, _ = _tiles(spark, tables_dir)
    tiles.write.mode("overwrite").parquet(f"{run_dir(spark, 'sky_image_index')}")
    return rendered_pixels(spark, tables_dir)
