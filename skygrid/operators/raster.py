"""Sky rasters as tables of pixels.

Rows of the image are RA and columns are DEC.  At precision p the canvas is
``360*10^p`` rows by ``180*10^p`` columns and a cell's pixel is offset by 3 in both
directions (so the last cells fall outside the canvas, as in the original images).

Painting is a per-pixel aggregate: every cell emits the pixels of its block and each pixel
keeps the colour of the cell last in ascending (dec_ix, ra_ix) order via ``max_by``.  This
makes the result independent of partitioning.  Pixels stay sparse; a dense canvas is only
built when dense rows are asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PIXEL = ["px_row", "px_col"]
RGBA = ["red", "green", "blue", "alpha"]


@dataclass(frozen=True)
class Canvas:
    """Canvas geometry: ``360*s`` rows (RA) by ``180*s`` columns (DEC), s = 10^p."""

    precision: int = 0
    offset: int = 3

    @property
    def scale(self) -> int:
        return 10**self.precision

    @property
    def rows(self) -> int:
        return 360 * self.scale

    @property
    def cols(self) -> int:
        return 180 * self.scale

    @property
    def default_marker_radius(self) -> int:
        return self.cols // 20


def pixel_rectangular(cells: DataFrame, canvas: Canvas = Canvas()) -> DataFrame:
    """``px_row = ra_ix + offset``, ``px_col = dec_ix + 90*s + offset``, not clipped."""
    return cells.withColumn("px_row", (F.col("ra_ix") + canvas.offset).cast("int")).withColumn(
        "px_col", (F.col("dec_ix") + 90 * canvas.scale + canvas.offset).cast("int")
    )


def pixel_sinusoidal(cells: DataFrame, canvas: Canvas = Canvas()) -> DataFrame:
    """RA shrunk by cos(DEC) about RA 0: ``trunc(ra_ix * cos(dec * pi / 180)) + offset``."""
    dec_deg = F.col("dec_ix").cast("double") / F.lit(float(canvas.scale))
    shrunk = F.col("ra_ix").cast("double") * F.cos(dec_deg * F.lit(math.pi) / F.lit(180.0))
    return cells.withColumn("px_row", (shrunk.try_cast("long") + canvas.offset).cast("int")).withColumn(
        "px_col", (F.col("dec_ix") + 90 * canvas.scale + canvas.offset).cast("int")
    )


def inside(canvas: Canvas) -> F.Column:
    return (F.col("px_row") >= 0) & (F.col("px_row") < canvas.rows) & (F.col("px_col") >= 0) & (F.col("px_col") < canvas.cols)


def splat(coloured: DataFrame, canvas: Canvas = Canvas(), radius: int = 1) -> DataFrame:
    """Paint each cell's pixel block ``[row-r, row+r) x [col-r, col+r)`` inside the canvas.

    ``coloured`` has ``ra_ix, dec_ix, px_row, px_col`` and the RGBA channels.  Where cells
    overlap, the cell last in ascending (dec_ix, ra_ix) wins, even if it is black.

    With the rectangular projection only cells within ``radius`` of the canvas reach it,
    so their indices are bounded by the canvas size: the paint order packs into one BIGINT
    (dec major, RA minor) and the colour into another, and ``max_by`` of two BIGINTs runs
    as a hash aggregate.  A cell outside those bounds that still lands on the canvas
    (possible with other projections) fails the job rather than being mis-ordered.
    """
    offs = F.sequence(F.lit(-radius), F.lit(radius - 1))
    span = canvas.rows + 2 * radius + 2 * canvas.offset + 1
    bounded = F.col("ra_ix").between(-span, 3 * span) & F.col("dec_ix").between(-span, 3 * span)
    packed = (F.col("dec_ix") + F.lit(span)) * F.lit(4 * span) + (F.col("ra_ix") + F.lit(span))
    order = F.when(bounded, packed).otherwise(
        F.raise_error(F.lit("a cell far outside the canvas reached it; paint order would be ambiguous"))
    )
    colour = (
        F.col("red").cast("long") * F.lit(1 << 24) + F.col("green").cast("long") * F.lit(1 << 16)
        + F.col("blue").cast("long") * F.lit(1 << 8) + F.col("alpha").cast("long")
    )
    blocks = (
        coloured.withColumn("_dr", F.explode(offs))
        .withColumn("_dc", F.explode(offs))
        .select(
            (F.col("px_row") + F.col("_dr")).cast("int").alias("px_row"),
            (F.col("px_col") + F.col("_dc")).cast("int").alias("px_col"),
            colour.alias("_rgba"),
            order.alias("_order"),
        )
        .where(inside(canvas))
    )
    painted = blocks.groupBy(*PIXEL).agg(F.max_by("_rgba", "_order").alias("_rgba"))
    return painted.select(
        *PIXEL,
        *[(F.shiftright(F.col("_rgba"), shift) % 256).cast("int").alias(c) for c, shift in zip(RGBA, (24, 16, 8, 0))],
    )


def canvas_pixels(spark, canvas: Canvas) -> DataFrame:
    """Every canvas pixel once, generated in parallel from a range."""
    return spark.range(canvas.rows * canvas.cols).select(
        (F.col("id") / canvas.cols).cast("int").alias("px_row"), (F.col("id") % canvas.cols).cast("int").alias("px_col")
    )


def dense(painted: DataFrame, canvas: Canvas, background=(0, 0, 0, 255)) -> DataFrame:
    """The full canvas: painted pixels over an opaque background."""
    base = canvas_pixels(painted.sparkSession, canvas)
    joined = base.join(painted, PIXEL, "left")
    return joined.select(
        *PIXEL, *[F.coalesce(F.col(c), F.lit(v)).cast("int").alias(c) for c, v in zip(RGBA, background)]
    )


def marker_rings(markers: DataFrame, canvas: Canvas = Canvas(), transpose: bool = False) -> DataFrame:
    """Pixels of a one-pixel ring around each marker, clipped to the canvas.

    The centre is row ``trunc(ra * s) + offset`` and column ``trunc((dec + 90) * s) + offset``;
    a null radius is ``cols // 20``.  A pixel at distance d is on the ring of radius r when
    ``(2r-1)^2 <= 4 d^2 < (2r+1)^2``; r = 0 paints nothing.  ``transpose`` swaps the centre's
    row and column, which reproduces images drawn by tools that take (x, y) as (column, row)
    while the rows hold RA.
    """
    s = float(canvas.scale)
    r = F.coalesce(F.col("radius_px"), F.lit(canvas.default_marker_radius))
    m = markers.select(
        "marker_id",
        ((F.col("ra_deg") * s).try_cast("long") + canvas.offset).alias("_cr"),
        ((F.col("dec_deg") + 90.0) * s).try_cast("long").alias("_cc0"),
        r.alias("_r"),
    ).withColumn("_cc", F.col("_cc0") + canvas.offset)
    if transpose:
        m = m.select("marker_id", F.col("_cc").alias("_cr"), F.col("_cr").alias("_cc"), "_r")
    offs = F.sequence(-F.col("_r"), F.col("_r"))
    ring = (
        m.where(F.col("_r") > 0)
        .withColumn("_dr", F.explode(offs))
        .withColumn("_dc", F.explode(offs))
        .withColumn("_d2", F.col("_dr") * F.col("_dr") + F.col("_dc") * F.col("_dc"))
        .where((F.pow(2 * F.col("_r") - 1, 2) <= 4 * F.col("_d2")) & (4 * F.col("_d2") < F.pow(2 * F.col("_r") + 1, 2)))
        .select(
            "marker_id",
            (F.col("_cr") + F.col("_dr")).cast("int").alias("px_row"),
            (F.col("_cc") + F.col("_dc")).cast("int").alias("px_col"),
        )
    )
    return ring.where(inside(canvas))


def overlay_rings(pixels: DataFrame, rings: DataFrame, colour=(255, 255, 255, 255)) -> DataFrame:
    """Paint ring pixels white over a pixel table (a left join on the pixel key)."""
    hits = rings.select(*PIXEL).distinct().withColumn("_ring", F.lit(True))
    joined = pixels.join(hits, PIXEL, "left")
    return joined.select(
        *PIXEL,
        *[F.when(F.col("_ring"), F.lit(v)).otherwise(F.col(c)).cast("int").alias(c) for c, v in zip(RGBA, colour)],
    )


def grayscale(pixels: DataFrame) -> DataFrame:
    """Mean of all four channels, alpha included (opaque black is 63.75)."""
    return pixels.select(*PIXEL, ((F.col("red") + F.col("green") + F.col("blue") + F.col("alpha")) / F.lit(4.0)).alias("gray"))
