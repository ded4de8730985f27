"""Writing a pixel table as PNG tiles, encoded and written by the executors.

The canvas is cut into ``tile x tile`` squares.  Each square is one group: its painted
pixels (sparse) arrive in one pandas frame, the background is filled inside the task, the
tile is encoded and written straight to the output folder.  A generated placeholder row
per tile guarantees that empty tiles are written too.  No group holds more than one
tile's pixels, so memory per task is bounded however large the canvas is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.functions.png import encode_rgba
from skygrid.functions.shipping import ship_by_value
from skygrid.operators.raster import PIXEL, RGBA, Canvas

TILE_SCHEMA = (
    "tile_row INT, tile_col INT, width INT, height INT, path STRING, n_bytes BIGINT, "
    "n_painted BIGINT, red_sum BIGINT, green_sum BIGINT, blue_sum BIGINT, alpha_sum BIGINT"
)


def _tile_writer(out_dir: str, canvas: Canvas, tile: int, background: tuple[int, int, int, int]):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        tr, tc = int(pdf["tile_row"].iloc[0]), int(pdf["tile_col"].iloc[0])
        r0, c0 = tr * tile, tc * tile
        h, w = min(tile, canvas.rows - r0), min(tile, canvas.cols - c0)
        img = np.empty((h, w, 4), dtype=np.uint8)
        img[:, :] = background
        px = pdf[pdf["layer"] >= 0].sort_values("layer", kind="stable")
        rows = px["px_row"].to_numpy(dtype=np.int64) - r0
        cols = px["px_col"].to_numpy(dtype=np.int64) - c0
        img[rows, cols] = px[RGBA].to_numpy(dtype=np.uint8)
        data = encode_rgba(img)
        path = f"{out_dir}/tile_r{tr:04d}_c{tc:04d}.png"
        uri = path.replace("s3a://", "s3://", 1).replace("file:", "", 1) if path.startswith(("s3a://", "file:")) else path
        filesystem, fpath = pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)
        filesystem.create_dir(fpath.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(fpath) as f:
            f.write(data)
        sums = img.reshape(-1, 4).sum(axis=0, dtype=np.int64)
        return pd.DataFrame(
            [[tr, tc, w, h, path, len(data), int(px[["px_row", "px_col"]].drop_duplicates().shape[0]), *map(int, sums)]],
            columns=[c.split()[0] for c in TILE_SCHEMA.split(", ")],
        )

    return write


def write_png_tiles(layers: list[DataFrame], out_dir: str, canvas: Canvas = Canvas(), tile: int = 128,
                    background: tuple[int, int, int, int] = (0, 0, 0, 255)) -> DataFrame:
    """Write the canvas as PNG tiles under ``out_dir`` and return one row per tile.

    ``layers`` are sparse pixel tables ``(px_row, px_col, red, green, blue, alpha)``
    painted in order (a later layer covers an earlier one), over ``background``.
    """
    ship_by_value()
    spark = layers[0].sparkSession
    n_tr, n_tc = -(-canvas.rows // tile), -(-canvas.cols // tile)
    parts = [
        spark.range(n_tr * n_tc).select(
            (F.col("id") / n_tc).cast("int").alias("tile_row"), (F.col("id") % n_tc).cast("int").alias("tile_col"),
            F.lit(None).cast("int").alias("px_row"), F.lit(None).cast("int").alias("px_col"),
            *[F.lit(0).alias(c) for c in RGBA], F.lit(-1).alias("layer"),
        )
    ]
    for i, layer in enumerate(layers):
        parts.append(
            layer.select(
                (F.col("px_row") / tile).cast("int").alias("tile_row"), (F.col("px_col") / tile).cast("int").alias("tile_col"),
                *PIXEL, *[F.col(c).cast("int").alias(c) for c in RGBA], F.lit(i).alias("layer"),
            )
        )
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("tile_row", "tile_col").applyInPandas(_tile_writer(out_dir, canvas, tile, background), TILE_SCHEMA)


def image_name(precision: int, width_mev: int, max_mev: int) -> str:
    return f"sky_p{precision}_w{width_mev}_m{max_mev}"
