"""PNG tiles decode back to exactly the rendered raster, empty tiles included."""

import numpy as np

from skygrid.functions.png import decode_rgba
from skygrid.plans import image
from skygrid.sources.files import read_small


def test_tiles_round_trip_to_rendered_pixels(spark, odd):
    tiles = image.raster_png_tiles(spark, odd).collect()
    assert len(tiles) == 6
    canvas = np.zeros((360, 180, 4), dtype=np.uint8)
    for t in tiles:
        data = read_small(t.path)
        assert len(data) == t.n_bytes
        px = decode_rgba(data)
        assert px.shape == (t.height, t.width, 4)
        canvas[t.tile_row * 128 : t.tile_row * 128 + t.height, t.tile_col * 128 : t.tile_col * 128 + t.width] = px
        assert int(px[..., 0].sum()) == t.red_sum
    expected = np.zeros((360, 180, 4), dtype=np.uint8)
    for r in image.rendered_pixels(spark, odd).collect():
        expected[r.px_row, r.px_col] = (r.red, r.green, r.blue, r.alpha)
    assert np.array_equal(canvas, expected)
