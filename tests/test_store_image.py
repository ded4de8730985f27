"""Images rendered from a count store, against painting its totals cell by cell."""

import tempfile

import numpy as np
import pytest

from skygrid.params import EnergyAxis, Grid
from skygrid.plans import image
from skygrid.plans.store import week_counts
from skygrid.sources.store import CountStore
from skygrid.sources.tables import count_store, photon_events, sky_markers


def _raster(pixels, scale):
    """The pixels as an array, and their number; only those that are not black are fetched."""
    out = np.zeros((360 * scale, 180 * scale, 4), int)
    out[..., 3] = 255
    rows = pixels.where("red + green + blue > 0 OR alpha <> 255").toPandas()
    out[rows["px_row"], rows["px_col"]] = rows[["red", "green", "blue", "alpha"]]
    return out, pixels.count()


@pytest.mark.parametrize("precision", [0, 1])
def test_image_shows_the_totals_of_all_weeks(spark, small, precision):
    scale = 10**precision
    store = CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), Grid(precision), EnergyAxis())
    for week in (865, 866):
        store.add_week(week, week_counts(photon_events(spark, small), week, store.grid, store.axis))
    cells = {}
    for r in store.totals().collect():
        red, green = cells.setdefault((r["dec_ix"], r["ra_ix"]), [0, 0])
        at = -1 if r["bin"] is None else r["bin"]
        cells[r["dec_ix"], r["ra_ix"]] = [red + r["n"] * (at == 0), green + r["n"] * (1 <= at <= 6)]
    want = np.zeros((360 * scale, 180 * scale, 4), int)
    want[..., 3] = 255
    for (dec, ra), (red, green) in sorted(cells.items()):
        for row in (ra + 2, ra + 3):
            for col in (dec + 90 * scale + 2, dec + 90 * scale + 3):
                if 0 <= row < 360 * scale and 0 <= col < 180 * scale:
                    want[row, col] = (min(255, red), min(255, green), 0, 255)
    got, n = _raster(image.store_pixels(store, sky_markers(spark, small).limit(0)), scale)
    assert n == 360 * 180 * scale**2
    assert np.array_equal(got, want)


def test_history_alone_looks_like_the_stored_table(spark, odd):
    store = CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), Grid(), EnergyAxis())
    store.import_history(count_store(spark, odd))
    got, _ = _raster(image.store_pixels(store, sky_markers(spark, odd)), 1)
    assert np.array_equal(got, _raster(image.rendered_pixels(spark, odd), 1)[0])


def test_store_image_is_written_as_named_png_tiles(spark, small):
    store = CountStore.under(spark, tempfile.mkdtemp(prefix="skygrid-store-test-"), Grid(), EnergyAxis(20_000, 400_000))
    store.write_week(865, week_counts(photon_events(spark, small), 865, store.grid, store.axis))
    markers = sky_markers(spark, small)
    tiles = image.write_store_image(store, markers, tile=128).toPandas()
    pixels = image.store_pixels(store, markers)
    assert int(tiles["red_sum"].sum()) == pixels.groupBy().sum("red").first()[0]
    for path in tiles["path"]:
        assert "sky_p0_w20000_m400000" in path
        with open(path.removeprefix("file:"), "rb") as f:
            assert f.read(8) == b"\x89PNG\r\n\x1a\n"
