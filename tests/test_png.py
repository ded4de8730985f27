import numpy as np
import pytest

from skygrid.functions.png import decode_rgba, encode_rgba


def test_round_trip_and_crc():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(37, 19, 4), dtype=np.uint8)
    data = encode_rgba(img)
    assert np.array_equal(decode_rgba(data), img)
    broken = bytearray(data)
    broken[40] ^= 0xFF
    with pytest.raises(ValueError):
        decode_rgba(bytes(broken))
