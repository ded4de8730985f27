"""Shortest float32 text, including values Spark prints in scientific notation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skygrid.functions.columns import float_text

EDGES = [0.0, -0.0, 0.0005, 0.001, 0.00099999, 1e-7, 123.456, 104.69273, 10000.0, 192.765625,
         9999999.0, 1e7, 12345678.0, 44809392.0, 3.0e9, 1.0e20]
LIMIT = float(np.float32(1e20))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, width=32, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=200))
def test_float_text_is_shortest_and_exact(spark, values):
    data = [(float(v),) for v in EDGES + values]
    got = [r[0] for r in spark.createDataFrame(data, "x FLOAT").select(float_text("x")).collect()]
    for (v,), text in zip(data, got):
        assert "E" not in text and "." in text and not text.endswith(".")
        assert np.float32(float(text)) == np.float32(v)
        if v == 0 or 1e-3 <= abs(v) < 1e7:
            # In this range the text is the shortest positional form, digit for digit.
            assert text == np.format_float_positional(np.float32(v), unique=True, trim="0")
