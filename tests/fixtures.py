"""Small hand-made inputs with known answers."""

import datetime as dt

from pyspark.sql import types as T

PHOTON_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("week_id", T.IntegerType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("ra_deg", T.FloatType()),
        T.StructField("dec_deg", T.FloatType()),
        T.StructField("energy_mev", T.FloatType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

STAGED = dt.datetime(2024, 7, 20, 10, 0)

# The edge cases: (photon_id, week, ra, dec, energy).  Ties at .5, -0.25 rounding to -0,
# energies on bin edges and at the top of the axis, a cell off the canvas.
EDGE = [
    (1, 865, 10.25, 20.25, 500.0),
    (2, 865, 10.25, 20.25, 1500.0),
    (3, 865, 10.5, 20.5, 10000.0),
    (4, 865, 10.75, 20.75, 9999.5),
    (5, 865, 11.5, 21.5, 69999.0),
    (6, 865, 0.25, -0.25, 70000.0),
    (7, 865, 0.25, 0.25, 399999.0),
    (8, 865, 0.75, -0.75, 100.0),
    (9, 865, 359.75, 89.75, 400000.0),
    (10, 866, 10.0, 20.0, 2000.0),
    (11, 866, 128.0, -45.0, 25000.0),
]


def edge_events(spark, rows=EDGE):
    data = [(1, pid, w, float(pid), ra, dec, e, STAGED) for pid, w, ra, dec, e in rows]
    return spark.createDataFrame(data, PHOTON_SCHEMA)
