"""Helpers shared by the corpus operators: saved intermediates, row keys, training splits
and byte access to Arrow text columns."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.plans.workspace import saved as saved

# A side of a join is broadcast only when it was counted and has at most this many rows.
BROADCAST_ROWS = 1_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``limit`` rows, else unchanged.

    Pass a saved table: the rows are counted first."""
    return F.broadcast(df) if df.count() <= limit else df


def id_remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(-1))


def text_key(text: str) -> Column:
    """64-bit hash that tells apart rows sharing an id; null and empty text are alike."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def ship(spark: SparkSession) -> None:
    """Let tasks run this package's functions without having it installed."""
    from skygrid.functions.shipping import ship_by_value

    ship_by_value()


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of this package's classes; tasks read it with ``shared``."""
    ship(spark)
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def shared(value: Broadcast):
    return pickle.loads(value.value)


def column_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets) of a string or binary column; nulls count as empty."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if col.null_count:
        col = col.fill_null(b"" if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type) else "")
    wide = pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type)
    n = len(col)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(col.buffers()[1], np.int64 if wide else np.int32)[col.offset : col.offset + n + 1].astype(np.int64)
    data = col.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def batch_slices(batches, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``size`` bytes in ``column``, so that what a
    task makes of them at a time has a bound."""
    for batch in batches:
        for a, b in row_slices(column_bytes(batch.column(column))[1], size):
            yield batch.slice(a, b - a)


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer row stands alone."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end
