"""Spark jobs over raw FITS files held as rows ``(path, content, ...)``.

The rows look like a binary-file listing with content (``spark.read.format("binaryFile")``
gives the same shape).  Each job is a ``mapInArrow`` over those rows: the executors walk
the headers and decode the event table with NumPy, batch by batch, so nothing passes
through the driver.  Event tables are cut into row-range chunks that are spread over
tasks before decoding.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.functions import fits
from skygrid.functions.shipping import ship_by_value

CORE_FIELDS = ("TIME", "RA", "DEC", "ENERGY")
OUT_NAMES = ("time_s", "ra_deg", "dec_deg", "energy_mev")

INVENTORY_SCHEMA = (
    "path STRING, hdu_index INT, extname STRING, n_rows BIGINT, row_bytes BIGINT, columns ARRAY<STRING>, header_blocks INT"
)
CHECK_SCHEMA = "path STRING, status STRING, n_events BIGINT"
EVENTS_SCHEMA = (
    "path STRING, row_in_file BIGINT, time_s DOUBLE, ra_deg DOUBLE, dec_deg DOUBLE, energy_mev DOUBLE, "
    "time_single BOOLEAN, ra_single BOOLEAN, dec_single BOOLEAN, energy_single BOOLEAN"
)


class UnreadableFile(ValueError):
    """A raw file that is empty, not FITS, truncated or has no EVENTS table."""


def _files(files: DataFrame) -> DataFrame:
    """Only the path and bytes of each file.  Header walks are cheap, so they run where the
    listing is read; the heavy decoding runs after chunks are spread over tasks."""
    return files.select("path", "content")


def _inventory_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        out = {k: [] for k in ("path", "hdu_index", "extname", "n_rows", "row_bytes", "columns", "header_blocks")}
        for i, path in enumerate(paths):
            buf = contents[i].as_py() or b""
            if not fits.starts_fits(buf):
                continue
            units, _ = fits.walk(buf)
            for u in units:
                out["path"].append(path)
                out["hdu_index"].append(u.index)
                out["extname"].append(u.extname)
                out["n_rows"].append(u.n_rows)
                out["row_bytes"].append(u.row_bytes)
                out["columns"].append(list(u.ttypes))
                out["header_blocks"].append(u.header_blocks)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([("path", pa.string()), ("hdu_index", pa.int32()), ("extname", pa.string()),
                              ("n_rows", pa.int64()), ("row_bytes", pa.int64()), ("columns", pa.list_(pa.string())),
                              ("header_blocks", pa.int32())]),
        )


def header_inventory(files: DataFrame) -> DataFrame:
    """One row per complete header/data unit of every FITS file."""
    ship_by_value()
    return _files(files).mapInArrow(_inventory_batches, INVENTORY_SCHEMA)


def _check_batches(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        status, n = [], []
        for i in range(len(paths)):
            s, rows = fits.check(contents[i].as_py() or b"")
            status.append(s)
            n.append(rows)
        yield pa.RecordBatch.from_pydict(
            {"path": paths, "status": status, "n_events": n},
            schema=pa.schema([("path", pa.string()), ("status", pa.string()), ("n_events", pa.int64())]),
        )


def check_files(files: DataFrame) -> DataFrame:
    """Status of every file: empty, not_fits, truncated, no_events, zero_rows or ok."""
    ship_by_value()
    return _files(files).mapInArrow(_check_batches, CHECK_SCHEMA)


_EVENTS_ARROW = pa.schema(
    [("path", pa.string()), ("row_in_file", pa.int64())]
    + [(n, pa.float64()) for n in OUT_NAMES]
    + [(f"{n.split('_')[0]}_single", pa.bool_()) for n in OUT_NAMES]
)

CHUNK_SCHEMA = "path STRING, first_row BIGINT, n_rows BIGINT, row_bytes BIGINT, layout STRING, data BINARY"
_CHUNK_ARROW = pa.schema(
    [("path", pa.string()), ("first_row", pa.int64()), ("n_rows", pa.int64()), ("row_bytes", pa.int64()),
     ("layout", pa.string()), ("data", pa.binary())]
)


def _layout(unit: fits.Unit) -> str:
    """The byte layout of the four core columns, as JSON carried with each chunk."""
    cols = {c.name.upper(): c for c in fits.table_columns(unit)}
    out = {}
    for field in CORE_FIELDS:
        c = cols.get(field)
        if c is None:
            raise KeyError(f"event table has no {field} column")
        out[field] = [c.code, c.offset, c.scale, c.zero, c.null]
    return json.dumps(out)


def _planner(skip_bad: bool, chunk_bytes: int):
    def plan(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                buf = contents[i].as_py() or b""
                status, _ = fits.check(buf)
                if status != "ok":
                    if status == "zero_rows" or skip_bad:
                        continue
                    raise UnreadableFile(f"{path}: {status}")
                units, _ = fits.walk(buf)
                unit = fits.events_unit(units)
                layout = _layout(unit)
                step = max(1, chunk_bytes // max(1, unit.row_bytes))
                for start in range(0, unit.n_rows, step):
                    n = min(step, unit.n_rows - start)
                    lo = unit.data_start + start * unit.row_bytes
                    yield pa.RecordBatch.from_pydict(
                        {"path": [path], "first_row": [start], "n_rows": [n], "row_bytes": [unit.row_bytes],
                         "layout": [layout], "data": [buf[lo : lo + n * unit.row_bytes]]},
                        schema=_CHUNK_ARROW,
                    )

    return plan


def _decode_chunks(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            path = batch.column("path")[i].as_py()
            start = batch.column("first_row")[i].as_py()
            n = batch.column("n_rows")[i].as_py()
            width = batch.column("row_bytes")[i].as_py()
            layout = json.loads(batch.column("layout")[i].as_py())
            rows = np.frombuffer(batch.column("data")[i].as_py(), dtype=np.uint8).reshape(n, width)
            data = {"path": pa.array([path] * n, pa.string()), "row_in_file": pa.array(np.arange(start, start + n, dtype=np.int64))}
            for field, name in zip(CORE_FIELDS, OUT_NAMES):
                code, offset, scale, zero, null = layout[field]
                vals, valid, single = fits.decode_raw(rows, code, offset, scale, zero, null)
                data[name] = pa.array(vals, pa.float64(), mask=~valid)
                data[f"{name.split('_')[0]}_single"] = pa.array(np.full(n, single, dtype=bool))
            yield pa.RecordBatch.from_pydict(data, schema=_EVENTS_ARROW)


def event_chunks(files: DataFrame, skip_bad: bool = True, chunk_bytes: int = 32 << 20) -> DataFrame:
    """Row-range chunks of every file's last EVENTS table, each with only its own bytes.

    Planning reads each file's headers once; a large file becomes many chunks, so no
    single file (however large a share of all rows it holds) is decoded by one task."""
    ship_by_value()
    return _files(files).mapInArrow(_planner(skip_bad, chunk_bytes), CHUNK_SCHEMA)


def scan_events(files: DataFrame, skip_bad: bool = True, chunk_bytes: int = 32 << 20) -> DataFrame:
    """Rows of the last EVENTS table of every file, TIME, RA, DEC and ENERGY as DOUBLE.

    Values are widened exactly (``*_single`` tells which came from single-precision
    columns); TSCAL and TZERO are applied; integers equal to TNULL are null; NaN stays
    NaN.  Unreadable files are skipped, or fail the job when ``skip_bad`` is false.
    Chunks are hash-partitioned on (path, first_row) before decoding, which spreads the
    rows of one large file over many tasks.
    """
    chunks = event_chunks(files, skip_bad, chunk_bytes).repartition("path", "first_row")
    return chunks.mapInArrow(_decode_chunks, EVENTS_SCHEMA)


def as_text_double(value: str, single: str):
    """A single-precision value as the DOUBLE of its shortest decimal text (128.1 stays
    128.1); other values unchanged."""
    v = F.col(value)
    return F.when(F.col(single), v.cast("float").cast("string").cast("double")).otherwise(v)
