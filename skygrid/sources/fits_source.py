"""A Spark data source that reads photon rows straight from FITS files in storage.

``spark.read.format("fits_events").option("path", folder_or_file).load()``

Planning lists the files (names and sizes only) and cuts every file into byte ranges of
``splitBytes``; each range is one input partition.  A reader walks the file's headers
itself (reading header blocks and seeking past data), finds the last EVENTS table, and
decodes only the rows whose first byte lies in its range.  So a large file is read by many
tasks in parallel and no file content passes through the driver.

Options: ``path`` (files or folders, several separated by newlines; folders are searched
recursively for ``*.fits``), ``splitBytes`` (default 128 MiB), ``skipBad`` (``true``:
unreadable files give no rows; ``false``: they fail the read), ``report`` (``status``: one
row per file with its status and event count, from the headers alone).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from skygrid.functions import fits
from skygrid.functions.shipping import ship_by_value
from skygrid.sources.files import filesystem_for

SCHEMA = (
    "path STRING, row_in_file BIGINT, time_s DOUBLE, ra_deg DOUBLE, dec_deg DOUBLE, energy_mev DOUBLE, "
    "time_single BOOLEAN, ra_single BOOLEAN, dec_single BOOLEAN, energy_single BOOLEAN"
)
FIELDS = ("TIME", "RA", "DEC", "ENERGY")
NAMES = ("time_s", "ra_deg", "dec_deg", "energy_mev")
_ORDER = ["path", "row_in_file", *NAMES, *[f"{n.split('_')[0]}_single" for n in NAMES]]


class FileRange(InputPartition):
    def __init__(self, path: str, start: int, end: int, size: int):
        super().__init__((path, start, end))
        self.path, self.start, self.end, self.size = path, start, end, size


def walk_file(f, size: int) -> tuple[list[fits.Unit], bool]:
    """Walk the units of an open file reading only header blocks (data is skipped)."""
    units, pos, complete = [], 0, True
    while pos < size:
        buf = b""
        got = None
        while got is None:
            block = f.read_at(fits.BLOCK, pos + len(buf)) if pos + len(buf) + fits.BLOCK <= size else b""
            if len(block) < fits.BLOCK:
                break
            buf += block
            got = fits._read_header(buf, 0)
        if got is None:
            complete = False
            break
        cards, ttypes, blocks = got
        u = fits.Unit(len(units), pos, blocks, pos + blocks * fits.BLOCK, fits._data_bytes(cards), cards)
        if u.is_table:
            u.ttypes = [str(ttypes[k]).rstrip() for k in sorted(ttypes)]
        units.append(u)
        if u.end > size:
            complete = False
            break
        pos = u.end
    return units, complete


def file_status(f, size: int) -> tuple[str, fits.Unit | None]:
    if size == 0:
        return "empty", None
    if not fits.starts_fits(f.read_at(min(fits.CARD, size), 0)):
        return "not_fits", None
    units, complete = walk_file(f, size)
    if not complete:
        return "truncated", None
    unit = fits.events_unit(units)
    if unit is None:
        return "no_events", None
    if unit.n_rows == 0:
        return "zero_rows", None
    return "ok", unit


STATUS_SCHEMA = "path STRING, status STRING, n_events BIGINT"


def list_files(path: str) -> list[tuple[str, int]]:
    """(path, size) of every ``*.fits`` file under each newline-separated entry of ``path``."""
    from pyarrow import fs as pafs

    out = []
    for entry in [p for p in path.split("\n") if p]:
        filesystem, root = filesystem_for(entry)
        info = filesystem.get_file_info(root)
        if info.type == pafs.FileType.Directory:
            infos = [i for i in filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
                     if i.type == pafs.FileType.File and i.path.endswith(".fits")]
        elif info.type == pafs.FileType.File:
            infos = [info]
        else:
            infos = []
        remote = "://" in entry and entry.endswith(root)
        prefix = entry[: len(entry) - len(root)] if remote else ""
        out.extend((prefix + i.path, i.size or 0) for i in infos)
    return sorted(set(out))


class FitsEventsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.split = int(options.get("splitBytes", 128 << 20))
        self.skip_bad = str(options.get("skipBad", "true")).lower() == "true"
        self.report = options.get("report", "rows")

    def partitions(self):
        parts = []
        for full, size in list_files(self.path):
            if self.report == "status":
                parts.append(FileRange(full, 0, size, size))
                continue
            for s in range(0, max(size, 1), self.split):
                parts.append(FileRange(full, s, min(size, s + self.split), size))
        return parts

    def read(self, partition: FileRange):
        filesystem, p = filesystem_for(partition.path)
        with filesystem.open_input_file(p) as f:
            status, unit = file_status(f, partition.size)
            if self.report == "status":
                yield (partition.path, status, unit.n_rows if status == "ok" else None)
                return
            if status != "ok":
                if status != "zero_rows" and not self.skip_bad and partition.start == 0:
                    raise ValueError(f"{partition.path}: {status}")
                return
            w = unit.row_bytes
            first = max(0, -(-(partition.start - unit.data_start) // w))
            last = min(unit.n_rows, max(0, -(-(partition.end - unit.data_start) // w)))
            if partition.end >= partition.size:
                last = unit.n_rows
            if last <= first:
                return
            cols = {c.name.upper(): c for c in fits.table_columns(unit)}
            step = max(1, (32 << 20) // w)
            for lo in range(first, last, step):
                hi = min(last, lo + step)
                data = f.read_at((hi - lo) * w, unit.data_start + lo * w)
                rows = np.frombuffer(data, dtype=np.uint8).reshape(hi - lo, w)
                out = {"path": pa.array([partition.path] * (hi - lo), pa.string()),
                       "row_in_file": pa.array(np.arange(lo, hi, dtype=np.int64))}
                for field, name in zip(FIELDS, NAMES):
                    c = cols[field]
                    vals, valid, single = fits.decode_raw(rows, c.code, c.offset, c.scale, c.zero, c.null)
                    out[name] = pa.array(vals, pa.float64(), mask=~valid)
                    out[f"{name.split('_')[0]}_single"] = pa.array(np.full(hi - lo, single, dtype=bool))
                yield pa.RecordBatch.from_pydict({k: out[k] for k in _ORDER})


class FitsEventsSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fits_events"

    def schema(self) -> str:
        return STATUS_SCHEMA if self.options.get("report") == "status" else SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FitsEventsReader(self.options)


def register(spark) -> None:
    """Make ``format("fits_events")`` available in this session."""
    ship_by_value()
    spark.dataSource.register(FitsEventsSource)


def file_report(spark, path: str):
    """One row per ``*.fits`` file under ``path``: its status (empty, not_fits, truncated,
    no_events, zero_rows, ok) and event count, read from the headers only."""
    register(spark)
    return spark.read.format("fits_events").option("path", path).option("report", "status").load()


def read_fits_events(spark, path: str, split_bytes: int = 128 << 20, skip_bad: bool = True):
    """Photon rows of every ``*.fits`` file under ``path`` (see the module notes)."""
    register(spark)
    return (
        spark.read.format("fits_events")
        .option("path", path)
        .option("splitBytes", str(split_bytes))
        .option("skipBad", "true" if skip_bad else "false")
        .load()
    )
