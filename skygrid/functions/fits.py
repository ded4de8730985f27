"""FITS structure walking and binary-table decoding, run inside tasks.

The format (Pence et al. 2010, A&A 524, A42): a file is a sequence of header/data units.
A header is 80-character ASCII cards in 2,880-byte blocks, ending at the ``END`` card; the
data that follows is padded to 2,880 bytes.  Binary tables (``XTENSION = 'BINTABLE'``)
store ``NAXIS2`` rows of ``NAXIS1`` bytes, big-endian, followed by ``PCOUNT`` heap bytes.

Only headers are parsed when planning; rows are decoded with NumPy structured dtypes
straight from the bytes of the table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

BLOCK = 2880
CARD = 80

# Bytes per element of each binary-table format code (X is bits, counted separately).
FORMAT_BYTES = {"L": 1, "B": 1, "I": 2, "J": 4, "K": 8, "A": 1, "E": 4, "D": 8, "C": 8, "M": 16, "P": 8, "Q": 16}
# NumPy big-endian dtypes of the numeric format codes decoded here.
FORMAT_DTYPE = {"B": "u1", "I": ">i2", "J": ">i4", "K": ">i8", "E": ">f4", "D": ">f8"}

_TFORM = re.compile(r"^\s*(\d*)\s*([LXBIJKAEDCMPQ])")


@dataclass
class Column:
    name: str
    code: str
    repeat: int
    offset: int
    width: int
    scale: float | None = None
    zero: float | None = None
    null: int | None = None


@dataclass
class Unit:
    index: int
    header_start: int
    header_blocks: int
    data_start: int
    data_bytes: int
    cards: dict = field(default_factory=dict)
    ttypes: list = field(default_factory=list)

    @property
    def end(self) -> int:
        """Offset just past the data, padded to whole blocks."""
        return self.data_start + -(-self.data_bytes // BLOCK) * BLOCK

    @property
    def is_table(self) -> bool:
        x = str(self.cards.get("XTENSION", "")).strip().upper()
        return x in ("BINTABLE", "TABLE")

    @property
    def extname(self) -> str | None:
        v = self.cards.get("EXTNAME")
        return None if v is None else str(v).rstrip()

    @property
    def n_rows(self) -> int:
        return int(self.cards.get("NAXIS2", 0)) if self.is_table else 0

    @property
    def row_bytes(self) -> int:
        return int(self.cards.get("NAXIS1", 0)) if self.is_table else 0


def parse_value(text: str):
    """Value of a card's value field: a quoted string (with '' escapes), T/F, a number."""
    t = text.strip()
    if t.startswith("'"):
        out, i = [], 1
        while i < len(t):
            ch = t[i]
            if ch == "'":
                if i + 1 < len(t) and t[i + 1] == "'":
                    out.append("'")
                    i += 2
                    continue
                break
            out.append(ch)
            i += 1
        return "".join(out)
    t = t.split("/", 1)[0].strip()
    if t in ("T", "F"):
        return t == "T"
    try:
        return int(t)
    except ValueError:
        pass
    try:
        return float(t.replace("D", "E"))
    except ValueError:
        return t or None


def starts_fits(buf: bytes) -> bool:
    """True when the first card is ``SIMPLE = T``."""
    if len(buf) < CARD:
        return False
    card = buf[:CARD].decode("ascii", "replace")
    return card[:8].strip() == "SIMPLE" and card[8:10] == "= " and parse_value(card[10:]) is True


def _read_header(buf: bytes, start: int):
    """(cards, blocks used) of the header at ``start``, or None if it is incomplete."""
    cards, ttypes = {}, {}
    pos = start
    while pos + BLOCK <= len(buf):
        block = buf[pos : pos + BLOCK].decode("ascii", "replace")
        pos += BLOCK
        for i in range(0, BLOCK, CARD):
            card = block[i : i + CARD]
            key = card[:8].strip().upper()
            if key == "END":
                return cards, ttypes, (pos - start) // BLOCK
            if card[8:10] == "= " and key:
                v = parse_value(card[10:])
                cards[key] = v
                m = re.fullmatch(r"TTYPE(\d+)", key)
                if m:
                    ttypes[int(m.group(1))] = v
    return None


def _data_bytes(cards: dict) -> int:
    naxis = int(cards.get("NAXIS", 0) or 0)
    if naxis == 0:
        return 0
    size = 1
    for i in range(1, naxis + 1):
        size *= int(cards.get(f"NAXIS{i}", 0) or 0)
    bitpix = abs(int(cards.get("BITPIX", 8) or 8))
    gcount = int(cards.get("GCOUNT", 1) or 1)
    pcount = int(cards.get("PCOUNT", 0) or 0)
    return bitpix // 8 * gcount * (pcount + size)


def walk(buf: bytes) -> tuple[list[Unit], bool]:
    """All complete units of a FITS file, and whether the file is complete.

    The walk stops at the first unit whose header is incomplete; the file is incomplete
    when that happens or when some unit's padded data ends past the last byte."""
    units: list[Unit] = []
    pos, complete = 0, True
    while pos < len(buf):
        got = _read_header(buf, pos)
        if got is None:
            complete = False
            break
        cards, ttypes, blocks = got
        u = Unit(len(units), pos, blocks, pos + blocks * BLOCK, _data_bytes(cards), cards)
        if u.is_table:
            u.ttypes = [str(ttypes[k]).rstrip() for k in sorted(ttypes)]
        units.append(u)
        if u.end > len(buf):
            complete = False
            break
        pos = u.end
    return units, complete


def table_columns(unit: Unit) -> list[Column]:
    """Every column of a binary table with its byte offset (bit and vector columns too)."""
    cols, offset = [], 0
    n = int(unit.cards.get("TFIELDS", 0) or 0)
    for i in range(1, n + 1):
        form = str(unit.cards.get(f"TFORM{i}", ""))
        m = _TFORM.match(form)
        if not m:
            raise ValueError(f"unsupported TFORM{i} {form!r}")
        repeat = int(m.group(1)) if m.group(1) else 1
        code = m.group(2)
        width = -(-repeat // 8) if code == "X" else repeat * FORMAT_BYTES[code]
        name = str(unit.cards.get(f"TTYPE{i}", f"COL{i}")).strip()
        scale, zero, null = unit.cards.get(f"TSCAL{i}"), unit.cards.get(f"TZERO{i}"), unit.cards.get(f"TNULL{i}")
        cols.append(Column(name, code, repeat, offset, width,
                           None if scale is None else float(scale), None if zero is None else float(zero),
                           None if null is None else int(null)))
        offset += width
    return cols


def events_unit(units: list[Unit], extname: str = "EVENTS") -> Unit | None:
    """The last table whose EXTNAME, upper-cased and trimmed, is ``extname``."""
    found = None
    for u in units:
        if u.is_table and u.extname is not None and u.extname.strip().upper() == extname:
            found = u
    return found


def check(buf: bytes) -> tuple[str, int | None]:
    """(status, rows): empty, not_fits, truncated, no_events, zero_rows or ok."""
    if len(buf) == 0:
        return "empty", None
    if not starts_fits(buf):
        return "not_fits", None
    units, complete = walk(buf)
    if not complete:
        return "truncated", None
    ev = events_unit(units)
    if ev is None:
        return "no_events", None
    if ev.n_rows == 0:
        return "zero_rows", None
    return "ok", ev.n_rows


def decode_raw(rows: np.ndarray, code: str, offset: int, scale, zero, null):
    """Decode one scalar column from ``rows`` (uint8, one row per line).

    Returns (values as float64, valid mask, whether the values are single precision)."""
    if code not in FORMAT_DTYPE:
        raise ValueError(f"unsupported column format {code}")
    count = rows.shape[0]
    dt = np.dtype(FORMAT_DTYPE[code])
    raw = np.ascontiguousarray(rows[:, offset : offset + dt.itemsize]).view(dt).reshape(count)
    valid = np.ones(count, dtype=bool)
    if code in ("B", "I", "J", "K") and null is not None:
        valid &= raw != null
    vals = raw.astype(np.float64)
    if scale is not None:
        vals = vals * scale
    if zero is not None:
        vals = vals + zero
    return vals, valid, code == "E" and scale is None and zero is None


