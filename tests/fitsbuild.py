"""Builds FITS files for tests by packing cards and rows directly (independent of the
reader under test).  All files are made up for the tests."""

import numpy as np


def card(key, value=None, comment=""):
    if value is None:
        return f"{key:<80}"[:80]
    if isinstance(value, bool):
        v = f"{'T' if value else 'F':>20}"
    elif isinstance(value, str):
        v = f"'{value:<8}'"
    else:
        v = f"{value:>20}"
    return f"{key:<8}= {v}{(' / ' + comment) if comment else ''}"[:80].ljust(80)


def header(cards, min_blocks=1):
    text = "".join(cards) + card("END")
    blocks = max(min_blocks, -(-len(text) // 2880))
    return text.ljust(blocks * 2880).encode("ascii")


def primary():
    return header([card("SIMPLE", True), card("BITPIX", 8), card("NAXIS", 0), card("EXTEND", True)])


def bintable(extname, columns, rows, extra_cards=(), min_blocks=1):
    """columns: list of (name, tform, numpy big-endian dtype or None for raw bytes, cards dict)."""
    widths = []
    for name, tform, dt, _ in columns:
        widths.append(np.dtype(dt).itemsize if dt is not None else int(tform[:-1]) // 8 if tform.endswith("X") else 12)
    naxis1 = sum(widths)
    cards = [card("XTENSION", "BINTABLE"), card("BITPIX", 8), card("NAXIS", 2), card("NAXIS1", naxis1),
             card("NAXIS2", len(rows)), card("PCOUNT", 0), card("GCOUNT", 1), card("TFIELDS", len(columns))]
    for i, (name, tform, dt, extra) in enumerate(columns, 1):
        cards.append(card(f"TTYPE{i}", name))
        cards.append(card(f"TFORM{i}", tform))
        for k, v in (extra or {}).items():
            cards.append(card(f"{k}{i}", v))
    if extname is not None:
        cards.append(card("EXTNAME", extname))
    cards.extend(extra_cards)
    body = bytearray()
    for row in rows:
        for (name, tform, dt, _), w, v in zip(columns, widths, row):
            if dt is None:
                body += bytes(w)
            else:
                body += np.array([v], dtype=dt).tobytes()
    data = bytes(body).ljust(-(-len(body) // 2880) * 2880, b"\0") if body else b""
    return header(cards, min_blocks) + data


CORE = [("TIME", "1D", ">f8", None), ("RA", "1E", ">f4", None), ("DEC", "1E", ">f4", None), ("ENERGY", "1E", ">f4", None)]


def plain(rows):
    return primary() + bintable("EVENTS", CORE, rows)
