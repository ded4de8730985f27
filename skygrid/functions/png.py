"""Minimal PNG encoding and decoding of 8-bit RGBA arrays (zlib only).

Used inside tasks to encode one image tile; the decoder serves round-trip checks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(tag: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)


def encode_rgba(pixels: np.ndarray, level: int = 6) -> bytes:
    """PNG bytes of an ``(height, width, 4)`` uint8 array (colour type 6, no interlace)."""
    if pixels.ndim != 3 or pixels.shape[2] != 4:
        raise ValueError("expected an (height, width, 4) array")
    h, w, _ = pixels.shape
    raw = np.zeros((h, 1 + 4 * w), dtype=np.uint8)
    raw[:, 1:] = pixels.astype(np.uint8).reshape(h, 4 * w)
    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level)) + _chunk(b"IEND", b"")


def decode_rgba(data: bytes) -> np.ndarray:
    """Decode a PNG written by :func:`encode_rgba` (RGBA, 8 bits, filter type 0),
    checking every chunk's CRC."""
    if not data.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    pos, idat, w, h = len(SIGNATURE), b"", 0, 0
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos : pos + 4])
        tag = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + n]
        (crc,) = struct.unpack(">I", data[pos + 8 + n : pos + 12 + n])
        if crc != zlib.crc32(tag + body) & 0xFFFFFFFF:
            raise ValueError(f"bad CRC in {tag!r}")
        if tag == b"IHDR":
            w, h, depth, ctype, _, _, _ = struct.unpack(">IIBBBBB", body)
            if depth != 8 or ctype != 6:
                raise ValueError("only 8-bit RGBA is supported")
        elif tag == b"IDAT":
            idat += body
        pos += 12 + n
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, 1 + 4 * w)
    if np.any(raw[:, 0] != 0):
        raise ValueError("only filter type 0 is supported")
    return raw[:, 1:].reshape(h, w, 4).copy()
