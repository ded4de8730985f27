"""Frozen parameter objects shared by every job."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Grid:
    """How sky positions become cells.

    ``precision`` is the number of decimals of a degree kept (cells are 10^-p degree wide).
    ``mode`` is ``"nearest"`` (round halves to even, RA 360 does not wrap), ``"truncate"``
    (toward zero, so DEC cell 0 spans -1 < DEC < 1) or ``"exact"`` (no gridding at all).
    """

    precision: int = 0
    mode: str = "nearest"

    def __post_init__(self) -> None:
        if self.mode not in ("nearest", "truncate", "exact"):
            raise ValueError(f"unknown grid mode {self.mode!r}")
        if not 0 <= self.precision <= 6:
            raise ValueError("precision must lie in 0..6")

    @property
    def scale(self) -> int:
        return 10**self.precision


@dataclass(frozen=True)
class EnergyAxis:
    """Half-open energy bins ``[k*w, (k+1)*w)`` MeV for k in ``0 .. n_bins-1``.

    ``n_bins = ceil(max_mev / width_mev)``; when the width does not divide the maximum the
    last bin runs past it.
    """

    width_mev: int = 10_000
    max_mev: int = 400_000

    def __post_init__(self) -> None:
        if self.width_mev <= 0 or self.max_mev <= 0:
            raise ValueError("bin width and maximum energy must be positive")

    @property
    def n_bins(self) -> int:
        return math.ceil(self.max_mev / self.width_mev)

    def column_names(self, prefix: str = "n_") -> list[str]:
        digits = max(2, len(str(self.n_bins - 1)))
        return [f"{prefix}{k:0{digits}d}" for k in range(self.n_bins)]

    def labels(self) -> list[str]:
        """Export headers such as ``0.0-10.0 GeV``: bin edges in GeV with one decimal."""
        out = []
        for k in range(self.n_bins):
            lo = k * self.width_mev / 1000.0
            hi = (k + 1) * self.width_mev / 1000.0
            out.append(f"{lo}-{hi} GeV")
        return out

    def tag(self) -> str:
        return f"w{self.width_mev}_m{self.max_mev}"


@dataclass(frozen=True)
class Bands:
    """Inclusive bin ranges summed into the red, green and blue channels."""

    red: tuple[int, int] = (0, 5)
    green: tuple[int, int] = (6, 11)
    blue: tuple[int, int] | None = (12, 17)

    @staticmethod
    def equal(n_bins: int = 18) -> "Bands":
        """Three equal bands over the first ``n_bins`` bins (six bins each for 18)."""
        g = n_bins // 3
        return Bands((0, g - 1), (g, 2 * g - 1), (2 * g, 3 * g - 1))

    @staticmethod
    def image() -> "Bands":
        """The colouring the sky image uses: red is bin 0, green bins 1-6, blue empty."""
        return Bands((0, 0), (1, 6), None)


DEFAULT_GRID = Grid()
DEFAULT_AXIS = EnergyAxis()
