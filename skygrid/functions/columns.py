"""Column expressions for sky cells, energy bins and value hygiene.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation.  Casts that could fail under ANSI mode (NaN or infinity to an integer) are
``try_cast`` so that a reordered filter can never turn bad input into a task failure;
jobs filter invalid rows before using the results anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skygrid.params import EnergyAxis, Grid

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is neither null, NaN nor infinite (never null itself).

    NaN sorts above +inf in Spark, so ``abs(x) < inf`` is false for NaN and both infinities;
    the explicit null test makes the result false (not null) for nulls and lets Parquet
    scans push ``IsNotNull`` down.
    """
    return col(c).isNotNull() & (F.abs(col(c)) < F.lit(_INF))


def all_finite(*cs: str | Column) -> Column:
    cond = F.lit(True)
    for c in cs:
        cond = cond & is_finite(c)
    return cond


def widen(c: str | Column) -> Column:
    """Exact widening of a single-precision value to DOUBLE."""
    return col(c).cast("double")


def no_negative_zero(c: str | Column) -> Column:
    """Return -0.0 as 0.0 (adding +0.0 maps -0.0 to +0.0 and leaves everything else)."""
    return col(c) + F.lit(0.0)


def cell_index(c: str | Column, grid: Grid) -> Column:
    """BIGINT cell index of a coordinate, in units of 10^-p degree.

    ``nearest`` rounds the exact product ``value * 10^p`` to an integer, halves to even;
    ``truncate`` cuts toward zero.  The product is exact in DOUBLE for float32 input.
    """
    x = widen(c)
    if grid.precision:
        x = x * F.lit(float(grid.scale))
    if grid.mode == "nearest":
        x = F.rint(x)
    elif grid.mode == "truncate":
        pass  # the cast below truncates toward zero
    else:
        raise ValueError("exact positions have no cell index")
    return x.try_cast("long")


def cell_degrees(ix: str | Column, grid: Grid) -> Column:
    """Cell centre in degrees as DOUBLE (never -0.0)."""
    v = col(ix).cast("double")
    return v / F.lit(float(grid.scale)) if grid.precision else v


def energy_bin(c: str | Column, axis: EnergyAxis) -> Column:
    """``floor(energy / width)`` as INT, with no cut (negative and high energies included)."""
    return F.floor(widen(c) / F.lit(float(axis.width_mev))).try_cast("int")


def in_range_bin(c: str | Column, axis: EnergyAxis) -> Column:
    """The energy bin when it lies in ``0 .. n_bins-1``, else null."""
    b = energy_bin(c, axis)
    return F.when((b >= 0) & (b < axis.n_bins), b)


def float_text(c: str | Column) -> Column:
    """Shortest decimal text of a FLOAT that reads back to the same value, always in
    positional notation with at least one digit after the point (``104.69273``,
    ``10000.0``, ``0.0005``).

    Spark's FLOAT to STRING cast gives the digits; its scientific form (below 1e-3 and from
    1e7) is rewritten positionally by moving the point, so no precision is lost at any
    magnitude.
    """
    s = col(c).cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, F.rpad(digits, exp + 1, F.lit("0")), F.lit(".0"))
    return F.when(~s.contains("E"), s).when(exp < 0, small).otherwise(whole)


def week_of_path(path: str | Column) -> Column:
    """Week number from a path folder such as ``.../w0872/...`` (INT, null if absent)."""
    w = F.regexp_extract(col(path), r"/w(\d{4})/", 1)
    return F.when(w != "", w.cast("int"))


