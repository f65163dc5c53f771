"""Scalar column functions: quality masks, detection flags, altitude groupings, scales."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN becomes null, so means skip it and comparisons treat it as unknown."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def mask_spikes(col, lo: float = -1e6, hi: float = 1e6) -> Column:
    """Values outside the closed range ``[lo, hi]`` become null; the row stays."""
    c = _c(col)
    return F.when(c.between(lo, hi), c)


def lod_flag(mr, u, lod) -> Column:
    """True when the value is below its detection limit: ``mr - u < lod``; null if any input is."""
    return (_c(mr) - _c(u)) < _c(lod)


def altitude_band(alt, bands=((9000.0, 9400.0, True), (9400.0, 9600.0, False))) -> Column:
    """Cruise-altitude band: 1 for [9000, 9400], 2 for (9400, 9600], 3 above 10000, else 0.

    The first matching rule wins; a null altitude falls to band 0.
    """
    a = _c(alt)
    return (
        F.when(a.between(9000, 9400), F.lit(1))
        .when((a > 9400) & (a <= 9600), F.lit(2))
        .when(a > 10000, F.lit(3))
        .otherwise(F.lit(0))
        .cast("long")
    )


def floor_to(col, width: float = 200.0) -> Column:
    """Floor to a multiple of ``width`` (-50 gives -200 for width 200)."""
    c = _c(col).cast("double")
    return c - F.pmod(c, F.lit(float(width)))


def round_to(col, digits: int = -3) -> Column:
    """Round half to even at ``digits`` (8500 gives 8000 for -3)."""
    return F.bround(_c(col).cast("double"), digits)


def pseudo_log(col, sigma: float = 1.0, base: float = 10.0) -> Column:
    """Signed pseudo-log scale ``asinh(x / (2 sigma)) / ln(base)``, linear near zero."""
    x = _c(col) / (2.0 * sigma)
    # asinh is odd, and loses precision for large negative values.
    return F.signum(x) * F.asinh(F.abs(x)) / math.log(base)


def log10_positive(col) -> Column:
    """``log10(x)`` for positive x, null otherwise."""
    c = _c(col)
    return F.when(c > 0, F.log10(c))


def label_values(col, mapping: Mapping[str, str]) -> Column:
    """Map a name to its display label; names without a label give null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _c(col))


def trim_whitespace(col) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def is_stratospheric(o3, rh, ch4=None, o3_min=300.0, rh_max=20.0, ch4_max=1900.0) -> Column:
    """Ozone above 300 ppbv with humidity under 20 %, optionally methane under 1900 ppbv.

    Unknown inputs give false, so such rows never count as stratospheric.
    """
    cond = (_c(o3) > o3_min) & (_c(rh) < rh_max)
    if ch4 is not None:
        cond = cond & (_c(ch4) < ch4_max)
    return F.coalesce(cond, F.lit(False))


def classify_species(name, others) -> Column:
    """Names listed in ``others`` are 'other'; every other name is a VOC."""
    return F.when(_c(name).isin(list(others)), F.lit("other")).otherwise(F.lit("voc"))


def sum_species(*cols) -> Column:
    """Sum of species columns (NOx from NO and NO2); null if any is null."""
    out = _c(cols[0])
    for c in cols[1:]:
        out = out + _c(c)
    return out


def apply_bias(value, bias, sign: float = -1.0) -> Column:
    """Bias-corrected value ``value + sign * bias``; the instrument offset is subtracted by default."""
    return _c(value) + F.lit(float(sign)) * _c(bias)


def describe_sample(region, index, case, bottle) -> Column:
    """Hover text naming a bottle's region, index in its region, case and bottle."""
    return F.concat(
        F.lit("Region: "),
        _c(region),
        F.lit("<br>Bottle Index: "),
        _c(index).cast("string"),
        F.lit("<br>SWAS Case: "),
        _c(case),
        F.lit("<br>SWAS Bottle: "),
        _c(bottle),
    )


def flag_detection_limit(df: DataFrame, mr: str = "mr", u: str = "u", lod: str = "lod", out: str = "lod_flag") -> DataFrame:
    """Add the detection flag ``mr - u < lod`` and the error bounds ``mr - u`` and ``mr + u``."""
    return df.withColumns(
        {out: lod_flag(mr, u, lod), f"{mr}_lower": _c(mr) - _c(u), f"{mr}_upper": _c(mr) + _c(u)}
    )


def filter_quality(df: DataFrame, flag: str, allowed, values=None) -> DataFrame:
    """Keep rows whose ``flag`` is one of ``allowed``; with ``values``, mask those columns instead.

    Masking keeps every row and nulls the listed values where the flag is not
    allowed (or unknown), for wide tables that carry several species per row.
    """
    ok = _c(flag).isin(list(allowed))
    if values is None:
        return df.where(ok)
    return df.withColumns({v: F.when(ok, _c(v)) for v in values})
