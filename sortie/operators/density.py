"""Gaussian kernel density estimates per group on a shared evaluation grid.

The bandwidth follows the normal-reference rule
``h = 0.9 * min(sd, IQR/1.34) * n^(-1/5)``; if that minimum is 0 it falls back to
``sd``, then to ``|x|`` of the group's smallest value, then to 1.  Densities are
evaluated at ``points`` evenly spaced values spanning the range of all groups.

``kde_exact`` sums one kernel term per row and grid point.  ``kde_binned`` first
spreads each row linearly onto a per-group grid of width ``h/40`` (a partial
aggregate, so the work after it scales with occupied bins, not rows) and then
evaluates every grid point for every occupied bin.  Group statistics are one small aggregate, measured and
broadcast back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.operators.joins import bounded_broadcast
from sortie.operators.quantiles import exact_quantiles

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _phi(z: Column) -> Column:
    return F.exp(-0.5 * z * z) * INV_SQRT_2PI


def _bandwidth(n: Column, sd: Column, q25: Column, q75: Column, xmin: Column) -> Column:
    lo = F.least(sd, (q75 - q25) / 1.34)
    lo = (
        F.when(lo != 0, lo)
        .when(sd != 0, sd)
        .when(F.abs(xmin) != 0, F.abs(xmin))
        .otherwise(F.lit(1.0))
    )
    return 0.9 * lo * F.pow(n.cast("double"), -0.2)


def grid_range(values: DataFrame, x: str = "x") -> tuple[float | None, float | None]:
    """Minimum and maximum of ``x`` over all rows: one scalar aggregate."""
    row = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    return row["lo"], row["hi"]


def group_statistics(values: DataFrame, by: Sequence[str], x: str = "x") -> DataFrame:
    """Count, sd, quartiles, smallest value and bandwidth of groups with at least two rows.

    The quartiles interpolate between order statistics and come from
    :func:`exact_quantiles`, which never holds a large group in one task.
    """
    by = list(by)
    extra = [F.stddev_samp(x).alias("sd"), F.min(x).alias("xmin")]
    stats = exact_quantiles(values, by, x, [0.25, 0.75], out="_q", extra=extra).where(F.col("n") >= 2)
    width = _bandwidth(F.col("n"), F.col("sd"), F.col("_q")[0], F.col("_q")[1], F.col("xmin"))
    return stats.select(*by, "n", "sd", "xmin", width.alias("bandwidth"))


def _grid_point(k: Column, lo: float, step: float) -> Column:
    return F.lit(lo) + (k - 1).cast("double") * F.lit(step)


def kde_exact(values: DataFrame, by: Sequence[str], x: str = "x", points: int = 512) -> DataFrame:
    """Exact density: ``sum(phi((g - x)/h)) / (n h)`` at every grid point, one term per row."""
    lo, hi = grid_range(values, x)
    if lo is None:
        return _empty(values, by)
    step = (hi - lo) / (points - 1)
    stats = bounded_broadcast(group_statistics(values, by, x))
    rows = values.join(stats, list(by)).withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    g = _grid_point(F.col("point"), lo, step)
    terms = rows.withColumn("_t", _phi((g - F.col(x)) / F.col("bandwidth")))
    return (
        terms.groupBy(*by, "point", "n", "bandwidth")
        .agg(F.sum("_t").alias("_s"))
        .select(
            *by,
            F.col("point").cast("long").alias("point"),
            _grid_point(F.col("point"), lo, step).alias("x"),
            (F.col("_s") / (F.col("n") * F.col("bandwidth"))).alias("density"),
            F.col("n").cast("long").alias("n"),
            "bandwidth",
        )
    )


def kde_binned(
    values: DataFrame, by: Sequence[str], x: str = "x", points: int = 512, bins_per_bandwidth: int = 40
) -> DataFrame:
    """Linearly binned density with the same rows, groups and grid as :func:`kde_exact`."""
    lo, hi = grid_range(values, x)
    if lo is None:
        return _empty(values, by)
    step = (hi - lo) / (points - 1)
    stats = bounded_broadcast(group_statistics(values, by, x))
    delta = F.col("bandwidth") / bins_per_bandwidth
    t = (F.col(x) - F.col("xmin")) / delta
    rows = values.join(stats, list(by)).withColumn("_t", t).withColumn("_j", F.floor("_t").cast("long"))
    spread = rows.select(
        *by,
        "n",
        "bandwidth",
        "xmin",
        F.inline(
            F.array(
                F.struct(F.col("_j").alias("j"), (F.lit(1.0) - (F.col("_t") - F.col("_j"))).alias("w")),
                F.struct((F.col("_j") + 1).alias("j"), (F.col("_t") - F.col("_j")).alias("w")),
            )
        ),
    )
    binned = spread.groupBy(*by, "n", "bandwidth", "xmin", "j").agg(F.sum("w").alias("w"))
    centre = F.col("xmin") + F.col("j") * F.col("bandwidth") / bins_per_bandwidth
    binned = binned.withColumn("_c", centre)
    ks = F.sequence(F.lit(1), F.lit(points))
    terms = binned.withColumn("point", F.explode(ks)).withColumn(
        "_t", F.col("w") * _phi((_grid_point(F.col("point"), lo, step) - F.col("_c")) / F.col("bandwidth"))
    )
    sums = terms.groupBy(*by, "point").agg(F.sum("_t").alias("_s"))
    grid = stats.select(*by, "n", "bandwidth").withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    return grid.join(sums, [*by, "point"], "left").select(
        *by,
        F.col("point").cast("long").alias("point"),
        _grid_point(F.col("point"), lo, step).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("n") * F.col("bandwidth"))).alias("density"),
        F.col("n").cast("long").alias("n"),
        "bandwidth",
    )


def _empty(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.where(F.lit(False)).select(
        *by,
        F.lit(0).cast("long").alias("point"),
        F.lit(0.0).alias("x"),
        F.lit(0.0).alias("density"),
        F.lit(0).cast("long").alias("n"),
        F.lit(0.0).alias("bandwidth"),
    )
