"""Time-series operators: resampling with uncertainty, sequences and runs per flight.

Resampling is a hash aggregate on ``(keys, time bucket)``; buckets without rows are
not filled.  Sequence operators (lag, runs, elapsed time) work on the 10-second
grid, where one flight is at most a few thousand rows, and always order by time
within a flight with the time as tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.functions.timefn import floor_time, seconds_between


def resample_mean(
    df: DataFrame, time: str, every_seconds: float, by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Null-skipping mean of ``cols`` per key and epoch-aligned bucket, labelled by bucket start."""
    return df.groupBy(*by, floor_time(time, every_seconds).alias(time)).agg(
        *[F.avg(c).alias(c) for c in cols]
    )


def uncertainty_aggregates(mr: str = "mr", u: str = "u", lod: str = "lod") -> list[Column]:
    """Aggregates of one bucket: mean value, root-mean-square uncertainty, root-N reduced LOD.

    With N the number of rows in the bucket (rows with a null value count too):
    ``mr`` is the mean of non-null values; ``u = sqrt(sum(u^2) / N)``, null when any
    ``u`` is null; ``lod = mean(lod) / sqrt(N)``.  All three are plain hash-aggregate
    functions, so Spark combines them map-side before the shuffle.
    """
    n = F.count(F.lit(1))
    u_complete = F.count(u) == n
    return [
        F.avg(mr).alias(mr),
        F.when(u_complete, F.sqrt(F.sum(F.col(u) * F.col(u)) / n)).alias(u),
        (F.avg(lod) / F.sqrt(n)).alias(lod),
    ]


def resample_uncertainty(
    df: DataFrame,
    time: str,
    every_seconds: float,
    by: Sequence[str],
    mr: str = "mr",
    u: str = "u",
    lod: str = "lod",
) -> DataFrame:
    """Resample a measurement with uncertainty and detection limit to ``every_seconds`` buckets."""
    return df.groupBy(*by, floor_time(time, every_seconds).alias(time)).agg(*uncertainty_aggregates(mr, u, lod))


def weighted_aggregates(mr: str = "mr", u: str = "u", out_mean: str = "mrw", out_err: str = "u_mrw") -> list[Column]:
    """Inverse-variance weighted mean and its error within a group.

    ``w = 1/u^2`` (null for a null or non-positive ``u``); the mean is
    ``sum(w*mr)/sum(w)`` and is null if any row has a null ``w*mr``; the error is
    ``sqrt(1/sum(w))`` over rows with a weight.
    """
    w = F.when(F.col(u) > 0, 1.0 / (F.col(u) * F.col(u)))
    wm = w * F.col(mr)
    n = F.count(F.lit(1))
    return [
        F.when(F.count(wm) == n, F.try_divide(F.sum(wm), F.sum(w))).alias(out_mean),
        F.sqrt(F.try_divide(F.lit(1.0), F.sum(w))).alias(out_err),
    ]


def flight_window(by: Sequence[str], order: str) -> Window:
    """Rows of one flight (or other sequence key) in time order."""
    return Window.partitionBy(*by).orderBy(order)


def flag_level_flight(alt: str, w: Window, lag: int = 2, tolerance: float = 20.0) -> Column:
    """``abs(alt - alt two rows earlier) < tolerance``; null for the first rows or null altitudes."""
    return F.abs(F.col(alt) - F.lag(alt, lag).over(w)) < tolerance


def label_runs(df: DataFrame, by: Sequence[str], order: str, col: str, out: str = "run") -> DataFrame:
    """Number runs of equal consecutive values of ``col`` from 1 within each sequence.

    A new run starts at the first row, whenever the value differs from the previous
    row's, and at every row where either value is null (each null is its own run).
    """
    w = flight_window(by, order)
    prev = F.lag(col, 1).over(w)
    is_first = F.row_number().over(w) == 1
    starts = (is_first | F.col(col).isNull() | prev.isNull() | (F.col(col) != prev)).cast("long")
    return df.withColumn("_start", starts).withColumn(
        out, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_start")


def label_islands(df: DataFrame, by: Sequence[str], order: str, flag: str, out: str = "island") -> DataFrame:
    """Give each maximal run of consecutive rows with ``flag`` true a common id.

    Rows where ``flag`` is false or null break runs; their id is meaningless and
    callers keep only flagged rows.  The id is the number of non-flagged rows seen so
    far, which is constant along a run of flagged rows.
    """
    w = flight_window(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breaks = F.when(F.col(flag), F.lit(0)).otherwise(F.lit(1))
    return df.withColumn(out, F.sum(breaks).over(w))


def elapsed_seconds(df: DataFrame, by: Sequence[str], time: str, out: str = "elapsed") -> DataFrame:
    """Seconds since the earliest remaining row of each group (earlier filters move the origin)."""
    w = Window.partitionBy(*by)
    return df.withColumn(out, seconds_between(F.col(time), F.min(time).over(w)))
