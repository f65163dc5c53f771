"""Range joins as binned equi-joins.

A join on ``start <= time <= end`` alone plans as a nested-loop join.  Here each
interval is exploded to the fixed-width time bins it touches and each point gets
its one bin, so the join is a hash (or broadcast) equi-join on ``(keys, bin)``
followed by the exact closed-interval test.  A point meets an interval in exactly
one bin, so no de-duplication is needed.  The bin width should be near the typical
interval length: a day for airborne windows, an hour for bottle fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.functions.timefn import MICROS_PER_SECOND, micros

BIN_COL = "_bin"


def point_bin(time, width_seconds: float) -> Column:
    """The bin number holding a timestamp."""
    step = F.lit(int(width_seconds * MICROS_PER_SECOND))
    us = micros(time)
    return ((us - F.pmod(us, step)) / step).cast("long")


def interval_bins(start, end, width_seconds: float) -> Column:
    """Array of bin numbers touched by the closed interval ``[start, end]`` (empty if end < start)."""
    lo = point_bin(start, width_seconds)
    hi = point_bin(end, width_seconds)
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


def explode_intervals(intervals: DataFrame, start: str, end: str, width_seconds: float) -> DataFrame:
    """One row per interval and bin it touches."""
    return intervals.withColumn(BIN_COL, F.explode(interval_bins(F.col(start), F.col(end), width_seconds)))


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    time: str,
    start: str,
    end: str,
    keys: Sequence[tuple[str, str]] = (),
    width_seconds: float = 86_400.0,
    how: str = "inner",
) -> DataFrame:
    """Join points to every interval whose closed range holds the point's time.

    ``keys`` lists ``(point column, interval column)`` pairs that must also match
    (for example the aircraft).  ``how`` is ``inner``, ``left`` (points kept) or
    ``right`` (every exploded interval row kept).
    Null keys never match.  The interval side should already carry a broadcast
    hint when it is a measured small table.
    """
    p = points.withColumn(BIN_COL, point_bin(F.col(time), width_seconds))
    iv = explode_intervals(intervals, start, end, width_seconds).withColumnRenamed(BIN_COL, "_ibin")
    cond = p[BIN_COL] == iv["_ibin"]
    for pk, ik in keys:
        cond = cond & (p[pk] == iv[ik])
    cond = cond & p[time].between(iv[start], iv[end])
    return p.join(iv, cond, how).drop(BIN_COL, "_ibin")


def assign_interval(
    points: DataFrame,
    intervals: DataFrame,
    time: str,
    start: str,
    end: str,
    label: str,
    out: str,
    keys: Sequence[tuple[str, str]] = (),
    width_seconds: float = 86_400.0,
) -> DataFrame:
    """Give each point the ``label`` of every interval whose closed range holds its time, as ``out``.

    Points in no interval are dropped; a point in two overlapping intervals
    appears once per interval.  Only ``label`` and the key columns of
    ``intervals`` are joined, so interval columns never clash with point columns.
    """
    iv_cols = {label: "_iv_label", start: "_iv_start", end: "_iv_end"}
    iv = intervals.select(
        *[F.col(c).alias(a) for c, a in iv_cols.items()],
        *[F.col(ik).alias(f"_iv_k{i}") for i, (_, ik) in enumerate(keys)],
    )
    renamed_keys = [(pk, f"_iv_k{i}") for i, (pk, _) in enumerate(keys)]
    joined = range_join(points, iv, time, "_iv_start", "_iv_end", renamed_keys, width_seconds)
    drop = ["_iv_start", "_iv_end", *[k for _, k in renamed_keys]]
    if out in points.columns:
        joined = joined.drop(out)
    return joined.drop(*drop).withColumnRenamed("_iv_label", out)


def interval_mean(
    intervals: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    time: str,
    cols: Sequence[str],
    keys: Sequence[tuple[str, str]] = (),
    width_seconds: float = 3_600.0,
) -> DataFrame:
    """Per interval, the null-skipping mean of each point column over the closed range.

    ``key`` identifies an interval; every interval column is kept, and an interval
    that holds no point keeps null means.  ``keys`` lists ``(interval column,
    point column)`` pairs that must also match.  The join is a binned equi-join,
    then one aggregate per interval, so no interval meets a point twice.
    """
    key = list(key)
    pts = points.select(
        F.col(time).alias("_pt_time"),
        *[F.col(pk).alias(f"_pt_k{i}") for i, (_, pk) in enumerate(keys)],
        *[F.col(c).alias(f"_pt_{c}") for c in cols],
    )
    joined = range_join(
        pts, intervals, "_pt_time", start, end, [(f"_pt_k{i}", ik) for i, (ik, _) in enumerate(keys)], width_seconds, how="right"
    )
    passthrough = [c for c in intervals.columns if c not in key]
    return joined.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in passthrough],
        *[F.avg(f"_pt_{c}").alias(c) for c in cols],
    ).select(*intervals.columns, *cols)
