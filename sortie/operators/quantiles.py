"""Exact group quantiles that never hold a large group in one task.

Spark's ``percentile`` is exact but keeps every value of a group in one
aggregation buffer, so one group holding a third of all rows would land in one
task.  ``exact_quantiles`` uses it only for groups of at most
``max_group_rows`` values (a proven bound on that buffer).  Larger groups are
resolved by histogram narrowing. The order statistics that the quantiles need
are the targets, and each target keeps a value interval known to hold it and the
number of values below that interval.  Every pass spreads the values inside
each target's interval over ``bins`` equal-width bins with a map-side combined
count, min and max, then moves the target to the one bin holding its rank.  A
target is done when its bin holds a single distinct value or at most
``gather_rows`` values, which are then sorted within one bounded group.

Quantiles interpolate linearly between order statistics at position
``(n - 1) * p`` (the same definition as Spark's ``percentile`` and DuckDB's
``quantile_cont``).  Nulls are skipped; NaN must already be null.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.operators.joins import bounded_broadcast, materialize

EXACT_GROUP_MAX_ROWS = 100_000
NARROWING_BINS = 4096
GATHER_MAX_ROWS = 50_000


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other, as grouping treats them."""
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def _targets(counts: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    """Order statistics (0-based ranks) that the quantiles of each large group need."""
    ranks = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        weights = [(F.ceil(h) - h).alias("_wlo"), (h - lo).alias("_whi")]
        ranks.append(F.struct(F.lit(i).alias("_p"), lo.cast("long").alias("_k"), *weights))
    per_prob = counts.select(*by, "_n", "_min", "_max", F.inline(F.array(*ranks)))
    rank_pair = F.array(F.col("_k"), F.least(F.col("_k") + 1, F.col("_n") - 1))
    return per_prob.select(
        *by, "_n", "_p", "_k", "_wlo", "_whi", "_min", "_max", F.explode(F.array_distinct(rank_pair)).alias("_r")
    )


def _range_bin(bins: int) -> Column:
    """The bin of ``_x`` between ``_lo`` and ``_hi``; infinite values have bins of their own beyond both ends.

    The least and greatest value never share a bin, so every pass narrows the range.
    """
    largest = F.lit(sys.float_info.max)
    lo, hi = F.greatest("_lo", -largest), F.least("_hi", largest)
    # Half of each value where the whole width would be infinite.
    part = F.when(hi - lo > largest, 0.5).otherwise(1.0)
    inner = F.floor(F.try_divide(F.col("_x") * part - lo * part, hi * part - lo * part) * bins).cast("long")
    return F.when(F.col("_x") < -largest, -1).when(F.col("_x") > largest, bins).otherwise(F.coalesce(F.least(inner, F.lit(bins - 1)), F.lit(0)))


def _narrow(vals: DataFrame, by: list[str], targets: DataFrame, bins: int, gather_rows: int) -> DataFrame:
    """Resolve each distinct target rank of each group to its value, exactly."""
    state = targets.select(
        *by, "_r", F.col("_min").alias("_lo"), F.col("_max").alias("_hi"), F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_cnt")
    )
    state = materialize(state.distinct())
    done: DataFrame | None = None
    # Every pass narrows each open range, so the passes end.
    while True:
        settled = (F.col("_lo") == F.col("_hi")) | (F.col("_cnt") <= gather_rows)
        finished = state.where(settled)
        done = finished if done is None else done.unionByName(finished)
        open_ = state.where(~settled)
        if open_.isEmpty():
            break
        st = bounded_broadcast(open_.select(*by, "_r", "_lo", "_hi", "_below"))
        inside = _join(vals, st, by).where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
        b = _range_bin(bins)
        hist = inside.groupBy(*by, "_r", "_below", b.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_bmin"), F.max("_x").alias("_bmax")
        )
        w = Window.partitionBy(*by, "_r").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        start = F.col("_below") + F.col("_before")
        pick = hist.where((start <= F.col("_r")) & (F.col("_r") < start + F.col("_c")))
        state = materialize(
            pick.select(*by, "_r", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"), start.alias("_below"), F.col("_c").alias("_cnt"))
        )
    done = bounded_broadcast(done)
    single = done.where(F.col("_lo") == F.col("_hi")).select(*by, "_r", F.col("_lo").alias("_v"))
    few = done.where(F.col("_lo") != F.col("_hi")).select(*by, "_r", "_lo", "_hi", "_below")
    gathered = (
        _join(vals, few, by)
        .where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*by, "_r", "_below")
        .agg(F.sort_array(F.collect_list("_x")).alias("_xs"))
        .select(*by, "_r", F.get(F.col("_xs"), (F.col("_r") - F.col("_below")).cast("int")).alias("_v"))
    )
    return single.unionByName(gathered)


def exact_quantiles(
    values: DataFrame,
    by: Sequence[str],
    x: str,
    probs: Sequence[float],
    out: str = "q",
    extra: Sequence[Column] = (),
    carry: Sequence[str] = (),
    max_group_rows: int = EXACT_GROUP_MAX_ROWS,
    bins: int = NARROWING_BINS,
    gather_rows: int = GATHER_MAX_ROWS,
) -> DataFrame:
    """Exact quantiles of ``x`` per group: ``by`` columns, ``n``, an array ``out`` in ``probs`` order.

    ``extra`` are further aggregates of each group over its rows whose ``x`` is not
    null, computed in the same pass from the columns named in ``carry`` (and
    ``x``); they come after ``out``.  Groups
    whose values of ``x`` are all null get no row.
    """
    by = list(by)
    carried = [c for c in carry if c not in by and c != x]
    vals = values.select(*by, *carried, F.col(x).cast("double").alias("_x"), F.col(x)).where(F.col("_x").isNotNull())
    extra = list(extra)
    counts = bounded_broadcast(
        vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    )
    large_counts = counts.where(F.col("_n") > max_group_rows)
    pct = F.percentile("_x", [float(p) for p in probs]).alias(out)
    if large_counts.isEmpty():
        return vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), pct, *extra)
    small_groups = counts.where(F.col("_n") <= max_group_rows).select(*by)
    small = _join(vals, small_groups, by, "left_semi").groupBy(*by).agg(F.count(F.lit(1)).alias("n"), pct, *extra)
    large_vals = materialize(_join(vals, large_counts.select(*by), by, "left_semi"))
    targets = bounded_broadcast(_targets(large_counts, by, probs))
    resolved = bounded_broadcast(_narrow(large_vals.select(*by, "_x"), by, targets, bins, gather_rows))
    lo = resolved.select(*by, F.col("_r").alias("_k"), F.col("_v").alias("_vk"))
    hi = resolved.select(*by, (F.col("_r") - 1).alias("_k"), F.col("_v").alias("_vk1"))
    per_prob = targets.select(*by, "_p", "_k", "_wlo", "_whi").distinct()
    # the same weighting of the two order statistics as Spark's percentile
    between = F.col("_wlo") * F.col("_vk") + F.col("_whi") * F.col("_vk1")
    per_prob = _join(_join(per_prob, lo, [*by, "_k"], "left"), hi, [*by, "_k"], "left").withColumn(
        "_q", F.when(F.col("_whi") == 0, F.col("_vk")).otherwise(between)
    )
    qs = per_prob.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_p", "_q"))).alias("_qs"))
    large = _join(qs, large_counts.select(*by, F.col("_n").alias("n")), by).select(
        *by, "n", F.transform("_qs", lambda s: s["_q"]).alias(out)
    )
    if extra:
        large = _join(large, large_vals.groupBy(*by).agg(*extra), by)
    return small.unionByName(large)
