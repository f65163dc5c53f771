"""Iterative sigma clipping per group, for background levels of a noisy series.

What a round keeps of a group is always an interval, so a round passes on only two
bounds and a few counts for each group.  The values are stored once and never rewritten.
Each round is one aggregate over them, with the small table of bounds joined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.operators.joins import bounded_broadcast, materialize


def sigma_clip(values: DataFrame, by: Sequence[str], x: str = "x", nsigma: float = 3.0) -> DataFrame:
    """Clipped mean and sd per group with total, kept and round counts.

    Starting from all values, each round keeps the values with
    ``|x - mean| <= nsigma * sd`` of the previous kept set; a group stops when a
    round removes nothing or fewer than two values remain.  Equal values are all kept.
    Every earlier round removes a value, so the rounds end.  ``rounds`` counts the rounds
    that removed at least one value.
    """
    by = list(by)
    stored = materialize(values.select(*by, x))
    state = None
    while True:
        if state is None:
            rows, inside = stored, F.lit(True)
            before = [F.count(F.lit(1)).alias("n_total"), F.lit(None).cast("long").alias("_before"), F.lit(0).cast("long").alias("rounds")]
        else:
            limits = state.select(*by, "_low", "_high", F.col("n_total").alias("_total"), F.col("n_kept").alias("_n"), F.col("rounds").alias("_rounds"))
            rows = stored.join(limits, by)
            inside = F.coalesce(F.col(x) >= F.col("_low"), F.lit(True)) & F.coalesce(F.col(x) <= F.col("_high"), F.lit(True))
            before = [F.max("_total").alias("n_total"), F.max("_n").alias("_before"), F.max("_rounds").alias("rounds"), F.max("_low").alias("_l"), F.min("_high").alias("_h")]
        kept = F.when(inside, F.col(x))
        stats = rows.groupBy(*by).agg(
            F.avg(kept).alias("background"), F.stddev_samp(kept).alias("sd"), F.count(F.when(inside, True)).alias("n_kept"),
            (F.min(kept) == F.max(kept)).alias("_equal"), *before,
        )
        if state is None:
            stats = stats.withColumns({"_l": F.lit(None).cast("double"), "_h": F.lit(None).cast("double")})
        # The mean of equal values can be off by a rounding error while their deviation is 0.
        reach = F.when((F.col("n_kept") >= 2) & ~F.col("_equal") & ~F.isnan("sd"), nsigma * F.col("sd"))
        removed = F.coalesce(F.col("n_kept") < F.col("_before"), F.lit(False))
        state = bounded_broadcast(
            stats.withColumns(
                {
                    "_low": F.greatest(F.col("_l"), F.col("background") - reach),
                    "_high": F.least(F.col("_h"), F.col("background") + reach),
                    "rounds": F.col("rounds") + removed.cast("long"),
                    "_open": F.col("_before").isNull() | removed,
                }
            ).drop("_l", "_h", "_equal", "_before")
        )
        if state.where("_open").isEmpty():
            return state.select(*by, "background", "sd", "n_total", "n_kept", "rounds")
