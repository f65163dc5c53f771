"""Distributed k-means whose result does not hang on a lucky start.

All rows are first summed up in the cells of a fixed grid over the standardised variables.  This
small table has a size bound, so many starts are tried on it in memory.  The best centres
are then refined over all rows, one aggregate for each round.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.operators.joins import materialize

# Cells along each variable, from -4 to 4 standard deviations; the outer ones hold all beyond.
CELLS = 40
STARTS = 60
ROUNDS = 100


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def _best_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Centres with the least sum of squares over many starts, each spread out by chance."""
    random, best, found = np.random.default_rng(seed), np.inf, points[:k]
    for _ in range(STARTS):
        centres = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            share = weights * _nearest(points, centres)[1]
            centres = np.vstack([centres, points[random.choice(len(points), p=share / share.sum())]])
        for _ in range(ROUNDS):
            own, _ = _nearest(points, centres)
            mass = np.bincount(own, weights, k)
            if not mass.all():
                break
            moved = np.stack([np.bincount(own, weights * x, k) / mass for x in points.T], axis=1)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        total = (weights * _nearest(points, centres)[1]).sum()
        if total < best:
            best, found = total, centres
    return found


def cluster_rows(rows: DataFrame, cols: Sequence[str], k: int = 3, out: str = "cluster") -> DataFrame:
    """``rows`` with a cluster from 1 to ``k``, ascending by the mean of the first of ``cols``.

    Variables are standardised by mean and sample deviation; a constant one counts as 0.  Each row
    belongs to the nearest centre, and the centres are the means of their rows up to 0.0001
    deviations.  With at most ``k`` different rows, each is a cluster.  The ``cols`` must have no nulls.
    """
    rows = materialize(rows)
    spread = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(cols) for n, f in (("m", F.avg), ("s", F.stddev_samp), ("a", F.min), ("b", F.max))]).first()
    scaled: list[Column] = []
    for i, c in enumerate(cols):
        constant = spread[f"a{i}"] is None or spread[f"a{i}"] == spread[f"b{i}"]
        scaled.append(F.lit(0.0) if constant else (F.col(c) - spread[f"m{i}"]) / spread[f"s{i}"])
    few = rows.select(*cols).distinct().limit(k + 1).collect()
    if not few:
        return rows.withColumn(out, F.lit(None).cast("long"))
    if len(few) <= k:
        order = {tuple(r): i + 1 for i, r in enumerate(sorted(few))}
        place = F.coalesce(*[F.when(F.array(*cols) == F.array(*[F.lit(float(v)) for v in r]), F.lit(i)) for r, i in order.items()])
        return rows.withColumn(out, place.cast("long"))

    cells = [F.greatest(F.lit(0), F.least(F.lit(CELLS - 1), F.floor((x + 4) * CELLS / 8))).alias(f"c{i}") for i, x in enumerate(scaled)]
    summed = rows.groupBy(*cells).agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"x{i}") for i, x in enumerate(scaled)]).toPandas()
    points, weights = summed[[f"x{i}" for i in range(len(cols))]].to_numpy(float), summed["n"].to_numpy(float)
    if len(points) <= k:
        # Nearly all rows are alike and a few lie far off: start from different rows instead.
        points = np.array([[0.0 if spread[f"a{i}"] == spread[f"b{i}"] else (r[i] - spread[f"m{i}"]) / spread[f"s{i}"] for i in range(len(cols))] for r in few])
        weights = np.ones(len(points))
    centres = _best_centres(points, weights, k)

    def nearest(centres: np.ndarray) -> Column:
        squares = [sum(((x - float(c)) * (x - float(c)) for x, c in zip(scaled, centre)), F.lit(0.0)) for centre in centres]
        return F.array_position(F.array(*squares), F.array_min(F.array(*squares)))

    for _ in range(ROUNDS):
        means = rows.groupBy(nearest(centres).alias("own")).agg(*[F.avg(x).alias(f"x{i}") for i, x in enumerate(scaled)]).collect()
        moved = centres.copy()
        for r in means:
            moved[r["own"] - 1] = r[1:]
        still = np.abs(moved - centres).max() < 1e-4
        centres = moved
        if still:
            break
    return rows.withColumn(out, nearest(centres[np.argsort(centres[:, 0], kind="stable")]).cast("long"))
