"""Revision handling: keep the rows decoded from the newest file of each flight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def latest_revisions(df: DataFrame, by: Sequence[str] = ("flightNumber",), revision: str = "revision") -> DataFrame:
    """Highest revision per key: a partial (map-side) aggregate, one row per key."""
    return df.groupBy(*by).agg(F.max(revision).alias(revision))


def latest_revision(
    df: DataFrame,
    by: Sequence[str] = ("flightNumber",),
    revision: str = "revision",
    max_keys: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows at the highest revision of their key; ties all stay.

    The per-key maxima are aggregated, measured and broadcast, then applied as a
    left-semi join, so fact rows are never shuffled or sorted by flight (a window
    over the flight would put a whole flight, however large, into one task).
    """
    keys = bounded_broadcast(latest_revisions(df, by, revision), max_keys)
    return df.join(keys, on=[*by, revision], how="left_semi")
