"""Join helpers: broadcasting only what has a measured size bound.

Dimension tables of a campaign (flights, airborne windows, revisions, regions,
size grids) grow with the number of flights, not with the sample rate, but their
size is still measured before they are broadcast.  ``bounded_broadcast`` writes
the table to the reliable checkpoint folder, counts it there, and returns a
broadcast hint only under the bound; above it the caller's join is a shuffle join
chosen by Catalyst and AQE.  Nothing stays cached in the session, a lost executor
costs nothing, and a folder that has grown since is never mistaken for its older
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.session import checkpoint_root

# A dimension is broadcast when it has at most this many rows (about tens of MB).
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a small derived table and mark it for broadcast if it has at most ``max_rows``."""
    kept = materialize(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
