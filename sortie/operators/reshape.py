"""Generic reshaping, selection and lookup operators.

These are the table-shaping steps every feed goes through: choosing and renaming
columns, tidying instrument headers, long and wide forms, ``<spec>_<stat>``
measures, unions by name and small-table lookups.  All are narrow transformations
(no shuffle) except ``to_wide``, ``distinct_rows``, ``keep_groups_with_data`` and
``nest``, which aggregate by their keys with a map-side partial aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

# ----------------------------------------------------------------- columns


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Iterable[str] = (),
    contains: str | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep listed columns (in order), drop others if present, match a substring, rename.

    ``keep`` and ``contains`` together keep the union, in the frame's column order.
    Dropping a column that is absent is not an error.
    """
    cols = list(df.columns)
    if keep is not None or contains is not None:
        wanted = set(keep or ())
        chosen = [c for c in cols if c in wanted or (contains is not None and contains in c)]
        missing = [c for c in (keep or ()) if c not in cols]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        cols = chosen
    dropped = set(drop)
    out = df.select(*[c for c in cols if c not in dropped])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def clean_header(name: str) -> str:
    """An instrument header as a column name: no '_export', 'secs' means the time, snake case."""
    n = re.sub(r"_export", "", name.strip(), flags=re.IGNORECASE)
    if "secs" in n.lower():
        return "seconds_since_midnight"
    n = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", n)
    n = re.sub(r"[^0-9A-Za-z]+", "_", n).strip("_")
    return n.lower()


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_header` (names only, no data is touched)."""
    return df.toDF(*[clean_header(c) for c in df.columns])


# ----------------------------------------------------------------- long and wide


def to_long(
    df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None, name: str = "name", value: str = "value"
) -> DataFrame:
    """Wide to long: one row per id and value column, nulls kept, values cast to double."""
    values = [c for c in df.columns if c not in ids] if values is None else list(values)
    cast = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values])
    return cast.unpivot(list(ids), values, name, value)


def to_wide(df: DataFrame, ids: Sequence[str], name: str, value: str, names: Sequence[str]) -> DataFrame:
    """Long to wide with a column per listed name; absent cells are null.

    Keys ``(ids, name)`` must be unique; the listed names make the output schema
    independent of the data, and the pivot is one hash aggregate on ``ids``.
    """
    return df.groupBy(*ids).agg(*[F.max(F.when(F.col(name) == n, F.col(value))).alias(n) for n in names])


def split_measures(
    df: DataFrame, ids: Sequence[str], specs: Sequence[str], stats: Sequence[str], sep: str = "_", spec_col: str = "spec"
) -> DataFrame:
    """Wide ``<spec><sep><stat>`` columns to a row per species with a column per statistic.

    A missing column gives null for that species and statistic.  No shuffle: each
    input row becomes ``len(specs)`` rows through ``inline``.
    """
    present = set(df.columns)

    def cell(s: str, t: str) -> Column:
        c = f"{s}{sep}{t}"
        return (F.col(c) if c in present else F.lit(None).cast("double")).alias(t)

    entries = F.array(*[F.struct(F.lit(s).alias(spec_col), *[cell(s, t) for t in stats]) for s in specs])
    return df.select(*ids, F.inline(entries))


def spread_measures(
    df: DataFrame, ids: Sequence[str], specs: Sequence[str], stats: Sequence[str], sep: str = "_", spec_col: str = "spec"
) -> DataFrame:
    """Inverse of :func:`split_measures`: a column ``<spec><sep><stat>`` per species and statistic."""
    return df.groupBy(*ids).agg(
        *[F.max(F.when(F.col(spec_col) == s, F.col(t))).alias(f"{s}{sep}{t}") for s in specs for t in stats]
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union matching columns by name; columns absent from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unique combinations of ``cols``."""
    return df.select(*cols).distinct()


# ----------------------------------------------------------------- lookups and groups


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join to a small table, broadcast when it measures at most ``max_rows``."""
    return df.join(bounded_broadcast(dim, max_rows), list(on), "left")


def keep_groups_with_data(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Only rows of groups with at least one non-null value among ``cols``.

    Meant for groups of bounded size (a flight's 10 s buckets): the window reads ``df`` once and
    holds one group per task.
    """
    has = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return df.withColumn("_has", F.max(has).over(Window.partitionBy(key))).where("_has").drop("_has")


def index_within(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "index") -> DataFrame:
    """Number rows from 1 within each group in ``order`` (include a unique tie-break in ``order``).

    Meant for small groups (bottles of a flight and region): the window holds one
    group per task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def bin_domain(df: DataFrame, col: str, width: float, out: str = "bin", ordinal: str = "ordinal") -> DataFrame:
    """Every bin of ``width`` from 0 up to the bin of the largest value, numbered from 1."""
    top = df.agg(F.max(col).alias("_m"))
    bins = F.when(F.col("_m") >= 0, F.sequence(F.lit(0), F.floor(F.col("_m") / width).cast("long")))
    return top.select(F.posexplode(bins).alias("_i", "_k")).select(
        (F.col("_k") * width).cast("double").alias(out), (F.col("_i") + 1).cast("long").alias(ordinal)
    )
