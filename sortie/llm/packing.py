"""Packing of documents into padded training batches with optimal length buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def word_count(text: str = "text") -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _rounded(length: Column) -> Column:
    """Lengths rounded up to 8 significant bits, so that any corpus has a few thousand distinct ones at most."""
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)) + F.lit(0.5))) - 7)
    unit = F.pow(F.lit(2), step)
    return (F.ceil(length / unit) * unit).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least total padding.

    ``lengths`` ascend.  Dynamic programming over the histogram: the cheapest cut of the
    first ``j`` lengths into ``k`` buckets extends the cheapest cut of fewer lengths.
    """
    n = len(lengths)
    total = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best, cuts = np.full(n + 1, np.inf), []
    best[0] = 0.0
    for _ in range(min(buckets, n)):
        longer, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        longer[0] = 0.0
        for j in range(1, n + 1):
            # Padded size; the documents' own lengths add the same to every choice.
            cost = best[:j] + lengths[j - 1] * (total[j] - total[:j])
            cut[j] = int(cost.argmin())
            longer[j] = cost[cut[j]]
        best = longer
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = int(cut[j])
    return bounds[::-1]


def pack_batches(
    docs: DataFrame,
    length: Column | None = None,
    key: str = "doc_id",
    buckets: int = 16,
    batch_tokens: int = 65536,
    group_rows: int = 20000,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document with its bucket, its batch and its padding.

    The histogram of all lengths decides ``buckets`` boundaries that minimise padding.  Its
    cells are single lengths up to 255 tokens and at most 0.8 % wide above; a boundary is always the
    real length of the longest document in a cell, and the choice is the best among those.
    Inside a bucket, each batch takes as many documents as fit into ``batch_tokens`` when
    all are padded to the bucket's boundary.  A document longer than the budget makes a
    batch of its own and is never cut.  Buckets are dealt into groups of about
    ``group_rows`` documents by a hash of ``key``, so no task holds a whole bucket; only the
    last batch of a group can have room left.

    Returns ``key``, ``n_tokens``, ``bucket_length``, ``batch`` (a string, unique over all
    buckets), ``slot`` (position in the batch), ``padding`` and the ``carried`` columns of ``docs``
    in a struct ``document`` if any are named.  Null and empty texts have
    length 0 and share batches of boundary 1 or more.  Rows with equal keys stay separate
    rows.  An empty table gives no rows.
    """
    document = [F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document")] if carried else []
    sized = docs.select(F.col(key), (word_count() if length is None else length).alias("n_tokens"), *document)
    cells = sized.groupBy(_rounded(F.col("n_tokens"))).agg(F.max("n_tokens"), F.count("*"))
    histogram = sorted((longest, n) for _, longest, n in cells.collect())
    if not histogram:
        histogram = [(1, 1)]
    lengths, counts = (np.array(x, dtype=np.int64) for x in zip(*histogram))
    bounds = best_boundaries(lengths, counts, buckets)
    inside = np.searchsorted(bounds, lengths)
    rows = {b: int(counts[inside == i].sum()) for i, b in enumerate(bounds)}

    bucket, groups = F.lit(None).cast("long"), F.lit(1).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    for bound, n in rows.items():
        groups = F.when(F.col("bucket_length") == bound, F.lit(1 + n // group_rows).cast("long")).otherwise(groups)
    placed = sized.withColumn("bucket_length", bucket).withColumn("group", F.pmod(F.xxhash64(key), groups))
    order = W.partitionBy("bucket_length", "group").orderBy(key, "n_tokens")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1))))
    place = F.row_number().over(order) - 1
    return placed.withColumn("place", place).select(
        key,
        "n_tokens",
        "bucket_length",
        F.concat_ws("-", "bucket_length", "group", F.floor(F.col("place") / capacity)).alias("batch"),
        F.pmod(F.col("place"), capacity).cast("int").alias("slot"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        *["document" for _ in document],
    )
