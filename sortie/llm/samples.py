"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", max_rows: int = 20000) -> DataFrame:
    """Documents with a label from 0 to 1 in the column ``label``, ``max_rows`` on average at most.

    Rows are drawn from the whole table by a hash of ``key``.  Rows without a label are left
    out, and a document that has several labels counts with their mean, rounded.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.round(F.avg(label)).cast("double").alias(label))
    drawn = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    share = min(1.0, max_rows / max(known.count(), 1))
    return docs.drop(label).join(known.where(drawn < share * 1_000_000), key)


def logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))
