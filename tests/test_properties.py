"""Properties: the binned range join equals the naive pairing; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sortie.operators.intervals import range_join
from sortie.plans import products
from support import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 4, 6, 23, 0, 0)


def _t(s: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


@settings(max_examples=6, deadline=None)
@given(
    points=st.lists(st.integers(0, 20_000), min_size=1, max_size=25),
    intervals=st.lists(st.tuples(st.integers(0, 20_000), st.integers(-500, 8_000)), min_size=1, max_size=8),
    width=st.sampled_from([1.0, 60.0, 3600.0, 86_400.0]),
)
def test_binned_range_join_equals_naive_pairs(spark, points, intervals, width):
    pt = spark.createDataFrame([(i, _t(s)) for i, s in enumerate(points)], "pid long, time timestamp")
    iv = spark.createDataFrame(
        [(j, _t(a), _t(a + d)) for j, (a, d) in enumerate(intervals)], "iid long, start timestamp, stop timestamp"
    )
    got = sorted((r["pid"], r["iid"]) for r in range_join(pt, iv, "time", "start", "stop", width_seconds=width).collect())
    naive = sorted(
        (i, j) for i, s in enumerate(points) for j, (a, d) in enumerate(intervals) if a <= s <= a + d
    )
    assert got == naive


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {
                name: (getattr(products, name)(spark, sf001)) for name in ("merged_series", "bottle_merge", "level_legs")
            }
            results[n] = {k: (v.columns, rows_of_spark(v)) for k, v in results[n].items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name, (cols, rows) in results["3"].items():
        assert_same_rows(results["17"][name][1], rows, cols)
