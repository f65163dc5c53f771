"""Exact group quantiles: the distributed narrowing path equals numpy and Spark's percentile."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from sortie.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


def _by_group(df):
    return {r["g"]: (r["n"], list(r["q"])) for r in df.collect()}


def _expected(rows):
    out = {}
    for g in {k for k, _ in rows}:
        xs = np.array([v for k, v in rows if k == g and v is not None])
        if len(xs):
            out[g] = (len(xs), list(np.quantile(xs, PROBS)))
    return out


def _assert_same(actual, expected):
    assert set(actual) == set(expected)
    for g, (n, q) in expected.items():
        assert actual[g][0] == n
        assert np.allclose(actual[g][1], q, rtol=1e-12, atol=1e-12), (g, actual[g][1], q)


def test_large_groups_with_ties_nulls_and_a_null_key(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ["a", "b", None]:
        vals = np.concatenate([rng.normal(size=2000), np.full(400, 1.5), rng.integers(-3, 3, 300).astype(float)])
        rows += [(g, float(v)) for v in vals]
        rows += [(g, None)] * 5
    rows += [("same", 7.0)] * 60 + [("only_null", None)] + [("one", 3.25)]
    df = spark.createDataFrame(rows, "g string, x double")
    forced = _by_group(exact_quantiles(df, ["g"], "x", PROBS, max_group_rows=0, bins=8, gather_rows=16))
    plain = _by_group(exact_quantiles(df, ["g"], "x", PROBS))
    _assert_same(forced, _expected(rows))
    _assert_same(plain, _expected(rows))
    assert forced == plain, "both paths weight the order statistics as Spark's percentile does"


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["p", "q"]), st.one_of(st.none(), st.integers(-20, 20).map(float), st.floats(-1e6, 1e6))),
        min_size=1,
        max_size=80,
    )
)
def test_narrowing_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    forced = exact_quantiles(df, ["g"], "x", PROBS, max_group_rows=0, bins=4, gather_rows=3)
    _assert_same(_by_group(forced), _expected(rows))


@pytest.mark.parametrize("probs", [[0.5], [0.25, 0.75]])
def test_output_shape(spark, probs):
    df = spark.createDataFrame([("a", float(i)) for i in range(10)], "g string, x double")
    out = exact_quantiles(df, ["g"], "x", probs, out="qs", max_group_rows=0, bins=4, gather_rows=2)
    assert out.columns == ["g", "n", "qs"]
    assert len(out.first()["qs"]) == len(probs)


def test_extra_aggregates_agree_on_both_paths(spark):
    rows = [("a" if i % 3 else "b", i % 7, float((i * 37) % 101)) for i in range(300)] + [("a", 9, None)]
    df = spark.createDataFrame(rows, "g string, f long, x double")
    extra = [F.countDistinct("f").alias("n_f"), F.avg("x").alias("mean_x")]

    def run(**kw):
        out = exact_quantiles(df, ["g"], "x", [0.5], carry=["f"], extra=extra, **kw)
        return sorted((r["g"], r["n"], r["q"][0], r["n_f"], r["mean_x"]) for r in out.collect())

    forced = run(max_group_rows=0, bins=4, gather_rows=8)
    assert forced == run()
    assert [r[3] for r in forced] == [7, 7]


def test_large_groups_with_infinite_and_huge_values_end(spark):
    inf = float("inf")
    values = [inf] * 3 + [-inf] * 2 + [1.7e308, -1.7e308, 5e-324, 0.0] + [float(i) for i in range(400)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", inf)] * 50, "g string, x double")
    found = _by_group(exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], max_group_rows=0, bins=8, gather_rows=16))
    assert found["a"][0] == len(values) and np.allclose(found["a"][1], np.quantile(sorted(values), [0.25, 0.5, 0.75]))
    assert found["b"] == (50, [inf] * 3)
