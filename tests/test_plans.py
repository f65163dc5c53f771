"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, pruned scans."""

from __future__ import annotations

import pytest

from sortie.plans import products

CHECKED = [
    "core_10s",
    "tidy_nitrates",
    "tidy_ams",
    "tidy_sp2",
    "merged_series",
    "bottle_merge",
    "merged_regions",
    "regional_nox",
    "nox_by_region_altitude",
    "level_legs",
    "region_visits",
    "size_distributions",
    "size_distributions_on_grid",
    "particle_reassignment_counts",
    "bottle_flight_check",
]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_nested_loops_or_python(spark, sf001, name):
    plan = _plan(getattr(products, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_interval_joins_are_equi_joins_on_bins(spark, sf001):
    for name in ("bottle_merge", "tidy_ams", "bottle_flight_check"):
        plan = _plan(getattr(products, name)(spark, sf001))
        assert "HashJoin" in plan or "SortMergeJoin" in plan, name


def test_fact_scans_read_only_needed_columns(spark, sf001):
    df = products.tidy_nitrates(spark, sf001)
    text = _plan(df)
    scans = [line for line in text.splitlines() if "nitrate_samples" in line and "ReadSchema" in line]
    assert scans and all("seconds_since_midnight" not in s for s in scans)
