"""Generic reshapes round-trip with nulls; interval operators equal a brute-force pairing."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sortie.functions.values import apply_bias, filter_quality, flag_detection_limit, sum_species
from sortie.operators.intervals import assign_interval, interval_mean
from sortie.operators.reshape import (
    bin_domain,
    clean_header,
    clean_headers,
    distinct_rows,
    index_within,
    keep_groups_with_data,
    select_columns,
    split_measures,
    spread_measures,
    to_long,
    to_wide,
    union_by_name,
)

T0 = dt.datetime(2026, 4, 6, 10, 0, 0)


def _t(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


maybe = st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(maybe, maybe, maybe, maybe), min_size=1, max_size=12))
def test_split_and_spread_measures_round_trip(spark, values):
    rows = [(i, *v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, no_mr double, no_u double, no2_mr double, no2_u double")
    long = split_measures(df, ["id"], ["no", "no2"], ["mr", "u"])
    assert long.count() == 2 * len(rows)
    back = spread_measures(long, ["id"], ["no", "no2"], ["mr", "u"]).select(*df.columns)
    assert _sorted([tuple(r) for r in back.collect()]) == _sorted(rows)


def test_split_measures_fills_missing_columns_with_null(spark):
    df = spark.createDataFrame([(1, 2.0)], "id long, no_mr double")
    out = split_measures(df, ["id"], ["no", "no2"], ["mr", "u"]).orderBy("spec").collect()
    assert [tuple(r) for r in out] == [(1, "no", 2.0, None), (1, "no2", None, None)]


def test_long_and_wide_keep_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, 4.0)], "id long, a double, b double")
    long = to_long(df, ["id"])
    assert long.count() == 4 and long.where("value IS NULL").count() == 2
    wide = to_wide(long, ["id"], "name", "value", ["a", "b", "c"]).orderBy("id")
    assert [tuple(r) for r in wide.collect()] == [(1, 1.0, None, None), (2, None, 4.0, None)]


def test_select_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "flight long, no_mr long, no2_mr long, co2 long")
    assert select_columns(df, contains="no").columns == ["no_mr", "no2_mr"]
    assert select_columns(df, keep=["flight"], contains="co").columns == ["flight", "co2"]
    assert select_columns(df, drop=["co2", "absent"], rename={"flight": "flightNumber"}).columns == [
        "flightNumber",
        "no_mr",
        "no2_mr",
    ]
    with pytest.raises(ValueError):
        select_columns(df, keep=["absent"])


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("Secs_BC", "seconds_since_midnight"),
        ("Time_SECS", "seconds_since_midnight"),
        ("Mass_BC_ugm3", "mass_bc_ugm3"),
        ("N_BC", "n_bc"),
        ("Org_Q0001_export", "org_q0001"),
        (" NH4_Q0001 ", "nh4_q0001"),
        ("massBC", "mass_bc"),
    ],
)
def test_clean_header(raw, clean):
    assert clean_header(raw) == clean


def test_clean_headers_renames_a_frame(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`Secs_BC` double, `Mass_BC_ugm3_export` double")
    assert clean_headers(df).columns == ["seconds_since_midnight", "mass_bc_ugm3"]


def test_union_distinct_and_groups_with_data(spark):
    a = spark.createDataFrame([("f1", 1.0)], "flightNumber string, x double")
    b = spark.createDataFrame([("f2", 2.0), ("f2", 2.0)], "flightNumber string, y double")
    u = union_by_name([a, b])
    assert u.columns == ["flightNumber", "x", "y"] and u.count() == 3
    assert distinct_rows(u, ["flightNumber"]).count() == 2
    kept = keep_groups_with_data(u, "flightNumber", ["x"])
    assert [r[0] for r in kept.collect()] == ["f1"]


def test_index_within_and_bin_domain(spark):
    df = spark.createDataFrame([("f", "r", 3, "b"), ("f", "r", 1, "a"), ("f", "s", 2, "c")], "f string, r string, t long, id string")
    idx = {r["id"]: r["index"] for r in index_within(df, ["f", "r"], ["t", "id"]).collect()}
    assert idx == {"a": 1, "b": 2, "c": 1}
    alts = spark.createDataFrame([(50.0,), (650.0,), (None,)], "alt double")
    dom = [tuple(r) for r in bin_domain(alts.select(F.floor(F.col("alt") / 200) * 200.0).toDF("alt"), "alt", 200.0).orderBy("ordinal").collect()]
    assert dom == [(0.0, 1), (200.0, 2), (400.0, 3), (600.0, 4)]


def test_value_helpers(spark):
    df = spark.createDataFrame([(10.0, 2.0, 9.0, 0.0, 1.5), (5.0, None, 1.0, 3.0, 0.5)], "mr double, u double, lod double, flag double, bias double")
    flagged = flag_detection_limit(df).orderBy("mr").collect()
    assert flagged[1]["lod_flag"] is True and flagged[1]["mr_lower"] == 8.0 and flagged[1]["mr_upper"] == 12.0
    assert flagged[0]["lod_flag"] is None
    assert filter_quality(df, "flag", [0.0]).count() == 1
    masked = filter_quality(df, "flag", [0.0], values=["mr"]).orderBy("lod").collect()
    assert masked[0]["mr"] is None and masked[1]["mr"] == 10.0
    out = df.select(apply_bias("mr", "bias").alias("c"), sum_species("mr", "u").alias("s")).orderBy("c").collect()
    assert [tuple(r) for r in out] == [(4.5, None), (8.5, 12.0)]


def _interval_rows():
    intervals = [
        ("b1", "ac1", _t(0), _t(60)),
        ("b2", "ac1", _t(50), _t(7300)),
        ("b3", "ac1", _t(9000), _t(9010)),
        ("b4", "ac2", _t(0), _t(60)),
        ("b5", "ac1", _t(100), _t(90)),
    ]
    points = [("ac1", _t(s), float(s)) for s in (0, 10, 55, 60, 61, 3600, 7300, 7301)]
    points += [("ac1", _t(30), None), ("ac2", _t(60), 1.0), ("ac3", _t(10), 5.0)]
    return intervals, points


def test_interval_mean_matches_brute_force(spark):
    intervals, points = _interval_rows()
    iv = spark.createDataFrame(intervals, "bottle string, aircraft string, start timestamp, stop timestamp")
    pt = spark.createDataFrame(points, "ac string, date timestamp, x double")
    out = interval_mean(iv, pt, ["bottle"], "start", "stop", "date", ["x"], keys=[("aircraft", "ac")], width_seconds=600.0)
    got = {r["bottle"]: r["x"] for r in out.collect()}
    expected = {}
    for b, ac, s, e in intervals:
        xs = [x for a, t, x in points if a == ac and s <= t <= e and x is not None]
        expected[b] = sum(xs) / len(xs) if xs else None
    assert out.columns == ["bottle", "aircraft", "start", "stop", "x"]
    assert got.keys() == expected.keys()
    for b in expected:
        assert got[b] == pytest.approx(expected[b]) if expected[b] is not None else got[b] is None, b


def test_assign_interval_matches_brute_force(spark):
    intervals, points = _interval_rows()
    iv = spark.createDataFrame(intervals, "bottle string, aircraft string, start timestamp, stop timestamp")
    pt = spark.createDataFrame(points, "ac string, date timestamp, x double")
    out = assign_interval(pt, iv, "date", "start", "stop", "bottle", "bottle", keys=[("ac", "aircraft")], width_seconds=600.0)
    assert out.columns == ["ac", "date", "x", "bottle"]
    got = _sorted([(r["ac"], r["date"], r["bottle"]) for r in out.collect()])
    expected = _sorted([(a, t, b) for a, t, _ in points for b, ac, s, e in intervals if a == ac and s <= t <= e])
    assert got == expected
