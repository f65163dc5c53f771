"""Hand-worked cases of the operators' exact semantics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sortie.functions.names import claimed_flight, particle_file_type
from sortie.functions.timefn import timestamp_from_seconds
from sortie.functions.values import altitude_band, floor_to, lod_flag, mask_spikes, pseudo_log, round_to
from sortie.operators import density, spatial
from sortie.operators.intervals import range_join
from sortie.operators.revisions import latest_revision
from sortie.operators.timeseries import (
    flag_level_flight,
    flight_window,
    label_runs,
    resample_uncertainty,
    weighted_aggregates,
)
from sortie.plans import bottles, feeds, products

T0 = dt.datetime(2026, 4, 19, 8, 0, 0)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_resample_uncertainty_masks_spikes_and_counts_every_row(spark):
    rows = [(10.0, 3.0, 8.0), (20.0, 4.0, 8.0), (2e6, 0.0, None), (None, 5.0, 8.0)]
    df = spark.createDataFrame(
        [("f", _ts(i), mr, u, lod) for i, (mr, u, lod) in enumerate(rows)], "f string, t timestamp, mr double, u double, lod double"
    ).withColumn("mr", mask_spikes("mr"))
    out = resample_uncertainty(df, "t", 10, ["f"]).first()
    assert out["mr"] == pytest.approx(15.0)
    assert out["u"] == pytest.approx(3.535534, abs=1e-6)
    assert out["lod"] == pytest.approx(4.0)


def test_one_missing_uncertainty_nulls_bucket_and_flag(spark):
    rows = [(10.0, 3.0, 8.0), (20.0, None, 8.0), (2e6, 0.0, None), (None, 5.0, 8.0)]
    df = spark.createDataFrame(
        [("f", _ts(i), mr, u, lod) for i, (mr, u, lod) in enumerate(rows)], "f string, t timestamp, mr double, u double, lod double"
    ).withColumn("mr", mask_spikes("mr"))
    out = resample_uncertainty(df, "t", 10, ["f"]).withColumn("flag", lod_flag("mr", "u", "lod")).first()
    assert out["u"] is None and out["flag"] is None


def test_weighted_mean(spark):
    df = spark.createDataFrame([("f", 10.0, 1.0), ("f", 20.0, 2.0)], "f string, mr double, u double")
    out = df.groupBy("f").agg(*weighted_aggregates("mr", "u")).first()
    assert out["mrw"] == pytest.approx(12.0)
    assert out["u_mrw"] == pytest.approx(0.894427, abs=1e-6)


def test_detection_flag(spark):
    row = spark.range(1).select(lod_flag(F.lit(10.0), F.lit(2.0), F.lit(8.0)).alias("x")).first()
    assert row["x"] is False


def test_altitude_bands(spark):
    alts = [8999.0, 9000.0, 9400.0, 9600.0, 10000.0, 10001.0, None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(alts)], "i int, alt double")
    got = [r["b"] for r in df.select("i", altitude_band("alt").alias("b")).orderBy("i").collect()]
    assert got == [0, 1, 1, 2, 0, 3, 0]


def test_floor_and_round_half_even(spark):
    r = spark.range(1).select(
        floor_to(F.lit(-50.0)).alias("a"),
        floor_to(F.lit(399.0)).alias("b"),
        round_to(F.lit(8500.0)).alias("c"),
        round_to(F.lit(9500.0)).alias("d"),
        round_to(F.lit(10500.0)).alias("e"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["d"], r["e"]) == (-200.0, 200.0, 8000.0, 10000.0, 10000.0)


def test_pseudo_log(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-100.0,)], "x double")
    got = [r[0] for r in df.select(pseudo_log("x")).collect()]
    assert got == pytest.approx([0.0, 0.208988, -2.000043], abs=1e-6)


def test_file_name_parsing(spark):
    r = spark.range(1).select(
        particle_file_type(F.lit("SP2_export_C409.csv")).alias("t"), claimed_flight(F.lit("SP2_export_C409.csv")).alias("f")
    ).first()
    assert (r["t"], r["f"]) == ("SP2", "c409")


def test_timestamp_rounds_to_the_microsecond(spark):
    r = spark.range(1).select(timestamp_from_seconds(F.lit(T0), F.lit(1.001)).alias("t")).first()
    assert r["t"] - T0 == dt.timedelta(microseconds=1_001_000)


def test_latest_revision_keeps_ties(spark):
    df = spark.createDataFrame([("f", 0, "a"), ("f", 2, "b"), ("f", 2, "c")], "flightNumber string, revision long, v string")
    assert sorted(r["v"] for r in latest_revision(df).collect()) == ["b", "c"]


def test_level_flight_lag_counts_rows(spark):
    df = spark.createDataFrame([("f", _ts(i * 10), a) for i, a in enumerate([100.0, 105.0, 119.0, 125.0])], "f string, t timestamp, alt double")
    got = [r["lv"] for r in df.withColumn("lv", flag_level_flight("alt", flight_window(["f"], "t"))).orderBy("t").collect()]
    assert got == [None, None, True, False]


def test_runs_start_at_changes_and_at_every_null(spark):
    vals = [200.0, 200.0, 400.0, None, None, 200.0]
    df = spark.createDataFrame([("f", _ts(i * 10), v) for i, v in enumerate(vals)], "f string, t timestamp, b double")
    got = [r["run"] for r in label_runs(df, ["f"], "t", "b").orderBy("t").collect()]
    assert got == [1, 1, 2, 3, 4, 5]


def test_range_join_is_closed(spark):
    points = spark.createDataFrame([(i, _ts(s)) for i, s in enumerate([99, 100, 200, 201])], "i int, t timestamp")
    windows = spark.createDataFrame([("w", _ts(100), _ts(200))], "w string, s timestamp, e timestamp")
    got = sorted(r["i"] for r in range_join(points, windows, "t", "s", "e", width_seconds=60).collect())
    assert got == [1, 2]


def test_bottle_interval_mean_uses_bucket_labels(spark):
    flights = spark.createDataFrame([("f1", "ac")], "flightNumber string, aircraft string")
    merged = spark.createDataFrame(
        [("f1", _ts(s), v) for s, v in [(0, 1.0), (10, 3.0), (20, 8.0)]], "flightNumber string, date timestamp, ALT_GIN double"
    )
    schema = "start_sample_date_time timestamp, stop_sample_date_time timestamp, gc_date_time timestamp, comments string, flightNumber string, swas_case string, swas_bottle string"
    b = spark.createDataFrame(
        [(_ts(5), _ts(20), _ts(99), None, "f1", "C1", "B1"), (_ts(11), _ts(19), _ts(99), None, "f1", "C1", "B2")], schema
    )
    out = {r["swas_bottle"]: r["ALT_GIN"] for r in bottles.bottle_merge(b, merged, flights, cols=("ALT_GIN",)).collect()}
    assert out["B1"] == pytest.approx(5.5) and out["B2"] is None


@pytest.fixture()
def parallel_box(spark):
    """A box whose north and south edges join points of equal latitude."""
    verts = [(1, 50.0, 0.0), (2, 60.0, 0.0), (3, 60.0, 20.0), (4, 50.0, 20.0), (5, 50.0, 0.0)]
    return spatial.build_polygons(
        spark.createDataFrame([("box", v, la, lo) for v, la, lo in verts], "region string, vertex long, lat double, lon double")
    )


@pytest.mark.parametrize(
    "lat, lon, great_circle, planar",
    [
        (60.2, 10.0, True, False),
        (50.2, 10.0, False, True),
        (55.0, 10.0, True, True),
        (60.0, 0.0, True, True),
        (45.0, 10.0, False, False),
    ],
)
def test_region_edges_are_great_circles(spark, parallel_box, lat, lon, great_circle, planar):
    pts = spark.createDataFrame([(lat, lon)], "LAT_GIN double, LON_GIN double")
    gc = spatial.tag_regions(pts, parallel_box).first()["region"]
    pl = spatial.tag_regions(pts, parallel_box, edges="planar").first()["region"]
    assert (gc == "box") is great_circle
    assert (pl == "box") is planar


def test_null_position_matches_no_region(spark, parallel_box):
    pts = spark.createDataFrame([(None, 10.0)], "LAT_GIN double, LON_GIN double")
    rows = spatial.tag_regions(pts, parallel_box).collect()
    assert len(rows) == 1 and rows[0]["region"] is None


def test_density_bandwidth_and_value(spark):
    vals = spark.createDataFrame([("g", math.log10(m)) for m in (10.0, 100.0, 1000.0)], "g string, x double")
    out = density.kde_exact(vals, ["g"], points=3).orderBy("point").collect()
    assert out[1]["x"] == pytest.approx(2.0)
    assert out[1]["bandwidth"] == pytest.approx(0.539155, abs=1e-6)
    assert out[1]["density"] == pytest.approx(0.334974, abs=1e-6)


def _scan(spark, counts):
    return spark.createDataFrame(
        [("p", 1, 0.0, [10.0, 100.0, 1000.0, 10000.0], counts)],
        "path string, scan long, seconds_since_midnight double, diameters array<double>, counts array<double>",
    )


def _size_file(spark, count_rows):
    lines = ["Diameter_nm", "10,100,1000", "10,100,1000", "", "dNdlogDp", *count_rows, "", "t,tn", "100,5", "200,6"]
    return spark.createDataFrame([("raw/SMPS_X1.csv", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")


@pytest.mark.parametrize("pole", [90.0, -90.0])
def test_a_region_around_a_pole_holds_the_pole(spark, pole):
    lat = pole - math.copysign(10.0, pole)
    ring = [("cap", i + 1, lat, lon) for i, lon in enumerate([0.0, 90.0, 180.0, -90.0, 0.0])]
    cap = spatial.build_polygons(spark.createDataFrame(ring, "region string, vertex long, lat double, lon double"))
    points = [(0, 45.0, pole), (1, -170.0, pole - math.copysign(2.0, pole)), (2, 30.0, -pole), (3, 30.0, pole - math.copysign(20.0, pole))]
    tagged = spatial.tag_regions(spark.createDataFrame(points, "i int, LON_GIN double, LAT_GIN double"), cap)
    assert {r["i"]: r["region"] for r in tagged.collect()} == {0: "cap", 1: "cap", 2: None, 3: None}


def test_samples_are_added_up_in_their_own_bucket(spark):
    rows = [("f1", _ts(9.5), [float(i) for i in range(32)]), ("f1", _ts(3), None), ("f1", _ts(4), [1.0, float("nan"), None])]
    found = feeds.sample_sums(spark.createDataFrame(rows, "f string, date timestamp, a array<double>"), arrays=("a",))
    got = sorted((r["date"], r["_part"], r["_bucket"], r["_n"], r["_s_a"], r["_c_a"]) for r in found.collect())
    late = [(_ts(9.5), 0, _ts(0), 16, 120.0, 16), (_ts(9.5), 1, _ts(10), 16, 376.0, 16)]
    assert got == [(_ts(3), 0, _ts(0), 0, got[0][4], 0), (_ts(4), 0, _ts(0), 3, 1.0, 1), *late]


def test_every_size_scan_is_complete_or_set_aside(spark, data_dir):
    root = str(data_dir / "sf0.1")
    aside = products.incomplete_size_scans(spark, root).select("path", "scan")
    parsed = products.parse_size_scans(spark, root).select("path", "scan")
    assert aside.count() > 0 and aside.intersect(parsed).isEmpty()
