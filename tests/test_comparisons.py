"""Inlet delays, air masses, plumes and reissued files: worked cases and bounds.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortie.operators.clusters import cluster_rows
from sortie.plans import audits, bottles, lags, products, reports
from support import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 4, 19, 12, 0, 0)


def test_a_signal_that_repeats_ozone_late_gives_its_delay(spark):
    ozone = np.random.default_rng(1).normal(60, 5, 6000)
    first = 100 * lags.BLOCK - 3000
    rows = [("f", "ozone", first + i, float(v)) for i, v in enumerate(ozone)]
    rows += [("f", "ch4", first + i + 5, float(1900 - v)) for i, v in enumerate(ozone)]
    rows += [("f", "no", first + i, 7.0) for i in range(100)] + [("g", "co2", 5, 1.0)]
    found = {(r.flightNumber, r.signal): r for r in lags.inlet_lags(spark.createDataFrame(rows, "flightNumber string, signal string, second long, value double")).collect()}
    late = found["f", "ch4"]
    assert (late.lag, late.n) == (5, 6000) and late.r == pytest.approx(-1)
    assert late.r_zero == pytest.approx(-np.corrcoef(ozone[5:], ozone[:-5])[0, 1])
    assert [tuple(found[k])[2:] for k in (("f", "no"), ("g", "co2"))] == [(None, None, None, None)] * 2


def test_a_late_sample_counts_in_the_bucket_of_its_air(spark, sf001):
    c = products.campaign(spark, sf001)
    plain = c.merged_series()
    flight = plain.where("ch4_drymole is not null").agg(F.min("flightNumber")).first()[0]

    def merged(lag, r):
        found = spark.createDataFrame([(flight, "ch4", lag, 100, r)], "flightNumber string, signal string, lag long, n long, r double")
        return lags.lag_corrected_merge(c.core_10s(), c.nitrate_current(), c.fgga_current(), [c.tidy_ams(), c.tidy_sp2()], c.windows(), found)

    # A correlation of at most 3 / sqrt(n) moves nothing.
    assert_same_rows(rows_of_spark(merged(10, 0.3).select(*plain.columns)), rows_of_spark(plain), plain.columns)
    moved = merged(10, -0.31)
    assert {tuple(r) for r in moved.select("flightNumber", "no_shift", "ch4_shift").distinct().collect()} >= {(flight, 0, 10)}
    ahead = c.fgga_10s().select("flightNumber", (F.col("date") - F.expr("interval 10 seconds")).alias("date"), F.col("ch4_drymole").alias("later"))
    both = moved.where(F.col("flightNumber") == flight).join(ahead, ["flightNumber", "date"], "left")
    assert both.where("not (abs(ch4_drymole - later) < 1e-9) or (ch4_drymole is null) <> (later is null)").count() == 0


def squares(points, own):
    return sum(((points[own == c] - points[own == c].mean(axis=0)) ** 2).sum() for c in np.unique(own))


def test_clusters_are_close_to_the_best_split(spark):
    random = np.random.default_rng(3)
    points = np.concatenate([random.normal(m, 1, (n, 3)) for m, n in ((0, 300), (4, 80), (9, 20))])
    rows = cluster_rows(spark.createDataFrame(points.tolist(), "a double, b double, c double"), ["a", "b", "c"]).toPandas()
    own = rows["cluster"].to_numpy()
    scaled = rows[["a", "b", "c"]].to_numpy()
    scaled = (scaled - scaled.mean(axis=0)) / scaled.std(axis=0, ddof=1)
    truth = np.digitize(rows[["a", "b", "c"]].mean(axis=1), [2, 6.5])
    assert squares(scaled, own) <= 1.05 * squares(scaled, truth)
    centres = np.array([scaled[own == c].mean(axis=0) for c in (1, 2, 3)])
    apart = np.linalg.norm(scaled[:, None] - centres, axis=2)
    assert (apart[np.arange(len(own)), own - 1] <= apart.min(axis=1) + 1e-6).mean() >= 0.999
    assert (np.diff(rows.groupby("cluster")["a"].mean()) > 0).all()


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 5.0], [5.0, 1.0, 1.0, 3.0], [0.0] * 500 + [1e-3] * 3 + [1e6, 1e6]])
def test_few_different_rows_make_a_cluster_each(spark, values):
    rows = cluster_rows(spark.createDataFrame([(v, 2.0) for v in values], "a double, b double"), ["a", "b"]).collect()
    order = sorted(set(values))
    assert sorted((r.a, r.cluster) for r in rows) == sorted((v, order.index(v) + 1) for v in values)


def test_revisions_compare_position_by_position(spark):
    nan, t = float("nan"), [T0 + dt.timedelta(seconds=i) for i in range(3)]
    rows = [("f", t[0], 1, [9.0], 9.0)]
    rows += [("f", t[0], 2, [1.0, 2.0, nan], 1.0), ("f", t[1], 2, None, None), ("f", t[2], 2, [5.0], nan)]
    rows += [("f", t[0], 4, [1.0, 2.5, 3.0, 4.0], 0.5), ("f", t[1], 4, [7.0], 2.0)] * 2 + [("g", t[0], 1, [1.0], 1.0)]
    feed = spark.createDataFrame(rows, "flightNumber string, date timestamp, revision long, ALT array<float>, O3 double")
    found = {r.variable: tuple(r)[3:] for r in audits.revision_changes({"core": feed}).collect()}
    assert found == {"ALT": (2, 4, 3, 5, 2, 1, 0.25, 0.5), "O3": (2, 4, 1, 2, 1, 1, -0.5, 0.5)}


def test_plumes_have_a_row_for_each_variable(spark):
    names = reports.COMPOSITION
    merged = [("f", T0 + dt.timedelta(seconds=10 * i), *[None] * len(names)) for i in range(6)]
    frame = spark.createDataFrame(merged, "flightNumber string, date timestamp, " + ", ".join(f"{n} double" for n in names))
    plume = F.unix_timestamp("date").between(int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) + 20, int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) + 30)
    frame = frame.withColumns({"no_mr": F.when(plume, 110.0).otherwise(10.0), "co2_drymole": F.when(plume, 424.0).otherwise(420.0)})
    background = spark.createDataFrame([("f", "no", 10.0, 1.0)], "flightNumber string, spec string, background double, sd double")
    known = spark.createDataFrame([("f", "no_mr", 10.0), ("f", "co2_drymole", 420.0), ("f", "chl", 1.0)], "flightNumber string, name string, background double")
    found = {r.name: tuple(r)[3:] for r in reports.plume_enhancement_ratios(frame, background, known).collect()}
    assert len(found) == 12
    assert found["no_mr"] == (10.0, 110.0, 100.0, 25.0) and found["co2_drymole"] == (420.0, 424.0, 4.0, 1.0)
    assert found["chl"] == (1.0, None, None, None) and found["nh4"] == (None, None, None, None)


def test_a_fit_needs_two_bottles_and_a_tracer_that_varies(spark):
    rows = [(1.0, 2.0, 7.0, 1.0), (2.0, 4.0, 7.0, None), (3.0, 9.0, 7.0, None)]
    table = spark.createDataFrame(rows, "x double, y double, same double, once double")
    fits = {(r.voc, r.tracer): tuple(r)[2:] for r in bottles.voc_tracer_fits(table, ["y", "same"], ["x", "same", "once"]).collect()}
    n, r, slope, intercept = fits["y", "x"]
    assert (n, round(r, 6)) == (3, 0.970725) and math.isclose(slope, 3.5) and math.isclose(intercept, -2)
    assert fits["y", "same"] == (3, None, None, None) and fits["y", "once"] == (1, None, None, None)
    assert fits["same", "x"][:2] == (3, None) and fits["same", "x"][2:] == pytest.approx((0, 7))


def test_three_flights_of_a_day_make_two_pairs(spark):
    flights = [(f, "a", T0, T0 + dt.timedelta(hours=i)) for i, f in enumerate(("f1", "f2", "f3"))] + [("g", "b", T0, T0)]
    flights = spark.createDataFrame(flights, "flightNumber string, aircraft string, dateOfFlight timestamp, startDate timestamp")
    regional = spark.createDataFrame([("f1", "R", "no", 9000.0, 5.0), ("f3", "R", "no", 11000.0, 8.0), ("g", "R", "no", 1.0, 1.0)], "flightNumber string, region string, spec string, ALT_GIN double, mr double")
    found = sorted(tuple(r) for r in reports.paired_flight_comparison(regional, flights).collect())
    assert found == [
        ("f1", "f2", "R", "no", 1, 0, 9000.0, None, None, 5.0, None, None),
        ("f2", "f3", "R", "no", 0, 1, None, 11000.0, None, None, 8.0, None),
    ]


def test_a_new_species_column_reaches_the_long_tables(spark, sf001, scratch):
    names = ("bottle_results", "core_samples", "nitrate_samples", "fgga_samples", "instrument_text", "flight_list", "region_vertices")
    for name in names:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "bottle_results":
            table = table.withColumns({"styrene_ppb_v": F.lit(0.5), "styrene_uncertainty_ppb_v": F.lit(0.1), "styrene_flag": F.lit(0.0)})
        table.write.parquet(f"{scratch}/{name}.parquet")
    for product, column in ((products.lab_results_long, "species"), (products.bottle_measures, "name")):
        before, after = product(spark, sf001), product(spark, scratch)
        assert after.where(F.col(column) == "styrene").where("value = 0.5").count() > 0
        old, new = (set(map(str, rows_of_spark(t.where(F.col(column) != "styrene").withColumn("value", F.round("value", 9))))) for t in (before, after))
        assert old <= new
