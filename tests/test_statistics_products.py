"""Statistics products without reference SQL, against brute-force pandas versions of their rules.

Each test builds the product's input with the library (which the reference SQL tests
already cover), computes the expected result row by row in pandas, and compares.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from sortie.plans import products
from support import _norm_value, assert_same_rows, rows_of_spark


def _clip(xs: np.ndarray, nsigma: float = 3.0):
    kept, rounds = xs, 0
    while len(kept) >= 2:
        m, s = kept.mean(), kept.std(ddof=1)
        nxt = kept[np.abs(kept - m) <= nsigma * s]
        if len(nxt) == len(kept):
            break
        rounds += 1
        kept = nxt
    sd = float(kept.std(ddof=1)) if len(kept) >= 2 else None
    return float(kept.mean()), sd, len(xs), len(kept), rounds


def _backgrounds(spark, root) -> dict:
    tidy = products.tidy_nitrates(spark, root).toPandas()
    out = {}
    for flight, g in tidy.groupby("flightNumber"):
        for spec in ("no", "no2"):
            xs = g[f"{spec}_mr"].dropna().to_numpy(dtype=float)
            if len(xs):
                out[(flight, spec)] = _clip(xs)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nox_background_is_iterative_three_sigma_clipping(spark, request, which):
    root = request.getfixturevalue(which)
    expected = [(f, s, *v) for (f, s), v in _backgrounds(spark, root).items()]
    df = products.nox_background(spark, root)
    assert df.columns == ["flightNumber", "spec", "background", "sd", "n_total", "n_kept", "rounds"]
    assert_same_rows(rows_of_spark(df), expected, df.columns, rel=1e-9, abs_=1e-9)


def test_plume_events_are_runs_above_the_clipped_background(spark, sf001):
    bg = _backgrounds(spark, sf001)
    merged = products.merged_series(spark, sf001).select("flightNumber", "date", "no_mr", "no2_mr", "ALT_GIN").toPandas()
    expected = []
    for flight, g in merged.groupby("flightNumber"):
        g = g.sort_values("date").reset_index(drop=True)
        b = bg.get((flight, "no"))
        if b is None or b[1] is None:
            continue
        plume = (g["no_mr"] > b[0] + 3 * b[1]).fillna(False).to_numpy()
        i = 0
        while i < len(g):
            if not plume[i]:
                i += 1
                continue
            j = i
            while j + 1 < len(g) and plume[j + 1]:
                j += 1
            run = g.iloc[i : j + 1]
            peak = run["no_mr"].max()
            at_peak = run[run["no_mr"] == peak].sort_values("date").iloc[0]
            alt = run["ALT_GIN"].dropna()
            expected.append(
                (flight, run["date"].iloc[0], run["date"].iloc[-1], len(run), peak, at_peak["no2_mr"], alt.mean() if len(alt) else None)
            )
            i = j + 1
    df = products.plume_events(spark, sf001)
    assert df.columns == ["flightNumber", "start", "end", "n_buckets", "peak_no", "no2_at_peak", "mean_alt"]
    expected = [tuple(_norm_value(v) for v in r) for r in expected]
    assert_same_rows(rows_of_spark(df), expected, df.columns, rel=1e-9, abs_=1e-9)


def test_approx_quantiles_are_group_values_within_the_rank_bound(spark, sf001):
    regional = products.regional_nox(spark, sf001).select("spec", "region", "ALT_GIN", "mr").toPandas()
    regional["alt1000"] = np.round(regional["ALT_GIN"] / 1000.0) * 1000.0
    groups = {k: np.sort(g["mr"].to_numpy(dtype=float)) for k, g in regional.groupby(["spec", "region", "alt1000"])}
    got = products.approx_nox_quantiles(spark, sf001).toPandas()
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        xs = groups[(row["spec"], row["region"], row["alt1000"])]
        n = len(xs)
        assert row["n"] == n
        for p, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            hits = np.nonzero(xs == row[col])[0]
            assert len(hits), (col, row[col])
            ranks = np.arange(hits[0] + 1, hits[-1] + 2)
            assert np.any(np.abs(ranks - p * n) <= 0.01 * n + 1), (col, row[col], p, n)


def test_binned_density_is_within_one_percent_of_the_exact_density(spark, sf001):
    keys = ["spec", "region", "alt1000", "point"]
    exact = products.nox_density(spark, sf001).toPandas().set_index(keys)
    binned = products.nox_density_binned(spark, sf001).toPandas().set_index(keys)
    assert sorted(exact.index) == sorted(binned.index)
    both = exact.join(binned, rsuffix="_b")
    assert (both["n"] == both["n_b"]).all()
    assert np.allclose(both["x"], both["x_b"], rtol=0, atol=1e-12)
    assert (np.abs(both["bandwidth_b"] / both["bandwidth"] - 1) <= 0.01).all()
    top = both.groupby(level=[0, 1, 2])["density"].transform("max")
    assert (np.abs(both["density_b"] - both["density"]) <= 0.01 * top).all()


def test_fgga_uncertainty_combines_one_hertz_values(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(f"SELECT * FROM read_parquet('{sf001}/fgga_samples.parquet')").df()
    raw = raw[raw["revision"] == raw.groupby("flightNumber")["revision"].transform("max")]
    raw = raw.drop_duplicates(["flightNumber", "date"]).copy()
    raw["bucket"] = raw["date"].dt.floor("10s")
    expected = []
    for (flight, bucket), g in raw.groupby(["flightNumber", "bucket"]):
        row = [flight, bucket, len(g)]
        for gas in ("co2", "ch4"):
            d = (g[f"{gas}_drymole"] - g[f"{gas}_bias"]).dropna()
            u = g[f"{gas}_uncert"]
            complete = u.notna().all()
            b = g[f"{gas}_bias"].dropna()
            row += [
                d.mean() if len(d) else None,
                math.sqrt((u**2).sum()) / len(g) if complete else None,
                math.sqrt((u**2).sum() / len(g)) if complete else None,
                b.mean() if len(b) else None,
                b.std(ddof=1) if len(b) >= 2 else None,
            ]
        expected.append(row)
    expected = [tuple(_norm_value(v) for v in r) for r in expected]
    df = products.fgga_uncertainty_10s(spark, sf001)
    assert_same_rows(rows_of_spark(df), expected, df.columns, rel=1e-9, abs_=1e-9)


def test_size_distributions_join_the_merged_table_per_bucket(spark, sf001):
    merged = products.merged_series(spark, sf001)
    out = products.merge_size_distributions(spark, sf001)
    assert out.columns[: len(merged.columns)] == merged.columns
    assert out.count() == merged.count()
    shared = out.select(*merged.columns)
    assert_same_rows(rows_of_spark(shared), rows_of_spark(merged), merged.columns)
    filled = out.where("smps_total IS NOT NULL").select("smps_dndlogdp").collect()
    assert filled, "no merged bucket received a size distribution"
    n_bins = products.size_bins_from_bounds(spark, sf001).where("grid = 'standard'").count()
    assert all(len(r[0]) == n_bins for r in filled)
